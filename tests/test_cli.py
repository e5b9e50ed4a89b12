"""The command line lists every job and runs one."""

import os
import subprocess
import sys

from finpanel.plans.catalog import JOBS


def test_cli_lists_jobs():
    out = subprocess.run([sys.executable, "-m", "finpanel", "list"], capture_output=True, text=True, timeout=120)
    assert out.returncode == 0
    assert sorted(out.stdout.split()) == sorted(JOBS)


def test_cli_runs_a_job(small_tables_dir, tmp_path):
    env = {**os.environ, "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"}
    cmd = [sys.executable, "-m", "finpanel", "company_list", small_tables_dir, "--out", str(tmp_path / "out"), "--master", "local[2]"]
    out = subprocess.run(cmd, capture_output=True, text=True, timeout=300, env=env, cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert out.returncode == 0, out.stderr[-2000:]
    assert any(f.endswith(".parquet") for f in os.listdir(tmp_path / "out"))
