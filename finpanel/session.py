"""Spark session defaults and the shared work folder jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Defaults for a large cluster: many shuffle partitions that adaptive execution
# coalesces to ~128 MB each at run time (small inputs end up with few), skewed
# join partitions split, and the UI server off.
DEFAULT_CONF = {
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Page bodies can be large: keep each Arrow batch sent to Python small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "finpanel", conf: dict | None = None) -> SparkSession:
    """Return a session with the defaults above; `conf` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from `spark.checkpoint.dir` (or the context's checkpoint dir). Only a
    local-mode session without one gets a fresh folder of its own; a cluster
    session without one is an error, because a machine-local folder is not
    visible to every executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="finpanel-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of `job` under the shared folder."""
    base = checkpoint_dir(spark)
    if "://" not in base:
        os.makedirs(base, exist_ok=True)
    return f"{base}/finpanel-work/{job}/{uuid.uuid4().hex}"


@contextmanager
def small_files(spark: SparkSession) -> Iterator[None]:
    """Scans that run inside put many small files into one task.

    By default Spark counts each file as 4 MB at least and so starts a task for every 32
    of them. The bytes in a task stay bounded by `spark.sql.files.maxPartitionBytes`.
    """
    name = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "64k")
    try:
        yield
    finally:
        spark.conf.set(name, before)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in executor Python workers.

    Operators that run Python inside tasks (HTML parsing, NFC normalisation)
    call this; the package is zipped once per application and distributed
    with `addPyFile`.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import zipfile
    from pathlib import Path

    pkg = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="finpanel-pkg-")) / "finpanel.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in pkg.rglob("*"):
            if path.is_file() and "__pycache__" not in path.parts:
                zf.write(path, Path("finpanel") / path.relative_to(pkg))
    sc.addPyFile(str(archive))
    _SHIPPED.add(sc.applicationId)


def claim_output_dir(spark: SparkSession, path: str | None, job: str) -> str:
    """The folder a job writes into: a new unique work folder when `path` is
    None, else `path`, which must not exist yet or be empty, so the job never
    replaces files it did not create in this run."""
    if path is None:
        return work_dir(spark, job)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and len(fs.listStatus(p)) > 0:
        raise FileExistsError(f"output folder {path} is not empty")
    return path.rstrip("/")
