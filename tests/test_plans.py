"""Plan properties: results do not depend on input partitioning, and Python
runs in tasks only where it is needed (label normalisation)."""

from finpanel.operators import panel as P
from finpanel.operators import scoring as S
from finpanel.operators.news import news_stats
from finpanel.sources import tables as T
from tests.conftest import assert_same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_independent_of_partitioning(spark, small_tables_dir):
    lines = T.statement_lines(spark, small_tables_dir)
    base = P.unscaled_panel(lines).toPandas()
    for n in (1, 5, 13):
        assert_same_rows(P.unscaled_panel(lines.repartition(n)), base, rel=0, abs_tol=0)


def test_python_only_for_label_normalisation(spark, small_tables_dir):
    panel = P.unscaled_panel(T.statement_lines(spark, small_tables_dir))
    plan = _plan(S.leaderboard(panel, S.company_names(T.companies(spark, small_tables_dir))))
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in _plan(news_stats(T.news_items(spark, small_tables_dir)))


def test_panel_scan_prunes_columns(spark, small_tables_dir):
    plan = _plan(P.unscaled_panel(T.statement_lines(spark, small_tables_dir)))
    scan = [l for l in plan.splitlines() if "FileScan" in l][0]
    assert "crawled_date" not in scan.split("]")[0]
