"""Rescoring after new pages, exports read back, and screening with saved models.

All statement cells, names and amounts below are made up for the tests.
"""

import datetime
import uuid

from pyspark.sql import functions as F

from finpanel.operators import dated as D
from finpanel.operators.peers import group_medians, ranked_values
from finpanel.operators.statements import dedupe_first_lines
from finpanel.plans import files, models, statements
from finpanel.sources import files as FL
from tests.conftest import assert_same_rows

OLD, NEW = datetime.date(2024, 1, 1), datetime.date(2025, 1, 1)


def test_medians_of_groups_are_exact(spark):
    values = {"a": [3.0, 1.0, 1.0, 8.0], "b": [5.0], None: [0.5, -0.5, 0.25]}
    rows = [(g, v) for g, held in values.items() for v in held]
    df = spark.createDataFrame(rows, "g string, value double").select(F.struct("g").alias("group"), "value")
    ranked = ranked_values(df)
    assert {r.group.g: r.median for r in group_medians(ranked).collect()} == {"a": 2.0, "b": 5.0, None: 0.25}
    assert {(r.value, r.n, r.below, r.total) for r in ranked.where("group.g = 'a'").collect()} == {(1.0, 2, 0, 4), (3.0, 1, 2, 4), (8.0, 1, 3, 4)}


def test_exact_csv_keeps_odd_text(spark):
    texts = ["", " ", "a\rb", "\r", " a ", 'x "y", z', "two\nlines", "cr\rlf\r\n", "\\N", "null", "ê", "\\", '"', None]
    df = spark.createDataFrame([(i, t, i / 3) for i, t in enumerate(texts)], "i int, t string, x double")
    path = f"{spark.conf.get('spark.checkpoint.dir')}/t-{uuid.uuid4().hex}"
    FL.write_exact_csv(df, path)
    assert sorted(map(tuple, FL.read_exact_csv(spark, path, df.schema).collect())) == sorted(map(tuple, df.collect()))


def test_exported_scores_equal_published_ones(spark, small_tables_dir):
    out = f"{spark.conf.get('spark.checkpoint.dir')}/t-{uuid.uuid4().hex}"
    back = files.run_export_company_scores(spark, small_tables_dir, out)
    want = statements.publish_company_scores_from_tables(spark, small_tables_dir).toPandas()
    for kind in ("csv", "json"):
        assert_same_rows(back.where(F.col("format") == kind).drop("format"), want, rel=0, abs_tol=0)
    board = spark.read.json(f"{out}/leaderboard").groupBy("symbol").count()
    assert board.count() == len(want) and board.where("count > 1").isEmpty()


def test_last_dated_row_of_each_company(spark):
    rows = [
        ("A", "2024-03-31", "10", "1", "5", "1"),
        ("A", "2024-06-30", None, "2", "5", "1"),
        ("A", None, "99", "9", "5", "1"),
        ("B", None, "1", "1", "5", "1"),
        ("B", None, "2", "1", "5", "1"),
    ]
    raw = spark.createDataFrame(rows, "symbol string, date string, revenue string, profit string, assets string, liabilities string")
    got = {r.symbol: (r.date, r.revenue, r.profit) for r in D.latest_dated_ratios(raw).collect()}
    assert got == {"A": (datetime.date(2024, 6, 30), 10.0, 2.0), "B": (None, 2.0, 1.0)}


def test_screening_separates_companies_as_the_labels_do(spark, tables_dir):
    scored = models.screen_health_fraud_from_tables(spark, tables_dir).toPandas()
    assert scored["symbol"].is_unique
    assert scored[["p_healthy", "p_fraud"]].stack().between(0, 1).all()
    for label, chance in (("is_healthy", "p_healthy"), ("is_fraud", "p_fraud")):
        sides = scored.groupby(label)[chance].agg(["mean", "count"])
        if len(sides) == 2 and sides["count"].min() >= 10:
            assert sides["mean"][1] > sides["mean"][0] + 0.2
