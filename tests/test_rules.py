"""Parsing, mapping, scoring and z-score rules on small built rows."""

import math

import pytest
from pyspark.sql import functions as F

from finpanel.functions.amounts import lenient_amount, strict_amount
from finpanel.functions.text import slugify
from finpanel.operators import profiles as PR
from finpanel.operators import scoring as S
from finpanel.operators.statements import keyword_metric
from finpanel.schema import panel_schema

STRICT = [
    (" 1,234.5 ", 1234.5),
    ("-1,234", -1234.0),
    ("1.234560e+08", 123456000.0),
    ("-", None),
    ("", None),
    ("N/A", None),
    ("abc", None),
    ("1d", None),
    ("(1,234)", None),
    ("1.234.567", None),
    ("Infinity", None),
    (" 1,000\t", 1000.0),
    (None, None),
]

LENIENT = [
    ("(1,234)", 1234.0),
    ("-1,234", -1234.0),
    (" 1,234 ", 1234.0),
    ("1.234.567", 0.0),
    ("-", 0.0),
    ("", 0.0),
    ("N/A", 0.0),
    ("1.234560e+08", 123456000.0),
    (None, 0.0),
]


@pytest.mark.parametrize("parse,cases", [(strict_amount, STRICT), (lenient_amount, LENIENT)])
def test_amount_parsing(spark, parse, cases):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, v string")
    got = dict(df.select("i", parse(F.col("v")).alias("a")).collect())
    for i, (_, want) in enumerate(cases):
        assert got[i] == want, (cases[i], got[i])


def test_keyword_mapping_order_case_and_nfd(spark):
    import unicodedata

    labels = {
        "Tổng tài sản lưu động ngắn hạn": "current_assets",
        "Doanh thu hoạt động tài chính": "revenue",
        "Lợi nhuận sau thuế của công ty mẹ": "net_income",
        "  TỔNG NỢ (*) ": "total_debt",
        unicodedata.normalize("NFD", "Vốn chủ sở hữu"): "equity",
        "EPS": None,
        "Chi phí bán hàng": None,
    }
    df = spark.createDataFrame([(k,) for k in labels], "m string")
    got = dict(df.select("m", keyword_metric(F.col("m")).alias("n")).collect())
    assert got == labels


def test_slug_rules(spark):
    import unicodedata

    name = "Công ty CP Đầu tư & Xây dựng"
    df = spark.createDataFrame([(name,), (unicodedata.normalize("NFD", name),), (None,), ("--A  b--",)], "n string")
    got = [r[0] for r in df.select(slugify(F.col("n"))).collect()]
    assert got == ["cong-ty-cp-dau-tu-xay-dung", "cong-ty-cp-dau-tu-xay-dung", "", "a-b"]


@pytest.mark.parametrize(
    "z,score,level", [(2.99, 69.5, "Moderate"), (1.81, 39.82, "High"), (-1.0, 1.0, "High"), (6.0, 100.0, "Low"), (None, None, None)]
)
def test_health_score_bands(spark, z, score, level):
    df = spark.createDataFrame([(z,)], "z double")
    s, l = S.score_from_z(F.col("z"))
    row = df.select(s.alias("s"), l.alias("l")).first()
    got = None if row["s"] is None else math.floor(row["s"] * 100 + 0.5) / 100
    assert got == score and row["l"] == level


def test_risk_levels_three_moderates_are_low(spark):
    df = spark.createDataFrame([(0.8, 1.0, 0.0), (None, None, None), (0.9, 0.5, -1.0)], "debt_ratio double, current_ratio double, roa double")
    rows = S.risk_levels(df).select("debt_level", "liquidity_level", "profitability_level", "overall_level").collect()
    assert [tuple(r) for r in rows] == [
        ("Moderate", "Moderate", "Moderate", "Low"),
        ("Low", "Low", "Low", "Low"),
        ("High", "High", "High", "High"),
    ]


def test_company_zscores_example(spark):
    values = {m: None for m in panel_schema().fieldNames()}
    values.update(symbol="S1", year=2020, net_income=10.0, total_assets=100.0, roa=0.1)
    df = spark.createDataFrame([tuple(values[f] for f in panel_schema().fieldNames())], panel_schema())
    got = {(r["block"], r["metric"]): r["z"] for r in PR.company_zscores(df).collect()}
    want = {
        ("amount", "net_income"): -0.592999,
        ("amount", "total_assets"): 1.408374,
        ("amount", "roa"): -0.815374,
        ("ratio", "net_income"): -0.707107,
        ("ratio", "total_assets"): -0.707107,
        ("ratio", "roa"): 1.414214,
    }
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-6


def test_batch_score_clamps_and_never_null(spark):
    df = spark.createDataFrame([(10.0,), (-5.0,), (2.0,)], "z double")
    got = [r[0] for r in df.select(S.batch_score_from_z(F.col("z"))).collect()]
    assert got[0] == 100.0 and got[1] == 0.0 and got[2] == math.floor((40 + 30 * (2.0 - 1.81) / 1.18) * 100 + 0.5) / 100


def test_dated_gaps_fill_from_earlier_then_later_rows(spark):
    """Null dates come last; rows of one date are ordered by their texts."""
    from finpanel.operators.dated import dated_ratios

    rows = [
        ("A", None, "9", None, None, None),
        ("A", "2024-03-31", None, "5", None, None),
        ("A", "2024-03-31", "7", None, None, None),
        ("A", "2024-01-01", None, None, "3", None),
    ]
    raw = spark.createDataFrame(rows, "symbol string, date string, revenue string, profit string, assets string, liabilities string")
    found = {(str(r.date), r.revenue, r.profit, r.assets, r.liabilities) for r in dated_ratios(raw).collect()}
    assert found == {("2024-01-01", 7.0, 5.0, 3.0, None), ("2024-03-31", 7.0, 5.0, 3.0, None), ("None", 9.0, 5.0, 3.0, None)}


def test_risk_migration_counts_every_pair_of_years(spark, small_tables_dir):
    from finpanel.operators.panel import unscaled_panel
    from finpanel.operators.scoring import risk_migration
    from finpanel.sources import tables as T

    panel = unscaled_panel(T.statement_lines(spark, small_tables_dir))
    found = risk_migration(panel).toPandas()
    assert found["companies"].sum() == panel.count() - panel.select("symbol").distinct().count()
    assert (abs(found.groupby(["year", "from_level"])["share"].sum() - 1) < 1e-12).all()
