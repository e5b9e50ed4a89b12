"""The company-year panel and its display variant.

`unscaled_panel` keeps three kinds of missing apart:
  * a present line with junk text is an amount of 0 (lenient parse);
  * a metric the company reports in some years but not this one is missing
    while ratios are computed, then 0;
  * a metric the company never reports stays null, and so do ratios that
    need it.

Plan shape: one aggregate on (symbol, year) with partial aggregation before the
shuffle (a company with a very long, often refetched history is reduced
map-side), then one window on symbol over the small company-year rows; the
latest-row aggregate reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.functions.amounts import lenient_amount
from finpanel.functions.numeric import safe_div
from finpanel.operators.statements import keyword_metric
from finpanel.schema import AMOUNTS, DISPLAY_FILLED, PANEL_COLUMNS, PANEL_METRICS

# (ratio, numerator, denominator) of the six core ratios.
RATIO_INPUTS = [
    ("roa", "net_income", "total_assets"),
    ("roe", "net_income", "equity"),
    ("debt_ratio", "total_debt", "total_assets"),
    ("current_ratio", "current_assets", "current_liabilities"),
    ("gross_margin", "gross_profit", "revenue"),
    ("net_profit_margin", "net_income", "revenue"),
]


def company_year_amounts(lines: DataFrame) -> DataFrame:
    """One row per (symbol, year) with a mapped line: the twelve amounts of that
    year, each from the metric's first line in file order (null when the
    company has no line of it that year)."""
    mapped = lines.select(
        "symbol",
        "year",
        "line_no",
        keyword_metric(F.col("metric")).alias("metric_name"),
        lenient_amount(F.col("value")).alias("amount"),
    )
    return first_amounts(mapped)


def first_amounts(mapped: DataFrame) -> DataFrame:
    """`company_year_amounts` of lines that carry their metric_name and amount already."""
    aggs = [
        F.min_by("amount", F.when(F.col("metric_name") == m, F.col("line_no"))).alias(m)
        for m in AMOUNTS
    ]
    # Unmapped lines add nothing to any amount; a (symbol, year) with no mapped
    # line ends with all amounts null and is dropped after the aggregate (a
    # lenient amount is never null). Filtering after, not before, keeps the
    # label normalisation to one evaluation per line.
    return mapped.groupBy("symbol", "year").agg(*aggs).where(F.coalesce(*[F.col(m) for m in AMOUNTS]).isNotNull())


def panel_from_amounts(amounts: DataFrame) -> DataFrame:
    """Ratios, growth and gap filling over company-year amounts."""
    w_all = Window.partitionBy("symbol").orderBy("year").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    w_run = Window.partitionBy("symbol").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    w = Window.partitionBy("symbol").orderBy("year")

    reported = {m: F.max(F.col(m).isNotNull()).over(w_all) for m in AMOUNTS}
    df = amounts.select(
        "symbol", "year", *AMOUNTS, *[reported[m].alias(f"_has_{m}") for m in AMOUNTS]
    )

    def has(m: str) -> Column:
        return F.col(f"_has_{m}")

    ratio_cols = []
    for name, num, den in RATIO_INPUTS:
        value = F.coalesce(safe_div(F.col(num), F.col(den)), F.lit(0.0))
        ratio_cols.append(F.when(has(num) & has(den), value).alias(name))

    carried = F.last("revenue", ignorenulls=True).over(w_run)
    df = df.select("*", *ratio_cols, carried.alias("_carried"))
    prev = F.lag("_carried").over(w)
    growth = F.when(
        F.row_number().over(w) == 1, F.lit(0.0)
    ).otherwise(F.coalesce(F.try_subtract(safe_div(F.col("_carried"), prev), F.lit(1.0)), F.lit(0.0)))
    df = df.withColumn("revenue_growth", F.when(has("revenue"), growth))

    filled = [F.when(has(m), F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in AMOUNTS]
    return df.select("symbol", "year", *filled, *[F.col(r) for r, _, _ in RATIO_INPUTS], "revenue_growth")


def unscaled_panel(lines: DataFrame) -> DataFrame:
    """Company-year panel: twelve amounts and seven ratios per (symbol, year)."""
    return panel_from_amounts(company_year_amounts(lines)).select(*PANEL_COLUMNS)


def latest_rows(panel: DataFrame, order_col: str = "year") -> DataFrame:
    """Each company's whole row for its greatest `order_col`."""
    cols = [c for c in panel.columns if c != "symbol"]
    latest = F.max_by(F.struct(*cols), F.col(order_col)).alias("_latest")
    return panel.groupBy("symbol").agg(latest).select("symbol", "_latest.*")


def latest_snapshot(panel: DataFrame) -> DataFrame:
    return latest_rows(panel).select(*panel.columns)


def first_and_latest(panel: DataFrame, cols: list[str]) -> DataFrame:
    """Per symbol: `first_<c>` and `last_<c>` for each column, from the earliest
    and latest year, in one aggregate."""
    aggs = [F.min("year").alias("first_year"), F.max("year").alias("latest_year")]
    for c in cols:
        aggs.append(F.min_by(c, "year").alias(f"first_{c}"))
        aggs.append(F.max_by(c, "year").alias(f"last_{c}"))
    return panel.groupBy("symbol").agg(*aggs)


def _denominator(col: Column) -> Column:
    return F.when(col == 0, F.lit(1.0)).otherwise(col)


def _growth(cur: Column, prev: Column, first: Column) -> Column:
    """cur/prev - 1 with 0 for the first row and 0/0, +-Infinity for x/0."""
    inf = F.lit(float("inf"))
    return (
        F.when(first, F.lit(0.0))
        .when((prev == 0) & (cur == 0), F.lit(0.0))
        .when(prev == 0, F.when(cur > 0, inf).otherwise(-inf))
        .otherwise(cur / prev - F.lit(1.0))
    )


def display_panel(panel: DataFrame) -> DataFrame:
    """Display panel: zero-filled key amounts, ratios whose zero denominators
    are replaced by 1, book equity, and growth that can be infinite."""
    filled = [
        F.coalesce(F.col(m), F.lit(0.0)).alias(m) if m in DISPLAY_FILLED else F.col(m)
        for m in AMOUNTS
    ]
    df = panel.select("symbol", "year", *filled)
    df = df.withColumn("total_equity", F.col("total_assets") - F.col("total_debt"))
    d = _denominator
    df = df.select(
        "*",
        (F.col("net_income") / d(F.col("total_assets"))).alias("roa"),
        (F.col("net_income") / d(F.col("total_equity"))).alias("roe"),
        (F.col("total_debt") / d(F.col("total_assets"))).alias("debt_ratio"),
        (F.col("current_assets") / d(F.col("current_liabilities"))).alias("current_ratio"),
        (F.col("gross_profit") / d(F.col("revenue"))).alias("gross_margin"),
        (F.col("net_income") / d(F.col("revenue"))).alias("net_profit_margin"),
    )
    w = Window.partitionBy("symbol").orderBy("year")
    first = F.row_number().over(w) == 1
    df = df.select(
        "*",
        _growth(F.col("revenue"), F.lag("revenue").over(w), first).alias("revenue_growth"),
        _growth(F.col("net_income"), F.lag("net_income").over(w), first).alias("net_income_growth"),
    )
    return df.select(
        "symbol",
        "year",
        *PANEL_METRICS,
        "net_income_growth",
        "total_equity",
        F.make_date(F.col("year"), F.lit(1), F.lit(1)).alias("period"),
    )


def _field(name: str):
    return lambda p: p[name]


def trend_arrays(display: DataFrame) -> DataFrame:
    """Year-ordered arrays per company: years (as text), revenue, net income and
    four ratios. A company holds at most one row per fiscal year, so each array
    is bounded by the number of fiscal years."""
    series = ["revenue", "net_income", "roa", "roe", "debt_ratio", "current_ratio"]
    points = F.array_sort(F.collect_list(F.struct("year", *series)))
    df = display.groupBy("symbol").agg(points.alias("_p"))
    return df.select(
        "symbol",
        F.transform("_p", lambda p: p["year"].cast("string")).alias("years"),
        *[F.transform("_p", _field(s)).alias(s) for s in series],
    )


def company_document(display: DataFrame) -> DataFrame:
    """Per company: its latest display-panel metrics beside its trend arrays
    (prefixed `trend_`), in one row; a company appears when either exists.
    Both sides are keyed by symbol, so this is one shuffle join on symbol."""
    latest = latest_rows(display)
    trends = trend_arrays(display)
    trends = trends.select("symbol", *[F.col(c).alias(f"trend_{c}") for c in trends.columns if c != "symbol"])
    return latest.join(trends, "symbol", "full_outer")
