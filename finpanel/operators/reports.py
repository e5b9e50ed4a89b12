"""Report tables: the data behind each company chart, for all companies at once.

Each report is a projection or `stack` unpivot of the panel (or of its latest
rows), so it runs as one narrow stage after the panel and never shuffles the
long form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.functions.numeric import safe_div
from finpanel.operators.panel import latest_snapshot

# Series per chart group: amounts are divided by one million, ratios and
# growth multiplied by 100.
TREND_GROUPS = [
    ("financial", ["total_assets", "revenue", "gross_profit", "net_income"]),
    ("ratios", ["current_ratio", "debt_ratio", "roa", "roe"]),
    ("growth", ["revenue_growth", "gross_margin", "net_profit_margin"]),
]

# Fixed market benchmarks for the latest-ratio comparison.
BENCHMARKS = {"roa": 0.05, "roe": 0.15, "debt_ratio": 0.6, "current_ratio": 1.5}

# Radar axes and the indicators on each.
RADAR_AXES = [
    ("Profitability", ["roa", "roe", "gross_margin", "net_profit_margin"]),
    ("Liquidity", ["current_ratio", "quick_ratio"]),
    ("Leverage", ["debt_ratio", "debt_to_equity"]),
    ("Growth", ["revenue_growth", "profit_growth"]),
]


def title_case(metric: str) -> str:
    return " ".join(w.capitalize() for w in metric.split("_"))


def _stack(entries: list[tuple[Column, ...]], names: list[str]) -> Column:
    """inline(array(struct(...))) : one output row per entry."""
    structs = [F.struct(*[c.alias(n) for c, n in zip(entry, names)]) for entry in entries]
    return F.inline(F.array(*structs))


def trend_series(panel: DataFrame) -> DataFrame:
    """One row per (symbol, year, series): amounts in millions, ratios and
    growth in percent, names title-cased; nulls kept."""
    entries = []
    for group, metrics in TREND_GROUPS:
        for m in metrics:
            scaled = F.col(m) / F.lit(1e6) if group == "financial" else F.col(m) * F.lit(100.0)
            entries.append((F.lit(group), F.lit(title_case(m)), scaled))
    return panel.select("symbol", "year", _stack(entries, ["group", "series", "value"]))


def ratio_series(panel: DataFrame) -> DataFrame:
    """The six core ratios by company and year, long form, nulls kept."""
    ratios = ["roa", "roe", "debt_ratio", "current_ratio", "gross_margin", "net_profit_margin"]
    entries = [(F.lit(r), F.col(r).cast("double")) for r in ratios]
    return panel.select("symbol", "year", _stack(entries, ["ratio", "value"]))


def benchmark_comparison(panel: DataFrame, benchmarks: dict | None = None) -> DataFrame:
    """Latest roa, roe, debt ratio and current ratio beside market benchmarks."""
    benchmarks = benchmarks or BENCHMARKS
    latest = latest_snapshot(panel)
    entries = [(F.lit(m), F.col(m).cast("double"), F.lit(float(b))) for m, b in benchmarks.items()]
    df = latest.select("symbol", _stack(entries, ["metric", "value", "benchmark"]))
    return df.withColumn("difference", F.col("value") - F.col("benchmark"))


def growth_series(panel: DataFrame) -> DataFrame:
    """Revenue growth and year-over-year profit growth per company and year."""
    w = Window.partitionBy("symbol").orderBy("year")
    prev = F.lag("net_income").over(w)
    return panel.select(
        "symbol",
        "year",
        "revenue_growth",
        safe_div(F.col("net_income") - prev, F.abs(prev)).alias("profit_growth"),
    )


def radar_profile(indicators: DataFrame) -> DataFrame:
    """Latest value per (symbol, axis, metric); quick_ratio is always 0 and any
    null value is 0."""
    entries = []
    for axis, metrics in RADAR_AXES:
        for m in metrics:
            value = F.lit(0.0) if m == "quick_ratio" else F.coalesce(F.col(m).cast("double"), F.lit(0.0))
            entries.append((F.lit(axis), F.lit(m), value))
    return indicators.select("symbol", _stack(entries, ["axis", "metric", "value"]))


def financial_structure(panel: DataFrame, fixed_assets: str | None = None) -> DataFrame:
    """Latest assets split into current / fixed / other and funding into current
    liabilities / long-term debt / equity, each with its share of the side.

    The panel carries no fixed assets, so they are 0 unless a column name is
    given.
    """
    latest = latest_snapshot(panel)
    fixed = F.col(fixed_assets) if fixed_assets else F.lit(0.0)
    parts = [
        ("assets", "current", F.col("current_assets")),
        ("assets", "fixed", fixed),
        ("assets", "other", F.col("total_assets") - F.col("current_assets") - fixed),
        ("funding", "current_liabilities", F.col("current_liabilities")),
        ("funding", "long_term_debt", F.col("total_debt") - F.col("current_liabilities")),
        ("funding", "equity", F.col("equity")),
    ]
    totals = {}
    for side, _, amount in parts:
        totals[side] = amount if side not in totals else totals[side] + amount
    entries = [
        (F.lit(side), F.lit(part), amount.cast("double"), safe_div(amount, totals[side]))
        for side, part, amount in parts
    ]
    return latest.select("symbol", _stack(entries, ["side", "part", "amount", "share"]))
