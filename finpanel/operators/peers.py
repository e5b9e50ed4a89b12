"""Companies beside others: industry peers of the latest year, and outliers of a fiscal year.

Medians are exact. Values are ranked in ranges, not group by group, so that an industry
or a year that holds most companies is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finpanel.operators.panel import latest_snapshot
from finpanel.schema import CORE_RATIOS, RATIOS
from finpanel.session import work_dir

OUTLYING = 3.5
# Scales the median deviation so that it estimates a normal distribution's standard deviation.
NORMAL = 0.6745


def long_form(df: DataFrame, keys: list[str], metrics: list[str], name: str) -> DataFrame:
    """One row per non-null metric: the keys, the metric's name and its value."""
    entries = [F.struct(F.lit(m).alias(name), F.col(m).alias("value")) for m in metrics]
    return df.select(*keys, F.inline(F.array(*entries))).where(F.col("value").isNotNull())


def ranked_values(values: DataFrame) -> DataFrame:
    """Each distinct value of (group, value) rows with how often it occurs (n), how many
    values of its group are smaller (below) and how many there are (total).

    Groups are a struct, in which nulls are equal. The ranges are written before they are
    used: their limits are sampled and may differ when computed again.
    """
    spark = values.sparkSession
    path = work_dir(spark, "value_ranges")
    distinct = values.groupBy("group", "value").agg(F.count("*").alias("n"))
    distinct.repartitionByRange("group", "value").withColumn("range", F.spark_partition_id()).write.parquet(path)
    ranges = spark.read.parquet(path)
    sizes = ranges.groupBy("group", "range").agg(F.sum("n").alias("size"))
    before = F.sum("size").over(Window.partitionBy("group").orderBy("range")) - F.col("size")
    sizes = sizes.select("group", "range", before.alias("before"), F.sum("size").over(Window.partitionBy("group")).alias("total"))
    smaller = F.sum("n").over(Window.partitionBy("group", "range").orderBy("value")) - F.col("n")
    inside = ranges.withColumn("smaller", smaller)
    return inside.join(sizes, ["group", "range"]).select("group", "value", "n", (F.col("smaller") + F.col("before")).alias("below"), "total")


def group_medians(ranked: DataFrame) -> DataFrame:
    """(group, median): the mean of the two middle values for an even count."""
    low = F.max(F.when(F.expr("below <= (total - 1) div 2"), F.col("value")))
    high = F.max(F.when(F.expr("below <= total div 2"), F.col("value")))
    return ranked.groupBy("group").agg(((low + high) / 2).alias("median"))


def company_categories(companies: DataFrame) -> DataFrame:
    """One industry per symbol: the latest crawled one, ties to the greatest name."""
    known = companies.where(F.col("category").isNotNull())
    return known.groupBy("symbol").agg(F.max_by("category", F.struct("crawled_date", "category")).alias("category"))


def peer_comparison(panel: DataFrame, companies: DataFrame) -> DataFrame:
    """Each company's latest ratios beside the median and its rank (1 is the greatest value)
    among all companies of its industry that have the ratio."""
    latest = long_form(latest_snapshot(panel), ["symbol"], CORE_RATIOS, "metric")
    rows = latest.join(company_categories(companies), "symbol").withColumn("group", F.struct("category", "metric"))
    ranked = ranked_values(rows.select("group", "value"))
    found = rows.join(ranked, ["group", "value"]).join(group_medians(ranked), "group")
    return found.select(
        "symbol",
        "metric",
        "category",
        "value",
        F.col("total").alias("peers"),
        F.col("median").alias("peer_median"),
        (F.col("total") - F.col("below") - F.col("n") + 1).alias("value_rank"),
    )


def ratio_anomalies(panel: DataFrame) -> DataFrame:
    """Ratios far from the median of all companies in the same fiscal year, measured in
    median absolute deviations; years in which most companies are equal give none."""
    rows = long_form(panel, ["symbol", "year"], RATIOS, "ratio").withColumn("group", F.struct("year", "ratio"))
    rows = rows.join(group_medians(ranked_values(rows.select("group", "value"))), "group")
    apart = rows.select("group", F.abs(F.col("value") - F.col("median")).alias("value"))
    spread = group_medians(ranked_values(apart)).select("group", F.col("median").alias("mad")).where("mad > 0")
    score = F.lit(NORMAL) * (F.col("value") - F.col("median")) / F.col("mad")
    scored = rows.join(spread, "group").withColumn("score", score)
    return scored.where(F.abs("score") > OUTLYING).select("symbol", "year", "ratio", "value", "median", "mad", "score")


def industry_trends(panel: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per industry and fiscal year: companies, summed revenue and profit, revenue
    growth of the companies that had revenue in both this year and the one before, and the
    median return on assets and debt ratio. Companies without an industry share a null one."""
    before = Window.partitionBy("symbol").orderBy("year")
    matched = (F.lag("year").over(before) == F.col("year") - 1) & (F.lag("revenue").over(before) > 0) & (F.col("revenue") > 0)
    rows = panel.select("symbol", "year", "revenue", "net_income", "roa", "debt_ratio", F.when(matched, F.lag("revenue").over(before)).alias("earlier"))
    rows = rows.join(company_categories(companies), "symbol", "left")
    sums = rows.groupBy("category", "year").agg(
        F.count("*").alias("companies"),
        F.sum("revenue").alias("revenue"),
        F.sum("net_income").alias("net_income"),
        F.count("earlier").alias("matched_companies"),
        (F.sum(F.when(F.col("earlier").isNotNull(), F.col("revenue"))) / F.sum("earlier") - 1).alias("revenue_growth"),
    )
    values = long_form(rows, ["category", "year"], ["roa", "debt_ratio"], "metric")
    medians = group_medians(ranked_values(values.select(F.struct("category", "year", "metric").alias("group"), "value")))
    typical = medians.groupBy(F.struct("group.category", "group.year").alias("group")).agg(
        *[F.max(F.when(F.col("group.metric") == m, F.col("median"))).alias(f"median_{m}") for m in ("roa", "debt_ratio")]
    )
    return sums.withColumn("group", F.struct("category", "year")).join(typical, "group", "left").drop("group")
