"""Per-company z-scores, segmentation and classifier profiles, and imputation.

Z-scores standardise *across metrics* within one company, year and block, so
they are row-wise arithmetic on the wide panel row: no shuffle. Profiles are
then one aggregate per company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finpanel.schema import AMOUNTS, FEATURES, PANEL_METRICS, RATIOS

def _block_values(block: str) -> dict[str, Column]:
    """Metric values as one block sees them: the block's own metrics keep their
    value, the others count as 0; metrics the company never reports are null."""
    own = AMOUNTS if block == "amount" else RATIOS
    return {
        m: (F.col(m) if m in own else F.when(F.col(m).isNotNull(), F.lit(0.0)))
        for m in PANEL_METRICS
    }


def _block_stats(block: str) -> Column:
    """struct(mean, std) of the block's values over the company's metrics
    (population std), as array aggregates so the expression stays small."""
    vals = F.array(*[v.cast("double") for v in _block_values(block).values()])
    present = F.filter(vals, lambda x: x.isNotNull())
    n = F.size(present).cast("double")
    mean = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x) / n
    return F.struct(mean.alias("mean"), n.alias("n"), present.alias("present"))


def zscores_wide(panel: DataFrame) -> DataFrame:
    """Panel rows with `za_<metric>` (amount block) and `zr_<metric>` (ratio
    block) z-scores for all nineteen metrics: z across the company's metrics
    within the row's block, population std, 0 when the std is 0."""
    df = panel.select("*", _block_stats("amount").alias("_sa"), _block_stats("ratio").alias("_sr"))
    for tag in ("_sa", "_sr"):
        st = F.col(tag)
        var = F.aggregate(st["present"], F.lit(0.0), lambda acc, x: acc + (x - st["mean"]) * (x - st["mean"])) / st["n"]
        df = df.withColumn(f"{tag}_mean", st["mean"]).withColumn(f"{tag}_std", F.sqrt(var))
    out = []
    for block, tag, prefix in (("amount", "_sa", "za_"), ("ratio", "_sr", "zr_")):
        vals = _block_values(block)
        mean, std = F.col(f"{tag}_mean"), F.col(f"{tag}_std")
        for m in PANEL_METRICS:
            v = vals[m]
            z = F.when(v.isNull(), F.lit(None).cast("double")).when(std == 0, F.lit(0.0)).otherwise((v - mean) / std)
            out.append(z.alias(prefix + m))
    return df.select("symbol", "year", *out)


def company_zscores(panel: DataFrame) -> DataFrame:
    """One row per (symbol, block, year, metric the company reports) with its z."""
    wide = zscores_wide(panel)
    entries = []
    for block, prefix in (("amount", "za_"), ("ratio", "zr_")):
        for m in PANEL_METRICS:
            entries.append(F.struct(F.lit(block).alias("block"), F.lit(m).alias("metric"), F.col(prefix + m).alias("z")))
    long = wide.select("symbol", "year", F.inline(F.array(*entries)))
    return long.where(F.col("z").isNotNull()).select("symbol", "block", "year", "metric", "z")


def cluster_profiles(panel: DataFrame) -> DataFrame:
    """Mean z of each of the ten features over all of a company's (block, year)
    rows; null when the company lacks the metric. Not imputed."""
    wide = zscores_wide(panel)
    aggs = [
        ((F.sum(f"za_{f}") + F.sum(f"zr_{f}")) / (F.lit(2.0) * F.count(f"za_{f}"))).alias(f)
        for f in FEATURES
    ]
    return wide.groupBy("symbol").agg(*aggs)


def classifier_profiles(panel: DataFrame, columns: int = 4) -> DataFrame:
    """Mean z of each feature over a company's first `columns` (block, year)
    columns: amount block by year, then ratio block by year."""
    wide = zscores_wide(panel)
    w = Window.partitionBy("symbol").orderBy("year")
    w_all = Window.partitionBy("symbol")
    wide = wide.withColumn("_r", F.row_number().over(w)).withColumn("_n", F.count("*").over(w_all))
    in_amount = F.col("_r") <= columns
    in_ratio = (F.col("_n") + F.col("_r")) <= columns
    aggs = []
    for f in FEATURES:
        za = F.when(in_amount, F.col(f"za_{f}"))
        zr = F.when(in_ratio, F.col(f"zr_{f}"))
        total = F.sum(F.coalesce(za, F.lit(0.0)) + F.coalesce(zr, F.lit(0.0)))
        count = F.sum(
            F.when(za.isNotNull(), F.lit(1)).otherwise(F.lit(0)) + F.when(zr.isNotNull(), F.lit(1)).otherwise(F.lit(0))
        )
        aggs.append(F.when(count > 0, total / count).alias(f))
    return wide.groupBy("symbol").agg(*aggs)


def feature_means(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """One row with the mean of each feature over its non-null values."""
    return df.agg(*[F.avg(f).alias(f) for f in features])


def impute_with(df: DataFrame, fills: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Fill nulls from a one-row table of fill values (model-sized: one number
    per feature, read once and applied as literals); a null fill value becomes 0."""
    row = fills.first()
    values = {f: (float(row[f]) if row is not None and row[f] is not None else 0.0) for f in features}
    return df.select(*[F.coalesce(F.col(c), F.lit(values[c])).alias(c) if c in features else F.col(c) for c in df.columns])


def impute_mean(profiles: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Missing feature -> mean of that feature over companies; all-missing -> 0."""
    return impute_with(profiles, feature_means(profiles, features), features)


def approx_feature_medians(profiles: DataFrame, features: list[str] = FEATURES, accuracy: int = 10000) -> DataFrame:
    """Approximate median (rank error at most n / accuracy) and exact count of
    non-null values per feature, from mergeable quantile sketches."""
    aggs = []
    for f in features:
        aggs += [F.count(f).alias(f"{f}__n"), F.percentile_approx(f, 0.5, accuracy).alias(f"{f}__m")]
    row = profiles.agg(*aggs)
    entries = [
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}__n").alias("n_values"), F.col(f"{f}__m").cast("double").alias("median"))
        for f in features
    ]
    return row.select(F.inline(F.array(*entries)))


def exact_order_statistics(df: DataFrame, ranks: dict[str, set[int]], buckets: int = 1024) -> dict[tuple[str, int], float]:
    """The values at 0-based `ranks` among the sorted non-null values of several columns,
    exactly, without gathering a column on one task.

    Each pass is one aggregate for all columns together: it counts the values in the ranges
    that still hold a wanted rank, `buckets` to a range, and narrows each to one bucket. So
    the number of passes depends on how close values lie, not on the number of columns.
    """
    known = lambda c: F.when(~F.isnan(c), F.col(c))
    bounds = df.agg(*[agg(known(c)).alias(f"{name}_{c}") for c in ranks for name, agg in (("lo", F.min), ("hi", F.max))]).first()
    # Ranges (column, smallest, largest value): values below it, and the ranks that lie in it.
    open_ = {(c, bounds[f"lo_{c}"], bounds[f"hi_{c}"]): (0, wanted) for c, wanted in ranks.items() if wanted}
    found: dict[tuple[str, int], float] = {}
    while True:
        for (c, lo, hi), (_, wanted) in list(open_.items()):
            if lo == hi:
                found |= {(c, rank): float(lo) for rank in wanted}
                del open_[c, lo, hi]
        if not open_:
            return found
        ranges = list(open_)
        entries = [
            F.struct(F.lit(i).alias("range"), F.when(F.col(c).between(lo, hi), F.col(c)).alias("v"), F.lit(lo).alias("lo"), F.lit((hi - lo) / buckets).alias("width"))
            for i, (c, lo, hi) in enumerate(ranges)
        ]
        values = df.select(F.inline(F.array(*entries))).where("v is not null")
        bucket = F.least(F.floor((F.col("v") - F.col("lo")) / F.col("width")), F.lit(buckets - 1))
        counts = values.groupBy("range", bucket.alias("bucket")).agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        below = {i: open_[r][0] for i, r in enumerate(ranges)}
        narrowed = {}
        for r in sorted(counts.collect()):
            column, wanted = ranges[r["range"]][0], open_[ranges[r["range"]]][1]
            inside = {rank for rank in wanted if below[r["range"]] <= rank < below[r["range"]] + r["n"]}
            if inside:
                narrowed[column, r["lo"], r["hi"]] = (below[r["range"]], inside)
            below[r["range"]] += r["n"]
        open_ = narrowed


def exact_medians(profiles: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """One row with the exact median of each feature (mean of the two middle
    values for an even count; null when no value)."""
    spark: SparkSession = profiles.sparkSession
    counts = profiles.agg(*[F.count(F.when(~F.isnan(f), F.col(f))).alias(f) for f in features]).first()
    middle = {f: ((counts[f] - 1) // 2, counts[f] // 2) if counts[f] else () for f in features}
    values = exact_order_statistics(profiles, {f: set(ranks) for f, ranks in middle.items()})
    medians = [sum(values[f, rank] for rank in ranks) / 2.0 if ranks else None for f, ranks in middle.items()]
    return spark.createDataFrame([tuple(medians)], ", ".join(f"{f} double" for f in features))


def impute_median(profiles: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Missing feature -> exact median over companies; all-missing -> 0."""
    return impute_with(profiles, exact_medians(profiles, features), features)

