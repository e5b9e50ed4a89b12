"""Dated (quarter-end) statements: typing, ratios, neighbour filling, the
health / fraud training table and its standardisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.functions.amounts import money_amount
from finpanel.functions.numeric import is_finite
from finpanel.schema import DATED_RATIOS, NEWS_STATS

MONEY = ["revenue", "profit", "assets", "liabilities"]
TRAINING_FEATURES = DATED_RATIOS + [
    "news_sentiment_score_mean",
    "news_sentiment_score_std",
    "news_sentiment_score_count",
]


def clean_dated_statements(raw: DataFrame) -> DataFrame:
    """Typed dated statements: date from 'yyyy-mm-dd' text (else null), and the
    four money texts with ',' and '₫' removed as numbers (else null)."""
    return raw.select(
        "symbol",
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("date"),
        *[money_amount(F.col(c)).alias(c) for c in MONEY],
    )


def _ratio(num: Column, den: Column) -> Column:
    value = F.try_divide(num, den)
    return F.when(is_finite(value), value)


def _filled_statements(raw: DataFrame) -> DataFrame:
    """Statement rows with six ratios and filled gaps, beside their raw texts.

    Row order within a company: date ascending with null dates last, then the
    raw revenue, profit, assets and liabilities texts ascending, nulls first.
    One window per company; rows per company are bounded by its statement
    dates, and the window operator spills if a company is large.
    """
    typed = raw.select(
        "symbol",
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("date"),
        *[money_amount(F.col(c)).alias(c) for c in MONEY],
        *[F.col(c).alias(f"_raw_{c}") for c in MONEY],
    )
    eq = F.col("assets") - F.col("liabilities")
    typed = typed.select(
        "*",
        _ratio(F.col("assets"), F.col("liabilities")).alias("current_ratio"),
        _ratio(F.col("liabilities"), eq).alias("debt_to_equity"),
        _ratio(F.col("profit"), F.col("assets")).alias("return_on_assets"),
        _ratio(F.col("profit"), eq).alias("return_on_equity"),
        _ratio(F.col("profit"), F.col("revenue")).alias("profit_margin"),
        _ratio(F.col("revenue"), F.col("assets")).alias("asset_turnover"),
    )
    order = [F.col("date").asc_nulls_last()] + [F.col(f"_raw_{c}").asc_nulls_first() for c in MONEY]
    before = Window.partitionBy("symbol").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # The same order backwards, so that both fills are running values: a window that
    # reaches to the end is computed anew for every row.
    back = [F.col("date").desc_nulls_first()] + [F.col(f"_raw_{c}").desc_nulls_last() for c in MONEY]
    after = Window.partitionBy("symbol").orderBy(*back).rowsBetween(Window.unboundedPreceding, 0)
    numeric = MONEY + DATED_RATIOS
    filled = [
        F.coalesce(F.last(c, ignorenulls=True).over(before), F.last(c, ignorenulls=True).over(after)).alias(c)
        for c in numeric
    ]
    return typed.select("symbol", "date", *filled, *[f"_raw_{c}" for c in MONEY])


def dated_ratios(raw: DataFrame) -> DataFrame:
    """Six ratios per statement row, then every null numeric value filled from
    the company's nearest earlier row, else its nearest later row."""
    return _filled_statements(raw).select("symbol", "date", *MONEY, *DATED_RATIOS)


def latest_dated_ratios(raw: DataFrame) -> DataFrame:
    """Each company's last dated row of `dated_ratios`, or its last row if none is dated."""
    place = F.struct(F.col("date").isNotNull().alias("dated"), "date", *[f"_raw_{c}" for c in MONEY])
    last = F.max_by(F.struct("date", *MONEY, *DATED_RATIOS), place).alias("last")
    return _filled_statements(raw).groupBy("symbol").agg(last).select("symbol", "last.*")


def rule_labels() -> list[Column]:
    """is_healthy and is_fraud by fixed thresholds; a null compares false."""
    healthy = (
        (F.col("current_ratio") > 1.5)
        & (F.col("debt_to_equity") < 2)
        & (F.col("return_on_assets") > 0.05)
        & (F.col("profit_margin") > 0.1)
    )
    signs = [F.col("profit_margin") > 0.5, F.col("asset_turnover") > 10, F.col("news_sentiment_score_std") > 2]
    flags = {"is_healthy": F.coalesce(healthy, F.lit(False)), "is_fraud": F.coalesce(F.greatest(*signs), F.lit(False))}
    return [flag.cast("int").alias(name) for name, flag in flags.items()]


def build_training_table(ratios: DataFrame, news_stats: DataFrame) -> DataFrame:
    """Dated ratios with the company's news statistics and two rule labels on
    the unscaled values (a null comparison counts as false)."""
    df = ratios.join(news_stats, "symbol", "left")
    return df.select("symbol", "date", *MONEY, *DATED_RATIOS, *NEWS_STATS, *rule_labels())


def column_stats(df: DataFrame, features: list[str]) -> DataFrame:
    """One row: mean and population std of each feature over non-null values."""
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"{f}__mean"), F.stddev_pop(x).alias(f"{f}__std")]
    return df.agg(*aggs)


def apply_standardisation(df: DataFrame, stats: DataFrame, features: list[str]) -> DataFrame:
    """z = (x - mean) / std with the given one-row statistics; std 0 gives 0,
    null stays null. The statistics are model-sized (two numbers per feature),
    so they are read once and applied as literals in one projection."""
    row = stats.first()
    out = []
    for f in features:
        x = F.col(f).cast("double")
        m, s = row[f"{f}__mean"], row[f"{f}__std"]
        if m is None or s is None:
            z = F.lit(None).cast("double")
        elif s == 0:
            z = F.when(x.isNotNull(), F.lit(0.0))
        else:
            z = (x - F.lit(float(m))) / F.lit(float(s))
        out.append(z.alias(f))
    keep = [c for c in df.columns if c not in features]
    return df.select(*keep, *out)


def standardize_features(training: DataFrame) -> DataFrame:
    """Standardise the nine numeric features over the whole training table."""
    stats = column_stats(training, TRAINING_FEATURES)
    z = apply_standardisation(training, stats, TRAINING_FEATURES)
    return z.select("symbol", "date", *TRAINING_FEATURES, "is_healthy", "is_fraud")


def label_after_scaling(standardised: DataFrame) -> DataFrame:
    """The same thresholds set on standardised features: they count standard deviations
    from the mean, so labels mark companies that stand out from the others."""
    return standardised.select("symbol", "date", *TRAINING_FEATURES, *rule_labels())
