"""Altman Z, health scores, rule-based risk ratings and the leaderboard.

Z = 1.2 x1 + 1.4 x2 + 3.3 x3 + 0.6 x4 + 1.0 x5 in both score variants; they
differ in x2, x4, scale and bands. Everything here is per-company projection
or one aggregate over the panel; no per-company loops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.functions.numeric import finite_or, round_half_up, safe_div
from finpanel.operators.panel import first_and_latest, latest_rows, latest_snapshot

Z_WEIGHTS = (1.2, 1.4, 3.3, 0.6, 1.0)


def z_from_terms(x1: Column, x2: Column, x3: Column, x4: Column, x5: Column) -> Column:
    w1, w2, w3, w4, w5 = (F.lit(w) for w in Z_WEIGHTS)
    return w1 * x1 + w2 * x2 + w3 * x3 + w4 * x4 + w5 * x5


def company_names(companies: DataFrame) -> DataFrame:
    """One display name per symbol: from rows with a name, the latest crawl;
    ties go to the greatest name. Names are kept as stored."""
    return (
        companies.where(F.col("name").isNotNull())
        .groupBy("symbol")
        .agg(F.max_by("name", F.struct("crawled_date", "name")).alias("name"))
    )


def with_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """Attach `name`, falling back to the symbol itself.

    Both sides are keyed by symbol; the join shuffles on symbol (or reuses an
    existing symbol partitioning), so neither side has to fit in memory.
    """
    joined = df.join(names.withColumnRenamed("name", "_name"), "symbol", "left")
    return joined.withColumn("name", F.coalesce(F.col("_name"), F.col("symbol"))).drop("_name")


def altman_terms(latest: DataFrame) -> DataFrame:
    """Unrounded Z terms and Z on each company's latest panel row; all null when
    total_assets or total_debt is 0 or any input is null."""
    ta, td = F.col("total_assets"), F.col("total_debt")
    inputs = [
        "current_assets",
        "current_liabilities",
        "total_assets",
        "total_debt",
        "equity",
        "profit_before_tax",
        "revenue",
    ]
    ok = (ta != 0) & (td != 0)
    for c in inputs:
        ok = ok & F.col(c).isNotNull()
    terms = {
        "x1": (F.col("current_assets") - F.col("current_liabilities")) / ta,
        "x2": F.col("equity") / ta,
        "x3": F.col("profit_before_tax") / ta,
        "x4": F.col("equity") / td,
        "x5": F.col("revenue") / ta,
    }
    df = latest.select("*", *[F.when(F.coalesce(ok, F.lit(False)), e).alias(k) for k, e in terms.items()])
    return df.withColumn("z", z_from_terms(*[F.col(k) for k in terms]))


def altman_z(panel: DataFrame) -> DataFrame:
    """Z components (4 decimals) and Z (2 decimals) on each latest year."""
    df = altman_terms(latest_snapshot(panel))
    return df.select(
        "symbol",
        "year",
        round_half_up(F.col("x1"), 4).alias("working_capital_ratio"),
        round_half_up(F.col("x2"), 4).alias("retained_earnings_ratio"),
        round_half_up(F.col("x3"), 4).alias("ebit_ratio"),
        round_half_up(F.col("x4"), 4).alias("equity_to_debt_ratio"),
        round_half_up(F.col("x5"), 4).alias("sales_ratio"),
        round_half_up(F.col("z"), 2).alias("z_score"),
    )


def score_from_z(z: Column) -> tuple[Column, Column]:
    """(unrounded score, level) from Z; null Z gives nulls."""
    score = (
        F.when(z.isNull(), F.lit(None).cast("double"))
        .when(z > 2.99, F.least(F.lit(100.0), F.lit(70.0) + F.lit(10.0) * (z - F.lit(2.99))))
        .when(z > 1.81, F.lit(40.0) + F.lit(25.0) * (z - F.lit(1.81)))
        .otherwise(F.greatest(F.lit(1.0), F.lit(22.0) * z))
    )
    level = F.when(z > 2.99, "Low").when(z > 1.81, "Moderate").when(z.isNotNull(), "High")
    return score, level


def health_scores(panel: DataFrame) -> DataFrame:
    """Per symbol: latest row with unrounded Z terms, `z`, `health_score` and `risk_level`."""
    df = altman_terms(latest_snapshot(panel))
    score, level = score_from_z(F.col("z"))
    return df.withColumn("health_score", round_half_up(score, 2)).withColumn("risk_level", level)


def health_score(panel: DataFrame) -> DataFrame:
    return health_scores(panel).select("symbol", "year", "z", "health_score", "risk_level")


def risk_migration(panel: DataFrame) -> DataFrame:
    """Companies by risk level of a year and of their previous year in the panel, however
    long ago, and their share of those that came from the same level in that year.
    Years without a Z are 'Unscorable'."""
    level = F.coalesce(score_from_z(F.col("z"))[1], F.lit("Unscorable"))
    rated = altman_terms(panel).select("symbol", "year", level.alias("to_level"))
    previous = F.lag("to_level").over(Window.partitionBy("symbol").orderBy("year"))
    moves = rated.withColumn("from_level", previous).where(F.col("from_level").isNotNull())
    counts = moves.groupBy("year", "from_level", "to_level").agg(F.count("*").alias("companies"))
    whole = F.sum("companies").over(Window.partitionBy("year", "from_level"))
    return counts.withColumn("share", F.col("companies") / whole)


def leaderboard(panel: DataFrame, names: DataFrame, top: int = 20) -> DataFrame:
    """The `top` healthiest companies on their latest year.

    Companies with a null Z are dropped; order is rounded score desc, then
    unrounded Z desc, then symbol. Ranking is a global top-k
    (TakeOrderedAndProject keeps `top` rows per task), and only those rows
    meet the name lookup.
    """
    scored = health_scores(panel).where(F.col("z").isNotNull())
    ranked = scored.orderBy(F.col("health_score").desc(), F.col("z").desc(), F.col("symbol").asc()).limit(top)
    cols = ["symbol", "year", "z", "health_score", "risk_level", "roa", "roe", "debt_ratio", "current_ratio"]
    ranked = ranked.select(*cols).withColumn(
        "rank",
        F.row_number().over(
            Window.orderBy(F.col("health_score").desc(), F.col("z").desc(), F.col("symbol").asc())
        ).cast("int"),
    )
    named = with_names(ranked, names)
    return named.select(
        "rank",
        "symbol",
        "name",
        "year",
        round_half_up(F.col("z"), 2).alias("z_score"),
        "health_score",
        "risk_level",
        "roa",
        "roe",
        "debt_ratio",
        "current_ratio",
    )


def batch_z(latest: DataFrame) -> Column:
    """Z of the batch score on display-panel amounts; a term whose denominator
    is 0 or whose input is null is 0."""
    ta, td = F.col("total_assets"), F.col("total_debt")

    def term(num: Column, den: Column) -> Column:
        return F.coalesce(safe_div(num, den), F.lit(0.0))

    return z_from_terms(
        term(F.col("current_assets") - F.col("current_liabilities"), ta),
        term(F.col("net_income"), ta),
        term(F.col("profit_before_tax"), ta),
        term(ta - td, td),
        term(F.col("revenue"), ta),
    )


def batch_score_from_z(z: Column) -> Column:
    raw = (
        F.when(z > 2.99, F.lit(70.0) + F.lit(30.0) * (z - F.lit(2.99)) / F.lit(2.01))
        .when(z > 1.81, F.lit(40.0) + F.lit(30.0) * (z - F.lit(1.81)) / F.lit(1.18))
        .otherwise(F.lit(40.0) * z / F.lit(1.81))
    )
    return round_half_up(F.least(F.lit(100.0), F.greatest(F.lit(0.0), raw)), 2)


def batch_health_score(display: DataFrame) -> DataFrame:
    """Batch score from each company's latest display-panel row (never null)."""
    latest = latest_rows(display)
    df = latest.withColumn("z", batch_z(latest))
    return df.select("symbol", "year", "z", batch_score_from_z(F.col("z")).alias("health_score"))


def band_from_score(score: Column) -> Column:
    return F.when(score >= 70, "Low").when(score >= 40, "Moderate").otherwise("High")


def company_scores(display: DataFrame, names: DataFrame) -> DataFrame:
    """Published per-company scores: latest seven ratios (non-finite as 0),
    batch health score on the same row's amounts, and its risk band."""
    latest = latest_rows(display)
    ratios = ["roa", "roe", "debt_ratio", "current_ratio", "gross_margin", "net_profit_margin", "revenue_growth"]
    z = batch_z(latest)
    df = latest.select(
        "symbol",
        "year",
        *[F.coalesce(finite_or(F.col(r), 0.0), F.lit(0.0)).alias(r) for r in ratios],
        batch_score_from_z(z).alias("health_score"),
    )
    df = df.withColumn("risk_level", band_from_score(F.col("health_score")))
    df = with_names(df, names)
    return df.select("symbol", "name", "year", *ratios, "health_score", "risk_level")


BUCKETS = {"Low": "Low Risk", "Moderate": "Moderate Risk", "High": "High Risk"}


def risk_bucket(level: Column) -> Column:
    return F.create_map(*[F.lit(x) for pair in BUCKETS.items() for x in pair])[level]


def risk_buckets(scores: DataFrame) -> DataFrame:
    """Each published score row tagged with its bucket."""
    return scores.select("symbol", "name", "health_score", "risk_level", risk_bucket(F.col("risk_level")).alias("bucket"))


def _level(value: Column, high: Column, moderate: Column) -> Column:
    return F.when(high, "High").when(moderate, "Moderate").otherwise("Low")


def risk_levels(df: DataFrame) -> DataFrame:
    """Add debt, liquidity, profitability and overall levels to rows carrying
    debt_ratio, current_ratio and roa. A null value rates Low."""
    d, c, r = F.col("debt_ratio"), F.col("current_ratio"), F.col("roa")
    df = df.withColumn("debt_level", _level(d, d > 0.8, d > 0.6))
    df = df.withColumn("liquidity_level", _level(c, c < 1.0, c < 1.5))
    df = df.withColumn("profitability_level", _level(r, r < 0, r < 0.05))
    highs = sum(
        F.when(F.col(c) == "High", 1).otherwise(0)
        for c in ["debt_level", "liquidity_level", "profitability_level"]
    )
    return df.withColumn(
        "overall_level", F.when(highs >= 2, "High").when(highs == 1, "Moderate").otherwise("Low")
    )


def risk_assessment(panel: DataFrame) -> DataFrame:
    """Rule-based risk on each company's latest year."""
    latest = latest_snapshot(panel).select("symbol", "year", "debt_ratio", "current_ratio", "roa")
    return risk_levels(latest).select(
        "symbol",
        "year",
        "debt_ratio",
        "current_ratio",
        "roa",
        "debt_level",
        "liquidity_level",
        "profitability_level",
        "overall_level",
    )


# What each part's level means for a reader.
EXPLANATIONS = {
    "debt": {
        "High": "Company has very high debt levels, indicating significant financial risk",
        "Moderate": "Company has elevated debt levels that should be monitored",
        "Low": "Company maintains reasonable debt levels",
    },
    "liquidity": {
        "High": "Company may face short-term liquidity challenges",
        "Moderate": "Company has adequate but not strong liquidity",
        "Low": "Company maintains strong liquidity position",
    },
    "profitability": {
        "High": "Company is not generating positive returns on assets",
        "Moderate": "Company's return on assets is below industry average",
        "Low": "Company maintains strong profitability",
    },
}
EXPLAINED_BY = {"debt": "debt_ratio", "liquidity": "current_ratio", "profitability": "roa"}


def risk_explanations(assessment: DataFrame) -> DataFrame:
    """Three rows per company of `risk_assessment`: the part, its level, the value behind it
    and a sentence for readers."""

    def entry(part: str) -> Column:
        level = F.col(f"{part}_level")
        sentences = F.create_map(*[F.lit(x) for pair in EXPLANATIONS[part].items() for x in pair])
        value = F.col(EXPLAINED_BY[part])
        return F.struct(F.lit(part).alias("part"), level.alias("level"), value.alias("value"), sentences[level].alias("explanation"))

    return assessment.select("symbol", F.inline(F.array(*[entry(p) for p in EXPLANATIONS])))


def risk_trends(panel: DataFrame) -> DataFrame:
    """Direction of leverage, liquidity and profitability from the first to the
    latest year, with the current overall level; one aggregate per company."""
    ends = first_and_latest(panel, ["debt_ratio", "current_ratio", "roa"])

    def direction(c: str, up: str, down: str) -> Column:
        return F.when(F.col(f"last_{c}") > F.col(f"first_{c}"), up).otherwise(down)

    df = ends.select(
        "symbol",
        direction("debt_ratio", "increasing", "decreasing").alias("debt_trend"),
        direction("current_ratio", "increasing", "decreasing").alias("liquidity_trend"),
        direction("roa", "improving", "declining").alias("profitability_trend"),
        F.col("last_debt_ratio").alias("debt_ratio"),
        F.col("last_current_ratio").alias("current_ratio"),
        F.col("last_roa").alias("roa"),
    )
    df = risk_levels(df)
    return df.select(
        "symbol",
        "debt_trend",
        "liquidity_trend",
        "profitability_trend",
        "overall_level",
        "debt_ratio",
        "current_ratio",
        "roa",
    )


def company_indicators(panel: DataFrame, names: DataFrame) -> DataFrame:
    """Latest ratios and amounts, working capital, debt to equity and profit
    growth since the first year, per company."""
    latest_cols = [
        "gross_margin",
        "net_profit_margin",
        "roa",
        "roe",
        "current_ratio",
        "debt_ratio",
        "revenue_growth",
        "revenue",
        "gross_profit",
        "net_income",
        "total_assets",
        "total_debt",
        "equity",
        "current_assets",
        "current_liabilities",
    ]
    ends = first_and_latest(panel, latest_cols)
    first_ni, last_ni = F.col("first_net_income"), F.col("last_net_income")
    df = ends.select(
        "symbol",
        F.col("latest_year").cast("int").alias("latest_year"),
        *[F.col(f"last_{c}").alias(c) for c in latest_cols],
        safe_div(last_ni - first_ni, F.abs(first_ni)).alias("profit_growth"),
    )
    df = df.withColumn("working_capital", F.col("current_assets") - F.col("current_liabilities"))
    df = df.withColumn("debt_to_equity", safe_div(F.col("total_debt"), F.col("equity")))
    df = with_names(df, names)
    return df.select(
        "symbol",
        "name",
        "latest_year",
        *latest_cols[:13],
        "working_capital",
        "debt_to_equity",
        "profit_growth",
    )


def cluster_of_symbol(assignments: DataFrame) -> DataFrame:
    """One stored cluster per symbol: the smallest stored value."""
    return assignments.groupBy("symbol").agg(F.min("cluster").alias("cluster"))


def cluster_risk(panel_symbols: DataFrame, assignments: DataFrame) -> DataFrame:
    """Risk label from the stored cluster: 0 Low, 1 Moderate, 2 High, else Unknown."""
    df = panel_symbols.join(cluster_of_symbol(assignments), "symbol", "left")
    level = (
        F.when(F.col("cluster") == 0, "Low")
        .when(F.col("cluster") == 1, "Moderate")
        .when(F.col("cluster") == 2, "High")
        .otherwise("Unknown")
    )
    return df.select("symbol", F.col("cluster").cast("int").alias("cluster"), level.alias("risk_level"))


def latest_exchange(companies: DataFrame) -> DataFrame:
    """Exchange of each symbol's latest directory row (ties: greatest exchange)."""
    return companies.groupBy("symbol").agg(
        F.max_by("exchange", F.struct("crawled_date", "exchange")).alias("exchange")
    )


def exchange_risk_summary(health: DataFrame, companies: DataFrame) -> DataFrame:
    """Companies and health-score statistics per (exchange, risk level)."""
    df = health.join(latest_exchange(companies), "symbol", "left").withColumn(
        "risk_level", F.coalesce(F.col("risk_level"), F.lit("Unscorable"))
    )
    return df.groupBy("exchange", "risk_level").agg(
        F.count("*").alias("companies"),
        F.avg("health_score").alias("mean_health_score"),
        F.min("health_score").alias("min_health_score"),
        F.max("health_score").alias("max_health_score"),
    )


def news_sentiment_by_risk(health: DataFrame, news_stats: DataFrame) -> DataFrame:
    """News coverage and mean sentiment per health risk level."""
    stats = news_stats.select(
        "symbol", F.lit(True).alias("_has_news"), "news_sentiment_score_count", "news_sentiment_score_mean"
    )
    df = health.select("symbol", F.coalesce(F.col("risk_level"), F.lit("Unscorable")).alias("risk_level"))
    df = df.join(stats, "symbol", "left")
    return df.groupBy("risk_level").agg(
        F.count("*").alias("companies"),
        F.count("_has_news").alias("with_news"),
        F.coalesce(F.sum("news_sentiment_score_count"), F.lit(0)).cast("bigint").alias("articles"),
        F.avg("news_sentiment_score_mean").alias("mean_sentiment"),
    )
