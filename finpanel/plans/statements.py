"""Statements to scores: jobs over the stored tables.

Each `*_from_tables(spark, tables_dir)` function reads the stored Parquet
tables under `tables_dir` and returns one result DataFrame over all companies.
Jobs that publish tables write them under the session's shared work folder
(`spark.checkpoint.dir`) and continue from what they wrote, which cuts the
lineage so a lost executor re-reads a written table instead of recomputing
the whole chain.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpanel.operators import panel as P
from finpanel.operators import peers as PE
from finpanel.operators import reports as R
from finpanel.operators import scoring as S
from finpanel.operators import statements as ST
from finpanel.session import claim_output_dir, work_dir
from finpanel.sources import tables as T

log = logging.getLogger(__name__)


def panel_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.unscaled_panel(T.statement_lines(spark, tables_dir))


def names_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.company_names(T.companies(spark, tables_dir))


def write_panel(panel: DataFrame, path: str) -> None:
    """Write the panel sorted by (symbol, year) inside each file, so a symbol
    filter on the written table skips row groups by their min/max statistics."""
    panel.sortWithinPartitions("symbol", "year").write.mode("overwrite").parquet(path)


def written_panel(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """The panel as a table of its own, for jobs that read it several times."""
    path = f"{work_dir(spark, job)}/panel"
    write_panel(panel_of(spark, tables_dir), path)
    return spark.read.parquet(path)


@dataclass
class LeaderboardRun:
    leaderboard: DataFrame
    panel_path: str
    processed_companies: int
    total_companies: int


def run_statements_to_leaderboard(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, top: int = 20
) -> LeaderboardRun:
    """Statement lines -> company-year panel (written) -> latest-year Altman
    health score -> the `top` healthiest companies with names.

    Reports processed companies (those with a panel) against all companies
    with statement lines.
    """
    out_dir = claim_output_dir(spark, out_dir, "statements_to_leaderboard")
    lines = T.statement_lines(spark, tables_dir)
    panel_path = f"{out_dir}/panel"
    write_panel(P.unscaled_panel(lines), panel_path)
    panel = spark.read.parquet(panel_path)
    processed = panel.select("symbol").distinct().count()
    total = lines.select("symbol").distinct().count()
    log.info("panel built for %d of %d companies", processed, total)
    spark.createDataFrame(
        [(processed, total)], "processed_companies long, total_companies long"
    ).write.mode("overwrite").json(f"{out_dir}/report")
    board = S.leaderboard(panel, names_of(spark, tables_dir), top=top)
    return LeaderboardRun(board, panel_path, processed, total)


def statements_to_leaderboard_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 healthiest companies; writes the panel and reports processed / total companies."""
    return run_statements_to_leaderboard(spark, tables_dir).leaderboard


def unscaled_panel_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company-year panel: twelve amounts and seven ratios per company and year."""
    return panel_of(spark, tables_dir)


def latest_snapshot_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's whole panel row for its own latest year."""
    return P.latest_snapshot(panel_of(spark, tables_dir))


def company_list_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols with a panel: those with at least one mapped statement line."""
    mapped = ST.map_metric_keywords(T.statement_lines(spark, tables_dir))
    return mapped.select("symbol").distinct()


def clean_amounts_strict_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every statement line's amount text parsed strictly (junk is null)."""
    return ST.clean_amounts_strict(T.statement_lines(spark, tables_dir))


def clean_amounts_lenient_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every statement line's amount text parsed leniently (junk is 0)."""
    return ST.clean_amounts_lenient(T.statement_lines(spark, tables_dir))


def map_metric_keywords_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement lines mapped to metric names by ordered keywords."""
    return ST.map_metric_keywords(T.statement_lines(spark, tables_dir))


def map_metric_exact_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement lines mapped to metric names by the exact label list."""
    return ST.map_metric_exact(T.statement_lines(spark, tables_dir))


def dedupe_first_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One amount per company, metric and year: the first line in file order."""
    return ST.dedupe_first_lines(T.statement_lines(spark, tables_dir))


def label_years_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct fiscal years per company, newest first."""
    return ST.label_years(T.statement_lines(spark, tables_dir))


def company_names_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One display name per listed symbol."""
    return names_of(spark, tables_dir)


def altman_z_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Altman Z components and score on each company's latest year."""
    return S.altman_z(panel_of(spark, tables_dir))


def health_score_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-100 health score and risk level from the latest Altman Z."""
    return S.health_score(panel_of(spark, tables_dir))


def display_panel_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display panel: zero-filled amounts, zero denominators as 1, growth that may be infinite."""
    return P.display_panel(panel_of(spark, tables_dir))


def batch_health_score_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch health score from each company's latest display-panel amounts."""
    return S.batch_health_score(P.display_panel(panel_of(spark, tables_dir)))


def trend_arrays_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-ordered arrays per company for revenue, net income and four ratios."""
    return P.trend_arrays(P.display_panel(panel_of(spark, tables_dir)))


def risk_assessment_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based leverage, liquidity, profitability and overall risk on the latest year."""
    return S.risk_assessment(panel_of(spark, tables_dir))


def risk_explanations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's debt, liquidity and profitability risk with its value and a sentence."""
    return S.risk_explanations(S.risk_assessment(panel_of(spark, tables_dir)))


def peer_comparison_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's latest ratios beside the median and its rank in its industry."""
    return PE.peer_comparison(written_panel(spark, tables_dir, "peer_comparison"), T.companies(spark, tables_dir))


def ratio_anomalies_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company ratios far outside what all companies show in the same fiscal year."""
    return PE.ratio_anomalies(written_panel(spark, tables_dir, "ratio_anomalies"))


def industry_trends_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, profit, like-for-like growth, return and debt of each industry by fiscal year."""
    return PE.industry_trends(written_panel(spark, tables_dir, "industry_trends"), T.companies(spark, tables_dir))


def run_check_statement_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the checked totals of all statements (`checks`, failed ones in a folder of their
    own) and how many were checked and failed (`report`); return the failed ones."""
    out = claim_output_dir(spark, out_dir, "check_statement_totals")
    totals = ST.statement_totals(T.statement_lines(spark, tables_dir))
    totals.write.mode("overwrite").partitionBy("failed").parquet(f"{out}/checks")
    checks = spark.read.schema(totals.schema).parquet(f"{out}/checks")
    report = checks.groupBy("check_name").agg(F.count("*").alias("checked"), F.count_if("failed").alias("failed"))
    report.write.mode("overwrite").json(f"{out}/report")
    return checks.where("failed").drop("failed")


def check_statement_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of crawled statements that don't match the sum of their parts."""
    return run_check_statement_totals(spark, tables_dir)


def risk_trends_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-to-latest direction of leverage, liquidity and profitability."""
    return S.risk_trends(panel_of(spark, tables_dir))


def company_indicators_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest ratios and amounts, working capital, debt to equity and profit growth."""
    return S.company_indicators(panel_of(spark, tables_dir), names_of(spark, tables_dir))


def cluster_risk_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk label per company from its stored cluster."""
    symbols = panel_of(spark, tables_dir).select("symbol").distinct()
    return S.cluster_risk(symbols, T.cluster_assignments(spark, tables_dir))


def exchange_risk_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies and health-score statistics per exchange and risk level."""
    health = S.health_score(panel_of(spark, tables_dir))
    return S.exchange_risk_summary(health, T.companies(spark, tables_dir))


def risk_migration_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies that moved between risk levels from one fiscal year to the next."""
    return S.risk_migration(panel_of(spark, tables_dir))


def quarantine_statement_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.quarantine_statement_lines(T.statement_lines(spark, tables_dir))


@dataclass
class QuarantineRun:
    checked: DataFrame
    valid_path: str
    quarantined_path: str
    counts_path: str


def run_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> QuarantineRun:
    """Validate all statement lines; write valid rows, quarantined rows with
    their reason, and per-company counts."""
    out_dir = claim_output_dir(spark, out_dir, "quarantine_statement_lines")
    checked_path = f"{out_dir}/checked"
    ST.quarantine_statement_lines(T.statement_lines(spark, tables_dir)).write.mode("overwrite").partitionBy(
        "status"
    ).parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    valid_path = f"{checked_path}/status=valid"
    quarantined_path = f"{checked_path}/status=quarantined"
    counts_path = f"{out_dir}/counts"
    ST.quarantine_counts(checked).write.mode("overwrite").parquet(counts_path)
    cols = ["symbol", "metric", "year", "value", "crawled_date", "line_no", "reason", "status"]
    return QuarantineRun(checked.select(*cols), valid_path, quarantined_path, counts_path)


def quarantine_job_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every statement line with reason and status; writes valid, quarantined and per-company counts."""
    return run_quarantine(spark, tables_dir).checked


@dataclass
class PublishRun:
    scores: DataFrame
    paths: dict


def run_publish_company_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> PublishRun:
    """Publish the display tables: display panel, latest metrics, trend
    arrays, company scores, and the scores split into one folder per risk
    bucket."""
    out_dir = claim_output_dir(spark, out_dir, "publish_company_scores")
    paths = {
        "display_panel": f"{out_dir}/display_panel",
        "latest_metrics": f"{out_dir}/latest_metrics",
        "trends": f"{out_dir}/trends",
        "scores": f"{out_dir}/scores",
        "buckets": f"{out_dir}/buckets",
    }
    write_panel(P.display_panel(panel_of(spark, tables_dir)), paths["display_panel"])
    display = spark.read.parquet(paths["display_panel"])
    P.latest_rows(display).write.mode("overwrite").parquet(paths["latest_metrics"])
    P.trend_arrays(display).write.mode("overwrite").json(paths["trends"])
    S.company_scores(display, names_of(spark, tables_dir)).write.mode("overwrite").parquet(paths["scores"])
    scores = spark.read.parquet(paths["scores"])
    S.risk_buckets(scores).write.mode("overwrite").partitionBy("bucket").parquet(paths["buckets"])
    return PublishRun(scores, paths)


def publish_company_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published per-company scores; writes the display tables and risk buckets."""
    return run_publish_company_scores(spark, tables_dir).scores


def risk_buckets_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published scores tagged Low / Moderate / High Risk, read back from one folder per bucket."""
    run = run_publish_company_scores(spark, tables_dir)
    return spark.read.parquet(run.paths["buckets"]).select(
        "symbol", "name", "health_score", "risk_level", F.col("bucket")
    )


def trend_series_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart series per company and year: amounts in millions, ratios and growth in percent."""
    return R.trend_series(panel_of(spark, tables_dir))


def ratio_series_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six core ratios by company and year, in long form."""
    return R.ratio_series(panel_of(spark, tables_dir))


def benchmark_comparison_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest roa, roe, debt ratio and current ratio beside market benchmarks."""
    return R.benchmark_comparison(panel_of(spark, tables_dir))


def growth_series_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue growth and year-over-year profit growth per company and year."""
    return R.growth_series(panel_of(spark, tables_dir))


def radar_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest values per company on four radar axes."""
    return R.radar_profile(company_indicators_from_tables(spark, tables_dir))


def financial_structure_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest asset and funding parts and shares per company."""
    return R.financial_structure(panel_of(spark, tables_dir))


def company_document_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest display metrics beside trend arrays, one row per company."""
    path = work_dir(spark, "company_document")
    P.display_panel(panel_of(spark, tables_dir)).write.parquet(path)
    return P.company_document(spark.read.parquet(path))


def statement_restatements_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement cells whose amount was restated between crawls."""
    return ST.statement_restatements(T.statement_lines(spark, tables_dir))
