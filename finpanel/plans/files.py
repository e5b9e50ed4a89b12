"""File round-trip and publishing jobs over the stored tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpanel.operators import panel as P
from finpanel.operators import profiles as PR
from finpanel.operators import scoring as S
from finpanel.plans import models, statements
from finpanel.session import claim_output_dir, work_dir
from finpanel.sources import files as FL
from finpanel.sources import tables as T

log = logging.getLogger(__name__)


def statement_files_round_trip_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one statement CSV per company and read the folder back."""
    out = work_dir(spark, "statement_files_round_trip")
    FL.write_statement_files(T.statement_lines(spark, tables_dir), f"{out}/files")
    return FL.read_statement_files(spark, f"{out}/files")


@dataclass
class FolderRun:
    """`report`: one row per statement file, `out_dir`: the folder of the panel files."""

    report: DataFrame
    out_dir: str


def run_process_statement_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> FolderRun:
    """Turn a folder of `financial_data_<symbol>.csv` files into panel files.

    Every company whose file can be read gets `unscaled/<symbol>.csv` (metrics by year) and
    `scaled/processed_<symbol>.csv` (their z-scores). The report (symbol, status, reason,
    lines, years) names the others, with the first reason that applies: the file is `empty`,
    lacks a column (`no_year`), is `unreadable`, or has no label that names a metric
    (`no_metric`). It is written as `report`.
    """
    out = claim_output_dir(spark, out_dir, "process_statement_folder")
    scan = FL.scan_statement_files(spark, folder)
    panel = models.materialise(spark, P.unscaled_panel(scan.rows), f"{out}/panel")
    FL.write_metric_matrices(panel, f"{out}/unscaled")
    FL.write_scaled_matrices(PR.company_zscores(panel), f"{out}/scaled", "processed_")
    years = panel.groupBy("symbol").agg(F.count_distinct("year").alias("_years"))
    files = scan.files.join(years, "symbol", "left")
    reason = F.coalesce("reason", F.when(F.col("_years").isNull(), "no_metric"))
    files = files.withColumn("reason", reason).withColumn("status", F.when(F.col("reason").isNull(), "processed").otherwise("failed"))
    done = F.col("reason").isNull()
    report = files.select("symbol", "status", "reason", *[F.when(done, F.col(c)).otherwise(0).alias(n) for c, n in (("lines", "lines"), ("_years", "years"))])
    report = models.materialise(spark, report, f"{out}/report")
    counts = report.agg(F.count_if(F.col("status") == "processed").alias("processed"), F.count("*").alias("total")).first()
    log.info("processed %d of %d statement files", counts.processed, counts.total)
    return FolderRun(report, out)


def metric_matrix_round_trip_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the panel as per-company metric-by-year matrices (and the
    per-company z-scores as scaled matrices beside them) and read the unscaled
    folder back."""
    out = work_dir(spark, "metric_matrix_round_trip")
    panel = models.materialise(spark, statements.panel_of(spark, tables_dir), f"{out}/panel")
    FL.write_metric_matrices(panel, f"{out}/matrices")
    FL.write_scaled_matrices(PR.company_zscores(panel), f"{out}/scaled")
    return FL.read_metric_matrices(spark, f"{out}/matrices")


def assignment_file_round_trip_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write stored cluster assignments in the ',0' CSV layout and read them back."""
    out = work_dir(spark, "assignment_file_round_trip")
    FL.write_assignment_csv(T.cluster_assignments(spark, tables_dir), f"{out}/assignments")
    return FL.read_assignment_csv(spark, f"{out}/assignments")


def published_round_trip_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the display panel as CSV and latest metrics and trends as JSON
    documents, read them back with fixed schemas, and return the display panel
    as read back."""
    run = statements.run_publish_company_scores(spark, tables_dir)
    out = work_dir(spark, "published_round_trip")
    display = spark.read.parquet(run.paths["display_panel"])
    display.write.mode("overwrite").option("header", True).option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(f"{out}/display_csv")
    spark.read.parquet(run.paths["latest_metrics"]).write.mode("overwrite").json(f"{out}/metrics_json")
    trends = spark.read.json(run.paths["trends"], schema=P.trend_arrays(display).schema)
    trends.write.mode("overwrite").json(f"{out}/trends_json")
    back = FL.read_published(spark, f"{out}/display_csv", display.schema, "csv")
    FL.read_published(spark, f"{out}/metrics_json", display.schema).write.mode("overwrite").parquet(f"{out}/metrics_back")
    FL.read_published(spark, f"{out}/trends_json", trends.schema).write.mode("overwrite").parquet(f"{out}/trends_back")
    return back


def run_export_company_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the company scores as CSV (`scores_csv`) and JSON (`scores_json`), and the
    leaderboard as JSON with one folder for each risk group (`leaderboard`). Returns both
    score exports as read back."""
    out = claim_output_dir(spark, out_dir, "export_company_scores")
    scores = statements.run_publish_company_scores(spark, tables_dir).scores
    FL.write_exact_csv(scores, f"{out}/scores_csv")
    scores.write.json(f"{out}/scores_json")
    grouped = scores.withColumn("bucket", S.risk_bucket(F.col("risk_level")))
    grouped.write.partitionBy("bucket").json(f"{out}/leaderboard")
    from_csv = FL.read_exact_csv(spark, f"{out}/scores_csv", scores.schema)
    from_json = FL.read_published(spark, f"{out}/scores_json", scores.schema)
    return from_csv.select(F.lit("csv").alias("format"), "*").union(from_json.select(F.lit("json").alias("format"), "*"))


def export_company_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company scores exported as CSV, JSON and a leaderboard by risk group, and read back."""
    return run_export_company_scores(spark, tables_dir)


def write_model_results_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the training table, cluster means, assignments (',0' layout) and a
    per-cluster text report with four decimals; returns the report lines."""
    out = work_dir(spark, "write_model_results")
    training = models.training_table(spark, tables_dir)
    training.write.mode("overwrite").option("header", True).csv(f"{out}/processed_data")
    typed = spark.read.schema(training.schema).option("header", True).csv(f"{out}/processed_data")
    typed.write.mode("overwrite").parquet(f"{out}/processed_data_typed")
    seg = models.run_segment_companies(spark, tables_dir, out_dir=f"{out}/segments")
    means = spark.read.parquet(seg.paths["means"])
    means.write.mode("overwrite").option("header", True).csv(f"{out}/cluster_statistics")
    FL.write_assignment_csv(seg.assignments, f"{out}/cluster_assignments")
    sizes = spark.read.parquet(seg.paths["sizes"])
    top = spark.read.parquet(seg.paths["top_features"])
    lines = top.join(sizes, "cluster").select(
        "cluster",
        "rank",
        F.format_string("Cluster %d (%d companies) #%d %s: %.4f", "cluster", "companies", "rank", "feature", "cluster_mean").alias(
            "line"
        ),
    )
    lines.orderBy("cluster", "rank").select("line").coalesce(1).write.mode("overwrite").text(f"{out}/cluster_analysis")
    return lines.select("cluster", "rank", "line")


def run_write_raw_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the crawl outputs as files: the parsed directory listing as one CSV
    folder, and news, statement lines and extracted profiles as one CSV per
    company (`news_<SYM>.csv`, `financial_data_<SYM>.csv`,
    `business_<SYM>.csv`). Returns the number of files per kind."""
    from finpanel.operators import extract as X
    from finpanel.operators import listing as L

    out = claim_output_dir(spark, out_dir, "write_raw_tables")
    listing = L.parse_company_listing(T.listing_responses(spark, tables_dir)).drop("fetched_at")
    listing.write.mode("overwrite").option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{out}/all_companies")
    FL.write_csv_per_company(T.news_items(spark, tables_dir).withColumn("_order", F.col("article_id")), f"{out}/news", "news_")
    FL.write_statement_files(T.statement_lines(spark, tables_dir), f"{out}/statements")
    profiles = X.extract_business_profiles(T.fetched_pages(spark, tables_dir))
    FL.write_csv_per_company(profiles.withColumn("_order", F.col("page_id")), f"{out}/profiles", "business_")
    listed = lambda kind: spark.read.format("binaryFile").load(f"{out}/{kind}").select(F.lit(kind).alias("kind"))
    written = listed("news").union(listed("statements")).union(listed("profiles"))
    return written.groupBy("kind").agg(F.count("*").alias("files"))


def write_raw_tables_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl outputs written as CSV files; returns files per kind."""
    return run_write_raw_tables(spark, tables_dir)
