"""Structured Streaming jobs: news ingestion, news statistics and the panel.

Sources are folders of arriving Parquet files. Each micro-batch reduces its own rows
(the best copy of each article, the first line of each company, metric and year) and
adds them to the state; it never reads rows of earlier batches. At the end of a run the
state is merged into a new version of the table, which holds one row per key.

Merging the same reduced rows twice changes nothing, so a batch that is replayed after a
stop is counted once, and the result depends neither on arrival order nor on batch
boundaries. No watermark is used: no late row is dropped.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpanel.operators.news import dedupe_articles, news_stats
from finpanel.operators.panel import first_amounts, panel_from_amounts
from finpanel.operators.statements import dedupe_first_lines
from finpanel.schema import NEWS_ITEMS, PANEL_COLUMNS, STATEMENT_LINES
from finpanel.sources.files import path_exists


@dataclass
class StreamPaths:
    source: str  # folder the rows arrive in
    state: str  # reduced rows of all batches
    table: str  # merged table, one folder per version
    checkpoint: str  # streaming progress


def best_articles(news: DataFrame) -> DataFrame:
    return dedupe_articles(news).drop("published_at")


def merged_stats(articles: DataFrame) -> DataFrame:
    return news_stats(dedupe_articles(articles))


def merged_panel(first_lines: DataFrame) -> DataFrame:
    return panel_from_amounts(first_amounts(first_lines)).select(*PANEL_COLUMNS)


def publish(spark: SparkSession, paths: StreamPaths, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write the merged state as the newest version of the table."""
    if path_exists(spark, paths.state):
        merge(spark.read.parquet(paths.state)).write.parquet(f"{paths.table}/version={time.time_ns()}")


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of a published table."""
    versions = spark.read.parquet(table)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == newest).drop("version")


def _run(spark: SparkSession, paths: StreamPaths, schema, reduce, merge, max_files: int, available_now: bool):
    """Process what has arrived and publish the table; with `available_now` off, keep
    running and leave publishing to the caller."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(paths.source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("append").parquet(paths.state)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", paths.checkpoint)
    if not available_now:
        return writer.trigger(processingTime="30 seconds").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    publish(spark, paths, merge)
    return query


def ingest_news_stream(spark: SparkSession, paths: StreamPaths, max_files: int = 1000, available_now: bool = True):
    """Ingest arriving news rows into the article table, one row per article."""
    return _run(spark, paths, NEWS_ITEMS, best_articles, dedupe_articles, max_files, available_now)


def news_stats_stream(spark: SparkSession, paths: StreamPaths, max_files: int = 1000, available_now: bool = True):
    """Maintain per-company news statistics in which each article counts once."""
    return _run(spark, paths, NEWS_ITEMS, best_articles, merged_stats, max_files, available_now)


def statement_panel_stream(spark: SparkSession, paths: StreamPaths, max_files: int = 1000, available_now: bool = True):
    """Keep the company-year panel current from arriving statement lines."""
    return _run(spark, paths, STATEMENT_LINES, dedupe_first_lines, merged_panel, max_files, available_now)
