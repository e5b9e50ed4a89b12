"""Readers for the stored Parquet tables.

Every table lives as `<tables_dir>/<name>.parquet`. Readers select only the
columns the operators use so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_COLUMNS = {
    "companies": ["symbol", "name", "exchange", "category", "price", "crawled_date"],
    "listing_responses": ["response_id", "fetched_at", "body"],
    "statement_lines": ["symbol", "metric", "year", "value", "crawled_date", "line_no"],
    "fetched_pages": ["page_id", "symbol", "url", "html", "crawled_date"],
    "news_items": [
        "article_id",
        "symbol",
        "title",
        "date",
        "summary",
        "url",
        "crawled_date",
        "sentiment_score",
    ],
    "dated_statements": ["symbol", "date", "revenue", "profit", "assets", "liabilities"],
    "cluster_assignments": ["symbol", "cluster"],
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its documented columns, in documented order."""
    df = spark.read.parquet(table_path(tables_dir, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


def statement_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "statement_lines")


def companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "companies")


def news_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "news_items")


def dated_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dated_statements")


def cluster_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cluster_assignments")


def fetched_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetched_pages")


def listing_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_responses")
