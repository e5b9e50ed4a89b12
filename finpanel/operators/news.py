"""News items: publication time parsing, deduplication and per-company statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpanel.functions.text import unicode_trim

NEWS_COLUMNS = ["article_id", "symbol", "title", "date", "summary", "url", "crawled_date", "sentiment_score"]


def published_at(date_text: Column) -> Column:
    """News time: 'dd/mm/yyyy HH:MM', or 'yyyy-mm-dd' at midnight, after
    trimming; relative or other layouts give null."""
    t = unicode_trim(date_text)
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("dd/MM/yyyy HH:mm")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd")),
    )


def news_stats(news: DataFrame) -> DataFrame:
    """Per symbol: sentiment mean, sample std (null under two scores), count of
    scores, and first and last publication time. Every row counts.

    All five are algebraic aggregates, so each task pre-aggregates before the
    shuffle and a company with very many articles costs no more than others.
    """
    df = news.select("symbol", "sentiment_score", published_at(F.col("date")).alias("_ts"))
    return df.groupBy("symbol").agg(
        F.avg("sentiment_score").alias("news_sentiment_score_mean"),
        F.stddev_samp("sentiment_score").alias("news_sentiment_score_std"),
        F.count("sentiment_score").alias("news_sentiment_score_count"),
        F.min("_ts").alias("news_date_min"),
        F.max("_ts").alias("news_date_max"),
    )


def dedupe_articles(news: DataFrame) -> DataFrame:
    """One row per article_id: the copy with the earliest crawled_date (ties:
    greater title, then summary), plus its parsed publication time.

    Done as an aggregate (`max_by` over a rank struct) so copies are reduced
    map-side before the shuffle.
    """
    rank = F.struct(
        (-F.datediff(F.col("crawled_date"), F.lit("1970-01-01"))).alias("_d"),
        F.col("title").isNotNull().alias("_tn"),
        F.col("title"),
        F.col("summary").isNotNull().alias("_sn"),
        F.col("summary"),
    )
    cols = [c for c in NEWS_COLUMNS if c != "article_id"]
    best = news.groupBy("article_id").agg(F.max_by(F.struct(*cols), rank).alias("_a"))
    df = best.select("article_id", "_a.*")
    return df.select(*NEWS_COLUMNS, published_at(F.col("date")).alias("published_at"))
