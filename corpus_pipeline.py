"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir), works on everything that the one before it
kept and is written as a table before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpanel.llm import jobs, packing, simhash
from finpanel.llm.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = jobs.quality_scores(docs, spark, tables_dir, score="_score")
    return scored.where(F.col("_score") >= jobs.GOOD_FROM).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    scored = jobs.toxicity_scores(docs, spark, tables_dir, score="_score")
    return scored.where(F.col("_score") < jobs.TOXIC_FROM).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies. Rows get a number of their own, so that
    equal rows and those that share an id or have none are told apart."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle=4, radius=4)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of the remaining documents in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer("word_bpe_49k.json"), jobs.CAPACITY)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
