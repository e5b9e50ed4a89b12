"""Written intermediate tables and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpanel.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared work folder and read it back: its lineage ends there,
    so a lost executor costs no recomputation."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sample_by_hash(df: DataFrame, key: str, bound: int) -> DataFrame:
    """About `bound` rows, chosen by a hash of `key`; every row where there are fewer."""
    total = df.count()
    if total <= bound:
        return df
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * bound / total))


def labelled_texts(docs: DataFrame, labels: DataFrame, bound: int) -> DataFrame:
    """(text, label) of at most `bound` documents for each label 0 and 1, as a stored table.

    `labels` (doc_id, label) are sampled by a hash of the id before any text is read, so
    texts don't move, and copies of one text are taken or left one by one. Rows of `docs`
    (doc_id, text) that share an id count once. Null ids, texts and labels are left out.
    """
    order = [F.xxhash64("doc_id", F.lit("sample")), F.col("doc_id")]
    known = labels.where("doc_id is not null and label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = [known.where(F.col("label") == label).distinct().orderBy(*order).limit(bound) for label in (0, 1)]
    found = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    return stored(found.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("text", "label"), "labelled_texts")


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Connected components of `links` (a, b: long): (node, root), root being the smallest
    node of the component. Nodes without a link to another node don't appear.

    Alternates two steps until nothing changes: every node's larger neighbours, then
    its smaller ones, are linked to the smallest node that it knows. Each ends as a
    link to the root. The smallest neighbour is an aggregate and is joined back, so
    that a node with very many links can be split over tasks.
    """
    edges = stored(links.where("a != b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) m")
        large = both.join(least, "a").where("b > a and b != m").selectExpr("b a", "m b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.where("b != m").selectExpr("b a", "m b").union(least.select("a", "m")).distinct()
        edges = stored(small, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
