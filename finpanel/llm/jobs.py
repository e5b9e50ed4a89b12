"""The operators applied to stored tables: documents, labels, pages and embeddings.

Each job takes (spark, tables_dir) and returns one row per row of its table. The
tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpanel.llm import centroids, embeddings, licenses, packing, quality, runs, sharding, simhash, sketch, tokens, toxicity, warc
from finpanel.llm.tables import labelled_texts
from finpanel.session import work_dir
from finpanel.sources.tables import table_path

CAPACITY = 2048
GOOD_FROM = 0.3
TOXIC_FROM = 0.7
SHARD_BYTES = 64 * 1024 * 1024
LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def fold(folds: int) -> F.Column:
    """The fold of a document: the CRC-32 of its id as text, modulo `folds`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it is in."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def labelled(docs: DataFrame, spark: SparkSession, tables_dir: str, label: str, folds: int, held: int, bound: int) -> DataFrame:
    """(text, label) of at most `bound` documents of each label, none from the held-out fold."""
    known = table(spark, tables_dir, "labels").where(fold(folds) != held)
    return labelled_texts(docs, known.select("doc_id", F.col(label).alias("label")), bound)


def toxicity_scores(docs: DataFrame, spark: SparkSession, tables_dir: str, score: str = "score", bound: int = 8000) -> DataFrame:
    """`docs` with a score learnt from labelled documents outside fold 1 of 3."""
    model = toxicity.fit_toxicity(docs, labelled(docs, spark, tables_dir, "toxic", 3, 1, bound))
    return toxicity.score_toxicity(docs, model, score)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being toxic; fold 1 of 3 is held out of training."""
    scores = toxicity_scores(table(spark, tables_dir, "documents").select("doc_id", "text"), spark, tables_dir)
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scores.select("doc_id", (fold(3) == 1).alias("held_out"), "score", predicted.alias("predicted"))


def quality_scores(docs: DataFrame, spark: SparkSession, tables_dir: str, score: str = "score", bound: int = 6000) -> DataFrame:
    """`docs` with a score learnt from labelled documents outside fold 0 of 5."""
    model = quality.fit_quality(labelled(docs, spark, tables_dir, "quality", 5, 0, bound))
    return quality.score_quality(docs, model, score=score)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being good text; fold 0 of 5 is held out of training."""
    scores = quality_scores(table(spark, tables_dir, "documents").select("doc_id", "text"), spark, tables_dir)
    predicted = (F.col("score") >= GOOD_FROM).cast("int")
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", predicted.alias("predicted"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 2,048 tokens, with a checksum
    of the ids that are placed there."""
    packed = packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"), CAPACITY)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded text."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = tokens.encode_and_decode(docs, tokenizer("word_bpe_49k.json"))
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 512) -> DataFrame:
    """Exact token counts of all documents, and how much of each fits into `limit` tokens."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = tokens.count_tokens(docs, tokenizer("byte_bpe_50k.json"), limit)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "limit_bytes")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives with equal payloads stored once, and read them back."""
    path = work_dir(spark, "archive")
    records = warc.page_records(table(spark, tables_dir, "pages"))
    warc.write_archive(warc.resolve_revisits(records, least_bytes=1000), path)
    stored = warc.read_archive(spark, path)
    return stored.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings of equal label with a cosine of 0.93 or more."""
    return embeddings.near_vectors(table(spark, tables_dir, "embeddings"), cosine=0.93)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, beside that of an edited text whose last quarter comes
    from the next document, and how alike the document is to the edited text and to the
    next document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Sketches are larger than texts: the next one is made again rather than sent along.
    docs = sketch.fingerprint_documents(sketch.with_next(docs, {"next_text": "text"}))
    size = F.length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring("next_text", F.lit(1), cut))
    docs = docs.select("doc_id", size.cast("long").alias("n_chars"), "sketch", sketch.sketch(F.col("next_text")).alias("next_sketch"), edited.alias("edited"))
    docs = docs.withColumn("edited_sketch", sketch.sketch(F.col("edited")))
    return docs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        sketch.printed(F.col("sketch")).alias("fingerprint"),
        sketch.printed(F.col("edited_sketch")).alias("edited_fingerprint"),
        sketch.containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        sketch.containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents in shards of at most 64 MiB of text, and read back which is where."""
    path = work_dir(spark, "shards")
    size = F.octet_length("text").cast("long")
    sharded = sharding.assign_shards(table(spark, tables_dir, "documents"), ["doc_id"], size, SHARD_BYTES)
    sharding.write_shards(sharded, path)
    written = spark.read.schema(sharded.schema).parquet(path)
    return written.select("doc_id", size.alias("n_bytes"), F.expr("substring(shard, 2)").alias("shard"), "shard_bytes")


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding among 40, its squared distance to the centroid, and the
    sums of these distances over its cluster and over all."""
    found = centroids.cluster_vectors(table(spark, tables_dir, "embeddings"), k=40, rounds=5)
    inertia = found.centroids.agg(F.sum("cluster_inertia")).first()[0] or 0
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    # One row per cluster: as small as the parameter k says.
    each = F.broadcast(found.centroids.select("cluster", "cluster_inertia", F.lit(inertia).cast("long").alias("inertia"), digest))
    return found.assigned.join(each, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_report(docs: DataFrame) -> DataFrame:
    """For each document (doc_id, text) the number of its periodic runs, the longest of them,
    and digests of all runs and of the text without what they repeat."""
    found = runs.periodic_runs(docs, least=12)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumns({"_longest": longest, "_lines": F.array_join(lines, "")})
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2("_lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names, and where three common phrases stand. The score
    is the confidence of the most telling find."""
    found = licenses.scan_licenses(table(spark, tables_dir, "documents"), phrases=LICENSE_PHRASES)
    fixed = F.filter("finds", lambda f: f["fixed"])
    named = lambda finds: F.array_join(F.array_sort(F.array_distinct(F.transform(finds, lambda f: f["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(fixed).cast("long").alias("n_base"),
        F.array_min(F.transform(fixed, lambda f: f["start"])).alias("first_word"),
        F.array_max(F.transform(fixed, lambda f: f["start"])).alias("last_word"),
        named(fixed).alias("base_labels"),
        named(F.col("finds")).alias("labels"),
        F.coalesce(F.array_max(F.transform("finds", lambda f: f["confidence"])), F.lit(0.0)).alias("score"),
    )
