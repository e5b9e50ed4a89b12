"""Token ids and token counts of whole texts, exactly as a tokenizer file gives them."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpanel.llm import bpe
from finpanel.session import ship_package


def broadcast_tokenizer(spark: SparkSession, path: str):
    """The tokenizer file's content for all tasks; a vocabulary of fixed size."""
    ship_package(spark)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of `text`. Special strings inside a text become their tokens;
    none are added. A null text has no ids. A column named as `ids` is replaced."""
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = bpe.encoder(definition.value)
        for texts in batches:
            yield encoder.lists(texts)

    return docs.withColumn(ids, encode(F.col(text)))


def decode_ids(docs: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that `ids` stand for; null or no ids give an empty text. A column named as
    `text` is replaced."""
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = bpe.decoder(definition.value)
        for rows in batches:
            yield decoder.decode(rows)

    return docs.withColumn(text, decode(F.col(ids)))


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Replace `text` by its `token_ids` and the text `decoded` from them, in one Python
    step: two would hold two workers and their batches in memory for each task. Other columns
    stay, but for any that have these names."""
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer)
    others = [c for c in docs.columns if c not in ("text", "token_ids", "decoded")]

    @F.arrow_udf("struct<token_ids: array<int>, decoded: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = bpe.encoder(definition.value), bpe.decoder(definition.value)
        for texts in batches:
            ids = encoder.lists(texts)
            yield pa.StructArray.from_arrays([ids, decoder.decode(ids)], ["token_ids", "decoded"])

    return docs.select(*others, both("text").alias("_both")).select(*others, "_both.*")


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, text: str = "text") -> DataFrame:
    """Add `n_tokens`, the exact token count of `text`, and `limit_bytes`, how many of its
    first UTF-8 bytes fit into `limit` tokens. Null counts as an empty text: 0 and 0. Columns
    with these names are replaced."""
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer)

    @F.arrow_udf("struct<n_tokens: bigint, limit_bytes: bigint>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = bpe.prefix_counter(definition.value)
        for texts in batches:
            counts = np.array([counter.count(t.as_py(), limit) for t in texts], "i8").reshape(-1, 2)
            yield pa.StructArray.from_arrays([pa.array(counts[:, 0]), pa.array(counts[:, 1])], ["n_tokens", "limit_bytes"])

    counted = docs.withColumn("_counts", count(F.col(text)))
    return counted.withColumns({k: F.col(f"_counts.{k}") for k in ("n_tokens", "limit_bytes")}).drop("_counts")
