"""Extendible hashing: shards are hash prefixes, and only oversized ones are split."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpanel.llm.tables import stored

FINER_BITS = 4


def prefix(hashed: str, bits) -> F.Column:
    """The first `bits` bits of a 64-bit hash as text of 0 and 1; none give an empty text."""
    return F.substring(F.lpad(F.bin(hashed), 64, "0"), F.lit(1), F.lit(bits) if isinstance(bits, int) else bits)


def assign_shards(rows: DataFrame, keys: list[str], size: Column | str, limit: int) -> DataFrame:
    """Add `shard` (its hash prefix) and `shard_bytes` to every row, so that the sizes in a
    shard sum up to at most `limit`.

    Columns of `rows` with these two names are replaced. The hash covers `keys`. Rows of equal keys stay together: only they, or one row
    larger than the limit, can exceed it, alone in a shard of 64 bits. Null sizes count as
    0. The directory is a table; sums are made at prefixes somewhat longer than shards
    are expected to need, and again at longer ones where a sum is still too large. The rows themselves move
    once, to the stretch of hashes that the largest shard spans; each shard lies in one.
    """
    hashed = rows.withColumns({"_hash": F.xxhash64(*keys), "_size": F.coalesce(F.col(size) if isinstance(size, str) else size, F.lit(0)).cast("long")})
    weights = stored(hashed.groupBy("_hash").agg(F.sum("_size").alias("_size")), "hash_sizes")
    total = weights.agg(F.sum("_size")).first()[0] or 0
    bits = min(64, max(0, math.ceil(math.log2(max(total, 1) / limit))) + FINER_BITS)
    above, leaves, left = -1, None, weights
    while True:
        cells = left.groupBy(prefix("_hash", bits).alias("cell")).agg(F.sum("_size").alias("_size"))
        depths = F.explode(F.sequence(F.lit(above + 1), F.lit(bits))).alias("depth")
        sums = cells.select("cell", "_size", depths).groupBy("depth", F.expr("substring(cell, 1, depth)").alias("shard"))
        sums = stored(sums.agg(F.sum("_size").alias("shard_bytes")), "directory")
        parents = sums.where(F.col("shard_bytes") > limit).select(F.col("depth") + 1, F.col("shard").alias("parent"))
        fits = sums.where((F.col("shard_bytes") <= limit) | (F.col("depth") == 64))
        split = fits.withColumn("parent", F.expr("substring(shard, 1, depth - 1)")).join(parents.toDF("depth", "parent"), ["depth", "parent"], "left_semi")
        found = split.drop("parent").union(fits.where(F.col("depth") == above + 1)).distinct()
        leaves = found if leaves is None else leaves.union(found)
        large = sums.where((F.col("shard_bytes") > limit) & (F.col("depth") == bits))
        if bits == 64 or large.isEmpty():
            break
        left = left.join(large.select("shard"), prefix("_hash", bits) == F.col("shard"), "left_semi")
        above, bits = bits, min(64, bits + 2 * FINER_BITS)
    leaves = stored(leaves, "shards")
    widest = leaves.agg(F.min("depth")).first()[0]
    kept = [c for c in rows.columns if c not in ("shard", "shard_bytes")]
    if widest is None:
        return rows.select(*kept, F.lit("").alias("shard"), F.lit(0).cast("long").alias("shard_bytes"))
    placed = hashed.select(*kept, prefix("_hash", 64).alias("_bits"), prefix("_hash", widest).alias("_cell")).repartition("_cell")
    leaves = leaves.select(F.expr(f"substring(shard, 1, {widest})").alias("_cell"), "shard", "shard_bytes")
    return placed.join(leaves, "_cell").where(F.startswith("_bits", "shard")).select(*kept, "shard", "shard_bytes")


def write_shards(rows: DataFrame, path: str) -> None:
    """Write rows from `assign_shards`, each shard into a folder of its own."""
    rows.withColumn("shard", F.concat(F.lit("p"), "shard")).write.partitionBy("shard").parquet(path)
