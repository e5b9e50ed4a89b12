"""SimHash near-duplicates: fingerprints of word shingles, linked at a few differing bits.

Covering hashing: each of 2^(r+1) - 1 bit masks keeps about half of the 64 bits, and
the masks are built so that for any r differing bits at least one mask hides them
all. Every pair within r bits thus meets in some bucket; none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finpanel.llm.tables import components, stored
from finpanel.session import ship_package

# Up to so many fingerprints of one bucket are compared with each other in a task;
# those of larger buckets meet at the midpoints between them.
BUCKET = 4096


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """A bit is 1 if it is set in over half of the hashes of the text's word shingles.
    A to Z are lower-cased; shorter texts are one shingle; no words give 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    count, hashed = max(1, len(words) - shingle + 1), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, ends, joined = [0, *ends.tolist()], (ends - 1).tolist(), b" ".join(words)
    width = min(shingle, len(words)) - 1
    hashes = np.fromiter((hashed(joined[starts[i] : ends[i + width]], 42) for i in range(count)), "<u8", count)
    ones = np.zeros(64, "i8")
    for k in range(0, count, 65_536):
        ones += np.unpackbits(hashes[k : k + 65_536].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fingerprint): the 64 bits as a signed long."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("bigint")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], "u8").view("i8"))

    return docs.select("doc_id", prints("text").alias("fingerprint"))


def covering_masks(radius: int) -> list[int]:
    """Bit i carries the vector v(i) of radius + 1 bits, all but zero in turn; mask m keeps
    the bits whose v(i) has an odd overlap with m. Any `radius` vectors leave some m
    that overlaps none of them oddly, and that mask hides their bits."""
    size = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(64) if (m & (i % size + 1)).bit_count() % 2) for m in range(1, size + 1)]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join what is reachable within `radius` bits among `values`."""
    left = values.view("u8")  # the bits of negative numbers count only unsigned
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            near = np.bitwise_count(left ^ (one := reached.pop())) <= radius
            if near.any():
                yield from ((one, x) for x in left[near].tolist())
                reached += left[near].tolist()
                left = left[~near]


def links_of_buckets(rows: DataFrame, radius: int) -> DataFrame:
    """(a, b) for each link found in a bucket; b is null for members of large buckets."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        key, held, large = None, [], False

        def found() -> pa.RecordBatch:
            """What the bucket just read holds; members of a large one leave at once."""
            if large:
                a = np.concatenate(held) if held else np.empty(0, "i8")
                return pa.record_batch([pa.array(a), pa.nulls(len(a), pa.int64())], schema=schema)
            pairs = list(near_links(np.concatenate(held), radius))
            return pa.record_batch([pa.array(np.array([p[k] for p in pairs], "u8").view("i8")) for k in (0, 1)], schema=schema)

        for batch in batches:
            table, bucket, value = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            cuts = np.flatnonzero((table[1:] != table[:-1]) | (bucket[1:] != bucket[:-1])) + 1
            bounds = [0, *cuts.tolist(), len(value)]
            for start, end in zip(bounds, bounds[1:]):
                if start == end:
                    continue
                if (table[start], bucket[start]) != key:
                    if large or sum(map(len, held)) > 1:
                        yield found()
                    key, held, large = (table[start], bucket[start]), [], False
                held.append(value[start:end])
                if large or sum(map(len, held)) > BUCKET:
                    large = True
                    yield found()
                    held = []
        if large or sum(map(len, held)) > 1:
            yield found()

    return rows.mapInArrow(scan, "a long, b long")


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all `fingerprint`s within `radius` bits of each other,
    directly or through others. Expects each fingerprint once."""
    ship_package(distinct.sparkSession)
    masks = F.array(*[F.lit(signed(m)) for m in covering_masks(radius)])
    rows = distinct.select("fingerprint", F.posexplode(masks).alias("table", "mask"))
    rows = rows.select("table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bucket"), "fingerprint")
    rows = rows.repartition("table", "bucket").sortWithinPartitions("table", "bucket", "fingerprint")
    found = stored(links_of_buckets(rows, radius), "bucket_links")
    # Two fingerprints within r bits share a midpoint that is r/2 bits, rounded up, from
    # either; those at one midpoint of an even r are within r bits of each other.
    near = range(radius // 2 + 1)
    flips = F.array(*[F.lit(signed(sum(1 << b for b in bits))) for n in near for bits in combinations(range(64), n)])
    crowded = found.where("b is null").select("a").distinct()
    points = crowded.select("a", F.explode(flips).alias("flip")).select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("point"))
    chained = points.select("a", F.lag("a").over(Window.partitionBy("point").orderBy("a")).alias("b")).where("b is not null")
    return found.where("b is not null").union(chained)


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs` (doc_id, text).

    component_id is the smallest doc_id reachable over links of at most `radius`
    differing bits; radius must be even. Null and empty texts have fingerprint 0 and are
    linked like others. Rows that repeat an id each get a row. Other columns are ignored.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    joined = components(docs.sparkSession, link_fingerprints(first.select("fingerprint"), radius))
    classes = first.join(joined, F.col("fingerprint") == F.col("node"), "left")
    classes = classes.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = classes.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
