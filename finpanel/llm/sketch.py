"""Document fingerprints: every word shingle's hash that lies below a fixed threshold.

The threshold is the same for all texts, so a sketch of a short text is part of that of any
long text that holds it, and the union of two sketches is the sketch of both texts.

Half of all hashes are kept. Likeness is therefore an estimate: for a text of n shingles its
standard error is about 1 / sqrt(2 n), and one text in 2^n has an empty sketch, which is
like no other. For two short texts of equal length it is a little high on average, by less
than that error, as it counts from the smaller sketch. Only DataFrame functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 48
SHINGLE = 3
KEPT = 0.5
RANGES_PER_PARTITION = 16


def bound(value: Column, body) -> Column:
    """`body(value)` with `value` computed once per row, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def sketch(text: Column, kept: float = KEPT) -> Column:
    """The sorted distinct hashes of the text's three-word shingles, as far as they are among
    the lowest `kept` of all possible hashes. Shorter texts are one shingle; no words give no
    hashes. Case doesn't count."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    mask = F.lit((1 << HASH_BITS) - 1)

    def shingles(hashed: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(hashed) - (SHINGLE - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashed, i + (k - 1)) for k in range(SHINGLE)]).bitwiseAND(mask))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    empty = F.array().cast("array<bigint>")
    threshold = F.lit(int(kept * (1 << HASH_BITS)))
    low = lambda h: F.filter(shingles(h), lambda value: value < threshold)
    return bound(hashed, lambda h: F.when(F.size(h) == 0, empty).otherwise(F.sort_array(F.array_distinct(low(h)))))


def containment(a: Column, b: Column) -> Column:
    """The share of the smaller sketch that the larger one holds; 1 for equal sketches,
    0 if only one of them is empty."""
    shared = F.size(F.array_intersect(a, b)) / F.greatest(F.least(F.size(a), F.size(b)), F.lit(1))
    return F.when(a == b, 1.0).otherwise(shared)


def printed(hashes: Column) -> Column:
    """The sketch as text: each hash in twelve hex digits."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), HASH_BITS // 4, "0"))), "")


def with_next(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add, for each new name in `columns`, that column of the next row by doc_id; the first
    follows the last. Null ids come first, equal ids are ordered by their text.

    Rows are dealt to ranges of ids, a fixed number for each shuffle partition; the row that
    opens a range is also sent to the one before it, so that no range needs another."""
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    ranges = RANGES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / ranges for k in range(1, ranges)]
    first, found = docs.agg(F.min(key), F.percentile_approx(key, shares, 10 * ranges)).first()
    bounds = sorted({b for b in found or [] if b > first})
    wide = max(1, math.isqrt(len(bounds)))
    no_bounds = F.array().cast("array<bigint>")
    every = lambda values: F.array(*map(F.lit, values)) if values else no_bounds
    coarse = F.size(F.filter(every(bounds[::wide]), lambda b: b <= F.col("_key")))
    fine = F.slice(every(bounds), F.greatest(coarse - 1, F.lit(0)) * wide + 1, wide)
    rows = docs.withColumn("_key", key).withColumn("_wide", coarse)
    rows = rows.withColumn("_range", F.greatest(F.col("_wide") - 1, F.lit(0)) * wide + F.size(F.filter(fine, lambda b: b <= F.col("_key"))))
    place = lambda number, after: F.struct(number.cast("int").alias("range"), F.lit(after).alias("after"))
    opens = (F.col("_range") > 0) & F.array_contains(fine, F.col("_key"))
    places = F.concat(
        F.array(place(F.col("_range"), 0)),
        F.when(opens, F.array(place(F.col("_range") - 1, 1))).otherwise(F.array().cast("array<struct<range:int,after:int>>")),
        F.when(F.col("_key") == first, F.array(place(F.lit(len(bounds)), 2))).otherwise(F.array().cast("array<struct<range:int,after:int>>")),
    )
    rows = rows.withColumn("_place", F.explode(places))
    order = Window.partitionBy("_place.range").orderBy("_place.after", "_key", "text")
    rows = rows.withColumns({new: F.lead(old).over(order) for new, old in columns.items()})
    return rows.where("_place.after = 0").drop("_key", "_wide", "_range", "_place")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add `sketch` to documents (doc_id, text), in place of a column that has this name. A null
    text has the empty sketch of a text without words."""
    return docs.withColumn("sketch", sketch(F.col("text")))
