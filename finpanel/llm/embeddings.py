"""Near-duplicate vectors by counting collisions in one-dimensional projections.

Vectors are projected on many random lines. On each line, a query collides with what
lies within a window around it; close vectors collide on most lines. Pairs with enough
collisions are verified by their exact cosine.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.llm.tables import components, stored
from finpanel.session import ship_package

LINES = 24
BLOCK = 2000
PAIRS_AT_ONCE = 100_000


def calibrate(cosine: float, recall: float = 0.9999, within: float = 0.9) -> tuple[float, int]:
    """The window that a pair at exactly `cosine` shares with probability `within` on each
    line, and the largest collision count that such a pair reaches with probability
    `recall`. Nearer pairs reach it more often."""
    spread = math.sqrt(2 - 2 * cosine)
    low, high = 0.0, 10.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if math.erf(middle / math.sqrt(2)) < within else (low, middle)
    reached, least = 0.0, LINES + 1
    while reached < recall and least:
        least -= 1
        reached += math.comb(LINES, least) * within**least * (1 - within) ** (LINES - least)
    return low * spread, least


def collisions(queries: np.ndarray, others: np.ndarray, window: float) -> np.ndarray:
    """For each query and other vector, on how many lines the other lies in the query's
    window. Both are given by their places on the lines."""
    counts = np.zeros((len(queries), len(others)), "i1")
    row = np.arange(len(queries))
    for line in range(queries.shape[1]):
        order = np.argsort(others[:, line])
        places = others[order, line]
        edges = np.zeros((len(queries), len(others) + 1), "i1")
        edges[row, np.searchsorted(places, queries[:, line] - window, "left")] += 1
        edges[row, np.searchsorted(places, queries[:, line] + window, "right")] -= 1
        counts[:, order] += np.cumsum(edges[:, :-1], axis=1, dtype="i1")
    return counts


def link_blocks(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Compare two blocks of vectors, or one with itself: how many vectors each links to, and
    one link for each vector that joins it to others it is connected with."""
    vectors = np.stack(rows["unit"].to_numpy())
    ids, copies, second = rows["first"].to_numpy(), rows["copies"].to_numpy(), rows["second"].to_numpy()
    left = np.flatnonzero(~second)
    right = np.flatnonzero(second) if second.any() else left
    lines = np.random.default_rng(7).standard_normal((vectors.shape[1], LINES))
    window, least = calibrate(cosine)
    places = vectors @ lines
    a, b = np.nonzero(collisions(places[left], places[right], window) >= least)
    a, b = left[a], right[b]
    if right is left:
        a, b = a[a < b], b[a < b]
    near = [np.einsum("ij,ij->i", vectors[a[k : k + PAIRS_AT_ONCE]], vectors[b[k : k + PAIRS_AT_ONCE]]) >= cosine for k in range(0, len(a), PAIRS_AT_ONCE)]
    keep = np.concatenate(near) if near else np.zeros(0, bool)
    a, b = a[keep], b[keep]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    # Lower every vector to the smallest id that it is connected with.
    root = ids.copy()
    while len(a):
        before = root.copy()
        least_id = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least_id)
        np.minimum.at(root, b, least_id)
        if (root == before).all():
            break
    linked = links > 0
    return pd.DataFrame({"vec_id": ids[linked], "root": root[linked], "n": links[linked].astype("i8")})


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `vectors` (vec_id, embedding,
    label).

    Vectors of equal, non-null label and length are linked at a cosine of at least
    `cosine`. Null and zero vectors, and those with a null or non-finite component, have
    no links. Equal vectors are compared once and counted as often as they occur. A label's
    vectors are dealt to blocks of bounded size, and every pair of blocks is a task of
    its own, so that one frequent label is spread out. Ids should be unique; rows with
    a null id link with nothing and form their own component.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    square = F.aggregate("values", F.lit(0.0), lambda s, x: s + x * x)
    values = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("values"))
    # Scale by the largest component first: squares of very large or small ones aren't exact.
    largest = F.array_max(F.transform("values", F.abs))
    fine = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & ~F.exists("values", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & (largest > 0)
    usable = values.where(fine).withColumn("_most", largest).withColumn("values", F.transform("values", lambda x: x / F.col("_most")))
    usable = usable.withColumn("_norm", F.sqrt(square)).select("vec_id", "label", F.transform("values", lambda x: x / F.col("_norm")).alias("unit"))
    usable = stored(usable.withColumn("key", F.xxhash64("unit")), "unit_vectors")
    distinct = usable.groupBy("label", "key", "unit").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    distinct = stored(distinct.withColumn("size", F.size("unit")), "distinct_vectors")
    blocks = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = distinct.join(blocks, ["label", "size"])
    dealt = dealt.withColumn("own", F.pmod("key", "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("label", "size", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).alias("second"), "first", "copies", "unit")
    found = dealt.groupBy("label", "size", "i", "j").applyInPandas(
        lambda rows: link_blocks(rows, cosine), "vec_id long, root long, n long"
    )
    found = stored(found, "vector_links")
    joined = components(spark, found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("n").alias("n")).withColumnRenamed("vec_id", "first")
    classes = distinct.select("label", "key", "unit", "first", "copies").join(links, "first", "left")
    classes = classes.join(joined, F.col("first") == F.col("node"), "left")
    classes = classes.select("first", "label", "key", F.coalesce("root", "first").alias("component_id"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    own = usable.select("vec_id", "label", "key").join(classes, ["label", "key"]).select("vec_id", "n_links", "component_id")
    rest = values.where(~F.coalesce(fine, F.lit(False))).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return own.union(rest).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
