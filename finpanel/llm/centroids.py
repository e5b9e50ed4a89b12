"""Clustering of vectors around centroids in whole numbers, so that every run on any
number of machines gives the same clusters.

Vectors are turned into integers and rotated to their principal axes. The leading
rotated coordinates and the norm of what is left are stored with each vector: their
distance to a centroid's is never more than the true one. Centroids that this bound
rules out are not compared; the others are, in exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.llm.tables import stored
from finpanel.session import ship_package

HEAD = 16
# Squared distances of vectors with larger components need not fit into 64 bits.
LARGEST = 1 << 27
NUMBERS_AT_ONCE = 4_000_000
CENTROIDS = "cluster int, centroid array<bigint>, vectors long, cluster_inertia long"


@dataclass(frozen=True)
class Axes:
    """The principal axes of all vectors, as columns, and the mean that they start from."""

    mean: np.ndarray
    axes: np.ndarray

    def place(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates of each vector and the norm of the rest."""
        centred = values - self.mean
        head = centred @ self.axes
        rest = np.maximum((centred**2).sum(axis=1) - (head**2).sum(axis=1), 0)
        return head, np.sqrt(rest)


@dataclass(frozen=True)
class Clustering:
    """`assigned` (vec_id, cluster, distance: squared) has a row per vector, `centroids`
    (cluster, centroid, vectors, cluster_inertia) one per cluster, empty ones included."""

    assigned: DataFrame
    centroids: DataFrame


def rows_of(column: pa.Array, kind: str) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return flat.reshape(len(column), -1)


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """(vec_id, values) of the vectors that have `size` components, none null or non-finite:
    each component x as floor(scale * x)."""
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where((F.size("embedding") == size) & ~unusable)
    whole = lambda x: F.floor(x.cast("double") * float(scale))
    too_large = F.raise_error(F.lit(f"a component is beyond {LARGEST // scale}: squared distances need not fit into 64 bits"))
    checked = F.transform("embedding", lambda x: F.when(F.abs(whole(x)) < LARGEST, whole(x).cast("int")).otherwise(too_large.cast("int")))
    return usable.select("vec_id", checked.alias("values"))


def principal_axes(values: DataFrame, size: int) -> Axes:
    """The `HEAD` axes along which the vectors vary most. Products are summed in each task,
    then by Spark; the driver gets size * (size + 1) + 1 numbers."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = np.column_stack([rows_of(batch.column(0), "f8"), np.ones(batch.num_rows)])
            total += rows.T @ rows
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "total"])

    found = values.select("values").mapInArrow(sums, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    total = np.zeros((size + 1) ** 2)
    for r in found.collect():
        total[r.place] = r.total
    total = total.reshape(size + 1, size + 1)
    count = max(total[size, size], 1)
    mean = total[size, :size] / count
    _, axes = np.linalg.eigh(total[:size, :size] / count - np.outer(mean, mean))
    return Axes(mean, axes[:, ::-1][:, :HEAD])


def nearest(values: np.ndarray, head: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: Axes) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared
    distance."""
    own_head, own_rest = axes.place(centroids)
    norms, own_norms = (head**2).sum(axis=1) + rest**2, (own_head**2).sum(axis=1) + own_rest**2
    least = norms[:, None] + own_norms - 2 * (head @ own_head.T + np.outer(rest, own_rest))
    # What rounding can have added to the bound; it must not rule out the nearest one.
    least -= 1e-9 * (norms[:, None] + own_norms) + 1e-6
    guess = least.argmin(axis=1)
    reached = ((values - centroids[guess]) ** 2).sum(axis=1)
    row, centroid = np.nonzero(least <= reached[:, None])
    distances = np.full(least.shape, np.iinfo("i8").max)
    distances[row, centroid] = ((values[row] - centroids[centroid]) ** 2).sum(axis=1)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(values)), cluster]


def assignments(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, axes: Axes) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, clusters and distances, a bounded number of vectors at a time."""
    step = max(1, NUMBERS_AT_ONCE // centroids.size)
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            values, head = rows_of(part.column("values"), "i8"), rows_of(part.column("head"), "f8")
            rest = part.column("rest").to_numpy()
            yield part.column("vec_id"), values, *nearest(values, head, rest, centroids, axes)


def moved(placed: DataFrame, centroids: np.ndarray, axes: Axes) -> np.ndarray:
    """Every centroid at the floor of its vectors' mean; those without vectors stay. Tasks
    sum up their vectors; the driver gets one number per centroid and component."""
    k, size = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), "i8")
        for _, values, cluster, _ in assignments(batches, centroids, axes):
            np.add.at(total, cluster, np.column_stack([values, np.ones(len(values), "i8")]))
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "total"])

    total = np.zeros(k * (size + 1), "i8")
    for r in placed.mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
        total[r.place] = r.total
    total = total.reshape(k, size + 1)
    held = total[:, size] > 0
    return np.where(held[:, None], total[:, :size] // np.maximum(total[:, size:], 1), centroids)


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2) -> Clustering:
    """Cluster `vectors` (vec_id, embedding) around `k` centroids.

    Only vectors of `size` components without null or non-finite ones take part. They
    count as integers, floor(scale * x) for each component x. The centroids start as the
    vectors with the smallest SHA-256 of "<seed>:<vec_id>" (equal ids by their components,
    null ids last); fewer vectors than `k` are all of them. Each round assigns every
    vector to its nearest centroid, the first of equally near ones, and moves centroids to
    the floor of their vectors' mean. Rows that repeat an id are vectors of their own,
    other columns are ignored, and an empty table has no clusters. A component so large
    that squared distances need not fit into 64 bits is an error.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = whole_vectors(vectors, size, scale)
    axes = principal_axes(whole, size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            head, rest = axes.place(rows_of(batch.column("values"), "i8").reshape(-1, size))
            ends = pa.array(np.arange(len(head) + 1, dtype="i4") * head.shape[1])
            columns = [*batch.columns, pa.ListArray.from_arrays(ends, pa.array(head.ravel())), pa.array(rest)]
            yield pa.record_batch(columns, names=["vec_id", "values", "head", "rest"])

    placed = stored(whole.mapInArrow(place, "vec_id long, values array<int>, head array<double>, rest double"), "rotated_vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = placed.select("values", order.alias("_order")).orderBy(F.asc_nulls_last("_order"), "values").limit(k).collect()
    centroids = np.array([r["values"] for r in starts], "i8").reshape(-1, size)
    if not len(centroids):
        return Clustering(spark.createDataFrame([], "vec_id long, cluster int, distance long"), spark.createDataFrame([], CENTROIDS))
    for _ in range(rounds):
        centroids = moved(placed, centroids, axes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in assignments(batches, centroids, axes):
            yield pa.record_batch([ids, pa.array(cluster.astype("i4")), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = stored(placed.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    sums = {r.cluster: r for r in assigned.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("distance").alias("d")).collect()}
    rows = [(c, values, sums[c].n if c in sums else 0, sums[c].d if c in sums else 0) for c, values in enumerate(centroids.tolist())]
    return Clustering(assigned, spark.createDataFrame(rows, CENTROIDS))
