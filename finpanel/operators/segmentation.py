"""Company segmentation: k-means with restarts, cluster summaries, PCA and the k sweep.

Points are the imputed cluster profiles (one row per company). Model fits use
`pyspark.ml`; only model-sized results (k centres, a 10 x 2 loading matrix)
come back to the driver, and projections are applied as JVM column
arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.schema import FEATURES
from finpanel.session import ship_package


def assemble(points: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features").transform(points)


@dataclass
class KMeansResult:
    assignments: DataFrame  # symbol, cluster (stable ids)
    centers: list[np.ndarray]  # indexed by stable id
    cost: float
    seed: int


def stable_ids(centers: list[np.ndarray], features: list[str] = FEATURES) -> dict[int, int]:
    """Map model cluster ids to stable ones. For k = 3: highest mean debt_ratio
    is 2, of the other two the higher mean revenue is 0. Otherwise ids are
    ordered by mean debt_ratio ascending."""
    debt, revenue = features.index("debt_ratio"), features.index("revenue")
    k = len(centers)
    if k == 3:
        risky = max(range(k), key=lambda i: (centers[i][debt], -i))
        rest = [i for i in range(k) if i != risky]
        first = max(rest, key=lambda i: (centers[i][revenue], -i))
        second = [i for i in rest if i != first][0]
        return {first: 0, second: 1, risky: 2}
    order = sorted(range(k), key=lambda i: (centers[i][debt], i))
    return {old: new for new, old in enumerate(order)}


def nearest_center(centers: list[np.ndarray], features: list[str] = FEATURES) -> tuple[Column, Column]:
    """(cluster id, squared distance) of each row's nearest centre, ties to
    the lower id; plain column arithmetic over the k centres."""
    dists = []
    for c in centers:
        d = None
        for i, f in enumerate(features):
            term = (F.col(f) - F.lit(float(c[i]))) * (F.col(f) - F.lit(float(c[i])))
            d = term if d is None else d + term
        dists.append(d)
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    cluster = None
    for i, d in enumerate(dists):
        cluster = F.when(d == best, F.lit(i)) if cluster is None else cluster.when(d == best, F.lit(i))
    return cluster, best


def lloyd_refine(
    points: DataFrame, centers: list[np.ndarray], features: list[str] = FEATURES, max_rounds: int = 1000
) -> tuple[list[np.ndarray], float]:
    """Lloyd steps until no point changes its cluster: assign every point to its
    nearest centre and move each centre to its members' mean. Each round is one
    global aggregate (per-cluster sums and counts, changed points, and the cost of
    the current centres) whose single small row reaches the driver; no shuffle.
    Returns the fixed-point centres and their cost, or raises RuntimeError if
    points still change after `max_rounds`."""
    before = None
    for _ in range(max_rounds):
        cluster, dist = nearest_center(centers, features)
        old = nearest_center(before, features)[0] if before else F.lit(-1)
        df = points.select(cluster.alias("_c"), old.alias("_old"), dist.alias("_d"), *features)
        aggs = [F.sum("_d").alias("_cost"), F.count_if(F.col("_c") != F.col("_old")).alias("_changed")]
        for j in range(len(centers)):
            member = F.col("_c") == j
            aggs.append(F.count_if(member).alias(f"_n{j}"))
            aggs += [F.sum(F.when(member, F.col(f))).alias(f"_s{j}_{f}") for f in features]
        row = df.agg(*aggs).first()
        if not row["_changed"]:
            return centers, float(row["_cost"] or 0.0)
        moved = [
            np.array([row[f"_s{j}_{f}"] / row[f"_n{j}"] for f in features], dtype=float) if row[f"_n{j}"] else None
            for j in range(len(centers))
        ]
        before = centers
        if any(m is None for m in moved):
            # An empty cluster restarts at the point farthest from its nearest
            # centre (one aggregate), so the result keeps k non-empty clusters.
            # Where every point lies on a centre there is nothing to restart from.
            far = df.agg(F.max_by(F.struct(*features), F.col("_d")).alias("p")).first()["p"]
            point = np.array([far[f] for f in features], dtype=float)
            taken = any(np.array_equal(point, c) for c in centers)
            moved = [(c if taken else point) if m is None else m for m, c in zip(moved, centers)]
            before = centers if taken else None
        centers = moved
    raise RuntimeError(f"k-means did not settle in {max_rounds} rounds")


def nearest_of_each(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """The nearest centre (fits x points) of every point in each of several fits (`centers`:
    fits x k x features), the first of equally near ones."""
    fits, k, size = centers.shape
    middle = centers.mean(axis=(0, 1))
    centers = centers - middle
    distance = (-2 * centers.reshape(-1, size) @ (x - middle).T).reshape(fits, k, len(x))
    distance += (centers**2).sum(axis=2)[:, :, None]  # less the point's own square
    least, nearest = distance[:, 0].copy(), np.zeros((fits, len(x)), "i4")
    for j in range(1, k):
        np.copyto(nearest, j, where=distance[:, j] < least)
        np.minimum(least, distance[:, j], out=least)
    return nearest


def feature_rows(batch: pa.RecordBatch, features: list[str]) -> np.ndarray:
    return np.column_stack([batch.column(f).to_numpy(zero_copy_only=False) for f in features])


def lloyd_together(
    points: DataFrame, centers: list[np.ndarray], features: list[str] = FEATURES, max_iter: int = 300, tol: float = 1e-6
) -> list[tuple[float, np.ndarray]]:
    """(cost, centres) of several k-means fits that start from `centers`, each carried on
    until none of its centres moves by more than `tol`, for at most `max_iter` rounds.

    A round reads the points once for all fits that still move. Each task adds up its points
    by fit and cluster; only these sums reach the driver.
    """
    ship_package(points.sparkSession)
    points = points.select(*features)
    middle = np.mean(np.vstack(centers), axis=0)
    centers, costs = [np.array(c, dtype=float) for c in centers], [0.0] * len(centers)
    moving = list(range(len(centers)))
    for _ in range(max_iter):
        groups = [[i for i in moving if len(centers[i]) == k] for k in sorted({len(centers[i]) for i in moving})]
        stacks = [np.stack([centers[i] for i in group]) for group in groups]

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = [np.zeros((*stack.shape[:2], len(features) + 2)) for stack in stacks]
            for batch in batches:
                rows = feature_rows(batch, features)
                for start in range(0, len(rows), 1000):  # distances stay in the processor's cache
                    x = rows[start : start + 1000]
                    own = x - middle
                    values = np.column_stack([own, (own**2).sum(axis=1), np.ones(len(x))])
                    for total, stack in zip(totals, stacks):
                        nearest = nearest_of_each(x, stack)
                        for j in range(stack.shape[1]):
                            total[:, j] += (nearest == j).astype(float) @ values
            yield pa.record_batch([pa.array([np.concatenate([t.ravel() for t in totals]).tobytes()])], names=["sums"])

        found = sum(np.frombuffer(r["sums"]) for r in points.mapInArrow(sums, "sums binary").collect())
        still, place = [], 0
        for group, stack in zip(groups, stacks):
            size = stack.size // len(features) * (len(features) + 2)
            totals = found[place : place + size].reshape(*stack.shape[:2], -1)
            place += size
            for i, total in zip(group, totals):
                n, filled = total[:, -1:], total[:, -1] > 0
                means = total[:, :-2] / np.maximum(n, 1)
                costs[i] = max(0.0, float((total[:, -2] - n[:, 0] * (means**2).sum(axis=1)).sum()))
                moved = np.where(filled[:, None], means + middle, centers[i])
                if ((moved - centers[i]) ** 2).sum(axis=1).max() > tol**2:
                    still.append(i)
                centers[i] = moved
        moving = still
        if not moving:
            break
    return list(zip(costs, centers))


def kmeans_fits(
    data: DataFrame, starts: list[tuple[int, int]], features: list[str] = FEATURES, max_iter: int = 300, parallelism: int = 10
) -> list[tuple[float, np.ndarray]]:
    """(cost, centres) of a k-means fit for each (k, seed) in `starts`. Spark ML chooses the
    starting centres (k-means||), a few at a time; then all fits go on together.
    `data` has the `features` and their vector, and should be cached."""

    def seeded(start: tuple[int, int]) -> np.ndarray:
        k, seed = start
        return np.array(KMeans(k=k, seed=seed, maxIter=0, featuresCol="features").fit(data).clusterCenters())

    with ThreadPoolExecutor(max_workers=min(parallelism, len(starts))) as pool:
        centers = list(pool.map(seeded, starts))
    return lloyd_together(data, centers, features, max_iter)


def by_stable_id(centers: list[np.ndarray], features: list[str] = FEATURES) -> list[np.ndarray]:
    """The centres in the order of their stable ids."""
    mapping = stable_ids(centers, features)
    return [centers[old] for old in sorted(mapping, key=mapping.get)]


def kmeans_segments(
    points: DataFrame,
    k: int = 3,
    starts: int = 10,
    seed: int = 42,
    features: list[str] = FEATURES,
    max_iter: int = 50,
    parallelism: int = 10,
) -> KMeansResult:
    """Best of `starts` k-means fits (seeds seed, seed+1, ...) by within-cluster
    sum of squares, polished to an exact Lloyd fixed point, so every company ends
    nearest to its own cluster's mean; ties go to the lower stable id.

    `points` should be a written (or otherwise cheap to re-read) table: every
    start scans it, and it is cached only for the duration of the fits.
    """
    data = assemble(points.select("symbol", *features), features).persist()
    points = points.persist()

    # The lowest cost wins, the earliest seed on ties.
    fits = kmeans_fits(data, [(k, seed + i) for i in range(starts)], features, max_iter, parallelism)
    best = min(range(starts), key=lambda i: fits[i][0])
    # Most of the way to the fixed point is shared rounds too: they cost less than exact ones.
    _, settled = lloyd_together(data, [fits[best][1]], features, max_iter=1000, tol=0.0)[0]
    used_seed, centers = seed + best, list(settled)
    while True:
        # Refining can change which centre has which stable id, and ids decide ties.
        centers, cost = lloyd_refine(points, by_stable_id(centers, features), features)
        if all(a is b for a, b in zip(centers, by_stable_id(centers, features))):
            break
    data.unpersist()
    points.unpersist()
    assigned = points.select("symbol", nearest_center(centers, features)[0].cast("int").alias("cluster"))
    return KMeansResult(assigned, centers, cost, used_seed)


def cluster_sizes(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("cluster").agg(F.count("*").alias("companies"))


def cluster_sums(points: DataFrame, assignments: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """(cluster, _n, _s_<feature>): companies and feature sums of each cluster, a missing
    feature counting as its mean over all `points`, assigned or not.

    Sums and counts of the values that are there say what filling them all would give, so
    the points are read once."""
    df = points.join(assignments.select("symbol", "cluster"), "symbol", "left")
    sums = [F.sum(f).alias(f"_s_{f}") for f in features]
    per = df.groupBy("cluster").agg(F.count("*").alias("_n"), *sums, *[F.count(f).alias(f"_c_{f}") for f in features])
    every = Window.partitionBy()  # one row for each cluster

    def filled(f: str) -> Column:
        mean = F.coalesce(F.try_divide(F.sum(f"_s_{f}").over(every), F.sum(f"_c_{f}").over(every)), F.lit(0.0))
        return F.coalesce(f"_s_{f}", F.lit(0.0)) + mean * (F.col("_n") - F.col(f"_c_{f}"))

    return per.select("cluster", "_n", *[filled(f).alias(f"_s_{f}") for f in features]).where("cluster is not null")


def cluster_statistics(points: DataFrame, assignments: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Mean of each feature per cluster, a missing one counting as its mean over all points."""
    sums = cluster_sums(points, assignments, features)
    return sums.select("cluster", *[(F.col(f"_s_{f}") / F.col("_n")).alias(f) for f in features])


def cluster_top_features(
    points: DataFrame, assignments: DataFrame, top: int = 5, features: list[str] = FEATURES
) -> DataFrame:
    """Per cluster, the `top` features with the largest gap between the cluster
    mean and the mean over all other assigned companies; reports the cluster
    mean. The rest mean is (total sum - cluster sum) / (N - n), from one small
    per-cluster aggregate; a cluster holding every company gives no rows."""
    per = cluster_sums(points, assignments, features)
    w_all = Window.partitionBy()
    per = per.select(
        "*", F.sum("_n").over(w_all).alias("_tn"), *[F.sum(f"_s_{f}").over(w_all).alias(f"_t_{f}") for f in features]
    )
    entries = []
    for f in features:
        s = F.col(f"_s_{f}")
        c_mean = s / F.col("_n")
        rest = F.try_divide(F.col(f"_t_{f}") - s, F.col("_tn") - F.col("_n"))
        entries.append(
            F.struct(F.lit(f).alias("feature"), c_mean.alias("cluster_mean"), F.abs(c_mean - rest).alias("gap"))
        )
    long = per.select("cluster", F.inline(F.array(*entries))).where(F.col("gap").isNotNull())
    w = Window.partitionBy("cluster").orderBy(F.col("gap").desc(), F.col("feature").asc())
    ranked = long.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("cluster", "rank", "feature", "cluster_mean")


@dataclass
class PCAResult:
    loadings: np.ndarray  # features x 2
    explained: tuple[float, float]
    means: list[float]


def fit_pca(points: DataFrame, features: list[str] = FEATURES) -> PCAResult:
    """Two principal axes of the mean-centred points, each signed so its
    largest-magnitude loading is positive, with explained variance ratios."""
    means_row = points.agg(*[F.avg(f).alias(f) for f in features]).first()
    means = [float(means_row[f]) if means_row[f] is not None else 0.0 for f in features]
    centred = points.select(*[(F.col(f) - F.lit(m)).alias(f) for f, m in zip(features, means)])
    model = PCA(k=2, inputCol="features", outputCol="pc").fit(assemble(centred, features))
    loadings = model.pc.toArray().copy()
    for j in range(2):
        col = loadings[:, j]
        if col[np.argmax(np.abs(col))] < 0:
            loadings[:, j] = -col
    ev = model.explainedVariance.toArray()
    return PCAResult(loadings, (float(ev[0]), float(ev[1])), means)


def project(df: DataFrame, pca: PCAResult, features: list[str] = FEATURES) -> list[Column]:
    """pc1, pc2 of each row as column arithmetic on the fitted loadings."""
    out = []
    for j, name in enumerate(["pc1", "pc2"]):
        expr = None
        for i, f in enumerate(features):
            term = (F.col(f) - F.lit(pca.means[i])) * F.lit(float(pca.loadings[i, j]))
            expr = term if expr is None else expr + term
        out.append(expr.alias(name))
    return out


def pca_projection(points: DataFrame, assignments: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Companies and cluster centroids on the first two principal components."""
    pca = fit_pca(points, features)
    companies = points.select(F.lit("company").alias("kind"), F.col("symbol").alias("id"), *project(points, pca, features))
    centroids = cluster_statistics(points, assignments, features)
    cents = centroids.select(
        F.lit("centroid").alias("kind"), F.col("cluster").cast("string").alias("id"), *project(centroids, pca, features)
    )
    evr1, evr2 = pca.explained
    return companies.unionByName(cents).select("*", F.lit(evr1).alias("evr1"), F.lit(evr2).alias("evr2"))


def choose_k(
    points: DataFrame, max_k: int = 10, starts: int = 10, seed: int = 42, features: list[str] = FEATURES
) -> DataFrame:
    """Inertia and mean silhouette (Euclidean) for k = 2 .. min(max_k, n - 1), and the first
    k with the best silhouette. One pass over the pairs of points serves every k."""
    spark = points.sparkSession
    n = points.count()
    data = assemble(points.select("symbol", *features), features).persist()

    tried = range(2, min(max_k, n - 1) + 1)
    fits = kmeans_fits(data, [(k, seed + i) for k in tried for i in range(starts)], features) if tried else []
    best = {k: min(fits[i * starts : (i + 1) * starts], key=lambda fit: fit[0]) for i, k in enumerate(tried)}
    inertia = {k: cost for k, (cost, _) in best.items()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = feature_rows(batch, features)
            clusters = [pa.array(nearest_of_each(x, centers[None])[0]) for _, centers in best.values()]
            yield pa.record_batch([*batch.columns, *clusters], names=[*batch.schema.names, *[f"k{k}" for k in best]])

    schema = ["symbol string", *[f"{f} double" for f in features], *[f"k{k} int" for k in best]]
    assigned = data.select("symbol", *features).mapInArrow(assign, ", ".join(schema))
    means, names = {}, [f"k{k}" for k in inertia]
    if inertia:
        values = point_silhouettes(assigned, names, features)
        means = values.agg(*[F.avg(f"s_{name}").alias(name) for name in names]).first()
    data.unpersist()
    rows = [(k, cost, float(means[f"k{k}"])) for k, cost in inertia.items()]
    best_k = max(rows, key=lambda r: (r[2], -r[0]))[0] if rows else None
    return spark.createDataFrame(
        [(k, cost, mean, k == best_k) for k, cost, mean in rows],
        "k int, inertia double, silhouette double, best boolean",
    )


def by_cell(points: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, cell of each point in that order, sets of each cell): a cell holds the points
    that are in the same sets, shorter ones first."""
    sets, cell = np.unique(member, axis=0, return_inverse=True)
    cell = cell.reshape(-1)
    order = np.lexsort([(points**2).sum(axis=1), cell])
    return order, cell[order], sets.astype(float)


def distance_sums(x: np.ndarray, x_member: np.ndarray, y: np.ndarray, y_member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point of `x` the sum of its distances to the members of each set of points of
    `y` (`y_member`: points x sets, true for a member), and the same for each point of `y`.

    Each distance is measured once, in tiles that fit the processor's cache. Squares come
    from a matrix product; where points lie so close that it would lose digits, from the
    differences themselves. So distances are right to a relative 1e-9, and copies have
    distance 0. They are first added up by cell, of which a tile has few.
    """
    middle = x.mean(axis=0)
    x, y = x - middle, y - middle
    (x_order, x_cell, x_sets), (y_order, y_cell, y_sets) = by_cell(x, x_member), by_cell(y, y_member)
    x, y = x[x_order], y[y_order]

    def tiles(points: np.ndarray, cell: np.ndarray, rows: int):
        for start in range(0, len(points), rows):
            place = slice(start, start + rows)
            p, first, last = points[place], cell[start], cell[place][-1]
            yield place, p, (p**2).sum(axis=1), slice(first, last + 1), np.eye(last + 1 - first)[cell[place] - first]

    right = [(place, q, np.vstack([q.T, np.ones(len(q)), square]), square.max(), cells, which) for place, q, square, cells, which in tiles(y, y_cell, 256)]
    x_sums, y_sums = np.empty((len(x), y_sets.shape[1])), np.zeros((len(y), x_sets.shape[1]))
    from_cells, first = np.zeros((256, len(y))), 0  # sums over the cells of x from `first` on
    for x_place, p, square, x_cells, x_which in tiles(x, x_cell, 128):
        if x_cells.stop - first > len(from_cells):
            y_sums += from_cells[: x_cells.start + 1 - first].T @ x_sets[first : x_cells.start + 1]
            from_cells[:], first = 0, x_cells.start
        left, longest, x_which = np.column_stack([-2 * p, square, np.ones(len(p))]), square.max(), np.ascontiguousarray(x_which.T)
        to_cells, from_tile = np.zeros((len(p), len(y_sets))), from_cells[x_cells.start - first : x_cells.stop - first]
        for y_place, q, product, y_longest, y_cells, y_which in right:
            d = left @ product
            close = d < 1e-6 * (longest + y_longest)
            if close.any():
                i, j = np.nonzero(close)
                d[i, j] = ((p[i] - q[j]) ** 2).sum(axis=1)
            np.sqrt(d, out=d)
            to_cells[:, y_cells] += d @ y_which
            from_tile[:, y_place] += x_which @ d
        x_sums[x_place] = to_cells @ y_sets
    y_sums += from_cells[: len(x_sets) - first].T @ x_sets[first:]
    return x_sums[np.argsort(x_order)], y_sums[np.argsort(y_order)]


def point_silhouettes(points: DataFrame, clusterings: list[str], features: list[str] = FEATURES, block: int = 50_000) -> DataFrame:
    """(symbol, each of the `clusterings`, and `s_<clustering>`): the silhouette (Euclidean) of
    every point in each of several clusterings, given as columns of cluster numbers. It is
    null in a clustering of one cluster.

    `points` (one row per symbol) are dealt to blocks of at most about `block` rows. Every
    pair of blocks is a group and a task of its own, which measures each distance once and
    adds it up for both points and all clusterings together; no pair rows are produced. The
    measuring grows with the square of the number of points, and each point is sent to as
    many tasks as there are blocks. Their sums go on in pieces of a block, not point by point.
    """
    names = F.inline(F.array(*[F.struct(F.lit(c).alias("clustering"), F.col(c).alias("cluster")) for c in clusterings]))
    found = points.select(names).groupBy("clustering", "cluster").agg(F.count("*").alias("n")).collect()
    sizes = {(r["clustering"], r["cluster"]): r["n"] for r in found}
    slots = sorted(sizes)
    n_points = sum(n for (c, _), n in sizes.items() if c == clusterings[0])
    # Small tables too are shared out among tasks, as long as a block is worth one.
    blocks = max(1, -(-n_points // block), min(16, n_points // 4000))
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int").alias("own")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    dealt = points.select("symbol", *clusterings, *features, own, other)
    # Pairs of blocks i <= j are numbered row by row.
    i, j = F.least("own", "other"), F.greatest("own", "other")
    pair = (i * blocks - F.expr("least(own, other) * (least(own, other) + 1) div 2").cast("int") + j).alias("pair")
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side")
    dealt = dealt.select("symbol", *clusterings, *features, "own", pair, side).repartitionById(blocks * (blocks + 1) // 2, "pair")

    def distances(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("symbol")  # every task has the points of a block in this order
        x, side = rows[features].to_numpy(dtype=float), rows["side"].to_numpy()
        member = np.column_stack([rows[c].to_numpy() == cluster for c, cluster in slots])
        totals = np.zeros((len(rows), len(slots)))
        within, first, second = side == 0, side == 1, side == 2
        if within.any():
            totals[within] = distance_sums(x[within], member[within], x[within], member[within])[0]
        if first.any() and second.any():
            totals[first], totals[second] = distance_sums(x[first], member[first], x[second], member[second])
        symbols, clusters = rows["symbol"].to_numpy(), rows[clusterings].to_numpy("i4")
        pieces = []
        for here in (within, first, second):
            place = np.flatnonzero(here)
            for start in range(0, len(place), 1000):
                some = place[start : start + 1000]
                # The task that compares a block with itself says which points these are.
                known = (list(symbols[some]), clusters[some].tobytes()) if here is within else (None, None)
                pieces.append((rows["own"].iloc[some[0]], start, *known, totals[some].tobytes()))
        return pd.DataFrame(pieces, columns=["own", "start", "symbols", "clusters", "sums"])

    def silhouettes(pieces: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(s.as_py()) for s in pieces["sums"]).reshape(-1, len(slots))
        symbols = next(s for s in pieces["symbols"].to_pylist() if s is not None)
        clusters = np.frombuffer(next(c for c in pieces["clusters"].to_pylist() if c is not None), "i4").reshape(len(symbols), -1)
        found = []
        for own, clustering in zip(clusters.T, clusterings):
            places = [i for i, (c, _) in enumerate(slots) if c == clustering]
            if len(places) < 2:
                found.append(pa.nulls(len(symbols), pa.float64()))
                continue
            n = np.array([sizes[slots[i]] for i in places])
            member = own[:, None] == np.array([slots[i][1] for i in places])
            inside = sums[:, places][member] / np.maximum(member @ n - 1, 1)
            outside = np.where(member, np.inf, sums[:, places] / n).min(axis=1)
            larger = np.maximum(inside, outside)
            # A point alone in its cluster, or one with copies only, has 0.
            some = (member @ n > 1) & (larger > 0)
            found.append(pa.array(np.where(some, (outside - inside) / np.where(some, larger, 1), 0.0)))
        return pa.table([pa.array(symbols, pa.string()), *map(pa.array, clusters.T), *found], names=names_out)

    pieces = dealt.groupBy("pair").applyInPandas(distances, "own int, start int, symbols array<string>, clusters binary, sums binary")
    names_out = ["symbol", *clusterings, *[f"s_{c}" for c in clusterings]]
    schema = ["symbol string", *[f"{c} int" for c in clusterings], *[f"s_{c} double" for c in clusterings]]
    return pieces.groupBy("own", "start").applyInArrow(silhouettes, ", ".join(schema))


def silhouette_exact(points: DataFrame, features: list[str] = FEATURES, block: int = 50_000) -> DataFrame:
    """Exact mean silhouette (Euclidean) of the clustering of `points` (symbol, cluster,
    features; one row per symbol), per cluster and overall (cluster null)."""
    per_point = point_silhouettes(points, ["cluster"], features, block)
    summary = [F.count("*").alias("companies"), F.avg("s_cluster").alias("mean_silhouette")]
    # One grouping gives both, as the distances would be measured again for a second one.
    return per_point.rollup("cluster").agg(*summary)
