"""Segmentation, imputation and classification laws on small built rows."""

import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from finpanel.operators import classification as C
from finpanel.operators import profiles as PR
from finpanel.operators import segmentation as SG
from finpanel.schema import FEATURES


def planted_points(spark, n_per=30, seed=7):
    rng = np.random.default_rng(seed)
    centers = {
        "hi_rev": dict(revenue=5.0, debt_ratio=0.0),
        "lo_rev": dict(revenue=-5.0, debt_ratio=0.0),
        "risky": dict(revenue=0.0, debt_ratio=6.0),
    }
    rows = []
    for name, c in centers.items():
        for i in range(n_per):
            vals = {f: float(rng.normal(0, 0.3)) + c.get(f, 0.0) for f in FEATURES}
            rows.append((f"{name}{i}", *[vals[f] for f in FEATURES]))
    rows.append(("dup_a", *[5.0 if f == "revenue" else 0.0 for f in FEATURES]))
    rows.append(("dup_b", *[5.0 if f == "revenue" else 0.0 for f in FEATURES]))
    schema = "symbol string, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema)


def test_kmeans_recovers_planted_clusters_with_stable_ids(spark):
    pts = planted_points(spark)
    res = SG.kmeans_segments(pts, k=3, starts=10)
    got = {r["symbol"]: r["cluster"] for r in res.assignments.collect()}
    assert {got[f"hi_rev{i}"] for i in range(30)} == {0}
    assert {got[f"lo_rev{i}"] for i in range(30)} == {1}
    assert {got[f"risky{i}"] for i in range(30)} == {2}
    assert got["dup_a"] == got["dup_b"]
    # fixed point: each point is nearest to its own cluster mean
    pdf = pts.toPandas().set_index("symbol")
    pdf["c"] = pd.Series(got)
    means = pdf.groupby("c")[FEATURES].mean()
    d = ((pdf[FEATURES].to_numpy()[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    assert (means.index.to_numpy()[d.argmin(axis=1)] == pdf["c"].to_numpy()).all()


def test_exact_median_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vals = list(rng.normal(size=101)) + [None, None]
    evens = list(rng.integers(0, 5, size=40).astype(float))
    df = spark.createDataFrame(
        [(float(a) if a is not None else None, float(b) if b is not None else None) for a, b in zip(vals, evens + [None] * (len(vals) - len(evens)))],
        "x double, y double",
    )
    row = PR.exact_medians(df, ["x", "y"]).first()
    assert row["x"] == float(np.median([v for v in vals if v is not None]))
    assert row["y"] == float(np.median(evens))
    ranks = {"x": {0, 7, 50, 100}, "y": {3, 39}}
    found = PR.exact_order_statistics(df, ranks, buckets=4)
    in_order = {"x": np.sort([v for v in vals if v is not None]), "y": np.sort(evens)}
    assert found == {(c, k): float(in_order[c][k]) for c, wanted in ranks.items() for k in wanted}


def test_silhouette_matches_brute_force(spark):
    pts = planted_points(spark, n_per=8).withColumn("cluster", (F.length("symbol") % 3).cast("int"))
    path = f"{spark.conf.get('spark.checkpoint.dir')}/sil-{uuid.uuid4().hex}"
    pts.write.parquet(path)
    got = {r["cluster"]: r["mean_silhouette"] for r in SG.silhouette_exact(spark.read.parquet(path), block=7).collect()}
    pdf = pts.toPandas()
    x, c = pdf[FEATURES].to_numpy(), pdf["cluster"].to_numpy()
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        same = (c == c[i]) & (np.arange(len(x)) != i)
        a = d[i, same].mean() if same.any() else 0.0
        b = min(d[i, c == k].mean() for k in set(c) if k != c[i])
        s.append(0.0 if not same.any() else (b - a) / max(a, b))
    s = np.array(s)
    assert abs(got[None] - s.mean()) < 1e-9
    for k in set(c):
        assert abs(got[k] - s[c == k].mean()) < 1e-9


def test_classification_report_and_confusion_brute_force(spark):
    truth = ["Low", "Low", "High", "Moderate", "High", "Low"]
    pred = ["Low", "High", "High", "High", "High", "Moderate"]
    pairs = spark.createDataFrame(list(zip(truth, pred)), "truth string, prediction string")
    classes = ["Low", "Moderate", "High"]
    rep = {r["class"]: r for r in C.classification_report(pairs, classes).collect()}
    for k in classes:
        tp = sum(t == k and p == k for t, p in zip(truth, pred))
        np_ = sum(p == k for p in pred)
        nt = sum(t == k for t in truth)
        prec = tp / np_ if np_ else 0.0
        rec = tp / nt if nt else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        assert abs(rep[k]["precision"] - prec) < 1e-12 and abs(rep[k]["recall"] - rec) < 1e-12
        assert abs(rep[k]["f1"] - f1) < 1e-12 and rep[k]["support"] == nt
    assert abs(rep["accuracy"]["f1"] - 3 / 6) < 1e-12 and rep["accuracy"]["precision"] is None
    cm = {(r[0], r[1]): r[2] for r in C.confusion_matrix(pairs, classes).collect()}
    assert len(cm) == 9 and cm[("Low", "Low")] == 1 and cm[("Moderate", "Moderate")] == 0


def test_split_is_repeatable_and_sized(spark):
    df = spark.range(5000).select(F.concat(F.lit("S"), F.col("id").cast("string")).alias("symbol"))
    a = {r[0]: r[1] for r in C.train_test_split(df).collect()}
    b = {r[0]: r[1] for r in C.train_test_split(df.repartition(7)).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.1) <= 0.01 + 3 * (0.09 / len(a)) ** 0.5


def test_company_type_forest_laws(spark):
    pts = planted_points(spark, n_per=20)
    labels = spark.createDataFrame(
        [(f"{n}{i}", c) for n, c in (("hi_rev", 0), ("lo_rev", 1), ("risky", 2)) for i in range(20)], "symbol string, cluster int"
    )
    labelled = C.label_companies(pts, labels)
    tm, _ = C.fit_company_type(labelled, PR.feature_means(pts))
    scored = C.score_company_type(tm, pts).toPandas()
    total = scored[["p_healthy", "p_normal", "p_risky"]].sum(axis=1)
    assert (abs(total - 1) < 1e-9).all() and len(scored) == pts.count()
    imp = C.feature_importance(tm.model).toPandas()
    assert abs(imp["importance"].sum() - 1) < 1e-9 and (imp["importance"] >= 0).all()
    assert list(imp["rank"]) == list(range(1, 11))
    right = scored.set_index("symbol").loc[[f"risky{i}" for i in range(20)], "predicted_type"]
    assert (right == "Risky").mean() > 0.9


def test_lloyd_refine_reseeds_an_empty_cluster(spark):
    pts = planted_points(spark, n_per=10)
    far = np.full(len(FEATURES), 1e6)
    start = [np.zeros(len(FEATURES)), np.full(len(FEATURES), 0.5), far]
    centers, cost = SG.lloyd_refine(pts, start)
    cluster, _ = SG.nearest_center(centers)
    sizes = {r[0]: r[1] for r in pts.select(cluster.alias("c")).groupBy("c").count().collect()}
    assert sorted(sizes) == [0, 1, 2] and min(sizes.values()) > 0


def test_pca_matches_numpy_up_to_the_sign_rule(spark):
    pts = planted_points(spark, n_per=12)
    assign = pts.select("symbol", (F.length("symbol") % 3).cast("int").alias("cluster"))
    got = SG.pca_projection(pts, assign).toPandas()
    x = pts.toPandas()[FEATURES].to_numpy()
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False))
    order = np.argsort(vals)[::-1]
    axes = vecs[:, order[:2]]
    for j in range(2):
        if axes[np.argmax(np.abs(axes[:, j])), j] < 0:
            axes[:, j] *= -1
    proj = xc @ axes
    comp = got[got["kind"] == "company"].set_index("id").loc[pts.toPandas()["symbol"]]
    assert np.allclose(comp[["pc1", "pc2"]].to_numpy(), proj, atol=1e-8)
    evr = vals[order] / vals.sum()
    assert np.allclose(got[["evr1", "evr2"]].iloc[0].to_numpy(), evr[:2], atol=1e-10)


def test_sketch_medians_within_rank_tolerance(spark):
    rng = np.random.default_rng(11)
    vals = rng.normal(size=5000)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    row = PR.approx_feature_medians(df, ["x"]).first()
    assert row["n_values"] == 5000
    rank = int(np.searchsorted(np.sort(vals), row["median"]))
    assert abs(rank - 2500) <= 0.001 * 5000 + 1


def test_passes_for_medians_do_not_grow_with_the_features(spark):
    rng = np.random.default_rng(4)
    df = spark.createDataFrame(pd.DataFrame(rng.normal(size=(3000, 10)), columns=[f"f{i}" for i in range(10)]))
    jobs = []
    for features in (["f0"], df.columns):
        spark.sparkContext.setJobGroup(f"medians-{len(features)}", "")
        row = PR.exact_medians(df, features).first()
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"medians-{len(features)}")))
        assert list(row) == [float(np.median(c)) for c in df.select(features).toPandas().to_numpy().T]
    spark.sparkContext.setJobGroup("", "")
    assert jobs[1] <= jobs[0] + 2


def plain_silhouettes(x, c):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        same = (c == c[i]) & (np.arange(len(x)) != i)
        b = min(d[i, c == k].mean() for k in set(c) if k != c[i])
        a = d[i, same].mean() if same.any() else None
        s.append(0.0 if a is None or max(a, b) == 0 else (b - a) / max(a, b))
    return np.array(s)


def test_silhouettes_of_several_clusterings_equal_plain_numpy(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(90, 2))
    x[80:] = x[0]  # copies
    table = pd.DataFrame(x, columns=["x", "y"]).assign(symbol=[f"s{i}" for i in range(90)])
    names = [f"k{k}" for k in range(2, 11)]
    for k, name in enumerate(names, 2):
        table[name] = rng.integers(0, k, 90).astype("int32")
    table.loc[5, "k10"] = 99  # alone in its cluster
    table["one"] = np.int32(0)
    found = SG.point_silhouettes(spark.createDataFrame(table), [*names, "one"], ["x", "y"], block=20).toPandas().set_index("symbol").loc[table["symbol"]]
    for name in names:
        assert np.allclose(found[f"s_{name}"], plain_silhouettes(x, table[name].to_numpy()), atol=1e-12)
    assert found["s_one"].isna().all()


def test_distance_sums_equal_plain_numpy():
    rng = np.random.default_rng(8)
    x, y = rng.normal(size=(700, 4)) + 1000, rng.normal(size=(600, 4)) + 1000
    x[:50] = x[0] + rng.normal(size=(50, 4)) * 1e-7  # close together, far from the origin
    y[:300] = x[:300]  # copies
    x_member, y_member = rng.random((700, 12)) < 0.5, rng.random((600, 5)) < 0.5  # sets that split most points
    d = np.sqrt(((x[:, None] - y[None]) ** 2).sum(-1))
    to_y, to_x = SG.distance_sums(x, x_member, y, y_member)
    assert np.allclose(to_y, d @ y_member, rtol=1e-9, atol=0) and np.allclose(to_x, d.T @ x_member, rtol=1e-9, atol=0)
    copies = SG.distance_sums(x[:1].repeat(9, 0), np.ones((9, 1), bool), x[:1].repeat(5, 0), np.ones((5, 1), bool))
    assert not copies[0].any() and not copies[1].any()


def test_silhouettes_by_cluster_and_overall_measure_distances_once(spark):
    pts = planted_points(spark, n_per=8).withColumn("cluster", (F.length("symbol") % 3).cast("int"))
    plan = SG.silhouette_exact(pts)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("FlatMapGroupsInPandas") == 1


def test_choose_k_equals_plain_numpy(spark):
    pts = planted_points(spark, n_per=8)
    got = SG.choose_k(pts, max_k=5, starts=2).toPandas()
    assert list(got["k"]) == [2, 3, 4, 5] and got["best"].sum() == 1
    best = got[got["best"]].iloc[0]
    assert best["silhouette"] == got["silhouette"].max() and best["k"] == 3
    kept = SG.kmeans_segments(pts, k=3, starts=2).assignments.toPandas().set_index("symbol")["cluster"]
    table = pts.toPandas()
    assert np.isclose(best["silhouette"], plain_silhouettes(table[FEATURES].to_numpy(), kept.loc[table["symbol"]].to_numpy()).mean())
    assert SG.choose_k(pts.limit(2)).count() == 0


def test_the_sweep_assigns_points_by_the_fitted_models(spark, monkeypatch):
    plans, measure = [], SG.point_silhouettes

    def seen(points, *args):
        plans.append(points._jdf.queryExecution().optimizedPlan().toString())
        return measure(points, *args)

    monkeypatch.setattr(SG, "point_silhouettes", seen)
    assert SG.choose_k(planted_points(spark, n_per=8), max_k=3, starts=2).count() == 2
    assert len(plans) == 1 and "CASE WHEN" not in plans[0]  # no arithmetic for each centre and feature


def test_fits_that_go_on_together_equal_plain_lloyd_rounds(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 2)) + 50
    points = spark.createDataFrame(pd.DataFrame(x, columns=["x", "y"])).persist()
    starts = [x[rng.choice(300, k, replace=False)] for k in (2, 5, 3, 5)]
    starts[2][0] = 1e3  # far from every point, so it stays empty

    def plain(c):
        for rounds in range(1, 300):
            near = ((x[:, None] - c) ** 2).sum(-1).argmin(1)
            moved = np.array([x[near == j].mean(0) if (near == j).any() else c[j] for j in range(len(c))])
            if np.abs(moved - c).max() < 1e-7:
                return rounds, ((x - moved[near]) ** 2).sum(), moved
            c = moved

    spark.sparkContext.setJobGroup("lloyd", "")
    found = SG.lloyd_together(points, starts, ["x", "y"])
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("lloyd"))
    spark.sparkContext.setJobGroup("", "")
    wanted = [plain(c) for c in starts]
    for (cost, centers), (_, wanted_cost, wanted_centers) in zip(found, wanted):
        assert np.isclose(cost, wanted_cost) and np.allclose(centers, wanted_centers)
    assert jobs <= max(rounds for rounds, _, _ in wanted) + 1  # not their sum


def test_cluster_means_of_filled_values_take_one_scan(spark, small_tables_dir):
    from finpanel.plans import models as PM

    rows = [("a", 1.0, None), ("b", 3.0, 4.0), ("c", None, 8.0), ("d", 8.0, None)]
    points = spark.createDataFrame(rows, "symbol string, x double, y double")
    clusters = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1), ("z", 5)], "symbol string, cluster int")
    filled = PR.impute_mean(points, ["x", "y"]).join(clusters, "symbol").toPandas().groupby("cluster")[["x", "y"]].mean()
    got = SG.cluster_statistics(points, clusters, ["x", "y"]).toPandas().set_index("cluster").sort_index()
    assert np.allclose(got.to_numpy(), filled.to_numpy())
    for job in (PM.cluster_statistics_from_tables, PM.cluster_top_features_from_tables):
        plan = job(spark, small_tables_dir)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("statement_lines") == 1


def test_scaling_by_the_training_rows(spark):
    rows = [("train", 1.0, 5.0), ("train", 3.0, 5.0), ("test", 9.0, 7.0), ("test", None, 5.0)]
    df = spark.createDataFrame(rows, "split string, x double, y double")
    scaled, stats = C.scale_by_train(df, ["x", "y"])
    got = {(r.split, r.x, r.y) for r in scaled.collect()}
    assert got == {("train", -1.0, 0.0), ("train", 1.0, 0.0), ("test", 7.0, 0.0), ("test", None, 0.0)} or got == {
        ("train", -1.0, 0.0), ("train", 1.0, 0.0), ("test", 7.0, 2.0), ("test", None, 0.0)
    }
    assert stats.count() == 1


def test_a_document_for_every_company(spark, small_tables_dir):
    from finpanel.operators.panel import display_panel, latest_rows, trend_arrays
    from finpanel.plans.statements import company_document_from_tables, panel_of

    docs = company_document_from_tables(spark, small_tables_dir).toPandas().set_index("symbol")
    display = display_panel(panel_of(spark, small_tables_dir)).toPandas().sort_values("year")
    assert len(docs) == display["symbol"].nunique()
    for symbol, rows in display.groupby("symbol"):
        last = rows.iloc[-1]
        assert docs.loc[symbol, "year"] == last["year"] and docs.loc[symbol, "revenue"] == last["revenue"]
        assert list(docs.loc[symbol, "trend_years"]) == [str(y) for y in rows["year"]]
        assert list(docs.loc[symbol, "trend_roa"]) == list(rows["roa"])


def test_model_results_are_written(spark, small_tables_dir):
    from finpanel.plans.files import write_model_results_from_tables

    lines = write_model_results_from_tables(spark, small_tables_dir).collect()
    assert {r["cluster"] for r in lines} == {0, 1, 2} and len(lines) == 15
    assert all(r["line"].startswith(f"Cluster {r['cluster']} (") and f"#{r['rank']} " in r["line"] for r in lines)


def test_saved_model_laws_on_stored_tables(spark, small_tables_dir):
    from finpanel.plans import models as PM

    preds = PM.predict_company_type_from_tables(spark, small_tables_dir).toPandas()
    for _, r in preds.iterrows():
        probs = dict(r["probabilities"])
        assert set(probs) == {"Healthy", "Normal", "Risky"} and abs(sum(probs.values()) - 1) < 1e-9
        best = max(probs.values())
        assert r["predicted_type"] == next(k for k in ("Healthy", "Normal", "Risky") if probs[k] == best)
    trip = PM.model_round_trip_from_tables(spark, small_tables_dir).toPandas()
    assert (trip["predicted_type"] == trip["predicted_type_reloaded"]).all()
    assert (trip["p_risky"] == trip["p_risky_reloaded"]).all()


def test_segments_are_a_fixed_point_on_stored_tables(spark, small_tables_dir):
    from finpanel.plans import models as PM

    seg = PM.segment_companies_from_tables(spark, small_tables_dir).toPandas().set_index("symbol")
    pts = PM.cluster_points(spark, small_tables_dir).toPandas().set_index("symbol").loc[seg.index]
    assert sorted(seg["cluster"].unique()) == [0, 1, 2]
    means = pts.groupby(seg["cluster"])[FEATURES].mean()
    d = ((pts[FEATURES].to_numpy()[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    assert (means.index.to_numpy()[d.argmin(axis=1)] == seg["cluster"].to_numpy()).all()
    debt = means["debt_ratio"]
    assert debt.idxmax() == 2 and means.loc[0, "revenue"] >= means.loc[1, "revenue"]


def test_company_types_do_not_depend_on_layout(spark, monkeypatch):
    monkeypatch.setattr(C, "ROWS_IN_A_PART", 7)
    points = planted_points(spark).withColumn("company_type", F.when(F.col("revenue") > 2, "Healthy").when(F.col("revenue") < -2, "Normal").otherwise("Risky"))
    fill = spark.createDataFrame([tuple(0.0 for _ in FEATURES)], ", ".join(f"{f} double" for f in FEATURES))
    found = []
    for parts, shuffles in ((8, "8"), (80, "3")):
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
        model, _ = C.fit_company_type(points.repartition(parts), fill)
        rows = model.model.transform(SG.assemble(points)).select("symbol", "prediction", "probability")
        found.append(sorted((r.symbol, r.prediction, *r.probability) for r in rows.collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert found[0] == found[1]


def test_ties_go_to_the_lower_stable_id_and_rounds_must_settle(spark):
    """The point at 0 is as far from either centre."""
    rows = [(f"s{i}", *[x if f == "revenue" else 0.0 for f in FEATURES]) for i, x in enumerate([-2.0, -2.0, 0.0, 1.0, 3.0])]
    points = spark.createDataFrame(rows, "symbol string, " + ", ".join(f"{f} double" for f in FEATURES))
    at = FEATURES.index("revenue")
    centers = [np.eye(len(FEATURES))[at] * x for x in (2.0, -2.0)]
    cluster, _ = SG.nearest_center(centers)
    assert [r.c for r in points.select(cluster.alias("c")).collect()] == [1, 1, 0, 0, 0]
    with pytest.raises(RuntimeError):
        SG.lloyd_refine(points, centers, max_rounds=1)
