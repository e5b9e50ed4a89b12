"""Segmentation, company-type classification and health / fraud models: jobs
over the stored tables.

Iterative ML (k-means restarts, forests, exact medians) re-reads its input
many times, so each job first writes its input table to the shared work folder
and reads it back: later passes scan a small written table instead of
recomputing the statement chain, and a lost executor costs one re-read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpanel.operators import classification as C
from finpanel.operators import dated as D
from finpanel.operators import forecast as FC
from finpanel.operators import news as N
from finpanel.operators import profiles as PR
from finpanel.operators import scoring as S
from finpanel.operators import segmentation as SG
from finpanel.plans.statements import panel_of
from finpanel.schema import DATED_RATIOS, FEATURES
from finpanel.session import claim_output_dir, work_dir
from finpanel.sources import tables as T


def materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path` and read it back (cuts the lineage)."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---- per-company z-scores and profiles -------------------------------------------------------


def company_zscores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z of each reported metric across the company's metrics per (block, year)."""
    return PR.company_zscores(panel_of(spark, tables_dir))


def cluster_profiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean z per model feature over all of a company's (block, year) columns."""
    return PR.cluster_profiles(panel_of(spark, tables_dir))


def classifier_profiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean z per model feature over a company's first four (block, year) columns."""
    return PR.classifier_profiles(panel_of(spark, tables_dir))


def impute_mean_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster profiles with gaps filled by the feature mean over companies."""
    return cluster_points(spark, tables_dir)


def impute_median_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster profiles with gaps filled by the exact feature median over companies."""
    out = work_dir(spark, "impute_median")
    profiles = materialise(spark, PR.cluster_profiles(panel_of(spark, tables_dir)), f"{out}/profiles")
    return PR.impute_median(profiles)


def approx_feature_medians_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch median and exact count of each profile feature."""
    return PR.approx_feature_medians(PR.cluster_profiles(panel_of(spark, tables_dir)))


def stored_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored cluster of each symbol (smallest stored value)."""
    return S.cluster_of_symbol(T.cluster_assignments(spark, tables_dir))


def stored_assignments(spark: SparkSession, tables_dir: str, profiles: DataFrame) -> DataFrame:
    """Profiled companies with a stored cluster (smallest stored value)."""
    return profiles.select("symbol").join(stored_clusters(spark, tables_dir), "symbol", "inner")


def cluster_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster profiles with gaps filled; they are written once, as means and rows are both
    needed."""
    out = work_dir(spark, "cluster_profiles")
    return PR.impute_mean(materialise(spark, PR.cluster_profiles(panel_of(spark, tables_dir)), out))


def cluster_sizes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies per stored cluster."""
    profiles = PR.cluster_profiles(panel_of(spark, tables_dir))
    return SG.cluster_sizes(stored_assignments(spark, tables_dir, profiles))


def cluster_statistics_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each (mean-imputed) profile feature per stored cluster."""
    return SG.cluster_statistics(PR.cluster_profiles(panel_of(spark, tables_dir)), stored_clusters(spark, tables_dir))


def cluster_top_features_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five features that most set each stored cluster apart, with its means."""
    return SG.cluster_top_features(PR.cluster_profiles(panel_of(spark, tables_dir)), stored_clusters(spark, tables_dir))


def pca_projection_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies and stored-cluster centroids on the first two principal components."""
    out = work_dir(spark, "pca_projection")
    points = materialise(spark, cluster_points(spark, tables_dir), f"{out}/points")
    return SG.pca_projection(points, stored_assignments(spark, tables_dir, points))


def choose_k_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inertia and silhouette for k = 2 .. 10 and the first k with the best silhouette."""
    out = work_dir(spark, "choose_k")
    points = materialise(spark, cluster_points(spark, tables_dir), f"{out}/points")
    return SG.choose_k(points)


@dataclass
class SegmentRun:
    assignments: DataFrame
    paths: dict


def run_segment_companies(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int | None = 3, starts: int = 10) -> SegmentRun:
    """Imputed profiles -> best of `starts` k-means fits -> stable ids; writes
    assignments, sizes, per-cluster means and the top-five feature report.
    Without `k`, the number of clusters with the best silhouette is used."""
    out = claim_output_dir(spark, out_dir, "segment_companies")
    points = materialise(spark, cluster_points(spark, tables_dir), f"{out}/points")
    if k is None:
        k = SG.choose_k(points, starts=starts).where("best").first()["k"]
    result = SG.kmeans_segments(points, k=k, starts=starts)
    paths = {
        "assignments": f"{out}/assignments",
        "sizes": f"{out}/sizes",
        "means": f"{out}/cluster_means",
        "top_features": f"{out}/top_features",
    }
    assignments = materialise(spark, result.assignments, paths["assignments"])
    SG.cluster_sizes(assignments).write.mode("overwrite").parquet(paths["sizes"])
    SG.cluster_statistics(points, assignments).write.mode("overwrite").parquet(paths["means"])
    SG.cluster_top_features(points, assignments).write.mode("overwrite").parquet(paths["top_features"])
    return SegmentRun(assignments, paths)


def segment_companies_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means segment of every company; writes sizes, means and the top-feature report."""
    return run_segment_companies(spark, tables_dir).assignments


def segment_companies_best_k_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means segment of every company, for the number of clusters with the best silhouette."""
    run = run_segment_companies(spark, tables_dir, k=None)
    clusters = SG.cluster_sizes(run.assignments).count()
    return run.assignments.withColumn("k", F.lit(clusters))


# ---- company-type classifier ---------------------------------------------------------------


def label_companies_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classifier profiles labelled Healthy / Normal / Risky from stored clusters."""
    profiles = PR.classifier_profiles(panel_of(spark, tables_dir))
    return C.label_companies(profiles, T.cluster_assignments(spark, tables_dir))


def class_distribution_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies per company type and the balanced class weight."""
    return C.class_distribution(label_companies_from_tables(spark, tables_dir))


def train_test_split_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable hash holdout (10%) of labelled companies."""
    return C.train_test_split(label_companies_from_tables(spark, tables_dir)).select("symbol", "split")


def scale_by_train_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled profiles standardised with the training split's statistics."""
    split = C.train_test_split(label_companies_from_tables(spark, tables_dir))
    scaled, _ = C.scale_by_train(split)
    return scaled.select("symbol", "split", "company_type", *FEATURES)


@dataclass
class TypeRun:
    predictions: DataFrame
    model_path: str
    paths: dict
    model: C.TypeModel


def run_company_type(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> TypeRun:
    """Profiles (mean-imputed) -> labels from stored clusters -> 10% holdout ->
    train-only scaling -> balanced forest; scores every profiled company and
    writes the model, holdout report, confusion matrix and importances."""
    out = claim_output_dir(spark, out_dir, "train_company_type_classifier")
    profiles = materialise(spark, PR.classifier_profiles(panel_of(spark, tables_dir)), f"{out}/profiles")
    fill = materialise(spark, PR.feature_means(profiles), f"{out}/fill_means")
    labelled = C.label_companies(profiles, T.cluster_assignments(spark, tables_dir))
    tm, scaled = C.fit_company_type(labelled, fill)
    model_path = f"{out}/model"
    C.save_type_model(tm, model_path)
    predictions = materialise(spark, C.score_company_type(tm, profiles), f"{out}/predictions")
    test = scaled.where(F.col("split") == "test").select("symbol", F.col("company_type").alias("truth"))
    pairs = test.join(predictions.select("symbol", F.col("predicted_type").alias("prediction")), "symbol")
    paths = {
        "profiles": f"{out}/profiles",
        "report": f"{out}/holdout_report",
        "confusion": f"{out}/holdout_confusion",
        "importance": f"{out}/importance",
    }
    C.classification_report(pairs, tm.classes).write.mode("overwrite").parquet(paths["report"])
    C.confusion_matrix(pairs, tm.classes).write.mode("overwrite").parquet(paths["confusion"])
    C.feature_importance(tm.model).write.mode("overwrite").parquet(paths["importance"])
    return TypeRun(predictions, model_path, paths, tm)


def train_company_type_classifier_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class probabilities of every profiled company from the company-type forest."""
    return run_company_type(spark, tables_dir).predictions.select(
        "symbol", "predicted_type", "p_healthy", "p_normal", "p_risky"
    )


def feature_importance_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of each feature in the company-type forest."""
    run = run_company_type(spark, tables_dir)
    return spark.read.parquet(run.paths["importance"])


def predict_company_type_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the saved company-type model and score every profiled company,
    giving a class-to-probability map."""
    run = run_company_type(spark, tables_dir)
    tm = C.load_type_model(spark, run.model_path)
    profiles = PR.classifier_profiles(panel_of(spark, tables_dir))
    scored = C.score_company_type(tm, profiles)
    probs = F.map_from_arrays(
        F.array(*[F.lit(c) for c in tm.classes]), F.array(*[F.col(f"p_{c.lower()}") for c in tm.classes])
    )
    return scored.select("symbol", "predicted_type", probs.alias("probabilities"))


def model_round_trip_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score with the fitted model and with the model reloaded in a new
    session; the reloaded columns must equal the original ones."""
    run = run_company_type(spark, tables_dir)
    fresh = spark.newSession()
    reloaded = C.load_type_model(fresh, run.model_path)
    profiles = fresh.read.parquet(run.paths["profiles"])
    again = C.score_company_type(reloaded, profiles).select(
        "symbol", F.col("predicted_type").alias("predicted_type_reloaded"), F.col("p_risky").alias("p_risky_reloaded")
    )
    original = run.predictions.select("symbol", "predicted_type", "p_risky")
    return original.join(again, "symbol")


# ---- health and fraud models ---------------------------------------------------------------


def clean_dated_statements_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed dated statements: parsed date and money amounts."""
    return D.clean_dated_statements(T.dated_statements(spark, tables_dir))


def dated_ratios_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six dated-statement ratios with gaps filled from neighbouring dates."""
    return D.dated_ratios(T.dated_statements(spark, tables_dir))


def news_stats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-company news sentiment statistics and first / last news time."""
    return N.news_stats(T.news_items(spark, tables_dir))


def training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.build_training_table(
        D.dated_ratios(T.dated_statements(spark, tables_dir)), N.news_stats(T.news_items(spark, tables_dir))
    )


def build_training_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled health / fraud training table, written and read back."""
    out = work_dir(spark, "build_training_table")
    return materialise(spark, training_table(spark, tables_dir), f"{out}/training")


def standardize_features_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-table features standardised over the whole table."""
    return D.standardize_features(training_table(spark, tables_dir))


def label_after_scaling_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table labelled on standardised features, written and read back."""
    out = work_dir(spark, "label_after_scaling")
    return materialise(spark, D.label_after_scaling(standardize_features_from_tables(spark, tables_dir)), f"{out}/training")


def news_sentiment_by_risk_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News coverage and mean sentiment per health risk level."""
    health = S.health_score(panel_of(spark, tables_dir))
    return S.news_sentiment_by_risk(health, N.news_stats(T.news_items(spark, tables_dir)))


HEALTH_FEATURES = DATED_RATIOS + ["news_sentiment_score_mean", "news_sentiment_score_std", "news_sentiment_score_count"]


def row_key() -> F.Column:
    """A key for a training row from its symbol, date and amounts (identical
    copies share it, so they land in the same split)."""
    return F.concat_ws("|", "symbol", F.col("date").cast("string"), *[F.col(c).cast("string") for c in D.MONEY])


@dataclass
class HealthRun:
    report: DataFrame
    paths: dict


def model_inputs(spark: SparkSession, rows: DataFrame, paths: dict) -> DataFrame:
    """Rows with their features filled and scaled by the saved statistics, as a vector."""
    filled = PR.impute_with(rows, spark.read.parquet(paths["fill"]), HEALTH_FEATURES)
    scaled = D.apply_standardisation(filled, spark.read.parquet(paths["scale"]), HEALTH_FEATURES)
    return SG.assemble(scaled, HEALTH_FEATURES)


def run_health_fraud(spark: SparkSession, tables_dir: str, out_dir: str | None = None, seed: int = 42) -> HealthRun:
    """Training table -> mean-filled, standardised features -> for is_healthy
    and is_fraud a 20% holdout forest; writes the table, both models, both
    confusion matrices and both importance tables, and returns both holdout
    classification reports."""
    out = claim_output_dir(spark, out_dir, "train_health_fraud_models")
    training = materialise(spark, training_table(spark, tables_dir), f"{out}/training")
    feats = training.select(row_key().alias("_key"), *HEALTH_FEATURES, "is_healthy", "is_fraud")
    paths = {"training": f"{out}/training", "fill": f"{out}/fill_means", "scale": f"{out}/feature_scale"}
    fill = materialise(spark, PR.feature_means(feats, HEALTH_FEATURES), paths["fill"])
    materialise(spark, D.column_stats(PR.impute_with(feats, fill, HEALTH_FEATURES), HEALTH_FEATURES), paths["scale"])
    feats = materialise(spark, model_inputs(spark, feats, paths), f"{out}/features")
    reports = []
    classes = ["0", "1"]
    for model_name, label in (("health", "is_healthy"), ("fraud", "is_fraud")):
        split = C.train_test_split(feats, "_key", 0.2, seed).withColumn("label", F.col(label).cast("double"))
        model = C.forest(seed=seed).fit(C.laid_out(split.where(F.col("split") == "train"), ["_key"]))
        model.write().overwrite().save(f"{out}/{model_name}_model")
        test = model.transform(split.where(F.col("split") == "test"))
        pairs = test.select(
            F.col(label).cast("string").alias("truth"), F.col("prediction").cast("int").cast("string").alias("prediction")
        )
        pairs = materialise(spark, pairs, f"{out}/{model_name}_pairs")
        C.confusion_matrix(pairs, classes).write.mode("overwrite").parquet(f"{out}/{model_name}_confusion")
        C.feature_importance(model, HEALTH_FEATURES).write.mode("overwrite").parquet(f"{out}/{model_name}_importance")
        reports.append(C.classification_report(pairs, classes).select(F.lit(model_name).alias("model"), "*"))
        paths[model_name] = f"{out}/{model_name}_model"
    report = reports[0].unionByName(reports[1])
    return HealthRun(report, paths)


def train_health_fraud_models_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout classification reports of the health and fraud forests."""
    return run_health_fraud(spark, tables_dir).report


def screen_companies(spark: SparkSession, rows: DataFrame, paths: dict) -> DataFrame:
    """Score training-table rows with the saved health and fraud models."""
    scored = model_inputs(spark, rows, paths)
    for name, chance in (("health", "p_healthy"), ("fraud", "p_fraud")):
        model = RandomForestClassificationModel.load(paths[name])
        scored = model.transform(scored).withColumn(chance, C.probabilities(scored, ["0", "1"])[1])
        scored = scored.drop("rawPrediction", "probability", "prediction")
    return scored.select("symbol", "date", "is_healthy", "is_fraud", "p_healthy", "p_fraud")


def screen_health_fraud_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's chance of being healthy and of fraud on its latest dated statement."""
    run = run_health_fraud(spark, tables_dir)
    latest = D.latest_dated_ratios(T.dated_statements(spark, tables_dir))
    rows = D.build_training_table(latest, N.news_stats(T.news_items(spark, tables_dir)))
    return screen_companies(spark, rows, run.paths)


# ---- rule-based truth against rule-based prediction ----------------------------------------


def rating_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truth: Altman risk level; prediction: overall rule level; companies with a truth."""
    panel = materialise(spark, panel_of(spark, tables_dir), work_dir(spark, "rated_panel"))
    truth = S.health_score(panel).where(F.col("risk_level").isNotNull()).select("symbol", F.col("risk_level").alias("truth"))
    pred = S.risk_assessment(panel).select("symbol", F.col("overall_level").alias("prediction"))
    return truth.join(pred, "symbol")


def classification_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report of the rule risk level against the Altman risk level."""
    return C.classification_report(rating_pairs(spark, tables_dir), ["Low", "Moderate", "High"])


def confusion_matrix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies by Altman risk level and rule risk level, empty cells included."""
    return C.confusion_matrix(rating_pairs(spark, tables_dir), ["Low", "Moderate", "High"])


def silhouette_score_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact silhouette of the stored clustering on the imputed profiles."""
    out = work_dir(spark, "silhouette_score")
    points = cluster_points(spark, tables_dir)
    assigned = points.join(stored_assignments(spark, tables_dir, points), "symbol")
    assigned = materialise(spark, assigned.select("symbol", "cluster", *FEATURES), f"{out}/points")
    return SG.silhouette_exact(assigned)


# ---- early warning ---------------------------------------------------------------------------


def run_forecast_risk_levels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn next year's risk level from all outcomes before the latest year that has any, and
    forecast it for the outcomes of that year and for every company's last year.

    Writes the model (`model`), the forecasts (`forecasts`) and, for the outcomes of the
    latest year, true against predicted levels (`confusion`). Without earlier outcomes
    there is nothing to learn from: no model and no rows.
    """
    out = claim_output_dir(spark, out_dir, "forecast_risk_levels")
    rated = materialise(spark, FC.rated_years(panel_of(spark, tables_dir)), f"{out}/rated_years")
    latest = rated.agg(F.max("next_year")).first()[0]
    known = rated.where(F.col("next_year") < F.lit(latest).cast("int"))
    schema = "symbol string, year int, risk_level string, next_level string, p_low double, p_moderate double, p_high double, predicted_level string"
    if known.isEmpty():
        return spark.createDataFrame([], schema)
    FC.fit_next_level(known).write().overwrite().save(f"{out}/model")
    model = RandomForestClassificationModel.load(f"{out}/model")
    asked = rated.where((F.col("next_year") == latest) | F.col("is_last"))
    forecasts = materialise(spark, FC.forecast_next_level(model, asked), f"{out}/forecasts")
    pairs = forecasts.where("next_level is not null").selectExpr("next_level truth", "predicted_level prediction")
    C.confusion_matrix(pairs, FC.RISK_LEVELS).write.mode("overwrite").json(f"{out}/confusion")
    return forecasts


def forecast_risk_levels_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk level that each company is likely to reach in its next fiscal year."""
    return run_forecast_risk_levels(spark, tables_dir)
