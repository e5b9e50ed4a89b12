"""Company-type and health / fraud classifiers and their evaluation tables.

Forests are `pyspark.ml` RandomForestClassifier models trained on distributed
feature rows. Splits are hash-based, so a row's split depends only on its key,
the fraction and the seed. Evaluation tables are aggregates over
(truth, prediction) pairs, not driver-side loops.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finpanel.operators.dated import apply_standardisation, column_stats
from finpanel.operators.profiles import impute_with
from finpanel.operators.segmentation import assemble
from finpanel.schema import COMPANY_TYPES, FEATURES

def label_companies(profiles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Profiled companies with a stored cluster 0 / 1 / 2, labelled Healthy /
    Normal / Risky (smallest stored cluster per symbol; others dropped)."""
    clusters = assignments.groupBy("symbol").agg(F.min("cluster").alias("cluster"))
    label = F.when(F.col("cluster") == 0, "Healthy").when(F.col("cluster") == 1, "Normal").when(F.col("cluster") == 2, "Risky")
    df = profiles.join(clusters, "symbol", "inner").withColumn("company_type", label)
    return df.where(F.col("company_type").isNotNull()).select("symbol", "company_type", *FEATURES)


def class_distribution(labelled: DataFrame, label: str = "company_type") -> DataFrame:
    """Rows per class and the balanced weight total / (classes x class rows)."""
    counts = labelled.groupBy(label).agg(F.count("*").alias("companies"))
    w = Window.partitionBy()
    total = F.sum("companies").over(w)
    classes = F.count("*").over(w)
    return counts.select(label, "companies", (total / (classes * F.col("companies"))).alias("weight"))


def split_column(key: Column, test_fraction: float, seed: int = 42) -> Column:
    """'test' or 'train' from a hash of the key and seed: repeatable for any row
    order or partitioning."""
    u = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    return F.when(u < F.lit(test_fraction), "test").otherwise("train")


def train_test_split(df: DataFrame, key: str = "symbol", test_fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return df.withColumn("split", split_column(F.col(key), test_fraction, seed))


def scale_by_train(df: DataFrame, features: list[str] = FEATURES) -> tuple[DataFrame, DataFrame]:
    """Standardise every row with mean and population std of the train rows.
    Returns (scaled rows, one-row statistics)."""
    stats = column_stats(df.where(F.col("split") == "train"), features)
    return apply_standardisation(df, stats, features).select(*df.columns), stats


def class_index(label: Column, classes: list[str]) -> Column:
    expr = None
    for i, c in enumerate(classes):
        expr = F.when(label == c, F.lit(float(i))) if expr is None else expr.when(label == c, F.lit(float(i)))
    return expr


def forest(num_trees: int = 100, max_depth: int = 10, seed: int = 42, weighted: bool = False) -> RandomForestClassifier:
    params = dict(
        featuresCol="features",
        labelCol="label",
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=1,
        featureSubsetStrategy="sqrt",
        impurity="gini",
        seed=seed,
        maxMemoryInMB=1024,
        cacheNodeIds=True,
    )
    if weighted:
        params["weightCol"] = "weight"
    return RandomForestClassifier(**params)


def probabilities(scored: DataFrame, classes: list[str]) -> list[Column]:
    """Per-class probability columns (a class absent from training gets 0)."""
    arr = vector_to_array("probability")
    return [F.coalesce(F.get(arr, i), F.lit(0.0)).alias(f"p_{c.lower()}") for i, c in enumerate(classes)]


def argmax_class(classes: list[str]) -> Column:
    """The class of the highest probability, ties to the earlier class."""
    cols = [F.col(f"p_{c.lower()}") for c in classes]
    expr = None
    for i, c in enumerate(classes):
        cond = None
        for j, other in enumerate(cols):
            if j == i:
                continue
            cmp = cols[i] >= other if j > i else cols[i] > other
            cond = cmp if cond is None else cond & cmp
        expr = F.when(cond, F.lit(c)) if expr is None else expr.when(cond, F.lit(c))
    return expr


ROWS_IN_A_PART = 50_000


def laid_out(train: DataFrame, keys: list[str]) -> DataFrame:
    """Training rows in an order and in parts that depend on nothing but the rows. Forests
    sample rows by their place, so this makes their trees independent of the input's files
    and of the number of shuffle partitions; parts grow in number with the rows."""
    parts = max(1, -(-train.count() // ROWS_IN_A_PART))
    return train.repartition(parts, keys[0]).sortWithinPartitions(*keys)


@dataclass
class TypeModel:
    model: RandomForestClassificationModel
    fill: DataFrame  # one row: training means used to fill nulls
    stats: DataFrame  # one row: train mean / std per feature
    classes: list[str]


def fit_company_type(labelled: DataFrame, fill: DataFrame, test_fraction: float = 0.1, seed: int = 42) -> tuple[TypeModel, DataFrame]:
    """Fit the balanced company-type forest on the train split. Returns the
    model and the scaled, split, labelled rows."""
    filled = impute_with(labelled, fill)
    split = train_test_split(filled, "symbol", test_fraction, seed)
    scaled, stats = scale_by_train(split)
    dist = class_distribution(scaled.where(F.col("split") == "train"))
    train = scaled.where(F.col("split") == "train").join(
        F.broadcast(dist.select("company_type", F.col("weight"))), "company_type"
    )
    # Sums of weights and values must not depend on the order of their addition: weights
    # are multiples of a power of two, whose sums are exact, and values are rounded.
    train = train.withColumns({f: F.round(f, 9) for f in FEATURES} | {"weight": F.round(F.col("weight") * 65536) / 65536})
    train = laid_out(train, ["symbol", "company_type"])
    train = assemble(train).withColumn("label", class_index(F.col("company_type"), COMPANY_TYPES))
    model = forest(seed=seed, weighted=True).fit(train)
    return TypeModel(model, fill, stats, COMPANY_TYPES), scaled


def score_company_type(tm: TypeModel, profiles: DataFrame) -> DataFrame:
    """symbol, predicted_type and p_<class> for every profiled company."""
    filled = impute_with(profiles.select("symbol", *FEATURES), tm.fill)
    scaled = apply_standardisation(filled, tm.stats, FEATURES)
    scored = tm.model.transform(assemble(scaled))
    df = scored.select("symbol", *probabilities(scored, tm.classes))
    return df.select("symbol", argmax_class(tm.classes).alias("predicted_type"), *[f"p_{c.lower()}" for c in tm.classes])


def save_type_model(tm: TypeModel, path: str) -> None:
    """Save the forest with its fill values and scaler statistics."""
    tm.model.write().overwrite().save(f"{path}/forest")
    tm.fill.write.mode("overwrite").parquet(f"{path}/fill")
    tm.stats.write.mode("overwrite").parquet(f"{path}/scaler")
    spark = tm.fill.sparkSession
    spark.createDataFrame([(json.dumps(tm.classes),)], "classes string").write.mode("overwrite").json(f"{path}/classes")


def load_type_model(spark: SparkSession, path: str) -> TypeModel:
    model = RandomForestClassificationModel.load(f"{path}/forest")
    fill = spark.read.parquet(f"{path}/fill")
    stats = spark.read.parquet(f"{path}/scaler")
    classes = json.loads(spark.read.json(f"{path}/classes").first()["classes"])
    return TypeModel(model, fill, stats, classes)


def feature_importance(model: RandomForestClassificationModel, features: list[str] = FEATURES) -> DataFrame:
    """Impurity importance per feature (normalised), ranked descending, ties by name."""
    spark = SparkSession.getActiveSession()
    imp = model.featureImportances.toArray()
    rows = sorted(((f, float(imp[i])) for i, f in enumerate(features)), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(rows)], "feature string, importance double, rank int")


def confusion_matrix(pairs: DataFrame, classes: list[str]) -> DataFrame:
    """Counts by (true_class, predicted_class) over the fixed classes, zero cells
    included. `pairs` has columns truth and prediction."""
    spark = pairs.sparkSession
    grid = spark.createDataFrame([(t, p) for t in classes for p in classes], "true_class string, predicted_class string")
    counts = pairs.groupBy(F.col("truth").alias("true_class"), F.col("prediction").alias("predicted_class")).agg(
        F.count("*").alias("companies")
    )
    return grid.join(counts, ["true_class", "predicted_class"], "left").select(
        "true_class", "predicted_class", F.coalesce(F.col("companies"), F.lit(0)).cast("bigint").alias("companies")
    )


def classification_report(pairs: DataFrame, classes: list[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro avg
    and weighted avg rows. Classes appear when present in truth or prediction.
    One aggregate gives every count in a single row; the report rows are
    column arithmetic on that row."""
    aggs = [F.count("*").alias("_total"), F.count_if(F.col("truth") == F.col("prediction")).alias("_correct")]
    for i, c in enumerate(classes):
        aggs += [
            F.count_if(F.col("truth") == c).alias(f"t{i}"),
            F.count_if(F.col("prediction") == c).alias(f"p{i}"),
            F.count_if((F.col("truth") == c) & (F.col("prediction") == c)).alias(f"tp{i}"),
        ]
    row = pairs.agg(*aggs)

    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    prec = [ratio(F.col(f"tp{i}"), F.col(f"p{i}")) for i in range(len(classes))]
    rec = [ratio(F.col(f"tp{i}"), F.col(f"t{i}")) for i in range(len(classes))]
    f1 = [ratio(F.lit(2.0) * p * r, p + r) for p, r in zip(prec, rec)]
    present = [(F.col(f"t{i}") + F.col(f"p{i}")) > 0 for i in range(len(classes))]
    n_present = sum(F.when(x, F.lit(1.0)).otherwise(F.lit(0.0)) for x in present)
    total = F.col("_total").cast("double")

    def macro(vals: list[Column]) -> Column:
        return F.try_divide(sum(F.when(x, v).otherwise(F.lit(0.0)) for x, v in zip(present, vals)), n_present)

    def weighted(vals: list[Column]) -> Column:
        s = sum(v * F.col(f"t{i}") for i, v in enumerate(vals))
        return F.coalesce(F.try_divide(s, total), F.lit(0.0))

    def entry(name, p, r, f, support, keep) -> Column:
        return F.struct(
            F.lit(name).alias("class"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            support.cast("bigint").alias("support"),
            keep.alias("_keep"),
        )

    entries = [entry(c, prec[i], rec[i], f1[i], F.col(f"t{i}"), present[i]) for i, c in enumerate(classes)]
    entries += [
        entry("accuracy", F.lit(None), F.lit(None), ratio(F.col("_correct"), F.col("_total")), F.col("_total"), F.lit(True)),
        entry("macro avg", macro(prec), macro(rec), macro(f1), F.col("_total"), F.lit(True)),
        entry("weighted avg", weighted(prec), weighted(rec), weighted(f1), F.col("_total"), F.lit(True)),
    ]
    return row.select(F.inline(F.array(*entries))).where("_keep").drop("_keep")
