"""Early warning: which risk level a company reaches in its next fiscal year.

A forest learns from the years whose next level is known. It sees a year's Altman terms and
how they compare with the company's earlier years, never anything of a later year.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.operators.classification import argmax_class, class_index, forest, laid_out, probabilities
from finpanel.operators.scoring import altman_terms, score_from_z
from finpanel.operators.segmentation import assemble

RISK_LEVELS = ["Low", "Moderate", "High"]
TERMS = ["x1", "x2", "x3", "x4", "x5", "z"]
INPUTS = [*TERMS, *[f"earlier_{t}" for t in TERMS], *[f"change_{t}" for t in TERMS], "earlier_years"]


def rated_years(panel: DataFrame) -> DataFrame:
    """Every scorable year of every company with its risk level, the model's inputs, and the
    level (`next_level`) and year (`next_year`) of the company's next row, where that is
    scorable too.

    Inputs beside the year's own terms are their means over the company's earlier scorable
    years and the change since the last of these. Without such years, the means are the
    year's own terms and the changes are 0.
    """
    by_year = Window.partitionBy("symbol").orderBy("year")
    earlier = by_year.rowsBetween(Window.unboundedPreceding, -1)
    rated = altman_terms(panel).select("symbol", "year", *TERMS, score_from_z(F.col("z"))[1].alias("risk_level"))

    def rounded(value: Column) -> Column:
        return F.round(value, 9)

    history = {"earlier_years": F.count("z").over(earlier).cast("double")}
    for t in TERMS:
        history[f"earlier_{t}"] = rounded(F.coalesce(F.avg(t).over(earlier), F.col(t)))
        history[f"change_{t}"] = rounded(F.col(t) - F.coalesce(F.last(t, ignorenulls=True).over(earlier), F.col(t)))
    following = F.lead("risk_level").over(by_year)
    known = F.col("risk_level").isNotNull() & following.isNotNull()
    rows = rated.select(
        "symbol",
        "year",
        "risk_level",
        F.when(known, following).alias("next_level"),
        F.when(known, F.lead("year").over(by_year)).alias("next_year"),
        F.lead("year").over(by_year).isNull().alias("is_last"),
        *[rounded(F.col(t)).alias(t) for t in TERMS],
        *[value.alias(name) for name, value in history.items()],
    )
    return rows.where("risk_level is not null")


def fit_next_level(known: DataFrame, seed: int = 42) -> RandomForestClassificationModel:
    """A forest for the next level of rows of `rated_years`. It doesn't depend on their layout."""
    levels = {"ml_attr": {"type": "nominal", "name": "label", "vals": RISK_LEVELS}}
    rows = assemble(laid_out(known.select("symbol", "year", "next_level", *INPUTS), ["symbol", "year"]), INPUTS)
    return forest(max_depth=6, seed=seed).fit(rows.withColumn("label", class_index(F.col("next_level"), RISK_LEVELS).alias("label", metadata=levels)))


def forecast_next_level(model: RandomForestClassificationModel, rows: DataFrame) -> DataFrame:
    """Rows of `rated_years` with the probability of each next level and the likeliest one."""
    scored = model.transform(assemble(rows, INPUTS))
    found = scored.select("symbol", "year", "risk_level", "next_level", *probabilities(scored, RISK_LEVELS))
    return found.withColumn("predicted_level", argmax_class(RISK_LEVELS))
