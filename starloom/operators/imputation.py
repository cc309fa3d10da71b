"""Predict a value between 0 and 1 from a few categorical features."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import islice

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, exp, expr, get, greatest, least, lit

from starloom.execution import cached, observe_metrics
from starloom.sources.scratch import ScratchDirectory

# Large enough to keep coefficients of rare or unseen levels near zero, but small enough to barely bias the others.
RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class CategoricalFeature:
    """A SQL expression that maps a row to one of ``levels`` categories, indexed from 0. Null is an extra category."""

    sql: str
    levels: int

    def level(self) -> Column:
        return expr(f"coalesce(int({self.sql}), {self.levels})")


def fit_and_predict(
    df: DataFrame,
    label: Column,
    features: Mapping[str, CategoricalFeature],
    family: str,
) -> Column:
    """Fit a GLM with one coefficient per feature level, and return the prediction as a column over ``df``.

    Rows with a null ``label`` are excluded from training. ``family`` is ``binomial`` for the probability
    of a binary label, or ``gaussian`` for a score.

    The input is first aggregated to one weighted row per combination of levels, so it is scanned only
    once however many iterations the fit takes, and row order doesn't affect the result.
    """
    levels = [feature.level().alias(name) for name, feature in features.items()]
    labelled = df.select(*levels, label.cast("double").alias("label")).filter(
        "label IS NOT NULL"
    )
    train_df = labelled.groupBy(*features).agg(
        expr("avg(label) AS label"), expr("double(count(*)) AS weight")
    )
    train_df, label_metrics = observe_metrics(
        train_df, low=F.min("label"), high=F.max("label")
    )
    with ScratchDirectory(df.sparkSession) as scratch:
        train_df = scratch.store(train_df)
        if label_metrics.get["low"] == label_metrics.get["high"]:
            return lit(
                0.5 if label_metrics.get["low"] is None else label_metrics.get["low"]
            )
        predictor = _build_linear_predictor(
            _fit_glm(train_df, features, family), features
        )
    return (
        1 / (1 + exp(-predictor))
        if family == "binomial"
        else least(greatest(predictor, lit(0.0)), lit(1.0))
    )


def _fit_glm(
    train_df: DataFrame, features: Mapping[str, CategoricalFeature], family: str
) -> GeneralizedLinearRegressionModel:
    one_hot = [
        expr(
            f"concat(array_repeat(0D, {name}), array(1D), array_repeat(0D, {feature.levels} - {name}))"
        )
        for name, feature in features.items()
    ]
    dense = train_df.withColumn("dense", array_to_vector(concat(*one_hot)))
    sparse = VectorAssembler(inputCols=["dense"], outputCol="features").transform(dense)
    with cached(sparse.select("features", "label", "weight")) as encoded:
        return GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-3
        ).fit(encoded)


def _build_linear_predictor(
    model: GeneralizedLinearRegressionModel, features: Mapping[str, CategoricalFeature]
) -> Column:
    """Build the model's linear predictor as a column expression, so scoring needs no feature vectors.

    Coefficients are rounded to six decimals because the last digits depend on task completion order.
    """
    coefficients = (
        f"{coef:.6f}D" for coef in (model.intercept, *model.coefficients.toArray())
    )
    predictor = expr(next(coefficients))
    for feature in features.values():
        level_coefficients = ", ".join(islice(coefficients, feature.levels + 1))
        predictor += get(expr(f"array({level_coefficients})"), feature.level())
    return predictor
