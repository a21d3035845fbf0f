"""Linear models fitted with MLlib on the full training set and scored as plain column expressions."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small ridge penalty keeps the fit well-defined under constant features, collinearity or perfect separation.
RIDGE_PENALTY = 1e-3

# Floating-point sums vary in their last digits with the partitioning. Rounding makes scores reproducible.
_COEFFICIENT_DIGITS = 6


def fit_linear(train: DataFrame, features: Sequence[str], label: Column) -> Column:
    """Fit a least-squares model on non-null features and return its prediction, or 0 if ``train`` is empty."""
    return _fit_glm(train, features, label, "gaussian")


def fit_logistic_regression(
    train: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit a logistic model on non-null features and return its predicted probability, or 0.5 if ``train`` is empty."""
    return 1 / (1 + F.exp(-_fit_glm(train, features, label, "binomial")))


def quarter_indicators(quarter_index: Column) -> dict[str, Column]:
    """Return dummy variables for the calendar quarter, with Q1 as the baseline."""
    return {
        f"is_quarter_{quarter}": (quarter_index % 4 == quarter - 1).cast("double")
        for quarter in (2, 3, 4)
    }


def _fit_glm(
    train: DataFrame, features: Sequence[str], label: Column, family: str
) -> Column:
    labelled_df = train.select(*features, label.cast("double").alias("label"))
    n, min_label, max_label = labelled_df.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if n == 0:
        return F.lit(0.0)
    if min_label == max_label:
        return F.lit(
            min_label
            if family == "gaussian"
            else math.log((n * min_label + 1) / (n * (1 - min_label) + 1))
        )
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled_df)
    model = GeneralizedLinearRegression(
        family=family, regParam=RIDGE_PENALTY, tol=1e-4
    ).fit(assembled_df)
    weights = [
        round(float(weight), _COEFFICIENT_DIGITS) for weight in model.coefficients
    ]
    intercept = F.lit(round(model.intercept, _COEFFICIENT_DIGITS))
    return sum(
        (F.col(name) * weight for name, weight in zip(features, weights)), intercept
    )
