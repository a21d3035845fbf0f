"""Impute members' missing annual cost of care."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.functions.numbers import clamp, or_zero
from quarterclose.functions.text import trim_whitespace
from quarterclose.jobs.members.sheet import clean_members
from quarterclose.operators.joins import skew_safe_join
from quarterclose.operators.regression import fit_linear
from quarterclose.sinks.output import Output
from quarterclose.workspace import materialize

# One in every HOLDOUT_MODULUS rows with a known cost is held out for the test set.
HOLDOUT_MODULUS = 5

# Smoothing for the plan target encoding: a plan needs many more training rows than this to approach full weight.
PLAN_PRIOR_ROWS = 5

MAX_PLAUSIBLE_AGE = 110


def impute_member_cost(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict every member's annual cost from plan, age, fee, dependants and visits, and report the test error.

    Costs are skewed, so the regression is fitted on log cost. This targets the median, which
    minimizes the mean absolute error.
    """
    cost = F.col("custo_anual")
    split = (
        F.when(cost.isNull(), "missing")
        .when(F.col("row_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    features = _build_member_features()
    members = materialize(
        clean_members(spark, data_dir).select(
            "row_id",
            split.alias("row_role"),
            cost,
            F.log1p(F.greatest(cost, F.lit(0.0))).alias("log_cost"),
            F.lower(trim_whitespace(F.col("plano"))).alias("plan"),
            *[feature.alias(name) for name, feature in features.items()],
        )
    )
    is_train = F.col("row_role") == "train"
    log_cost = F.col("log_cost")
    global_aggs = [F.avg(log_cost), F.max(log_cost), F.percentile_approx(cost, 0.5)]
    mean_log_cost, max_log_cost, median_cost = (
        members.filter(is_train).agg(*map(or_zero, global_aggs)).first()
    )
    plan_effect = F.sum(log_cost - mean_log_cost) / (F.count("*") + PLAN_PRIOR_ROWS)
    plan_encodings = materialize(
        members.filter(is_train).groupBy("plan").agg(plan_effect.alias("plan_level"))
    )
    members = skew_safe_join(members, plan_encodings, ["plan"], "left").fillna(
        {"plan_level": 0.0}
    )

    predicted_log_cost = fit_linear(
        members.filter(is_train), [*features, "plan_level"], log_cost
    )
    predicted_cost = F.expm1(clamp(predicted_log_cost, 0.0, max_log_cost)).alias(
        "predicted_cost"
    )
    output = Output(spark, out_dir)
    predictions = output.table(
        "member_costs", members.select("row_id", "row_role", cost, predicted_cost)
    )
    test_metrics = predictions.filter(F.col("row_role") == "test").agg(
        F.count("*").alias("test_rows"),
        F.avg(F.abs(cost - F.col("predicted_cost"))).alias("model_mean_error"),
        F.avg(F.abs(cost - median_cost)).alias("baseline_mean_error"),
    )
    output.summary("impute_member_cost", **test_metrics.first().asDict())
    return predictions


def _build_member_features() -> dict[str, Column]:
    """Build the model features, zero-filling missing or implausible inputs and adding missing-value indicators."""
    age = F.when(F.col("idade").between(0, MAX_PLAUSIBLE_AGE), F.col("idade") / 100)
    log_inputs = {
        "fee": "mensalidade",
        "dependants": "dependentes",
        "visits": "consultas",
    }
    inputs = {
        "age": age,
        **{
            name: F.when(F.col(column) >= 0, F.log1p(column))
            for name, column in log_inputs.items()
        },
    }
    return {
        **{name: or_zero(value) for name, value in inputs.items()},
        **{
            f"lacks_{name}": value.isNull().cast("double")
            for name, value in inputs.items()
        },
        **{
            f"{name}_squared": or_zero(inputs[name] * inputs[name])
            for name in ("age", "visits")
        },
    }
