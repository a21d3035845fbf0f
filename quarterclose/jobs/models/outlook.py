"""One-quarter-ahead forecasts of claims and net losses.

The latest quarter is held out as the test set. Features use only earlier quarters' amounts, so the test
set's amounts cannot leak into a model or its inputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quarterclose.functions.numbers import clamp, or_zero, safe_ratio
from quarterclose.jobs.market.trends import load_indexed_results
from quarterclose.operators.ledger import FILING_KEY
from quarterclose.operators.regression import (
    fit_linear,
    fit_logistic_regression,
    quarter_indicators,
)
from quarterclose.sinks.output import Output
from quarterclose.workspace import materialize

# Changes in log claims are clipped to this magnitude so that a filing error cannot dominate the fit.
MAX_LOG_CHANGE = 0.5

# Net margins are clipped to this magnitude so that one misparsed amount cannot dominate an operator's history.
MARGIN_LIMIT = 0.3


def forecast_claims(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each operator's claims in the latest quarter from earlier ones, and report the median error.

    The forecast starts from the median of the operator's previous four quarters. A regression over all
    operators adjusts it for seasonality, the previous quarter and the operator's long-run loss ratio.
    """
    log_claims = F.log("claims")
    log_premiums = F.log("premiums")
    level = _median(log_claims, _trailing_quarters_window(4))
    expected_log_claims = _median(log_premiums, _trailing_quarters_window(3)) + _median(
        log_claims - log_premiums, _trailing_quarters_window()
    )

    def deviation_from_level(log_amount: Column) -> Column:
        return or_zero(
            clamp(log_amount - F.col("level"), -MAX_LOG_CHANGE, MAX_LOG_CHANGE)
        )

    history_columns = {
        "previous_claims": F.max("claims").over(_trailing_quarters_window(1)),
        "level": level,
        "usual": expected_log_claims,
    }
    features = {
        "latest_gap": deviation_from_level(F.log("previous_claims")),
        "usual_gap": deviation_from_level(F.col("usual")),
        **quarter_indicators(F.col("quarter_index")),
    }
    train_df, test_df = _split_train_test(
        load_indexed_results(spark, data_dir)
        .withColumns(history_columns)
        .withColumns(features)
    )
    has_claims = (F.col("claims") > 0) & (F.col("previous_claims") > 0)
    correction = fit_linear(
        train_df.filter(has_claims), features, deviation_from_level(log_claims)
    )
    forecasts_df = test_df.filter(has_claims).select(
        *FILING_KEY,
        "previous_claims",
        F.col("claims").alias("actual_claims"),
        F.exp(F.col("level") + correction).alias("predicted_claims"),
    )
    output = Output(spark, out_dir)
    forecasts_df = output.table("claims_forecast", forecasts_df)

    def median_relative_error(forecast_col: str) -> Column:
        return F.percentile_approx(
            F.abs(F.col(forecast_col).cast("double") / F.col("actual_claims") - 1), 0.5
        )

    metrics_df = forecasts_df.agg(
        F.count("*").alias("rows"),
        median_relative_error("predicted_claims").alias("model_median_error"),
        median_relative_error("previous_claims").alias("baseline_median_error"),
    )
    output.summary("forecast_claims", **metrics_df.first().asDict())
    return forecasts_df


def predict_net_loss(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each operator's probability of a net loss in the latest quarter from earlier quarters.

    Fits a logistic regression on the operator's past margins, its share of loss-making quarters and
    seasonality. Its Brier score is reported alongside a baseline that always predicts the base rate.
    """
    is_loss = F.col("net_result") < 0
    margin = clamp(
        safe_ratio(F.col("net_result"), F.col("premiums")), -MARGIN_LIMIT, MARGIN_LIMIT
    )
    features = {
        "usual_margin": or_zero(_median(F.col("margin"), _trailing_quarters_window())),
        "recent_margin": or_zero(F.avg("margin").over(_trailing_quarters_window(4))),
        "latest_margin": or_zero(F.max("margin").over(_trailing_quarters_window(1))),
        "loss_share": (F.count_if(is_loss).over(_trailing_quarters_window()) + 0.5)
        / (F.count("*").over(_trailing_quarters_window()) + 1),
        **quarter_indicators(F.col("quarter_index")),
    }
    results_df = load_indexed_results(spark, data_dir).withColumns(
        {"margin": margin, "actual_loss": is_loss}
    )
    previous_loss = F.bool_or("actual_loss").over(_trailing_quarters_window(1))
    train_df, test_df = _split_train_test(
        results_df.withColumns({**features, "previous_loss": previous_loss})
    )
    has_previous_filing = F.col("previous_loss").isNotNull()
    probability = fit_logistic_regression(
        train_df.filter(has_previous_filing), features, F.col("actual_loss")
    )
    predictions_df = test_df.filter(has_previous_filing).select(
        *FILING_KEY,
        "previous_loss",
        "actual_loss",
        probability.alias("loss_probability"),
    )
    output = Output(spark, out_dir)
    predictions_df = output.table("loss_warnings", predictions_df)

    label = F.col("actual_loss").cast("double")
    metrics_df = predictions_df.withColumn(
        "base_rate", train_df.agg(F.avg(label)).scalar()
    ).agg(
        F.count("*").alias("rows"),
        F.avg(F.pow(F.col("loss_probability") - label, 2)).alias("model_brier_score"),
        F.avg(F.pow(F.col("base_rate") - label, 2)).alias("baseline_brier_score"),
    )
    output.summary("predict_net_loss", **metrics_df.first().asDict())
    return predictions_df


def _split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (all earlier quarters) and a test set (the latest quarter)."""
    materialized_df = materialize(df)
    latest_quarter = F.lit(materialized_df.agg(F.max("quarter_index")).first()[0])
    return materialized_df.filter(
        F.col("quarter_index") < latest_quarter
    ), materialized_df.filter(F.col("quarter_index") == latest_quarter)


def _trailing_quarters_window(n: int | None = None) -> WindowSpec:
    """Return a per-operator window over the ``n`` preceding calendar quarters, or all of them by default."""
    start = Window.unboundedPreceding if n is None else -n
    return (
        Window.partitionBy("entity_id").orderBy("quarter_index").rangeBetween(start, -1)
    )


def _median(value: Column, window: WindowSpec) -> Column:
    return F.percentile(value, 0.5).over(window)
