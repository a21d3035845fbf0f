"""Exact summary statistics for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterclose.functions.numbers import or_zero
from quarterclose.operators.ordering import with_running_total

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
NUM_TOP_VALUES = 5


def compute_value_distribution(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct ``value``, with its count ``n`` and cumulative count.

    ``running_total`` counts the values up to and including this one; ``group_total`` and ``value_sum`` are
    the group's count and sum. Null gets a row with a count of zero. Unlike Spark's exact ``percentile``,
    this does not hold all of a group's distinct values in one task.
    """
    counts = df.groupBy(*group_cols, "value").agg(F.count("value").alias("n"))
    return with_running_total(
        counts, group_cols, ["value"], "n", {"value_sum": F.col("value") * F.col("n")}
    )


def quantile(probability: float) -> Column:
    """Return the linearly interpolated quantile as an aggregate over :func:`compute_value_distribution` output."""
    position = (F.col("group_total") - 1) * probability
    lower = _value_at(F.floor(position))
    upper = _value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def compute_summary_stats(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the count, sum, mean, sample stddev, min, max, quartiles and top values of ``value`` per group."""
    value = F.col("value")
    n = F.col("n")
    group_size = F.col("group_total")
    mean = F.try_divide(F.col("value_sum"), group_size)
    squared_error = F.sum(n * (value - mean) * (value - mean))
    count_in_top = F.least(
        n, F.col("running_total") - group_size + NUM_TOP_VALUES
    ).cast("int")
    top_values = F.collect_list(
        F.when(count_in_top > 0, F.array_repeat(value, count_in_top))
    )
    return (
        compute_value_distribution(df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(n).alias("n_values"),
            or_zero(F.max("value_sum")).alias("total"),
            F.max(mean).alias("mean"),
            F.when(F.sum(n) > 1, F.sqrt(squared_error / (F.sum(n) - 1))).alias(
                "stddev"
            ),
            F.min(value).alias("min_value"),
            *[
                quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
            F.max(value).alias("max_value"),
            F.sort_array(F.flatten(top_values), asc=False).alias("top_values"),
        )
    )


def _value_at(position: Column) -> Column:
    return F.min(F.when(F.col("running_total") > position, F.col("value")))
