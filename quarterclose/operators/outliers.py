"""Outlier detection by iterative sigma clipping, repeated until no outliers remain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterclose.operators.frames import union_by_name
from quarterclose.operators.joins import fits_broadcast, skew_safe_join
from quarterclose.workspace import materialize


def find_sigma_clip_outliers(
    df: DataFrame, group_col: str, value_col: str, num_stddevs: float
) -> DataFrame:
    """Return the outlier rows, each with the 1-based iteration that flagged it in ``round_no``.

    Each iteration flags values more than ``num_stddevs`` sample standard deviations from the mean of the
    group's remaining inliers. Inliers always form an interval, so an iteration stores two bounds per group and
    never rewrites the input. ``df`` is read on every iteration, so it should already be materialized.
    """
    x = F.col(value_col)
    low = F.col("low")
    high = F.col("high")
    max_deviation = num_stddevs * F.stddev_samp(x)
    inliers = df.withColumns({"low": F.lit(float("-inf")), "high": F.lit(float("inf"))})
    bounds_history, can_broadcast = [], False
    while True:
        bounds = inliers.groupBy(group_col).agg(
            F.lit(len(bounds_history) + 1).alias("round_no"),
            F.greatest(F.max(low), F.avg(x) - max_deviation).alias("low"),
            F.least(F.min(high), F.avg(x) + max_deviation).alias("high"),
            F.min(x).alias("smallest"),
            F.max(x).alias("largest"),
        )
        min_value = F.col("smallest")
        max_value = F.col("largest")
        has_outliers = (min_value < max_value) & (
            (min_value < low) | (max_value > high)
        )
        bounds_history.append(materialize(bounds.filter(has_outliers)))
        if bounds_history[-1].isEmpty():
            break
        can_broadcast = can_broadcast or fits_broadcast(bounds_history[-1])
        inliers = skew_safe_join(
            df, bounds_history[-1], [group_col], "inner", can_broadcast
        ).filter(x.between(low, high))
    group_bounds = (
        union_by_name(bounds_history)
        .groupBy(group_col)
        .agg(
            F.sort_array(F.collect_list(F.struct("round_no", low, high))).alias(
                "schedule"
            ),
            F.max(low).alias("low"),
            F.min(high).alias("high"),
        )
    )
    violated_bounds = F.filter(
        "schedule", lambda interval: ~x.between(interval["low"], interval["high"])
    )
    outliers = skew_safe_join(df, group_bounds, [group_col]).filter(
        ~x.between(low, high)
    )
    return outliers.select(
        *df.columns, F.get(violated_bounds, 0)["round_no"].alias("round_no")
    )
