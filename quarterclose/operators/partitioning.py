"""Shuffle partition sizing based on row count, so that more data means more tasks rather than larger ones."""

import math

from pyspark.sql import DataFrame

from quarterclose.session import get_limit


def estimate_num_partitions(df: DataFrame) -> int:
    """Return a partition count for a materialized table: up to about ``rowsPerTask`` rows each, at least one per core.

    The session's shuffle partition count does not scale with the input, and adaptive execution only lowers it.
    """
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(df.count() / get_limit(spark, "rowsPerTask")),
    )
