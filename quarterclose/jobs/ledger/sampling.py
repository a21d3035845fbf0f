"""Monetary-unit sampling: select lines for audit with probability proportional to their absolute movement."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterclose.functions.numbers import MONEY_TYPE, integer_divide
from quarterclose.operators.joins import skew_safe_join
from quarterclose.operators.ledger import attributed_lines
from quarterclose.operators.ordering import with_running_total
from quarterclose.sources.tables import read_table
from quarterclose.workspace import materialize

SAMPLE_POINTS = 100

# Line ids are unique, so a bucket of 2**6 ids contains at most that many lines.
BUCKET_BITS = 6


def ledger_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of each quarter's lines for manual audit, weighted by movement size."""
    return monetary_unit_sample(read_table(spark, data_dir, "ledger_lines"))


def monetary_unit_sample(
    raw: DataFrame, n_points: int = SAMPLE_POINTS, stretch_bits: int = BUCKET_BITS
) -> DataFrame:
    """Select the lines at evenly spaced sample points on each period's running total of absolute movements.

    The full ledger is never sorted or shuffled. Weights are summed per bucket of consecutive line ids, and only
    buckets containing a sample point, at most ``n_points`` per period, are processed line by line.
    """
    bucket_key = ["archive_path", "stretch"]
    raw = raw.withColumn("stretch", F.shiftright("line_id", stretch_bits))
    buckets = (
        attributed_lines(raw)
        .groupBy(*bucket_key)
        .agg(F.sum(F.abs("movement")).alias("weight"))
    )
    sampled_buckets = materialize(
        with_running_total(buckets, ["archive_path"], ["stretch"], "weight")
        .filter(_count_sample_hits(n_points) > 0)
        .select(
            *bucket_key,
            "group_total",
            (F.col("running_total") - F.col("weight")).alias("before")
        )
    )
    running_window = (
        Window.partitionBy(*bucket_key)
        .orderBy("line_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        attributed_lines(skew_safe_join(raw, sampled_buckets, bucket_key))
        .withColumn("weight", F.abs("movement"))
        .withColumn(
            "running_total",
            (F.col("before") + F.sum("weight").over(running_window)).cast(MONEY_TYPE),
        )
        .withColumn("n_hits", _count_sample_hits(n_points).cast("int"))
        .filter(F.col("n_hits") > 0)
        .select(
            "line_id",
            "period",
            "entity_id",
            "account",
            "movement",
            "running_total",
            "n_hits",
        )
    )


def _count_sample_hits(n_points: int) -> Column:
    """Count the sample points in a row's weight interval. Point k is at (2k - 1) / (2 * n_points) of the total."""
    total = F.col("group_total")

    def count_points_up_to(amount: Column) -> Column:
        return integer_divide(amount * (2 * n_points) + total, total * 2)

    interval_end = F.col("running_total")
    return F.when(
        total > 0,
        count_points_up_to(interval_end)
        - count_points_up_to(interval_end - F.col("weight")),
    )
