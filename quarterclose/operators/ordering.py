"""Ranks and running totals within groups that may be far too large for one task.

A window partitioned by period or workbook sends the whole group to one task. These operators instead
sort each group across many files, run a window over one aggregate row per group and file to get each
file's offset, and add that offset to the values computed within the file.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterclose.operators.joins import skew_safe_join
from quarterclose.workspace import materialize


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_cols, order_by, 1, "_rank").drop("_rank")


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add 1-based row numbers per group, or globally if ``group_cols`` is empty. The ordering must have no ties."""
    return with_stored_row_numbers(
        materialize(df.orderBy(*group_cols, *order_by)), group_cols, output_col
    )


def with_stored_row_numbers(
    df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers per group, in the storage order of a Parquet table written sorted by group."""
    indexed_df = _with_file_metadata(df, group_cols)
    file_stats = indexed_df.groupBy("_group", "_file").agg(
        F.count("*").alias("_weight"), F.min("_row").alias("_first_row")
    )
    offsets = file_stats.select(
        "_group",
        "_file",
        (_preceding_weight_sum() - F.col("_first_row") + 1).alias("_shift"),
    )
    row_number = F.col("_row") + F.col("_shift")
    return skew_safe_join(indexed_df, offsets, ["_group", "_file"]).select(
        *df.columns, row_number.alias(output_col)
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight_col: str,
    group_sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the ``running_total`` (including the current row) and ``group_total`` of ``weight_col`` per group.

    Each expression in ``group_sums`` is also summed over the whole group, at no extra cost.
    """
    group_sums = group_sums or {}
    indexed_df = _with_file_metadata(
        materialize(df.orderBy(*group_cols, *order_by)), group_cols
    )
    file_stats = indexed_df.groupBy("_group", "_file").agg(
        F.sum(weight_col).alias("_weight"),
        *[F.sum(expr).alias(name) for name, expr in group_sums.items()],
    )
    group_window = Window.partitionBy("_group")
    offsets = file_stats.select(
        "_group",
        "_file",
        _preceding_weight_sum().alias("_before"),
        F.sum("_weight").over(group_window).alias("group_total"),
        *[F.sum(name).over(group_window).alias(name) for name in group_sums],
    )
    running_window = (
        Window.partitionBy("_group", "_file")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        indexed_df.withColumn("_within", F.sum(weight_col).over(running_window))
        .join(offsets, ["_group", "_file"])
        .withColumn("running_total", F.col("_before") + F.col("_within"))
        .select(*df.columns, "running_total", "group_total", *group_sums)
    )


def _with_file_metadata(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    # Structs compare equal even when their fields are null, which makes the join key null-safe.
    return df.select(
        "*",
        (F.struct(*group_cols) if group_cols else F.lit(0)).alias("_group"),
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def _preceding_weight_sum() -> Column:
    # Spark names each file after the partition that wrote it, and partition IDs follow the sort order.
    partition_id = F.regexp_extract("_file", "^part-([0-9]+)", 1).cast("bigint")
    window = (
        Window.partitionBy("_group")
        .orderBy(partition_id, "_file")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_weight").over(window) - F.col("_weight")
