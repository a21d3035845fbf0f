"""Data quality checks for stored blocks, which are edited manually and consolidated without validation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterclose.functions.numbers import MONEY_TYPE, or_zero
from quarterclose.jobs.blocks.versions import (
    VERSION_KEY,
    filter_block_files,
    drop_null_keys,
    get_latest_versions,
)
from quarterclose.operators.differences import diff_sums
from quarterclose.operators.joins import skew_safe_join
from quarterclose.operators.measures import linear_combination
from quarterclose.plans.chart import ACCOUNT_FORMULAS, BLOCKS, Block
from quarterclose.sources.tables import read_table


def block_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the totals that were added, removed or changed between the two latest versions of each block."""
    latest_versions = (
        get_latest_versions(read_table(spark, data_dir, "folder_files"), 2)
        .withColumn("n_files", F.count("*").over(Window.partitionBy(*VERSION_KEY)))
        .filter(F.col("n_files") == 2)
        .select("file_id", *VERSION_KEY, "recency")
    )
    totals = [
        F.when(F.col("block") == block.name, F.col(block.stored_columns[block.total]))
        for block in BLOCKS
    ]
    block_rows = skew_safe_join(
        drop_null_keys(read_table(spark, data_dir, "block_rows")),
        latest_versions,
        ["file_id"],
    )
    return diff_sums(
        block_rows.withColumn("total", or_zero(F.coalesce(*totals))),
        [*VERSION_KEY, "entity_id", "period"],
        "total",
        is_new=F.col("recency") == 1,
    )


def stored_block_formula_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find totals in any stored block version that differ from the value recomputed from their formula."""
    files = filter_block_files(read_table(spark, data_dir, "folder_files"))
    block_checks = [
        F.when(F.col("block") == block.name, F.array(*checks))
        for block in BLOCKS
        if (checks := _build_formula_checks(block))
    ]
    return (
        skew_safe_join(
            read_table(spark, data_dir, "block_rows"),
            files.select("file_id", "block"),
            ["file_id"],
        )
        .select("row_id", "file_id", "block", F.inline(F.coalesce(*block_checks)))
        .filter(F.col("stored_value") != F.col("expected_value"))
    )


def _build_formula_checks(block: Block) -> list[Column]:
    """Build a struct of stored and expected values for each formula whose result and operands the block stores."""
    stored_values = {
        measure.removeprefix("acct_"): or_zero(F.col(column))
        for measure, column in block.stored_columns.items()
    }
    return [
        F.struct(
            F.lit(block.stored_columns[measure]).alias("column_name"),
            stored_values[measure].cast(MONEY_TYPE).alias("stored_value"),
            linear_combination(operands, stored_values).alias("expected_value"),
        )
        for measure, operands in ACCOUNT_FORMULAS.items()
        if {measure, *operands} <= stored_values.keys()
    ]
