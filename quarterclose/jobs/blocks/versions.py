"""Identify the block and version of each file in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.functions.numbers import whole_number
from quarterclose.functions.periods import date_in_name
from quarterclose.operators.ordering import top_n_per_group
from quarterclose.plans.chart import BLOCKS
from quarterclose.sources.tables import read_table

VERSION_KEY = ["folder", "block"]


def parse_block_name(file_name: Column) -> Column:
    """Parse the block name from a file name. Return null for lock files, backups and unrelated files."""
    is_workbook = file_name.endswith(".xlsx")
    return F.coalesce(
        *[
            F.when(
                is_workbook & file_name.startswith(f"{block.file_prefix}_"), block.name
            )
            for block in BLOCKS
        ]
    )


def filter_block_files(folder_files: DataFrame) -> DataFrame:
    """Return only block files, with their ``block`` and ``version_date``."""
    name = F.col("file_name")
    return folder_files.select(
        "folder",
        parse_block_name(name).alias("block"),
        "file_id",
        name,
        date_in_name(name).alias("version_date"),
    ).filter(F.col("block").isNotNull())


def get_latest_versions(folder_files: DataFrame, n: int = 1) -> DataFrame:
    """Return the ``n`` latest files per folder and block, with their rank in ``recency``.

    Files are ordered by the date in their name, because copying a folder resets modification times.
    """
    latest_first = [F.desc_nulls_last("version_date"), "file_name", "file_id"]
    return top_n_per_group(
        filter_block_files(folder_files), VERSION_KEY, latest_first, n, "recency"
    )


def drop_null_keys(block_rows: DataFrame) -> DataFrame:
    """Add the ``entity_id`` and ``period`` key columns and drop rows where either is null."""
    keyed = block_rows.withColumns(
        {"entity_id": whole_number(F.col("reg_ans")), "period": F.col("trimestre")}
    )
    return keyed.dropna(subset=["entity_id", "period"])


def latest_block_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored version and the version count for each folder and block."""
    folder_files = read_table(spark, data_dir, "folder_files")
    version_counts = (
        filter_block_files(folder_files)
        .groupBy(*VERSION_KEY)
        .agg(F.count("*").alias("n_versions"))
    )
    return (
        get_latest_versions(folder_files)
        .drop("recency")
        .join(version_counts, VERSION_KEY)
    )
