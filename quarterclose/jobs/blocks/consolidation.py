"""Consolidate the five stored blocks of each working folder into an income statement."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterclose.concurrency import alongside
from quarterclose.jobs.blocks.versions import drop_null_keys, get_latest_versions
from quarterclose.operators.frames import union_by_name
from quarterclose.operators.joins import skew_safe_join
from quarterclose.operators.measures import consolidate_blocks
from quarterclose.plans.calendar import default_run_date
from quarterclose.plans.chart import BLOCK_NAMES, BLOCKS, UNDERWRITING
from quarterclose.sinks.output import Output
from quarterclose.sinks.snapshots import Snapshots
from quarterclose.sources.tables import read_table


def consolidate_stored_blocks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Build each folder's income statement from its latest block versions and publish it by quarter.

    A folder is rejected and reported if a block is missing, its underwriting block is empty, or the import flagged
    one of its selected files as invalid. Each period's output contains all folders, sorted by folder and operator.
    """
    output = Output(spark, out_dir)
    folder_files = read_table(spark, data_dir, "folder_files")
    block_rows = read_table(spark, data_dir, "block_rows")
    latest_files = output.report(
        "chosen_block_files", select_latest_files(folder_files, block_rows)
    )
    rejected = validate_folders(folder_files, latest_files).filter(
        ~F.col("can_consolidate")
    )
    reasons = rejected.select(
        "folder", "missing_blocks", "empty_blocks", "broken_files"
    )
    with alongside(spark, lambda: output.report("refused_folders", reasons)):
        statements = build_folder_statements(
            block_rows, latest_files.join(rejected, "folder", "left_anti")
        )
        table_name = Snapshots(output, "consolidated_statement").table_name(
            run_date or default_run_date()
        )
        published = output.by_period_label(
            table_name, statements, ["folder", "entity_id"]
        )
    report_period_counts(output, "consolidated_folders", published)
    return published


def build_folder_statements(
    block_rows: DataFrame, source_files: DataFrame
) -> DataFrame:
    """Build each folder's statement from ``source_files``. Each file contributes only its own block's columns."""
    block_measures = [
        F.when(F.col("block") == block.name, F.col(column)).alias(measure)
        for block in BLOCKS
        for measure, column in block.stored_columns.items()
    ]
    keys = ["folder", "entity_id", "period"]
    rows = skew_safe_join(
        drop_null_keys(block_rows),
        source_files.select("file_id", "folder", "block"),
        ["file_id"],
    )
    return consolidate_blocks(rows.select(*keys, *block_measures), keys)


def report_period_counts(output: Output, name: str, statements: DataFrame) -> None:
    """Report how many rows and periods were consolidated for each folder."""
    counts = [
        F.count("*").alias("n_rows"),
        F.count_distinct("period").alias("n_periods"),
    ]
    output.report(name, statements.groupBy("folder").agg(*counts))


def consolidation_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each folder for missing or empty blocks, mixed version dates and inconsistent quarter coverage."""
    folder_files = read_table(spark, data_dir, "folder_files")
    block_rows = read_table(spark, data_dir, "block_rows")
    # A folder has at most five selected files.
    latest = get_latest_versions(folder_files).withColumn(
        "n_files", F.count("*").over(Window.partitionBy("folder"))
    )
    partial_periods = (
        block_rows.select("file_id", "trimestre")
        .dropna()
        .distinct()
        .join(latest, "file_id")
        .groupBy("folder", "n_files", "trimestre")
        .count()
        .filter(F.col("count") < F.col("n_files"))
        .groupBy("folder")
        .agg(F.sort_array(F.collect_list("trimestre")).alias("partial_periods"))
    )
    validation_results = validate_folders(
        folder_files, select_latest_files(folder_files, block_rows)
    )
    return validation_results.join(partial_periods, "folder", "left").select(
        *validation_results.drop("broken_files", "can_consolidate").columns,
        F.coalesce("partial_periods", F.array()).alias("partial_periods"),
        "can_consolidate",
    )


def select_latest_files(folder_files: DataFrame, block_rows: DataFrame) -> DataFrame:
    """Return the latest file per folder and block, with its ``n_rows`` and any import error in ``fault``."""
    row_counts = block_rows.groupBy("file_id").agg(F.count("*").alias("n_rows"))
    latest = (
        get_latest_versions(folder_files)
        .drop("recency")
        .join(row_counts, "file_id", "left")
        .fillna({"n_rows": 0})
    )
    if "fault" in folder_files.columns:
        return latest.join(folder_files.select("file_id", "fault"), "file_id")
    return latest.withColumn("fault", F.lit(None).cast("string"))


def validate_folders(folder_files: DataFrame, latest_files: DataFrame) -> DataFrame:
    """Return one row per folder indicating whether it can be consolidated, including folders with no block files."""

    def collect_blocks_where(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("block"))))

    missing_blocks = F.array_except(F.lit(sorted(BLOCK_NAMES)), F.collect_list("block"))
    empty_blocks = collect_blocks_where(F.col("n_rows") == 0)
    file_errors = F.sort_array(
        F.collect_list(F.concat("file_name", F.lit(": "), "fault"))
    )
    has_valid_files = (F.size(missing_blocks) == 0) & (F.size(file_errors) == 0)
    min_date = F.min("version_date")
    max_date = F.max("version_date")
    n_dated = F.count("version_date")
    return (
        union_by_name([folder_files.select("folder").distinct(), latest_files])
        .groupBy("folder")
        .agg(
            missing_blocks.alias("missing_blocks"),
            empty_blocks.alias("empty_blocks"),
            min_date.alias("oldest_version"),
            max_date.alias("newest_version"),
            (
                (n_dated > 0) & ((min_date != max_date) | (n_dated < F.count("block")))
            ).alias("mixed_versions"),
            file_errors.alias("broken_files"),
            (
                has_valid_files & ~F.array_contains(empty_blocks, UNDERWRITING.name)
            ).alias("can_consolidate"),
        )
    )
