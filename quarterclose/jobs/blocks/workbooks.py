"""Consolidate each working folder's manually edited block workbooks into a statement workbook."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.concurrency import alongside
from quarterclose.functions.periods import (
    INVALID_YEAR,
    format_date_stamp,
    parse_year_and_quarter,
)
from quarterclose.functions.text import path_segment, sheet_name
from quarterclose.jobs.blocks.consolidation import (
    build_folder_statements,
    report_period_counts,
)
from quarterclose.jobs.blocks.versions import VERSION_KEY, get_latest_versions
from quarterclose.operators.joins import semi_join_without_shuffle
from quarterclose.plans.calendar import default_run_date
from quarterclose.plans.chart import BLOCK_NAMES, STATEMENT_MEASURES, UNDERWRITING
from quarterclose.plans.headers import STATEMENT_FILE_PREFIX, get_statement_headers
from quarterclose.sinks.exports import ROWS_PER_PART, in_parts
from quarterclose.sinks.file_sets import FileSets
from quarterclose.sinks.output import Output
from quarterclose.sinks.snapshots import Snapshots
from quarterclose.sinks.workbooks import build_workbooks
from quarterclose.sources.block_workbooks import (
    validate_block_files,
    decode_block_workbooks,
)
from quarterclose.sources.decoding import RECORD, filter_by_kind
from quarterclose.sources.tables import read_table
from quarterclose.workspace import materialize


def consolidate_block_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Consolidate each folder's latest block workbooks into a dated statement workbook with one sheet per period.

    Only the five selected files per folder are opened. A folder is rejected, and reported with block, file and
    reason, if a block is missing, a selected file is invalid or its underwriting block is empty.
    """
    output = Output(spark, out_dir)
    run_date = run_date or default_run_date()
    folder_files = read_table(spark, data_dir, "folder_files")
    latest_files = materialize(get_latest_versions(folder_files).drop("recency"))
    workbooks = semi_join_without_shuffle(
        read_table(spark, data_dir, "block_workbooks"), latest_files, "file_id"
    )
    decoded = materialize(decode_block_workbooks(workbooks))
    selected = output.report(
        "chosen_block_workbooks", validate_block_files(latest_files, decoded)
    )
    rejected = output.report(
        "refused_workbook_folders", get_rejected_blocks(folder_files, selected)
    )

    statements = build_folder_statements(
        filter_by_kind(decoded, RECORD), selected.join(rejected, "folder", "left_anti")
    )
    statements = Snapshots(output, "workbook_statement").write(statements, run_date)
    with alongside(
        spark,
        lambda: report_period_counts(
            output, "consolidated_workbook_folders", statements
        ),
    ):
        statement_workbooks = build_statement_workbooks(
            statements, run_date, rows_per_part
        )
        FileSets(output, "consolidated_workbooks", run_date).publish(
            statement_workbooks
        )
    return statements


def get_rejected_blocks(folder_files: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one row per block that prevents its folder's consolidation, with ``file_name`` and ``reason``."""
    expected = (
        folder_files.select("folder")
        .distinct()
        .withColumn("block", F.explode(F.lit(BLOCK_NAMES)))
    )
    is_empty = (F.col("block") == UNDERWRITING.name) & (F.col("n_rows") == 0)
    reason = F.coalesce(
        F.when(F.col("file_id").isNull(), "missing"),
        "fault",
        F.when(is_empty, "has no values"),
    )
    validated = expected.join(selected, VERSION_KEY, "left").select(
        *VERSION_KEY, "file_name", reason.alias("reason")
    )
    return validated.dropna(subset="reason")


def build_statement_workbooks(
    statements: DataFrame, run_date: date, rows_per_part: int
) -> DataFrame:
    """Build one workbook per folder, latest period first. Large workbooks are split into numbered files."""
    suffix = F.when(F.col("part") > 1, F.format_string("_%d", "part")).otherwise("")
    file_name = F.format_string(
        f"%s/{STATEMENT_FILE_PREFIX}%s%s.xlsx",
        path_segment(F.col("folder")),
        format_date_stamp(F.lit(run_date)),
        suffix,
    )
    # Sheet names cannot start or end with an apostrophe.
    sheet_cols = {
        "tab": F.col("period"),
        "sheet_name": F.regexp_replace(sheet_name(F.col("period")), r"^'|'\z", "_"),
    }
    rows = in_parts(statements, "folder", rows_per_part).withColumns(
        {"file_name": file_name, **sheet_cols}
    )
    year, quarter = parse_year_and_quarter(F.col("period"))
    sort_order = [
        year == INVALID_YEAR,
        year.desc(),
        quarter.desc(),
        "period",
        "entity_id",
    ]
    return build_workbooks(
        rows, get_statement_headers(["entity_id", *STATEMENT_MEASURES]), sort_order
    )
