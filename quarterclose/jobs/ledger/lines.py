"""Clean, store and read typed ledger lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarterclose.operators.ledger import (
    LINE_COLUMNS,
    get_block_movements,
    clean_lines,
    with_raw_period_columns,
)
from quarterclose.plans.calendar import default_run_date
from quarterclose.sinks.output import Output
from quarterclose.sinks.progress import ProgressTracker
from quarterclose.sources.tables import LEDGER_TABLE, read_table, table_path

CLEAN_LEDGER_TABLE = "clean_ledger_lines"
CLEAN_SCHEMA = """
    line_id bigint, entity_id bigint, period string, account string, opening decimal(20,2), closing decimal(20,2),
    movement decimal(38,2)"""


def clean_ledger_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw ledger lines into typed columns and write them partitioned by period.

    If the result is written to the data directory, downstream jobs skip parsing until the ledger changes.
    No shuffle is needed: lines are ingested archive by archive, so each task handles only a few periods.
    """
    output = Output(spark, out_dir)
    progress = (
        ProgressTracker(output, table_path(data_dir, LEDGER_TABLE)) if out_dir else None
    )
    typed_lines = clean_lines(read_table(spark, data_dir, LEDGER_TABLE)).select(
        "line_id", *LINE_COLUMNS
    )
    lines = output.table(CLEAN_LEDGER_TABLE, typed_lines, split_by=["period"])
    if progress:
        progress.mark_done(CLEAN_LEDGER_TABLE)
    return lines


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned ledger if it is up to date, otherwise the raw one. Intended for jobs that parse leniently."""
    store = Output(spark, data_dir)
    if store.is_complete(CLEAN_LEDGER_TABLE) and ProgressTracker(
        store, table_path(data_dir, LEDGER_TABLE)
    ).is_done(CLEAN_LEDGER_TABLE):
        return with_raw_period_columns(
            store.read(StructType.fromDDL(CLEAN_SCHEMA), CLEAN_LEDGER_TABLE)
        )
    return read_table(spark, data_dir, LEDGER_TABLE)


def ledger_movements(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Return the income statement's source lines: each block's accounts over its latest twelve quarters."""
    movements = get_block_movements(
        read_ledger(spark, data_dir), run_date or default_run_date()
    )
    return movements.select(
        "line_id", "block", "entity_id", "period", "account", "movement"
    )
