"""End-to-end quarterly close: ingest archives, write the five block snapshots and publish the statement."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarterclose.concurrency import alongside, run_concurrently
from quarterclose.jobs.archives.extract import get_block_snapshots
from quarterclose.jobs.archives.landing import Intake
from quarterclose.operators.frames import union_by_name, empty_frame
from quarterclose.operators.ledger import FILING_KEY, get_block_movements
from quarterclose.operators.measures import (
    aggregate_blocks,
    consolidate_blocks,
    build_filing_schema,
    rows_of_block,
)
from quarterclose.plans.calendar import default_run_date
from quarterclose.plans.chart import (
    BLOCKS,
    STATEMENT_ACCOUNTS,
    STATEMENT_MEASURES,
    UNDERWRITING,
    Block,
)
from quarterclose.sinks.output import Output, warn_if_result_empty, compute_row_counts
from quarterclose.sinks.progress import ProgressTracker
from quarterclose.sinks.snapshots import Snapshots
from quarterclose.sources.decoding import RECORD, filter_by_kind
from quarterclose.sources.tables import read_table, table_path
from quarterclose.workspace import materialize


def income_statement_from_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Run the full close: ingest the archives, write the five blocks, consolidate them and publish by quarter.

    Each archive is unzipped once for all blocks. A resumed run skips the ingestion and block writes that
    already completed, provided the archives have not changed. If the underwriting block is empty, neither
    the blocks nor the statement are written.
    """
    writer, run_date = Output(spark, out_dir), run_date or default_run_date()
    progress = ProgressTracker(writer, table_path(data_dir, "ledger_archives"))
    pending_blocks = [
        b
        for b in BLOCKS
        if not progress.is_done(get_block_snapshots(writer, b).table_name(run_date))
    ]
    if pending_blocks:
        archives = read_table(spark, data_dir, "ledger_archives")
        if not write_block_snapshots(archives, pending_blocks, progress, run_date):
            return empty_frame(spark, build_filing_schema(STATEMENT_MEASURES))
    table_name = Snapshots(writer, "closed_statement").table_name(run_date)
    published = writer.by_period(
        table_name, consolidate_snapshots(writer, run_date), ["entity_id"]
    )
    writer.summary(
        "closed_statement", run_date=run_date, **compute_row_counts(published)
    )
    return published


def write_block_snapshots(
    archives: DataFrame,
    blocks: Sequence[Block],
    progress: ProgressTracker,
    run_date: date,
) -> bool:
    """Ingest the archives and write a snapshot for each block.

    Return False without writing block snapshots if the underwriting block is requested but empty. Other
    blocks are written even when empty, so that consolidation does not fall back to a stale snapshot.
    """
    writer = progress.output
    intake = Intake.rolling(archives, run_date, STATEMENT_ACCOUNTS)
    landed = progress.table(
        Snapshots(writer, "landed").table_name(run_date), intake.decode
    )
    report_name = Snapshots(writer, "reports/close_archives").table_name(run_date)
    with alongside(
        writer.spark,
        lambda: progress.table(report_name, partial(intake.outcomes, landed)),
    ):
        sums = materialize(
            aggregate_blocks(
                get_block_movements(filter_by_kind(landed, RECORD), run_date, blocks),
                blocks,
            )
        )
        if UNDERWRITING in blocks and warn_if_result_empty(
            UNDERWRITING.name, rows_of_block(sums, UNDERWRITING)
        ):
            return False

        def write_snapshot(block: Block) -> None:
            progress.table(
                get_block_snapshots(writer, block).table_name(run_date),
                partial(rows_of_block, sums, block),
            )

        run_concurrently(
            writer.spark, *[partial(write_snapshot, block) for block in blocks]
        )
        return True


def consolidate_snapshots(writer: Output, run_date: date) -> DataFrame:
    """Build the statement from each block's latest snapshot as of the run date."""
    latest = [
        get_block_snapshots(writer, block).newest(
            build_filing_schema(block.measures), run_date
        )
        for block in BLOCKS
    ]
    return consolidate_blocks(union_by_name(latest), FILING_KEY)
