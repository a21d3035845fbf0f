"""Extract individual income statement blocks from the archives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterclose.concurrency import alongside
from quarterclose.jobs.archives.landing import Intake
from quarterclose.operators.ledger import FILING_KEY, get_block_movements
from quarterclose.operators.measures import build_measure_aggregates
from quarterclose.plans import chart
from quarterclose.plans.calendar import default_run_date
from quarterclose.sinks.output import Output, warn_if_result_empty, compute_row_counts
from quarterclose.sinks.snapshots import Snapshots
from quarterclose.sources.decoding import RECORD, filter_by_kind
from quarterclose.sources.tables import read_table
from quarterclose.workspace import materialize


def get_block_snapshots(writer: Output, block: chart.Block) -> Snapshots:
    """Return a block's snapshot store, shared by the extract jobs and the full close."""
    return Snapshots(writer, f"blocks/{block.name}")


def extract_block(
    block: chart.Block,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    run_date: date | None,
) -> DataFrame:
    """Aggregate a block's accounts for its latest twelve quarters and write a snapshot for the run date.

    Missing and failed archives are reported and skipped. No snapshot is written if there are no movements.
    """
    writer = Output(spark, out_dir)
    run_date = run_date or default_run_date()
    intake = Intake.rolling(
        read_table(spark, data_dir, "ledger_archives"), run_date, block.accounts
    )
    decoded = materialize(intake.decode())
    with alongside(
        spark, lambda: writer.report(f"{block.name}_archives", intake.outcomes(decoded))
    ):
        movements = get_block_movements(
            filter_by_kind(decoded, RECORD), run_date, [block]
        )
        aggregated = movements.groupBy(*FILING_KEY).agg(
            *build_measure_aggregates(block.measures)
        )
        if warn_if_result_empty(block.name, movements):
            return aggregated
        snapshot = get_block_snapshots(writer, block).write(aggregated, run_date)
        writer.summary(block.name, run_date=run_date, **compute_row_counts(snapshot))
        return snapshot


def extract_underwriting_block(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Extract premiums, claims and their difference from the archives into a dated snapshot."""
    return extract_block(chart.UNDERWRITING, spark, data_dir, out_dir, run_date)


def extract_other_operating_block(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Extract other operating income and expense from the archives into a dated snapshot."""
    return extract_block(chart.OTHER_OPERATING, spark, data_dir, out_dir, run_date)


def extract_operating_adjustment_block(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Extract the adjustments between gross and operating result from the archives into a dated snapshot."""
    return extract_block(chart.OPERATING_ADJUSTMENT, spark, data_dir, out_dir, run_date)


def extract_financial_equity_block(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Extract the financial and equity results from the archives into a dated snapshot."""
    return extract_block(chart.FINANCIAL_EQUITY, spark, data_dir, out_dir, run_date)


def extract_tax_block(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Extract taxes and profit sharing from the archives into a dated snapshot."""
    return extract_block(chart.TAXES, spark, data_dir, out_dir, run_date)
