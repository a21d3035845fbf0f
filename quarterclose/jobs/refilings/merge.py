"""Maintain a merged ledger table in which each operator's latest filing replaces its entire quarter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.concurrency import alongside
from quarterclose.jobs.ledger.lines import read_ledger
from quarterclose.operators.joins import skew_safe_join
from quarterclose.operators.ledger import (
    FILING_KEY,
    LINE_COLUMNS,
    attributed_lines,
    clean_lines,
    has_filing_key,
)
from quarterclose.sinks.keyed_table import KeyedTable
from quarterclose.sinks.output import Output
from quarterclose.sinks.progress import ProgressTracker
from quarterclose.sources.tables import read_table, table_path
from quarterclose.workspace import materialize

LEDGER, REFILING = "ledger", "refiling"

# Refilings of one quarter supersede each other in this order.
FILING_ORDER = ["filed_at", "filing_id"]

MERGED_SCHEMA = """
    origin string, source_id bigint, filing_id bigint, entity_id bigint, period string, account string,
    opening decimal(20,2), closing decimal(20,2), movement decimal(38,2), filed_at timestamp_ntz"""


def clean_refilings(refilings: DataFrame) -> DataFrame:
    """Clean and deduplicate refiling rows, keeping those with an operator and a period."""
    return (
        attributed_lines(refilings)
        .select("entry_id", *FILING_ORDER, *LINE_COLUMNS)
        .distinct()
    )


def get_latest_filings(lines: DataFrame) -> DataFrame:
    """Return the ``filed_at`` and ``filing_id`` of the latest filing for each operator and quarter."""
    latest_filings = lines.groupBy(*FILING_KEY).agg(
        F.max(F.struct(*FILING_ORDER)).alias("newest")
    )
    return latest_filings.select(*FILING_KEY, "newest.*")


def filter_latest_filing_lines(lines: DataFrame) -> DataFrame:
    """Keep the rows of each quarter's latest filing. Uses a join because a window cannot split a skewed key."""
    return skew_safe_join(
        lines, get_latest_filings(lines), [*FILING_KEY, *FILING_ORDER], "left_semi"
    )


def get_merged_ledger_table(output: Output) -> KeyedTable:
    """Return the merged ledger table in the output directory."""
    return KeyedTable(
        output, "merged_ledger", MERGED_SCHEMA, FILING_KEY, split_by=["period"]
    )


def initialize_ledger(table: KeyedTable, raw_lines: DataFrame) -> None:
    """Run the table's initial load from the original filings."""
    lineage_columns = {
        "origin": F.lit(LEDGER),
        "source_id": F.col("line_id"),
        "filing_id": F.lit(None).cast("bigint"),
        "filed_at": F.lit(None).cast("timestamp_ntz"),
    }
    table.load(attributed_lines(raw_lines).withColumns(lineage_columns))


def apply_refilings(table: KeyedTable, refilings: DataFrame) -> None:
    """Merge a batch of raw refiling rows. Batches may be replayed, hold partial filings or arrive out of order."""
    incoming = attributed_lines(refilings).withColumns(
        {"origin": F.lit(REFILING), "source_id": F.col("entry_id")}
    )
    incoming = materialize(incoming.select(*table.schema.names))
    existing_refilings = table.read().filter(F.col("origin") == REFILING)
    matched_refilings = skew_safe_join(
        existing_refilings,
        incoming.select(*FILING_KEY).distinct(),
        FILING_KEY,
        "left_semi",
    )
    table.replace(
        filter_latest_filing_lines(incoming.unionByName(matched_refilings)).distinct()
    )


def merge_refilings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge refiled quarters into the stored ledger, and return its lines.

    The ledger is fully loaded on the first run and reloaded only if the source changes; a merge writes only the
    refiled quarters. Refiling rows without an operator or period are written to ``rejected_refilings``.
    """
    output = Output(spark, out_dir)
    table = get_merged_ledger_table(output)
    progress = ProgressTracker(output, table_path(data_dir, "ledger_lines"))
    if not progress.is_done(table.name):
        initialize_ledger(table, read_ledger(spark, data_dir))
        progress.mark_done(table.name)
    refilings = read_table(spark, data_dir, "ledger_refilings")
    rejected = (
        clean_lines(refilings).filter(~has_filing_key()).select(*refilings.columns)
    )
    with alongside(spark, lambda: output.table("rejected_refilings", rejected)):
        apply_refilings(table, refilings)
    return table.read().drop("filed_at")
