"""Incrementally refresh the statement history table as quarters are refiled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.jobs.ledger.lines import read_ledger
from quarterclose.jobs.refilings.merge import FILING_ORDER, clean_refilings
from quarterclose.jobs.statements.history import (
    compute_headline_results,
    with_year_and_quarter,
    year_to_date,
)
from quarterclose.operators.joins import skew_safe_join
from quarterclose.operators.ledger import FILING_KEY
from quarterclose.operators.measures import build_measure_aggregates
from quarterclose.operators.ordering import first_per_group
from quarterclose.plans.chart import HEADLINE_MEASURES, STATEMENT_ACCOUNTS
from quarterclose.sinks.keyed_table import KeyedTable
from quarterclose.sinks.output import Output
from quarterclose.sinks.progress import ProgressTracker
from quarterclose.sources.tables import read_table, table_path
from quarterclose.workspace import materialize

HISTORY_SCHEMA = """
    entity_id bigint, period string, filing_id bigint, premiums decimal(38,2), claims decimal(38,2),
    operating_result decimal(38,2), net_result decimal(38,2), ytd_net_result decimal(38,2)"""

_VALUE_COLUMNS = ["filing_id", *HEADLINE_MEASURES]


def refresh_statement_incrementally(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply refilings to the stored statement history, and report how many rows changed.

    The ledger is read on the first run and again only if it changes. A refiling is a full snapshot of its quarter,
    so the refresh needs only the refilings and the stored rows of the affected operators.
    """
    output = Output(spark, out_dir)
    table = KeyedTable(output, "statement_history", HISTORY_SCHEMA, FILING_KEY)
    progress = ProgressTracker(output, table_path(data_dir, "ledger_lines"))
    if not progress.is_done(table.name):
        original_results = compute_headline_results(read_ledger(spark, data_dir))
        table.load(
            _with_year_to_date(
                original_results.withColumn("filing_id", F.lit(None).cast("bigint"))
            )
        )
        progress.mark_done(table.name)
    output.summary(
        "statement_refresh",
        **refresh_history(table, read_table(spark, data_dir, "ledger_refilings"))
    )
    return table.read()


def refresh_history(table: KeyedTable, refilings: DataFrame) -> dict[str, int]:
    """Apply all refilings to date, writing only changed rows. Return the inserted, updated and deleted counts."""
    filings = (
        clean_refilings(refilings)
        .groupBy(*FILING_KEY, *FILING_ORDER)
        .agg(
            *build_measure_aggregates(HEADLINE_MEASURES),
            F.bool_or(F.col("account").isin(STATEMENT_ACCOUNTS)).alias("has_row")
        )
    )
    latest_refilings = materialize(
        first_per_group(filings, FILING_KEY, [F.desc(name) for name in FILING_ORDER])
    )
    existing = skew_safe_join(
        table.read(), latest_refilings.select("entity_id"), ["entity_id"], "left_semi"
    )
    not_refiled = existing.join(latest_refilings, FILING_KEY, "left_anti")
    refreshed = _with_year_to_date(
        not_refiled.unionByName(
            latest_refilings.filter("has_row"), allowMissingColumns=True
        )
    )

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *FILING_KEY, F.struct(*_VALUE_COLUMNS, "ytd_net_result").alias(name)
        )

    old, new = F.col("old"), F.col("new")
    joined = pack_values(existing, "old").join(
        pack_values(refreshed, "new"), FILING_KEY, "full"
    )
    changes = materialize(joined.filter(~old.eqNullSafe(new)))
    counts = changes.agg(
        F.count_if(old.isNull()).alias("inserted"),
        F.count_if(old.isNotNull() & new.isNotNull()).alias("updated"),
        F.count_if(new.isNull()).alias("deleted"),
    ).first()
    if any(counts):
        table.replace(
            changes.filter(new.isNotNull()).select(*FILING_KEY, "new.*"),
            clear=changes.filter(new.isNull()),
        )
    return counts.asDict()


def _with_year_to_date(results: DataFrame) -> DataFrame:
    return with_year_and_quarter(results).select(
        *FILING_KEY, *_VALUE_COLUMNS, year_to_date("net_result")
    )
