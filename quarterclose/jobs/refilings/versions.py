"""Restatement impact, filing version history and point-in-time statements."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterclose.functions.numbers import money_sum
from quarterclose.functions.text import build_in_predicate
from quarterclose.jobs.ledger.lines import read_ledger
from quarterclose.jobs.refilings.merge import (
    FILING_ORDER,
    filter_latest_filing_lines,
    get_latest_filings,
    clean_refilings,
)
from quarterclose.operators.differences import diff_sums
from quarterclose.operators.frames import union_by_name
from quarterclose.operators.joins import skew_safe_join
from quarterclose.operators.ledger import (
    FILING_KEY,
    attributed_lines,
    get_block_movements,
    clean_lines,
    is_in_periods,
    with_raw_period_columns,
)
from quarterclose.operators.measures import build_measure_aggregates
from quarterclose.operators.ordering import with_row_numbers
from quarterclose.plans.calendar import candidate_periods, default_run_timestamp
from quarterclose.plans.chart import STATEMENT_ACCOUNTS, STATEMENT_MEASURES
from quarterclose.session import get_limit
from quarterclose.sources.tables import read_table
from quarterclose.workspace import materialize


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-account differences between each operator's latest refiling and its original filing."""
    refiled_lines = materialize(
        clean_refilings(read_table(spark, data_dir, "ledger_refilings"))
    )
    versions = union_by_name(
        [attributed_lines(read_ledger(spark, data_dir)), refiled_lines]
    )
    latest_filings = get_latest_filings(refiled_lines).select(
        *FILING_KEY, F.struct(*FILING_ORDER).alias("newest")
    )
    is_refiled = F.col("entry_id").isNotNull()
    lines_to_compare = (
        skew_safe_join(versions, latest_filings, FILING_KEY)
        .filter(
            (F.col("account") != "")
            & (~is_refiled | (F.struct(*FILING_ORDER) == F.col("newest")))
        )
        .withColumn("filing_id", F.col("newest.filing_id"))
    )
    return diff_sums(
        lines_to_compare,
        [*FILING_KEY, "account", "filing_id"],
        "movement",
        is_new=is_refiled,
    )


def filing_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every filing version per operator and quarter with its validity interval (SCD Type 2)."""
    original_lines = attributed_lines(read_ledger(spark, data_dir))
    refilings = read_table(spark, data_dir, "ledger_refilings")
    versions = (
        union_by_name([original_lines, clean_refilings(refilings)])
        .groupBy(*FILING_KEY, *FILING_ORDER)
        .agg(F.count("*").alias("n_lines"), *build_measure_aggregates(["net_result"]))
    )
    refiling_counts = (
        attributed_lines(refilings)
        .groupBy(*FILING_KEY)
        .agg(F.count_distinct(*FILING_ORDER).alias("n"))
    )
    fits_single_task = refiling_counts.filter(
        F.col("n") > get_limit(spark, "rowsPerSlice")
    ).isEmpty()
    sequenced = (
        _sequence_versions_windowed(versions)
        if fits_single_task
        else _sequence_versions_distributed(versions)
    )
    return sequenced.withColumnRenamed("filed_at", "valid_from").select(
        *FILING_KEY,
        "version_no",
        "filing_id",
        "valid_from",
        "valid_to",
        "n_lines",
        "net_result"
    )


def statement_as_of_instant(
    spark: SparkSession, data_dir: str, instant: datetime | None = None
) -> DataFrame:
    """Compute a point-in-time income statement from the version of each quarter that was current at ``instant``.

    A naive ``instant`` is treated as UTC. ``filing_id`` and ``valid_from`` identify the refiling, and are null for an
    original filing. Data that landed or was filed later is ignored.
    """
    instant = instant or default_run_timestamp()
    instant = (
        instant.astimezone(UTC).replace(tzinfo=None) if instant.tzinfo else instant
    )
    cutoff = F.lit(instant.isoformat()).cast("timestamp_ntz")
    is_candidate = is_in_periods(candidate_periods(instant.date()))
    landed_lines = read_table(spark, data_dir, "ledger_lines").filter(
        is_candidate & (F.col("landed_at") <= cutoff)
    )
    refilings = read_table(spark, data_dir, "ledger_refilings").filter(
        is_candidate & (F.col("filed_at") <= cutoff)
    )

    def sum_by_account(lines: DataFrame, *version_columns: str) -> DataFrame:
        statement_lines = lines.filter(
            build_in_predicate("account", STATEMENT_ACCOUNTS)
        )
        return statement_lines.groupBy(*FILING_KEY, *version_columns, "account").agg(
            money_sum("movement").alias("movement")
        )

    refiled_lines = filter_latest_filing_lines(materialize(clean_refilings(refilings)))
    # Keep lines without an operator for now, because they also count when a block selects its quarter.
    original_sums = sum_by_account(clean_lines(landed_lines))
    not_refiled = original_sums.join(
        refiled_lines.select(*FILING_KEY).distinct(), FILING_KEY, "left_anti"
    )
    account_sums = materialize(
        union_by_name([not_refiled, sum_by_account(refiled_lines, *FILING_ORDER)])
    )
    return (
        get_block_movements(with_raw_period_columns(account_sums), instant.date())
        .groupBy(*FILING_KEY, "filing_id", F.col("filed_at").alias("valid_from"))
        .agg(*build_measure_aggregates(STATEMENT_MEASURES))
    )


def _sequence_versions_windowed(versions: DataFrame) -> DataFrame:
    """Add ``version_no`` and ``valid_to`` (the next ``filed_at``). Original filings have no timestamp and sort first."""
    version_window = Window.partitionBy(*FILING_KEY).orderBy(*FILING_ORDER)
    return versions.withColumns(
        {
            "version_no": F.row_number().over(version_window),
            "valid_to": F.lead("filed_at").over(version_window),
        }
    )


def _sequence_versions_distributed(versions: DataFrame) -> DataFrame:
    """Add ``version_no`` and ``valid_to`` via a self-join, when a quarter has too many versions for one window."""
    numbered = with_row_numbers(versions, FILING_KEY, FILING_ORDER, "place")
    next_versions = numbered.selectExpr(
        *FILING_KEY, "place - 1 AS place", "filed_at AS valid_to"
    )
    sequenced = numbered.join(next_versions, [*FILING_KEY, "place"], "left")
    return sequenced.withColumn("version_no", F.col("place").cast("int"))
