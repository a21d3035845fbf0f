"""Historical results for every filed quarter, independent of the run date."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterclose.functions.periods import extract_quarter, extract_year
from quarterclose.jobs.ledger.lines import read_ledger
from quarterclose.operators.ledger import FILING_KEY, attributed_lines
from quarterclose.operators.measures import build_measure_aggregates
from quarterclose.plans.chart import (
    HEADLINE_MEASURES,
    STATEMENT_ACCOUNTS,
    get_required_accounts,
)

RECONCILIATION_MEASURES = (
    "simple_operating_result",
    "premium_gap",
    "claims_gap",
    "other_operating",
    "operating_adjustment",
    "operating_result",
)


def compute_headline_results(raw_lines: DataFrame) -> DataFrame:
    """Compute premiums, claims, operating result and net result for each filing with a statement account line."""
    return (
        attributed_lines(raw_lines, STATEMENT_ACCOUNTS)
        .groupBy(*FILING_KEY)
        .agg(*build_measure_aggregates(HEADLINE_MEASURES))
    )


def with_year_and_quarter(results: DataFrame) -> DataFrame:
    """Add ``year`` and ``quarter`` columns derived from ``period``."""
    return results.withColumns(
        {
            "year": extract_year(F.col("period")),
            "quarter": extract_quarter(F.col("period")),
        }
    )


def year_to_date(measure: str) -> Column:
    """Return a measure's running total by ``quarter`` per operator and ``year``. Each window has at most four rows."""
    return (
        F.sum(measure)
        .over(Window.partitionBy("entity_id", "year").orderBy("quarter"))
        .alias(f"ytd_{measure}")
    )


def statement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline results for every operator and filed quarter, with year-to-date totals."""
    results = with_year_and_quarter(
        compute_headline_results(read_ledger(spark, data_dir))
    )
    return results.select(
        *FILING_KEY,
        "year",
        "quarter",
        *HEADLINE_MEASURES,
        year_to_date("premiums"),
        year_to_date("net_result"),
    )


def operating_result_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the simple operating result with the statement's operating result, which uses different accounts."""
    lines = attributed_lines(
        read_ledger(spark, data_dir), get_required_accounts(RECONCILIATION_MEASURES)
    )
    return lines.groupBy(*FILING_KEY).agg(
        *build_measure_aggregates(RECONCILIATION_MEASURES)
    )


def account_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each filing into one column per statement account, filling missing accounts with zero."""
    lines = attributed_lines(read_ledger(spark, data_dir), STATEMENT_ACCOUNTS)
    return lines.groupBy(*FILING_KEY).agg(
        *build_measure_aggregates([f"acct_{code}" for code in STATEMENT_ACCOUNTS])
    )
