"""Unpack archives in a single pass and report the ingestion status of each."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.functions.numbers import account_code, or_zero
from quarterclose.functions.periods import period_of_path
from quarterclose.operators.frames import union_by_name
from quarterclose.operators.ledger import is_in_periods
from quarterclose.plans.calendar import (
    archive_path,
    candidate_periods,
    default_run_date,
)
from quarterclose.plans.chart import STATEMENT_ACCOUNTS
from quarterclose.sinks.output import Output
from quarterclose.sources.archives import (
    CELL_COLUMNS,
    SOURCE_KEY,
    current_archives,
    decode_archives,
)
from quarterclose.sources.decoding import HEADER, OUTCOME, RECORD, filter_by_kind
from quarterclose.sources.tables import read_table


@dataclass(frozen=True)
class Intake:
    """Ingestion scope of a run: the expected archives and the filter applied to their records."""

    archives: DataFrame
    periods: Sequence[str]
    is_useful: Column
    first_member_only: bool = False

    @classmethod
    def rolling(
        cls, archives: DataFrame, run_date: date, accounts: Sequence[str]
    ) -> "Intake":
        """Create an intake for the run date's candidate quarters, filtered to the given accounts."""
        account_filter = account_code(F.col("cd_conta_contabil")).isin(*accounts)
        return cls(archives, candidate_periods(run_date), account_filter)

    def decode(self) -> DataFrame:
        """Decode matching records, member headers and outcomes. Archives for other quarters are never opened."""
        latest_archives = current_archives(
            self.archives.filter(is_in_periods(self.periods))
        )
        decoded = decode_archives(latest_archives, self.first_member_only)
        return decoded.filter((F.col("kind") != RECORD) | self.is_useful).select(
            "kind",
            "archive_id",
            *SOURCE_KEY,
            "record_no",
            *CELL_COLUMNS,
            "n_records",
            "error"
        )

    def outcomes(self, decoded: DataFrame) -> DataFrame:
        """Return one row per feed and expected quarter, with its ``status`` and any ``error``."""
        paths = F.lit([archive_path(period) for period in self.periods])
        expected = (
            self.archives.select("feed")
            .distinct()
            .withColumn("archive_path", F.explode(paths))
        )
        fetches = self.archives.filter(is_in_periods(self.periods)).select(
            *SOURCE_KEY, F.lit(1).alias("fetch")
        )
        decode_stats = decoded.groupBy(*SOURCE_KEY, "error").agg(
            F.max("archive_id").alias("archive_id"),
            F.sum("n_records").alias("n_records"),
            F.count_if(F.col("kind") == HEADER).alias("n_members"),
            F.count_if(F.col("kind") == RECORD).alias("n_useful"),
        )
        status = (
            F.when(F.count("fetch") == 0, "missing")
            .when(F.count("error") > 0, "failed")
            .when(F.sum("n_members") == 0, "no_csv")
            .when(F.sum("n_useful") == 0, "no_rows")
            .otherwise("ok")
        )
        return (
            union_by_name([expected, fetches, decode_stats])
            .groupBy(
                "feed",
                period_of_path(F.col("archive_path")).alias("period"),
                "archive_path",
            )
            .agg(
                F.max("archive_id").alias("archive_id"),
                F.count("fetch").alias("n_fetches"),
                status.alias("status"),
                or_zero(F.sum("n_records")).alias("n_records"),
                or_zero(F.sum("n_useful")).alias("n_useful"),
                F.max("error").alias("error"),
            )
        )


def unpack_ledger_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the latest fetch of every quarterly archive as raw strings, all-or-nothing per archive.

    A single pass writes the records to ``unpacked/kind=record``, partitioned by period, and the headers and
    outcomes to sibling partitions. Failed archives and skipped members are listed in a report.
    """
    writer = Output(spark, out_dir)
    decoded = decode_archives(
        current_archives(read_table(spark, data_dir, "ledger_archives"))
    )
    period = F.when(F.col("kind") == RECORD, period_of_path(F.col("archive_path")))
    unpacked = writer.table(
        "unpacked", decoded.withColumn("period", period), split_by=["kind", "period"]
    )
    problem = F.when(F.col("error").isNotNull(), "failed_archive").when(
        ~_has_valid_columns(), "skipped_member"
    )
    writer.report(
        "unpack_problems",
        filter_by_kind(unpacked, HEADER, OUTCOME)
        .select(
            problem.alias("problem"),
            "archive_id",
            *SOURCE_KEY,
            "error",
            "member",
            "missing",
            "ambiguous"
        )
        .filter(F.col("problem").isNotNull()),
    )
    return filter_by_kind(unpacked, RECORD).select(
        "archive_id", "feed", "period", "member", "record_no", *CELL_COLUMNS
    )


def archive_ingest_status(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Report whether the archive for each feed and expected quarter is missing, failed, irrelevant or usable."""
    archives = read_table(spark, data_dir, "ledger_archives")
    intake = Intake.rolling(
        archives, run_date or default_run_date(), STATEMENT_ACCOUNTS
    )
    return intake.outcomes(intake.decode()).drop("error")


def archive_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each ledger file's headers map to the canonical columns, and why any file is skipped."""
    decoded = decode_archives(
        current_archives(read_table(spark, data_dir, "ledger_archives"))
    )
    member_headers = filter_by_kind(decoded, HEADER).withColumn(
        "conforms", _has_valid_columns()
    )
    return member_headers.select(
        "archive_id",
        "member",
        "headers",
        "canonical_headers",
        "missing",
        "ambiguous",
        "conforms",
    )


def _has_valid_columns() -> Column:
    return F.array_size("missing") + F.array_size("ambiguous") == 0
