"""Streaming aggregations of ledger lines. The tables are rebuilt whenever an import supersedes existing lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.functions.periods import last_day_of
from quarterclose.jobs.registry.current import with_operator_details
from quarterclose.operators.frames import union_by_name
from quarterclose.operators.ledger import (
    FILING_KEY,
    LINE_DEDUP_KEY,
    attributed_lines,
    clean_lines,
)
from quarterclose.operators.measures import build_measure_aggregates
from quarterclose.plans.chart import HEADLINE_MEASURES, STATEMENT_ACCOUNTS, UNDERWRITING
from quarterclose.sinks.keyed_table import KeyedTable
from quarterclose.sinks.output import Output
from quarterclose.sources.tables import read_table, stream_ledger
from quarterclose.streaming.runner import (
    deduplicate_stream,
    upsert_aggregate,
    run_available_now,
    is_first_batch_of_edition,
)

MODALITY_TOTALS_SCHEMA = "period string, modality string, n_lines bigint, premiums decimal(38,2), claims decimal(38,2)"


def stream_income_statement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each operator's headline measures as ledger lines arrive."""
    raw_lines, edition = stream_ledger(spark, data_dir)
    statements = (
        attributed_lines(raw_lines, STATEMENT_ACCOUNTS)
        .groupBy(*FILING_KEY)
        .agg(
            *build_measure_aggregates(HEADLINE_MEASURES),
            F.count("*").alias("n_lines"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    return upsert_aggregate(
        statements, Output(spark, out_dir), "live_statement", FILING_KEY, edition
    )


def stream_arrival_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the line count, arrival lag and number of lines without a valid operator per landing date and quarter."""
    raw_lines, edition = stream_ledger(spark, data_dir)
    arrivals = (
        clean_lines(raw_lines)
        .groupBy(F.col("landed_at").cast("date").alias("landed_date"), "period")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("entity_id").isNull()).alias("n_without_entity"),
        )
        .withColumn(
            "days_after_quarter",
            F.datediff("landed_date", last_day_of(F.col("period"))),
        )
    )
    return upsert_aggregate(
        arrivals,
        Output(spark, out_dir),
        "daily_arrivals",
        ["landed_date", "period"],
        edition,
    )


def stream_modality_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain premium and claim totals per quarter and modality, deduplicating re-sent lines."""
    output = Output(spark, out_dir)
    registry = read_table(spark, data_dir, "operator_registry")
    table = KeyedTable(
        output, "modality_totals", MODALITY_TOTALS_SCHEMA, ["period", "modality"]
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        filing_totals = (
            batch_df.withColumn("movement", F.col("closing") - F.col("opening"))
            .groupBy(*FILING_KEY)
            .agg(
                F.count("*").alias("n_lines"),
                *build_measure_aggregates(["premiums", "claims"]),
            )
        )
        previous_totals = (
            [] if is_first_batch_of_edition(batch_id) else [table.read(before=batch_id)]
        )
        partial_totals = union_by_name(
            [with_operator_details(filing_totals, registry), *previous_totals]
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("n_lines", "premiums", "claims")
        ]
        table.load(partial_totals.groupBy(*table.key).agg(*sum_exprs), version=batch_id)

    raw_lines, edition = stream_ledger(spark, data_dir)
    lines = attributed_lines(raw_lines, UNDERWRITING.accounts)
    run_available_now(
        deduplicate_stream(lines.select(*LINE_DEDUP_KEY)),
        output,
        table.name,
        update_totals,
        edition,
    )
    return table.read()
