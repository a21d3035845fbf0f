"""Streaming ingestion of fetched archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.functions.periods import period_of_path
from quarterclose.operators.frames import union_by_name
from quarterclose.operators.ledger import clean_lines
from quarterclose.sinks.keyed_table import KeyedTable
from quarterclose.sinks.output import Output
from quarterclose.sources.archives import (
    SOURCE_KEY,
    archives_with_ids,
    decode_archives,
    newest_fetches,
)
from quarterclose.sources.decoding import OUTCOME, RECORD, filter_by_kind
from quarterclose.sources.tables import stream_table
from quarterclose.streaming.runner import run_available_now
from quarterclose.workspace import materialize

MOVEMENTS_SCHEMA = """
    feed string, period string, entity_id bigint, account string, archive_id bigint, n_records bigint,
    movement decimal(38,2)"""
FETCHES_SCHEMA = "archive_id bigint, feed string, archive_path string, fetched_at timestamp_ntz, error string"


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of account movements in which a newer fetch of an archive replaces the older one.

    ``current_fetches`` records the latest fetch for each feed and quarter, with its ``error`` if it
    failed. A failed fetch clears its quarter; an already superseded fetch is skipped without being unzipped.
    """
    output = Output(spark, out_dir)
    movements_table = KeyedTable(
        output, "archive_movements", MOVEMENTS_SCHEMA, ["feed", "period"]
    )
    fetches_table = KeyedTable(output, "current_fetches", FETCHES_SCHEMA, SOURCE_KEY)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_fetches = fetches_table.read(before=batch_id)
        new_fetches = newest_fetches(union_by_name([batch_df, stored_fetches])).join(
            stored_fetches, "archive_id", "left_anti"
        )
        # Outcomes pass through the same aggregation as the records, so each archive is unzipped once.
        totals = materialize(
            clean_lines(decode_archives(archives_with_ids(batch_df, new_fetches)))
            .groupBy(
                "kind", *fetches_table.schema.names, "period", "entity_id", "account"
            )
            .agg(F.count("*").alias("n_records"), F.sum("movement").alias("movement"))
        )
        valid_movements = filter_by_kind(totals, RECORD).filter(
            F.col("entity_id").isNotNull() & (F.col("account") != "")
        )
        outcomes = filter_by_kind(totals, OUTCOME)
        movements_table.replace(valid_movements, clear=outcomes, version=batch_id)
        fetches_table.replace(outcomes, version=batch_id)

    archives = stream_table(spark, data_dir, "ledger_archives")
    run_available_now(
        archives.filter(period_of_path(F.col("archive_path")).isNotNull()),
        output,
        movements_table.name,
        ingest_batch,
    )
    return movements_table.read()
