"""Streaming upserts from the refilings feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.jobs.refilings.merge import FILING_ORDER, filter_latest_filing_lines
from quarterclose.operators.joins import skew_safe_join
from quarterclose.operators.ledger import FILING_KEY, attributed_lines
from quarterclose.sinks.keyed_table import KeyedTable
from quarterclose.sinks.output import Output
from quarterclose.sources.tables import stream_table
from quarterclose.streaming.runner import deduplicate_stream, run_available_now
from quarterclose.workspace import materialize

REFILED_ACCOUNTS_SCHEMA = """
    entity_id bigint, period string, account string, filing_id bigint, filed_at timestamp_ntz,
    n_lines bigint, movement decimal(38,2)"""


def stream_refiling_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the account totals of the latest refiling for each operator and quarter.

    Rows may be duplicated, out of order or split across batches. Additional rows of the current filing are
    added to its totals, a newer filing replaces it entirely, and an older one is ignored.
    """
    output = Output(spark, out_dir)
    table = KeyedTable(output, "refiled_accounts", REFILED_ACCOUNTS_SCHEMA, FILING_KEY)
    account_key = [*FILING_KEY, *FILING_ORDER, "account"]

    def sum_by_account(df: DataFrame) -> DataFrame:
        return df.groupBy(*account_key).agg(
            F.sum("n_lines").alias("n_lines"), F.sum("movement").alias("movement")
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = materialize(
            sum_by_account(batch_df.withColumn("n_lines", F.lit(1)))
        )
        stored_totals = skew_safe_join(
            table.read(before=batch_id),
            batch_totals.select(*FILING_KEY).distinct(),
            FILING_KEY,
            "left_semi",
        )
        table.replace(
            sum_by_account(
                filter_latest_filing_lines(batch_totals.unionByName(stored_totals))
            ),
            version=batch_id,
        )

    entries = attributed_lines(stream_table(spark, data_dir, "ledger_refilings"))
    run_available_now(
        deduplicate_stream(entries.select("entry_id", *account_key, "movement")),
        output,
        table.name,
        upsert_batch,
    )
    return table.read()
