"""Write streams to tables with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.session import defaults, is_local
from quarterclose.sinks.keyed_table import KeyedTable
from quarterclose.sinks.output import Output

# Streaming state grows with the data, so store it on disk. These defaults apply unless the session overrides them.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
MIN_CLUSTER_STATE_PARTITIONS = 200

_BATCHES_PER_EDITION = 10**9


def run_available_now(
    stream: DataFrame,
    output: Output,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
    edition: int = 0,
) -> None:
    """Call ``process_batch`` with each new micro-batch and its id until all available input is processed.

    The checkpoint is stored in the output folder next to the tables, since their versions are its batch ids.
    After a restart, the unfinished batch is replayed with the same id. A new ``edition`` of the input, from which
    rows were removed, is reprocessed from the start with higher ids; see :func:`is_first_batch_of_edition`.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .option(
            "checkpointLocation",
            output.path(f"checkpoints/{name}{f'_{edition}' if edition else ''}"),
        )
        .trigger(availableNow=True)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, edition * _BATCHES_PER_EDITION + batch_id
            )
        )
    )
    with defaults(
        output.spark,
        {
            **STATE_SETTINGS,
            "spark.sql.shuffle.partitions": _num_state_partitions(output.spark),
        },
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def is_first_batch_of_edition(batch_id: int) -> bool:
    """Return whether a batch is the first of its edition, which invalidates all previously stored results."""
    return batch_id % _BATCHES_PER_EDITION == 0


def upsert_aggregate(
    aggregated_df: DataFrame,
    output: Output,
    name: str,
    key: Sequence[str],
    edition: int,
) -> DataFrame:
    """Upsert the rows of a streaming aggregation that each batch changes, and return the stored table."""
    table = KeyedTable(output, name, aggregated_df.schema, key)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write = table.load if is_first_batch_of_edition(batch_id) else table.replace
        write(batch_df, version=batch_id)

    run_available_now(aggregated_df, output, name, write_batch, edition)
    return table.read()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch in which it first arrives.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to one task, whereas an aggregation combines
    duplicates before the shuffle. The state holds each row's first and last batch timestamps, which are equal
    only while the row is new; Spark replays a batch with its original timestamp.
    """
    flagged_df = (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
    )
    return flagged_df.filter("_is_new").drop("_is_new")


def _num_state_partitions(spark: SparkSession) -> str:
    """Return the partition count: one per core locally, with headroom on a cluster, as AQE never repartitions state."""
    n_cores = spark.sparkContext.defaultParallelism
    return str(
        n_cores if is_local(spark) else max(2 * n_cores, MIN_CLUSTER_STATE_PARTITIONS)
    )
