"""Batch and streaming readers for the landed input tables.

Each table is ``<name>.parquet`` in a data folder: one file, a folder of files or, for an imported ledger, a folder of
deliveries.
"""

from pyspark.sql import DataFrame, SparkSession

from quarterclose import files
from quarterclose.sources.deliveries import LINES_SCHEMA, Deliveries

LEDGER_TABLE = "ledger_lines"

# Schemas of the tables that can be read as a stream.
STREAM_SCHEMAS = {
    LEDGER_TABLE: LINES_SCHEMA,
    "ledger_refilings": """
        entry_id bigint, filing_id bigint, filed_at timestamp_ntz, archive_path string, reg_ans string,
        cd_conta_contabil string, vl_saldo_inicial string, vl_saldo_final string""",
    "ledger_archives": """
        archive_id bigint, feed string, archive_path string, fetched_at timestamp_ntz, content binary""",
    "movement_rows": """
        row_id bigint, workbook string, registro_operadora string, nome_fantasia string, modalidade string,
        trimestre string, cd_conta_contabil string, diferenca string""",
}

# Approximate input size per core of each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the glob-escaped path that Spark uses to read a table in a data folder."""
    return files.escape_glob(_table_location(data_dir, name))


def get_ledger_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    """Return the ledger deliveries in a data folder. A ledger stored as plain files has none."""
    return Deliveries(spark, _table_location(data_dir, LEDGER_TABLE))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the current snapshot of a table."""
    if (
        name == LEDGER_TABLE
        and (deliveries := get_ledger_deliveries(spark, data_dir)).exist()
    ):
        return deliveries.lines()
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of plain files as a stream that picks up new files."""
    # The file source requires a directory unless it is given a glob pattern, which can also match a single file.
    path = table_path(data_dir, name)
    pattern = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(STREAM_SCHEMAS[name])
        .options(**_stream_options(spark))
        .parquet(pattern)
    )


def stream_ledger(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Return a stream of ledger lines and its edition. On a new edition, consumers must reprocess from the start."""
    deliveries = get_ledger_deliveries(spark, data_dir)
    if deliveries.exist():
        return deliveries.stream(**_stream_options(spark)), deliveries.edition
    return stream_table(spark, data_dir, LEDGER_TABLE), 0


def _table_location(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _stream_options(spark: SparkSession) -> dict[str, int]:
    return {
        "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }
