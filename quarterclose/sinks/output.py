"""Write tables and reports to a job's output directory."""

import json
import logging
import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterclose import files
from quarterclose.functions.text import path_segment
from quarterclose.operators.frames import column_named
from quarterclose.operators.joins import semi_join_without_shuffle
from quarterclose.session import defaults
from quarterclose.workspace import materialize, new_scratch_dir

logger = logging.getLogger(__name__)

# Overwrite the whole table and write a _SUCCESS marker on completion, regardless of cluster defaults.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# With one open file per output partition, a task streams its rows instead of sorting them by partition first.
# A task falls back to sorting its remaining rows only once it reaches this many partitions.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
# That setting is session-wide, so partitioned writes hold a lock to keep it from leaking into a sorted write.
_PARTITIONED_WRITE_LOCK = threading.Lock()


class Output:
    """Writes named tables under one directory and returns DataFrames that read them back.

    Writing to an existing name overwrites only that table, and data written to the directory by other tools
    is never overwritten. If ``folder`` is omitted, a new scratch directory on the cluster's shared storage is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_scratch_dir(spark)
        self._is_shared = bool(folder)
        self._claiming = threading.Lock()

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}"

    def claim(self, name: str) -> str:
        """Reserve and return a table's path. Raise if its top-level directory was created outside this library."""
        top_dir = name.partition("/")[0]
        marker_path = self.path(f"_WRITES_{top_dir}")
        with self._claiming:
            if self._is_shared and not files.exists(self.spark, marker_path):
                if files.exists(self.spark, self.path(top_dir)):
                    raise FileExistsError(
                        f"{self.path(top_dir)} was not written by quarterclose, so it is left alone."
                    )
                files.write_text(self.spark, marker_path, "")
        return self.path(name)

    def is_complete(self, name: str) -> bool:
        """Return whether the named table has a ``_SUCCESS`` marker."""
        return files.exists(self.spark, self.path(f"{name}/_SUCCESS"))

    def read(
        self, schema: StructType, *names: str, base_table: str | None = None
    ) -> DataFrame:
        """Read stored tables. For partitions of ``base_table``, partition columns are derived from the paths."""
        reader = self.spark.read.schema(schema)
        if base_table is not None:
            reader = reader.option("basePath", self.path(base_table))
        df = reader.parquet(*[files.escape_glob(self.path(name)) for name in names])
        return (
            df
            if df.columns == schema.names
            else df.select(*map(column_named, schema.names))
        )

    def table(
        self,
        name: str,
        df: DataFrame,
        split_by: Sequence[str] = (),
        is_sorted: bool = False,
    ) -> DataFrame:
        """Write a Parquet table partitioned by the ``split_by`` columns.

        Set ``is_sorted`` if ``df`` is sorted by those columns first: each task then writes one file at a time
        and preserves the row order.
        """
        writer = df.write.mode("overwrite").options(**_WRITE_OPTIONS)
        if split_by:
            with _PARTITIONED_WRITE_LOCK, defaults(
                df.sparkSession, {} if is_sorted else _CONCURRENT_WRITER_SETTINGS
            ):
                writer.partitionBy(*split_by).parquet(self.claim(name))
        else:
            writer.parquet(self.claim(name))
        return self.read(df.schema, name)

    def append_new(self, name: str, df: DataFrame, key_col: str) -> DataFrame:
        """Append rows whose unique ``key_col`` is new and return the full table. A rerun completes a partial append."""
        path = self.claim(name)
        if not files.exists(self.spark, path):
            return self.table(name, df)
        new_keys = materialize(
            df.select(key_col).join(self.read(df.schema, name), key_col, "left_anti")
        )
        if not new_keys.isEmpty():
            semi_join_without_shuffle(df, new_keys, key_col).write.mode(
                "append"
            ).parquet(path)
        return self.read(df.schema, name)

    def by_period(
        self, name: str, df: DataFrame, order_by: Sequence[Column | str]
    ) -> DataFrame:
        """Write one sorted partition per period. Periods must be well-formed; the data files omit that column.

        The sort spreads a large period across many tasks; file name order matches the sort order.
        """
        return self.table(name, df.orderBy("period", *order_by), ["period"], True)

    def by_period_label(
        self, name: str, df: DataFrame, order_by: Sequence[Column | str]
    ) -> DataFrame:
        """Like :meth:`by_period`, but for manually entered labels that may be null, empty or not path-safe."""
        labelled_df = df.withColumn("sheet", path_segment(F.col("period")))
        return self.table(
            name, labelled_df.orderBy("sheet", *order_by), ["sheet"], True
        ).drop("sheet")

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a diagnostic table, such as a list of rejected files, under ``reports``."""
        return self.table(f"reports/{name}", df)

    def summary(self, name: str, **metrics: object) -> None:
        """Log a run's summary metrics and save them to ``reports/<name>.json``."""
        metrics_json = json.dumps(metrics, default=str, ensure_ascii=False)
        logger.info("%s: %s", name, metrics_json)
        files.write_text(
            self.spark, self.claim(f"reports/{name}.json"), metrics_json + "\n"
        )


def warn_if_empty(df: DataFrame, message: str) -> bool:
    """Return whether ``df`` is empty, logging ``message`` as a warning if so."""
    is_empty = df.isEmpty()
    if is_empty:
        logger.warning("%s", message)
    return is_empty


def warn_if_result_empty(name: str, df: DataFrame) -> bool:
    """Return whether the named result is empty, logging a warning if so."""
    return warn_if_empty(df, f"{name}: there are no rows, so nothing is written")


def compute_row_counts(df: DataFrame) -> dict[str, int]:
    """Count the rows, distinct operators and distinct periods in a result."""
    counts = df.agg(
        F.count("*").alias("rows"),
        F.count_distinct("entity_id").alias("operators"),
        F.count_distinct("period").alias("periods"),
    )
    return counts.first().asDict()
