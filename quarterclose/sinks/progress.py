"""Progress tracking that lets an interrupted job resume without repeating completed steps."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterclose import files
from quarterclose.sinks.output import Output


class ProgressTracker:
    """Tracks which output tables are complete for the current version of an input.

    The completion marker is stored in the table's directory, so overwriting the table clears it. It holds
    a digest of the input's file listing, so it is invalidated when the input changes.
    """

    def __init__(self, output: Output, input_path: str):
        self.output = output
        listing = (
            output.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(input_path)
        )
        [digest] = listing.agg(
            F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
        ).first()
        self._source = f"{input_path} {digest}\n"

    def table(self, table_name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table, computing and writing it first unless an earlier attempt completed it."""
        if self.is_done(table_name):
            return self.output.spark.read.parquet(
                files.escape_glob(self.output.path(table_name))
            )
        written_df = self.output.table(table_name, compute())
        self.mark_done(table_name)
        return written_df

    def is_done(self, table_name: str) -> bool:
        """Return whether the table's completion marker matches the current input."""
        return (
            files.read_text(self.output.spark, self._mark(table_name)) == self._source
        )

    def mark_done(self, table_name: str) -> None:
        """Write the table's completion marker."""
        files.write_text(self.output.spark, self._mark(table_name), self._source)

    def _mark(self, table_name: str) -> str:
        return self.output.path(f"{table_name}/_MADE_FROM")
