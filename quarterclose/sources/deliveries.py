"""An append-only ledger table in which a newer fetch supersedes the lines of the older one.

Each delivery is a new folder with its ``lines``, the ``fetches`` that it landed and those that it ``superseded``.
It is committed once its marker file is written. Nothing is ever rewritten, so the cost of an import is proportional
to the data it adds, and an interrupted import leaves the ledger unchanged. Assumes a single writer at a time.
"""

import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose import files
from quarterclose.operators.frames import empty_frame
from quarterclose.operators.joins import fits_broadcast

LINES_SCHEMA = """
    line_id bigint, archive_path string, data_ref string, reg_ans string, cd_conta_contabil string,
    descricao string, vl_saldo_inicial string, vl_saldo_final string, landed_at timestamp_ntz"""

_LANDED_SCHEMA = f"{LINES_SCHEMA}, archive_id bigint"
_LAYOUT_MARKER = "_DELIVERIES"
_DELIVERY_MARKER = "_EDITION"
_DELIVERY_FOLDER = re.compile("delivery_[0-9]{6}")


class Deliveries:
    """A snapshot of the deliveries in a table's folder, taken on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def exist(self) -> bool:
        """Return whether the folder holds deliveries rather than plain files."""
        return files.exists(self.spark, f"{self.folder}/{_LAYOUT_MARKER}")

    @property
    def edition(self) -> int:
        """The number of deliveries that superseded earlier fetches. Within an edition, lines are only appended."""
        return max(self._editions.values(), default=0)

    def fetches(self) -> DataFrame:
        """Return the ``archive_id`` of every landed fetch, including superseded ones."""
        return self._read("fetches")

    def superseded(self) -> DataFrame:
        """Return the ``archive_id`` of every landed fetch that has been superseded."""
        return self._read("superseded")

    def all_lines(self) -> DataFrame:
        """Return the lines of all landed fetches, including superseded ones, with their ``archive_id``."""
        return self._read("lines", _LANDED_SCHEMA)

    def lines(self) -> DataFrame:
        """Return the current lines, excluding those of superseded fetches."""
        return self._in_force(self.all_lines())

    def stream(self, **options: object) -> DataFrame:
        """Return the current lines as a stream. Its checkpoint is valid for one edition only."""
        pattern = (
            f"{files.escape_glob(self.folder)}/{{{','.join(self._editions)}}}/lines"
        )
        return self._in_force(
            self.spark.readStream.schema(_LANDED_SCHEMA)
            .options(**options)
            .parquet(pattern)
        )

    def add(
        self, records: DataFrame, fetches: DataFrame, superseded: DataFrame
    ) -> None:
        """Atomically append the decoded ``records`` of ``fetches`` and soft-delete the ``superseded`` fetches."""
        files.write_text(self.spark, f"{self.folder}/{_LAYOUT_MARKER}", "")
        [max_line_id] = (
            self.all_lines().agg(F.coalesce(F.max("line_id"), F.lit(0))).first()
        )
        line_id = (F.monotonically_increasing_id() + max_line_id + 1).alias("line_id")
        data_columns = [
            "archive_path",
            "reg_ans",
            "cd_conta_contabil",
            "vl_saldo_inicial",
            "vl_saldo_final",
        ]
        datasets = {
            "lines": records.select(
                line_id,
                *data_columns,
                F.col("fetched_at").alias("landed_at"),
                "archive_id",
            ),
            "fetches": fetches.select("archive_id"),
            "superseded": superseded.select("archive_id"),
        }
        delivery_no = (
            max(
                (int(name.removeprefix("delivery_")) for name in self._names()),
                default=0,
            )
            + 1
        )
        folder = f"{self.folder}/delivery_{delivery_no:06d}"
        edition = self.edition + (not superseded.isEmpty())
        for name, df in datasets.items():
            df.write.parquet(f"{folder}/{name}")
        files.write_text(self.spark, f"{folder}/{_DELIVERY_MARKER}", str(edition))
        del self._editions

    @cached_property
    def _editions(self) -> dict[str, int]:
        """The edition of each committed delivery, keyed by folder name."""
        markers = {
            name: files.read_text(
                self.spark, f"{self.folder}/{name}/{_DELIVERY_MARKER}"
            )
            for name in self._names()
        }
        return {name: int(marker) for name, marker in markers.items() if marker}

    def _names(self) -> list[str]:
        return (
            list(
                filter(
                    _DELIVERY_FOLDER.fullmatch,
                    files.list_directory(self.spark, self.folder),
                )
            )
            if self.exist()
            else []
        )

    def _read(self, dataset: str, schema: str = "archive_id bigint") -> DataFrame:
        paths = [
            files.escape_glob(f"{self.folder}/{name}/{dataset}")
            for name in self._editions
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_frame(self.spark, schema)
        )

    def _in_force(self, lines: DataFrame) -> DataFrame:
        if self.edition:
            # Each fetch's lines were produced by a single task, so even a shuffle join has no hot key.
            superseded = self.superseded()
            excluded_ids = (
                F.broadcast(superseded) if fits_broadcast(superseded) else superseded
            )
            lines = lines.join(excluded_ids, "archive_id", "left_anti")
        return lines.drop("archive_id")
