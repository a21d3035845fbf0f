"""Load Latin-1 registry files with varying headers into a single registry."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.concurrency import run_concurrently
from quarterclose.functions.numbers import or_zero, whole_number
from quarterclose.plans.calendar import default_run_date
from quarterclose.plans.headers import REGISTRY_PREFIXES
from quarterclose.sinks.file_sets import FileSets
from quarterclose.sinks.output import Output
from quarterclose.sources.decoding import HEADER, OUTCOME, RECORD, filter_by_kind
from quarterclose.sources.registry_files import decode_registry_files
from quarterclose.sources.tables import read_table
from quarterclose.workspace import materialize

STANDARD_HEADERS = list(REGISTRY_PREFIXES.values())


def load_registry_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Read the registry files and republish them as UTF-8 CSV with standard headers."""
    files = read_table(spark, data_dir, "registry_files")
    return load_registry(files, Output(spark, out_dir), run_date or default_run_date())


def load_registry(files: DataFrame, output: Output, run_date: date) -> DataFrame:
    """Return all records from the readable files, publish the CSV exports and report rejected files."""
    decoded = materialize(decode_registry_files(files))
    outcomes = filter_by_kind(decoded, OUTCOME)
    rejected = outcomes.filter(F.col("error").isNotNull()).select(
        "file_id", "file_name", "error"
    )
    metrics = outcomes.agg(
        or_zero(F.sum("n_records")).alias("rows"),
        F.count("error").alias("rejected_files"),
    )
    run_concurrently(
        output.spark,
        lambda: FileSets(output, "registry_csv", run_date).publish(
            _build_csv_exports(decoded)
        ),
        lambda: output.report("rejected_registry_files", rejected),
        lambda: output.summary("registry", **metrics.first().asDict()),
    )

    registration, trade_name, modality = (
        F.col("cells")[header.lower()] for header in STANDARD_HEADERS
    )
    return filter_by_kind(decoded, RECORD).select(
        "file_id",
        "record_no",
        whole_number(registration).alias("entity_id"),
        trade_name.alias("trade_name"),
        modality.alias("modality"),
    )


def _build_csv_exports(decoded: DataFrame) -> DataFrame:
    """Build one CSV per readable file, keeping all columns in order. Files with the same header share a directory.

    Collecting a group is safe because it holds one file, which already fit in a single value on input.
    """
    lines = F.sort_array(F.collect_list(F.struct("record_no", "line")))["line"]
    lines_by_file = (
        filter_by_kind(decoded, HEADER, RECORD)
        .groupBy("file_id")
        .agg(lines.alias("lines"))
    )
    header_hash = F.substring(F.sha2(F.get("lines", 0), 256), 1, 16)
    return lines_by_file.select(
        F.format_string("layout_%s/file_%d.csv", header_hash, "file_id").alias(
            "file_name"
        ),
        F.array_join("lines", "").cast("binary").alias("content"),
    )
