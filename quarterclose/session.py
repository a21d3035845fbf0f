"""Spark session setup and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

import quarterclose

# Applied unless set by the cluster or the caller. These do not affect results.
DEFAULT_SETTINGS = {
    # Ledger text compresses so well that even a one-megabyte file justifies its own task.
    "spark.sql.files.openCostInBytes": str(1024 * 1024),
    # Grouping by period and account yields thousands of sketches; avoid falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

# Library-specific limits, which a session can override with ``spark.quarterclose.<name>``.
DEFAULT_LIMITS = {
    # Maximum size of a table to broadcast in a lookup join.
    "maxBroadcastBytes": 64 * 1024 * 1024,
    # Skew threshold: a key with more rows than this is split across several tasks.
    "rowsPerSlice": 2_000_000,
    # Target rows per task for shuffles sized by their input.
    "rowsPerTask": 500_000,
}


def get_limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for a limit, falling back to ``DEFAULT_LIMITS``."""
    return int(spark.conf.get(f"spark.quarterclose.{name}", str(DEFAULT_LIMITS[name])))


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply any settings not already set on the session for the duration of the ``with`` block."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def build_session(
    app_name: str = "quarterclose", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, memory and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    builder = (
        SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
        # Capturing a Python call site for every column slows down building plans for wide statements.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Jobs run many short queries, so generating a verbose plan description at every stage is costly.
        .config("spark.sql.ui.explainMode", "simple")
        # No job adds its own classes, and a per-session class loader forces generated code to be recompiled.
        .config("spark.sql.artifact.isolation.enabled", "false")
    )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def register_pickle_by_value() -> None:
    """Serialize this package's Python functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(quarterclose)
