"""Materialize intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from quarterclose.session import is_local

# Logical plan operators that shuffle or run Python.
_EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"^[ :+-]*(Aggregate|Deduplicate|Join|Window|Sort|MapIn\w+) ", re.MULTILINE
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarterclose-"))
    return sc.getCheckpointDir()


def get_run_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint subdirectory, which is safe to delete once the application ends."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/quarterclose-{spark.sparkContext.applicationId}"


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique, unused path in the run directory."""
    return f"{get_run_dir(spark)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to shared storage and read it back.

    This truncates the lineage like a checkpoint. Using Parquet also enables column pruning
    downstream and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame so that it is cheap to reuse, unless it only filters and projects a stored table."""
    return (
        materialize(df)
        if _EXPENSIVE_OPERATOR_PATTERN.search(
            df._jdf.queryExecution().analyzed().toString()
        )
        else df
    )
