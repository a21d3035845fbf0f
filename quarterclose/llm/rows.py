"""Helpers for transforming a DataFrame while preserving its other columns and avoiding name collisions."""

from collections.abc import Callable, Mapping, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quarterclose.session import register_pickle_by_value
from quarterclose.workspace import materialize

T = TypeVar("T")

# A Python worker needs tens of times the batch size in memory, and Spark's default batch size is far larger than this.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 1024 * 1024


def with_arrow_columns(
    rows: DataFrame,
    batch_fn: Callable[..., Sequence],
    schema: str,
    *inputs: Column | str
) -> DataFrame:
    """Add the columns in ``schema``, computed per batch by ``batch_fn`` from one Arrow array per input.

    Sets the session's batch size limit to 2 MiB unless one is already configured. A larger text gets its own batch.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def process_batch(*batch: pa.Array) -> pa.Array:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(batch_fn(*batch), arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=arrow_fields)

    if rows.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        rows.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))
    register_pickle_by_value()
    # Wrap the UDF in a generator (explode) so that it is evaluated once, even if a later filter uses its result.
    temp_column = _unused_name(rows.columns + output_schema.names)
    result_df = rows.withColumn(
        temp_column,
        F.explode(F.array(F.arrow_udf(process_batch, output_schema)(*inputs))),
    )
    return result_df.withColumns(
        {name: F.col(temp_column)[name] for name in output_schema.names}
    ).drop(temp_column)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a getter that calls ``factory(*args)`` once per Python worker and caches the result across tasks."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def nest_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add the given working columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in columns.items()]
    )


def nest_with_row_key(rows: DataFrame, **columns: Column) -> DataFrame:
    """Apply :func:`nest_columns`, add a ``key`` that is unique even for duplicate rows, and materialize the result.

    Sorts and windows can then read only the narrow working columns, and their results are joined back on the key.
    """
    return materialize(
        nest_columns(rows, **columns).withColumn("key", F.monotonically_increasing_id())
    )


def unnest_columns(rows: DataFrame, outputs: Mapping[str, Column]) -> DataFrame:
    """Restore the original columns from the ``row`` struct and add the ``outputs`` columns."""
    temp_column = _unused_name(rows.schema["row"].dataType.names + list(outputs))
    flat_df = rows.select(
        "row.*",
        F.struct(*[column.alias(name) for name, column in outputs.items()]).alias(
            temp_column
        ),
    )
    return flat_df.withColumns(
        {name: F.col(temp_column)[name] for name in outputs}
    ).drop(temp_column)


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(text, F.lit(""))


def _unused_name(names: Sequence[str]) -> str:
    return "_" * (max(map(len, names)) + 1)
