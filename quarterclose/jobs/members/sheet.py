"""Clean and profile a single member sheet that is too large for a spreadsheet application."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from quarterclose.functions.bands import AGE_BAND_LABELS, age_band
from quarterclose.functions.numbers import finite_or_null, or_zero
from quarterclose.operators.frames import union_by_name, column_named, create_labels_df
from quarterclose.operators.ordering import first_per_group
from quarterclose.operators.statistics import QUARTILES, compute_summary_stats
from quarterclose.sinks.output import Output
from quarterclose.sources.tables import read_table

# The relative rank error of an approximate quartile is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 2000

_MICROSECONDS_PER_DAY = 86_400_000_000


def deduplicate_members(members: DataFrame) -> DataFrame:
    """Keep the first row per non-null ``cpf``, then drop rows with a null age. NaN and infinite values become null.

    Without a ``cpf`` column there is no deduplication key, so all rows with an age are kept.
    """
    float_cols = [
        field.name
        for field in members.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]
    cleaned = members.withColumns(
        {name: finite_or_null(column_named(name)) for name in float_cols}
    )
    if "cpf" in members.columns:
        cleaned = first_per_group(
            cleaned.filter(F.col("cpf").isNotNull()), ["cpf"], ["row_id"]
        )
    return cleaned.filter(F.col("idade").isNotNull())


def clean_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the member sheet, keeping each member's first row, and drop rows with a null ``cpf`` or age."""
    return deduplicate_members(read_table(spark, data_dir, "plan_members"))


def member_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write totals, top values and exact statistics for each numeric or date column of the member sheet.

    Dates are measured in days since the Unix epoch and have no total, standard deviation or top values.
    """
    members = clean_members(spark, data_dir)
    date_cols = _date_columns(members)
    statistics = compute_summary_stats(
        _unpivot(members, {**_numeric_columns(members), **date_cols}), ["column_name"]
    )
    is_numeric = ~F.col("column_name").isin(list(date_cols))
    numeric_only_stats = {
        name: F.when(is_numeric, F.col(name))
        for name in ("total", "stddev", "top_values")
    }
    return Output(spark, out_dir).table(
        "member_profile", statistics.withColumns(numeric_only_stats)
    )


def approx_member_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every numeric member column in one pass, without sorting any values."""
    members = clean_members(spark, data_dir)
    quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), QUARTILE_ACCURACY
    )
    return (
        _unpivot(members, _numeric_columns(members))
        .groupBy("column_name")
        .agg(
            F.count("value").alias("n_values"),
            F.min("value").alias("min_value"),
            *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
            F.max("value").alias("max_value"),
        )
    )


def member_group_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members and sum their monthly fees by plan and by age band for the bar chart."""
    memberships = (
        clean_members(spark, data_dir)
        .withColumns({"plan": F.col("plano"), "age_band": age_band(F.col("idade"))})
        .unpivot(
            ["row_id", "mensalidade"], ["plan", "age_band"], "group_kind", "group_label"
        )
        .filter(F.col("group_label").isNotNull())
    )
    all_bands = create_labels_df(spark, "group_label", AGE_BAND_LABELS).withColumn(
        "group_kind", F.lit("age_band")
    )
    return (
        union_by_name([memberships, all_bands])
        .groupBy("group_kind", "group_label")
        .agg(
            F.count("row_id").alias("n_members"),
            or_zero(F.sum("mensalidade")).alias("total"),
        )
    )


def _numeric_columns(members: DataFrame) -> dict[str, Column]:
    return {
        field.name: column_named(field.name)
        for field in members.schema
        if isinstance(field.dataType, NumericType) and field.name != "row_id"
    }


def _date_columns(members: DataFrame) -> dict[str, Column]:
    epoch_days = {}
    for field in members.schema:
        if isinstance(field.dataType, DateType):
            epoch_days[field.name] = F.unix_date(column_named(field.name))
        elif isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            epoch = F.lit("1970-01-01").cast(field.dataType)
            epoch_micros = F.timestamp_diff(
                "MICROSECOND", epoch, column_named(field.name)
            )
            epoch_days[field.name] = epoch_micros / _MICROSECONDS_PER_DAY
    return epoch_days


def _unpivot(members: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Unpivot to ``column_name`` and ``value``, adding a null row per column so it appears even for an empty sheet."""
    numeric_df = members.select(
        *[value.cast("double").alias(name) for name, value in columns.items()]
    )
    unpivoted = numeric_df.unpivot([], None, "column_name", "value")
    return union_by_name(
        [
            unpivoted,
            create_labels_df(members.sparkSession, "column_name", list(columns)),
        ]
    )
