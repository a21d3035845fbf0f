"""Row cleaning and trade name history for movement workbooks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterclose.functions.numbers import or_zero, plain_amount, whole_number
from quarterclose.functions.periods import (
    INVALID_QUARTER,
    format_period,
    parse_year_and_quarter,
)
from quarterclose.functions.text import trim_whitespace, trimmed_or_null
from quarterclose.operators.frames import require_columns
from quarterclose.plans.headers import MOVEMENT_HEADERS
from quarterclose.sources.tables import read_table

RAW_COLUMNS = [
    "row_id",
    "workbook",
    *[header.lower() for header in MOVEMENT_HEADERS.values()],
]


def clean_rows(raw_df: DataFrame) -> DataFrame:
    """Add typed columns to raw movement rows. Operator ids remain strings, as shown in the report."""
    with_period_df = require_columns(raw_df, RAW_COLUMNS).withColumn(
        "period", F.upper(trim_whitespace(F.col("trimestre")))
    )
    year, quarter = parse_year_and_quarter(F.col("period"))
    return with_period_df.withColumns(
        {
            "entity_id": trim_whitespace(F.col("registro_operadora")),
            "trade_name": trimmed_or_null(F.col("nome_fantasia")),
            "modality": trimmed_or_null(F.col("modalidade")),
            "year": year,
            "quarter": quarter,
            "account": whole_number(F.col("cd_conta_contabil")),
            "movement": or_zero(plain_amount(F.col("diferenca"))),
        }
    )


def clean_movement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw movement rows into ids, names, period labels with sort keys, accounts and amounts."""
    return clean_rows(read_table(spark, data_dir, "movement_rows")).select(
        "row_id",
        "workbook",
        "entity_id",
        "trade_name",
        "modality",
        "period",
        "year",
        "quarter",
        "account",
        "movement",
    )


def operator_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 trade name history per workbook and operator, to distinguish renames from typos."""
    cleaned_df = clean_rows(read_table(spark, data_dir, "movement_rows"))
    # Deduplicate to one row per workbook, operator and quarter, which bounds the window partition size.
    quarterly_names_df = (
        cleaned_df.dropna(subset=["entity_id", "trade_name"])
        .filter(F.col("quarter") != INVALID_QUARTER)
        .groupBy("workbook", "entity_id", "year", "quarter")
        .agg(F.min_by("trade_name", "row_id").alias("trade_name"))
    )
    operator_window = Window.partitionBy("workbook", "entity_id")
    ordered_window = operator_window.orderBy("year", "quarter")
    is_renamed = ~F.col("trade_name").eqNullSafe(
        F.lag("trade_name").over(ordered_window)
    )
    first_period = F.min(F.struct("year", "quarter"))
    last_period = F.max(F.struct("year", "quarter"))
    return (
        quarterly_names_df.withColumn("is_renamed", is_renamed)
        .withColumn(
            "spell_no", F.count_if("is_renamed").over(ordered_window).cast("int")
        )
        .groupBy("workbook", "entity_id", "spell_no", "trade_name")
        .agg(
            format_period(first_period["year"], first_period["quarter"]).alias(
                "first_period"
            ),
            format_period(last_period["year"], last_period["quarter"]).alias(
                "last_period"
            ),
            F.count("*").cast("int").alias("n_quarters"),
        )
        .withColumn(
            "is_current", F.col("spell_no") == F.max("spell_no").over(operator_window)
        )
    )
