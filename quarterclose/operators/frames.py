"""General-purpose DataFrame and schema helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(f"Missing input columns: {', '.join(self.columns)}")


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or fail fast with an error listing all missing columns."""
    missing = set(required).difference(df.columns)
    if missing:
        raise MissingColumnsError(missing)
    return df


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def content_hash(df: DataFrame) -> Column:
    """Hash all columns of a row, casting types that Spark cannot hash to string."""
    return F.xxhash64(
        *[
            (
                column_named(name).cast("string")
                if "map<" in data_type or "variant" in data_type
                else column_named(name)
            )
            for name, data_type in df.dtypes
        ]
    )


def with_columns_no_inline(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate them.

    The optimizer inlines a regular column's expression into every filter and join key that references it.
    It cannot inline generator output, so the columns are wrapped in a single-row generator.
    """
    return df.select("*", F.stack(F.lit(1), *columns.values()).alias(*columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def create_labels_df(
    spark: SparkSession, name: str, values: Sequence[str]
) -> DataFrame:
    """Create a single-column DataFrame from a short list of strings, with one row per value."""
    labels = F.lit(list(values)).cast("array<string>")
    return spark.range(0, 1, 1, 1).select(F.explode(labels).alias(name))
