"""Clean, profile and union member workbooks with differing schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.concurrency import alongside
from quarterclose.functions.bands import AGE_BAND_LABELS, age_band
from quarterclose.functions.numbers import or_zero
from quarterclose.jobs.workbooks.intake import (
    MEMBERS_INBOX,
    decode_inbox,
    workbook_verdicts,
)
from quarterclose.operators.frames import union_by_name
from quarterclose.operators.ordering import first_per_group
from quarterclose.operators.statistics import compute_summary_stats
from quarterclose.plans.headers import MEMBER_HEADERS
from quarterclose.sinks.output import Output
from quarterclose.sources.decoding import HEADER, RECORD, filter_by_kind
from quarterclose.sources.tables import read_table
from quarterclose.sources.workbooks import get_cell_by_header
from quarterclose.workspace import materialize

PREVIEW_ROWS = 5

_PERSON = MEMBER_HEADERS["person_id"]
_PLAN = MEMBER_HEADERS["plan"]
_AGE = MEMBER_HEADERS["age"]


@dataclass(frozen=True)
class MemberWorkbooks:
    """Decoded and cleaned rows of all member workbooks, ready for profiling."""

    decoded: DataFrame
    # Cleaned rows: ``file_id``, ``cells`` and ``has_plan`` (whether the workbook has a plan column).
    people: DataFrame

    @classmethod
    def read(cls, files: DataFrame) -> "MemberWorkbooks":
        """Decode workbooks, keep the first row per person id if that column exists, then drop rows without an age."""
        decoded = materialize(decode_inbox(files, MEMBERS_INBOX))
        header_flags = filter_by_kind(decoded, HEADER).select(
            "file_id",
            F.array_contains("cells.text", _PERSON).alias("has_person"),
            F.array_contains("cells.text", _PLAN).alias("has_plan"),
        )
        dedup_key = F.when(
            F.col("has_person"), get_cell_by_header(_PERSON)["text"]
        ).otherwise(F.col("row_no").cast("string"))
        rows = (
            filter_by_kind(decoded, RECORD)
            .join(header_flags, "file_id")
            .withColumn("person", dedup_key)
        )
        deduplicated = first_per_group(
            rows.dropna(subset=["person"]), ["file_id", "person"], ["row_no"]
        )
        members = deduplicated.filter(get_cell_by_header(_AGE).isNotNull()).select(
            "file_id", "has_plan", "cells"
        )
        return cls(decoded, materialize(members))

    def numeric_columns(self) -> DataFrame:
        """Return columns with a header and no text values before cleaning, for workbooks that still have rows."""
        is_text_value = (F.col("kind") == RECORD) & F.col("number").isNull()
        return (
            self.decoded.select("file_id", "kind", F.inline("cells"))
            .groupBy("file_id", "column_no", "header")
            .agg(F.bool_or(is_text_value).alias("has_text"))
            .filter(F.col("header").isNotNull() & ~F.col("has_text"))
            .join(self.people.select("file_id").distinct(), "file_id")
            .drop("has_text")
        )

    def statistics(self) -> DataFrame:
        """Compute totals, top values and exact statistics for each numeric column."""
        numeric_cols = self.numeric_columns()
        cells = self.people.select("file_id", F.inline("cells")).withColumnRenamed(
            "number", "value"
        )
        values = cells.dropna(subset=["value"]).join(
            numeric_cols, ["file_id", "column_no"], "left_semi"
        )
        return compute_summary_stats(
            union_by_name([values, numeric_cols]), numeric_cols.columns
        )

    def group_sums(self) -> DataFrame:
        """Sum the leftmost numeric column by plan, or by age band if the workbook has no plan column."""
        measures = first_per_group(
            self.numeric_columns(), ["file_id"], ["column_no"]
        ).select(
            "file_id",
            F.col("column_no").alias("measure_no"),
            F.col("header").alias("measure_name"),
        )
        has_plan = F.col("has_plan")
        measure_cell = F.get(
            F.filter("cells", lambda cell: cell["column_no"] == F.col("measure_no")), 0
        )
        label = F.when(has_plan, get_cell_by_header(_PLAN)["text"]).otherwise(
            age_band(get_cell_by_header(_AGE)["number"])
        )
        # Without a plan column, explode each member across all age bands so that empty bands also appear.
        group_labels = F.when(has_plan, F.array("label")).otherwise(
            F.lit(AGE_BAND_LABELS)
        )
        return (
            self.people.join(measures, "file_id")
            .withColumns({"label": label, "value": measure_cell["number"]})
            .withColumn("group_kind", F.when(has_plan, "plan").otherwise("age_band"))
            .withColumn("group_label", F.explode(group_labels))
            .filter(F.col("group_label").isNotNull())
            .groupBy("file_id", "group_kind", "group_label", "measure_name")
            .agg(
                or_zero(
                    F.sum(
                        F.when(F.col("label") == F.col("group_label"), F.col("value"))
                    )
                ).alias("total")
            )
        )

    def previews(self) -> DataFrame:
        """Return the first few rows of each workbook before cleaning."""
        first_rows = filter_by_kind(self.decoded, RECORD).filter(
            F.col("record_no") <= PREVIEW_ROWS
        )
        return first_rows.select(
            "file_id",
            "row_no",
            F.col("cells.header").alias("headers"),
            F.col("cells.text").alias("cell_texts"),
        )


def profile_member_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean every member workbook and write totals, top values and statistics for each numeric column.

    Also writes the chart data, each workbook's headers and status, and a preview of its first rows.
    """
    output = Output(spark, out_dir)
    workbooks = MemberWorkbooks.read(read_table(spark, data_dir, "workbook_files"))
    with alongside(
        spark,
        lambda: output.report("member_workbooks", workbook_verdicts(workbooks.decoded)),
        lambda: output.report("member_workbook_previews", workbooks.previews()),
        lambda: output.table("member_workbook_chart_data", workbooks.group_sums()),
    ):
        return output.table("member_workbook_profile", workbooks.statistics())


def workbook_group_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member workbook's chart data, inferring the grouping and measure from its columns."""
    return MemberWorkbooks.read(
        read_table(spark, data_dir, "workbook_files")
    ).group_sums()


def union_member_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union member workbooks with differing schemas into one typed table, matching columns by header."""
    rows = filter_by_kind(
        decode_inbox(read_table(spark, data_dir, "workbook_files"), MEMBERS_INBOX),
        RECORD,
    )
    columns = [
        get_cell_by_header(header)[
            "text" if header in (_PERSON, _PLAN) else "number"
        ].alias(name)
        for name, header in MEMBER_HEADERS.items()
    ]
    return Output(spark, out_dir).table(
        "members", rows.select("file_id", "row_no", *columns)
    )
