"""Spreadsheet export of operating reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.functions.numbers import money_sum
from quarterclose.jobs.operating.report import audited_reports
from quarterclose.plans.calendar import default_run_date
from quarterclose.plans.headers import OPERATING_HEADERS
from quarterclose.sinks.exports import export_by_period
from quarterclose.sinks.file_sets import FileSets
from quarterclose.sinks.output import Output
from quarterclose.sources.tables import read_table
from quarterclose.workspace import materialize


def export_operating_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Export one spreadsheet per operating report and quarter, with a valid sheet name, to a dated file set."""
    output = Output(spark, out_dir)
    with audited_reports(
        read_table(spark, data_dir, "movement_rows"), output, "operating_workbooks"
    ) as report_df:
        exported_df = export_by_period(
            materialize(report_df),
            FileSets(output, "operating_workbooks", run_date or default_run_date()),
            OPERATING_HEADERS,
            group=["workbook", "period"],
            order=[F.asc_nulls_last("entity_id")],
            totals=[money_sum("simple_operating_result").alias("total_result")],
        )
    return exported_df.drop("file_name")
