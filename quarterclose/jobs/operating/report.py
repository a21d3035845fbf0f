"""Operating report: earned premiums minus account 41, per quarter and operator."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.concurrency import alongside
from quarterclose.functions.numbers import money_sum
from quarterclose.functions.periods import quarter_index, parse_year_and_quarter
from quarterclose.jobs.operating.audit import (
    find_inconsistencies,
    require_consistent,
    get_distinct_field_values,
)
from quarterclose.jobs.operating.rows import clean_rows
from quarterclose.jobs.registry.current import current_operators, valid_entries
from quarterclose.jobs.workbooks.intake import (
    MOVEMENTS_INBOX,
    decode_inbox,
    movement_rows_of,
    workbook_verdicts,
)
from quarterclose.operators.joins import fits_broadcast, skew_safe_join
from quarterclose.operators.ledger import is_in_periods, filter_valid_lines
from quarterclose.operators.measures import build_measure_aggregates
from quarterclose.operators.ordering import with_stored_row_numbers
from quarterclose.plans.calendar import ENRICHED_YEARS, periods_for_years
from quarterclose.plans.chart import SIMPLE_MEASURES, get_required_accounts
from quarterclose.sinks.output import Output, warn_if_result_empty
from quarterclose.sources.tables import read_table
from quarterclose.workspace import materialize

_REPORT_KEY = ["workbook", "period", "entity_id"]


@contextmanager
def audited_reports(
    raw: DataFrame, output: Output, name: str, strict: bool = False
) -> Iterator[DataFrame]:
    """Yield the reports of workbooks that pass the audit, and list the rejected workbooks and their findings.

    The raw rows are scanned once and pre-aggregated per operator name variant, for both the audit and the
    report. The list of rejected workbooks is written concurrently with the ``with`` block.
    """
    aggregated_df = materialize(
        clean_rows(raw)
        .withColumn("account", F.col("account").cast("string"))
        .groupBy(*_REPORT_KEY, "nome_fantasia", "modalidade", "trade_name", "modality")
        .agg(
            F.min("row_id").alias("row_id"), *build_measure_aggregates(SIMPLE_MEASURES)
        )
    )
    findings_df = find_inconsistencies(get_distinct_field_values(aggregated_df))
    if strict:
        require_consistent(findings_df)
    saved_findings_df = output.report(f"{name}_offenders", findings_df)
    rejected_df = saved_findings_df.groupBy("workbook").agg(
        F.count("*").alias("n_findings")
    )

    def first_non_null(column: str) -> Column:
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("row_id")))

    with alongside(output.spark, lambda: output.report(f"{name}_refused", rejected_df)):
        yield (
            skew_safe_join(
                aggregated_df,
                rejected_df.select("workbook"),
                ["workbook"],
                "left_anti",
                fits_broadcast(saved_findings_df) or None,
            )
            .groupBy(*_REPORT_KEY)
            .agg(
                first_non_null("nome_fantasia").alias("trade_name"),
                first_non_null("modalidade").alias("modality"),
                *[money_sum(measure).alias(measure) for measure in SIMPLE_MEASURES],
            )
        )


def audit_and_publish(
    raw: DataFrame, output: Output, name: str, strict: bool
) -> DataFrame:
    """Audit raw movement rows, write reports for the workbooks that pass, and return the saved summary."""
    by_operator = F.asc_nulls_last("entity_id")
    by_period_label = F.asc_nulls_last("period")
    with audited_reports(raw, output, name, strict) as report_df:
        write_periods = partial(
            output.by_period_label,
            f"{name}/by_period",
            report_df,
            ["workbook", by_operator],
        )
        with alongside(output.spark, write_periods):
            sorted_df = report_df.orderBy(
                "workbook",
                *parse_year_and_quarter(F.col("period")),
                by_operator,
                by_period_label,
            )
            return output.table(f"{name}/summary", sorted_df)


def operating_result(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Report earned premiums minus account 41 for every ingested workbook that passes the audit.

    Writes one output per period and an all-period summary, returned with ``report_position`` as row number.
    Rejected workbooks are reported with their findings; in strict mode they fail the run instead.
    """
    raw = read_table(spark, data_dir, "movement_rows")
    summary_df = audit_and_publish(
        raw, Output(spark, out_dir), "operating_result", strict
    )
    return with_stored_row_numbers(summary_df, ["workbook"], "report_position")


def operating_result_from_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Build operating reports from movement workbooks, after validating columns and auditing names."""
    output = Output(spark, out_dir)
    decoded_df = materialize(
        decode_inbox(read_table(spark, data_dir, "workbook_files"), MOVEMENTS_INBOX)
    )
    summary_df = audit_and_publish(
        materialize(movement_rows_of(decoded_df)),
        output,
        "workbook_operating_result",
        strict,
    )
    output.report(
        "refused_movement_workbooks",
        workbook_verdicts(decoded_df).filter(F.col("status") != "ok"),
    )
    return summary_df.withColumnRenamed("workbook", "file_id")


def operating_result_from_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] = ENRICHED_YEARS,
) -> DataFrame:
    """Compute the operating report directly from the ledger, for operators in the deduplicated registry."""
    raw = read_table(spark, data_dir, "ledger_lines").filter(
        is_in_periods(periods_for_years(years))
    )
    operators_df = current_operators(
        valid_entries(read_table(spark, data_dir, "operator_registry"))
    )
    report_df = materialize(
        filter_valid_lines(raw, get_required_accounts(SIMPLE_MEASURES))
        .groupBy("period", "entity_id")
        .agg(*build_measure_aggregates(SIMPLE_MEASURES))
        .join(operators_df, "entity_id")
        .select("period", "entity_id", "trade_name", "modality", *SIMPLE_MEASURES)
    )
    if warn_if_result_empty("ledger_operating_result", report_df):
        return report_df
    output = Output(spark, out_dir)
    sorted_df = report_df.orderBy(quarter_index(F.col("period")), "entity_id")
    with alongside(
        spark,
        lambda: output.by_period(
            "ledger_operating_result/by_period", report_df, ["entity_id"]
        ),
    ):
        return output.table("ledger_operating_result/summary", sorted_df)
