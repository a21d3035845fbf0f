"""Streaming consistency audit of movement rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.jobs.operating.audit import (
    FINDING_KEY,
    find_inconsistencies,
    get_distinct_field_values,
)
from quarterclose.jobs.operating.rows import clean_rows
from quarterclose.operators.joins import skew_safe_join
from quarterclose.operators.ordering import top_n_per_group
from quarterclose.sinks.keyed_table import KeyedTable
from quarterclose.sinks.output import Output
from quarterclose.sources.tables import stream_table
from quarterclose.streaming.runner import run_available_now

FINDINGS_SCHEMA = """
    workbook string, field string, entity_id string, n_values bigint, sample array<string>,
    conflict_row_id bigint"""


def stream_consistency_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report name and modality conflicts as rows arrive, with the sheet row where each first occurs."""
    output = Output(spark, out_dir)
    field_values = get_distinct_field_values(
        clean_rows(stream_table(spark, data_dir, "movement_rows"))
    )
    values_table = KeyedTable(
        output, "stated_values", field_values.schema, [*FINDING_KEY, "value"]
    )
    findings_table = KeyedTable(output, "audit_findings", FINDINGS_SCHEMA, FINDING_KEY)

    def audit_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_values = values_table.replace(batch_df, version=batch_id)
        known_values = skew_safe_join(
            values_table.read(),
            changed_values.select(*FINDING_KEY).distinct(),
            FINDING_KEY,
            "left_semi",
        )
        second_values = top_n_per_group(
            known_values, FINDING_KEY, ["first_row_id"], 2, "rank"
        ).filter(F.col("rank") == 2)
        conflicts = second_values.select(
            *FINDING_KEY, F.col("first_row_id").alias("conflict_row_id")
        )
        findings_table.replace(
            find_inconsistencies(known_values).join(conflicts, FINDING_KEY),
            version=batch_id,
        )

    run_available_now(field_values, output, findings_table.name, audit_batch)
    return findings_table.read()
