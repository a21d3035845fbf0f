"""Consistency audit: each operator must have a single trade name and modality within a workbook."""

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.jobs.operating.rows import clean_rows
from quarterclose.operators.joins import skew_safe_join
from quarterclose.operators.ordering import top_n_per_group
from quarterclose.sinks.output import Output
from quarterclose.sources.tables import read_table

FINDING_KEY = ["workbook", "field", "entity_id"]

MAX_SAMPLE_VALUES = 5
MAX_LISTED_OPERATORS = 20


class InconsistentOperatorsError(ValueError):
    """Raised in strict mode when an operator has multiple trade names or modalities.

    The message gives exact totals and the first workbook's digest. ``digest`` covers every workbook.
    """

    def __init__(self, message: str, digest: DataFrame):
        super().__init__(message)
        self.digest = digest


def get_distinct_field_values(cleaned_df: DataFrame) -> DataFrame:
    """Return the distinct trade names and modalities per workbook and operator, each with its first row id.

    Accepts a batch or streaming DataFrame of cleaned rows.
    """
    fields = F.create_map(
        F.lit("trade_name"), "trade_name", F.lit("modality"), "modality"
    )
    return (
        cleaned_df.filter(
            F.col("workbook").isNotNull() & F.col("entity_id").isNotNull()
        )
        .select(
            "workbook", "entity_id", "row_id", F.explode(fields).alias("field", "value")
        )
        .filter(F.col("value").isNotNull())
        .groupBy(*FINDING_KEY, "value")
        .agg(F.min("row_id").alias("first_row_id"))
    )


def find_inconsistencies(values_df: DataFrame) -> DataFrame:
    """Find operators with multiple values for a field in the output of :func:`get_distinct_field_values`.

    ``sample`` holds the first few values in sort order. Counts and samples are computed separately, so
    an id with millions of names is never collected in a single task.
    """
    conflicts_df = (
        values_df.groupBy(*FINDING_KEY)
        .agg(F.count("*").alias("n_values"))
        .filter(F.col("n_values") > 1)
    )
    samples_df = (
        top_n_per_group(values_df, FINDING_KEY, ["value"], MAX_SAMPLE_VALUES, "rank")
        .groupBy(*FINDING_KEY)
        .agg(F.sort_array(F.collect_list("value")).alias("sample"))
    )
    return conflicts_df.join(samples_df, FINDING_KEY)


def digest(findings_df: DataFrame) -> DataFrame:
    """Return the first ``MAX_LISTED_OPERATORS`` findings per workbook and field, with a count of the rest."""
    counts_df = findings_df.groupBy("workbook", "field").agg(
        F.count("*").alias("n_offenders")
    )
    n_more = F.greatest(F.col("n_offenders") - MAX_LISTED_OPERATORS, F.lit(0))
    return (
        top_n_per_group(
            findings_df,
            ["workbook", "field"],
            ["entity_id"],
            MAX_LISTED_OPERATORS,
            "list_position",
        )
        .join(counts_df, ["workbook", "field"])
        .select(
            "workbook",
            "field",
            "list_position",
            "entity_id",
            "sample",
            "n_offenders",
            n_more.alias("n_more"),
        )
    )


def require_consistent(findings_df: DataFrame) -> None:
    """Raise on any audit finding. The full digest is written to the shared folder and attached to the error."""
    output = Output(findings_df.sparkSession)
    digest_df = output.table("digest", digest(findings_df))
    n_findings, n_workbooks, first_workbook = (
        digest_df.filter(F.col("list_position") == 1)
        .agg(F.sum("n_offenders"), F.count_distinct("workbook"), F.min("workbook"))
        .first()
    )
    if not n_findings:
        return
    lines = [
        f"Operators carry more than one trade name or modality: {n_findings} findings in {n_workbooks} workbooks."
    ]
    # Safe to collect: a workbook's digest has at most ``MAX_LISTED_OPERATORS`` rows for each of two fields.
    digest_rows = (
        digest_df.filter(F.col("workbook") == first_workbook)
        .orderBy(F.desc("field"), "list_position")
        .collect()
    )
    for (field, n_more), group in groupby(
        digest_rows, lambda row: (row.field, row.n_more)
    ):
        lines.append(f"Workbook {first_workbook}, {field}:")
        lines.extend(f"  {row.entity_id}: {row.sample}" for row in group)
        if n_more:
            lines.append(f"  and {n_more} more operators")
    lines.append(f"The notices of all workbooks are in {output.path('digest')}.")
    raise InconsistentOperatorsError("\n".join(lines), digest_df)


def consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operators with more than one trade name or modality within a workbook."""
    return find_inconsistencies(
        get_distinct_field_values(
            clean_rows(read_table(spark, data_dir, "movement_rows"))
        )
    )


def consistency_audit_digest(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Truncate the audit to twenty operators per workbook and field. In strict mode, raise on any finding."""
    findings_df = consistency_audit(spark, data_dir)
    if strict:
        require_consistent(findings_df)
    return digest(findings_df)


def audit_offender_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the operators that failed the audit, so that the source can be corrected."""
    cleaned_df = clean_rows(read_table(spark, data_dir, "movement_rows"))
    conflicts_df = (
        get_distinct_field_values(cleaned_df)
        .groupBy("workbook", "entity_id")
        .agg(
            (F.count_if(F.col("field") == "trade_name") > 1).alias("name_conflict"),
            (F.count_if(F.col("field") == "modality") > 1).alias("modality_conflict"),
        )
        .filter(F.col("name_conflict") | F.col("modality_conflict"))
    )
    return skew_safe_join(cleaned_df, conflicts_df, ["workbook", "entity_id"]).select(
        "row_id",
        "workbook",
        "entity_id",
        "trimestre",
        "nome_fantasia",
        "modalidade",
        "name_conflict",
        "modality_conflict",
    )
