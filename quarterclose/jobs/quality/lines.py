"""Row-level checks for ledger lines that silently distort a statement."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.functions.numbers import MONEY_TYPE, parse_amount_lenient, money_sum
from quarterclose.operators.ledger import (
    FILING_KEY,
    LINE_DEDUP_KEY,
    attributed_lines,
    clean_lines,
    parse_movement_strict,
)
from quarterclose.sinks.output import Output
from quarterclose.sources.tables import read_table


def build_quality_checks() -> dict[str, Column]:
    """Return conditions that detect silent cleaning failures, keyed by reason, in reporting order."""
    return {
        "bad_period": F.col("period").isNull(),
        "bad_entity": F.col("entity_id").isNull(),
        "bad_account": F.col("account") == "",
        "bad_opening": parse_amount_lenient(F.col("vl_saldo_inicial")).isNull(),
        "bad_closing": parse_amount_lenient(F.col("vl_saldo_final")).isNull(),
    }


def quarantine_ledger_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the lines that cleaning would drop or coerce to zero, with all failure reasons.

    The partitions ``screened_lines/verdict=accepted`` and ``verdict=quarantined`` are written in a single
    pass, so each line is in exactly one of them.
    """
    output = Output(spark, out_dir)
    raw_df = read_table(spark, data_dir, "ledger_lines")
    failure_reasons = F.concat_ws(
        " ",
        *[
            F.when(condition, reason)
            for reason, condition in build_quality_checks().items()
        ],
    )
    is_invalid = F.col("listed") != ""
    validated_df = (
        clean_lines(raw_df)
        .withColumn("listed", failure_reasons)
        .select(
            *raw_df.columns,
            F.when(is_invalid, F.split("listed", " ")).alias("reasons"),
            F.when(is_invalid, "quarantined").otherwise("accepted").alias("verdict"),
        )
    )
    quarantined_df = output.table("screened_lines", validated_df, ["verdict"]).filter(
        F.col("verdict") == "quarantined"
    )
    reason_counts = [
        F.count_if(F.array_contains("reasons", reason)).alias(reason)
        for reason in build_quality_checks()
    ]
    output.summary(
        "quarantine",
        **quarantined_df.agg(F.count("*").alias("lines"), *reason_counts)
        .first()
        .asDict(),
    )
    return quarantined_df.select(
        "line_id",
        "archive_path",
        "reg_ans",
        "cd_conta_contabil",
        "vl_saldo_inicial",
        "vl_saldo_final",
        "reasons",
    )


def amount_reading_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings where lenient and strict amount parsing give different results."""
    return (
        attributed_lines(read_table(spark, data_dir, "ledger_lines"))
        .withColumn("strict", parse_movement_strict())
        .groupBy(*FILING_KEY)
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("strict").isNull()).alias("n_rejected"),
            F.count_if(F.col("strict") != F.col("movement")).alias("n_different"),
            money_sum("movement").alias("lenient_total"),
            money_sum("strict").alias("strict_total"),
        )
        .filter(F.col("n_rejected") + F.col("n_different") > 0)
    )


def repeated_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ledger lines and compute the excess movement they add."""
    excess_movement = (F.col("n_lines") - 1) * (F.col("closing") - F.col("opening"))
    return (
        attributed_lines(read_table(spark, data_dir, "ledger_lines"))
        .groupBy(*LINE_DEDUP_KEY)
        .agg(F.min("line_id").alias("first_line_id"), F.count("*").alias("n_lines"))
        .filter(F.col("n_lines") > 1)
        .select(
            "first_line_id",
            *LINE_DEDUP_KEY,
            "n_lines",
            excess_movement.cast(MONEY_TYPE).alias("excess_movement"),
        )
    )
