"""Completeness checks for quarters missing from a block or from an operator's filings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterclose.functions.periods import period_from_index, quarter_index
from quarterclose.jobs.ledger.lines import read_ledger
from quarterclose.operators.frames import union_by_name, create_labels_df
from quarterclose.operators.ledger import (
    attributed_lines,
    clean_lines,
    is_in_periods,
    with_block_name,
)
from quarterclose.plans.calendar import (
    MAX_SELECTED_PERIODS,
    candidate_periods,
    default_run_date,
)
from quarterclose.plans.chart import BLOCK_NAMES
from quarterclose.workspace import materialize


def block_period_coverage(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Report the quarters selected for each block, and flag those the statement zero-fills for that block."""
    candidates = candidate_periods(run_date or default_run_date())
    filings_df = (
        with_block_name(
            clean_lines(read_ledger(spark, data_dir).filter(is_in_periods(candidates)))
        )
        .groupBy("block", "period", "entity_id")
        .agg(F.count("*").alias("n_lines"))
        .filter(F.col("block").isNotNull())
    )
    grid_df = create_labels_df(spark, "block", BLOCK_NAMES).select(
        "block", F.explode(F.lit(candidates)).alias("period"), F.lit(0).alias("n_lines")
    )
    counts_df = (
        union_by_name([filings_df, grid_df])
        .groupBy("block", "period")
        .agg(
            F.sum("n_lines").alias("n_lines"), F.count("entity_id").alias("n_entities")
        )
    )
    has_lines = F.col("n_lines") > 0
    recency_rank = F.count_if(has_lines).over(
        Window.partitionBy("block").orderBy(quarter_index(F.col("period")).desc())
    )
    ranked_df = counts_df.withColumn(
        "slot",
        F.when(
            has_lines & (recency_rank <= MAX_SELECTED_PERIODS), recency_rank.cast("int")
        ),
    )
    is_selected_by_any_block = F.count("slot").over(Window.partitionBy("period")) > 0
    return ranked_df.withColumn(
        "zero_filled", F.col("slot").isNull() & is_selected_by_any_block
    )


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of published quarters with no filing from an operator, and flag whether it resumed filing."""
    lines_df = attributed_lines(read_ledger(spark, data_dir))
    filings_df = lines_df.select("entity_id", "period").distinct()
    filings_df = materialize(
        filings_df.select("entity_id", quarter_index(F.col("period")).alias("filed"))
    )
    # This array and each operator's window partition are bounded by the number of calendar quarters.
    published_quarters = filings_df.agg(F.sort_array(F.collect_set("filed"))).scalar()
    next_filed = F.col("following")
    missing_quarters = F.filter(
        "published",
        lambda q: (q > F.col("filed")) & (next_filed.isNull() | (q < next_filed)),
    )
    return (
        filings_df.withColumn(
            "following",
            F.lead("filed").over(Window.partitionBy("entity_id").orderBy("filed")),
        )
        .filter(~next_filed.eqNullSafe(F.col("filed") + 1))
        .withColumn("published", published_quarters)
        .withColumn("missed", missing_quarters)
        .filter(F.size("missed") > 0)
        .select(
            "entity_id",
            period_from_index(F.array_min("missed")).alias("first_missing"),
            period_from_index(F.array_max("missed")).alias("last_missing"),
            F.size("missed").alias("n_missing"),
            next_filed.isNotNull().alias("resumed"),
        )
    )
