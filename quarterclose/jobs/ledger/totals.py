"""Exact and approximate aggregates over the full ledger."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterclose.functions.numbers import MONEY_TYPE, clamp, money_sum, or_zero
from quarterclose.functions.periods import quarter_index
from quarterclose.jobs.ledger.lines import read_ledger
from quarterclose.operators.filings import gather_filings
from quarterclose.operators.frames import union_by_name
from quarterclose.operators.ledger import FILING_KEY, attributed_lines, clean_lines
from quarterclose.sinks.output import Output

# HyperLogLog sketches of 2**14 and 2**16 registers have standard errors of about 0.8% and 0.4%.
PROFILE_SKETCH_BITS = 14
ACTIVITY_SKETCH_BITS = 16

MOVEMENT_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def ledger_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, operators and periods and sum movements: per account and quarter, per quarter and overall."""
    lines = clean_lines(read_ledger(spark, data_dir)).filter(
        F.col("period").isNotNull()
    )
    # Rows that tie in this ordering are identical, so the result is deterministic across task retries.
    filing_window = Window.partitionBy(*FILING_KEY).orderBy("account", "movement")
    # To avoid double counting, flag an operator's first row per account and emit its id only on a filing's first row.
    is_first_in_account = F.col("entity_id").isNotNull() & ~F.col(
        "previous"
    ).eqNullSafe(F.col("account"))
    filer_id = F.when(F.col("previous").isNull(), F.col("entity_id"))
    # All three levels use the same two aggregates, so they reuse this small shuffle and the lines are scanned once.
    subtotals = (
        gather_filings(lines)
        .withColumn("previous", F.lag("account").over(filing_window))
        .groupBy(
            "period",
            "n_lines",
            is_first_in_account.alias("adds_entity"),
            filer_id.alias("filer"),
            "account",
        )
        .agg(F.count("*").alias("n_rows"), F.sum("movement").alias("movement"))
    )
    n_account_entities = or_zero(F.sum(F.when(F.col("adds_entity"), F.col("n_rows"))))

    def build_aggregates(
        level: str, n_entities: Column, n_periods: Column
    ) -> list[Column]:
        return [
            F.lit(level).alias("level"),
            or_zero(F.sum(F.col("n_rows") * F.col("n_lines"))).alias("n_lines"),
            n_entities.alias("n_entities"),
            n_periods.cast("bigint").alias("n_periods"),
            money_sum("movement").alias("movement"),
        ]

    levels = [
        subtotals.groupBy("period", "account").agg(
            *build_aggregates("account", n_account_entities, F.lit(1))
        ),
        subtotals.groupBy("period").agg(
            *build_aggregates("period", F.count("filer"), F.lit(1))
        ),
        subtotals.agg(
            *build_aggregates(
                "all", F.count_distinct("filer"), F.count_distinct("period")
            )
        ),
    ]
    return union_by_name(levels).select(
        "level", "period", "account", "n_lines", "n_entities", "n_periods", "movement"
    )


def approx_ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct operator counts and movement quantiles per quarter and account.

    Only bounded-size sketches are shuffled, regardless of how many lines an account has.
    """
    lines = attributed_lines(read_ledger(spark, data_dir)).filter(
        F.col("account") != ""
    )
    quantiles = F.percentile_approx(
        "movement", list(MOVEMENT_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return lines.groupBy("period", "account").agg(
        F.count("*").alias("n_lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("entity_id", PROFILE_SKETCH_BITS)).alias(
            "approx_entities"
        ),
        # The sketch stores doubles, so rounding can push a very large amount outside the true min/max range.
        *[
            clamp(quantiles[index], F.min("movement"), F.max("movement"))
            .cast(MONEY_TYPE)
            .alias(name)
            for index, name in enumerate(MOVEMENT_QUANTILES)
        ],
    )


def approx_active_operators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an HLL sketch of each quarter's operators and merge the sketches to estimate multi-quarter counts."""
    sketches = (
        attributed_lines(read_ledger(spark, data_dir))
        .groupBy("period")
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_agg("entity_id", ACTIVITY_SKETCH_BITS).alias("sketch"),
        )
    )
    output = Output(spark, out_dir)
    return output.table(
        "active_operators",
        count_distinct_operators(output.table("operator_sketches", sketches)),
    )


def count_distinct_operators(sketches: DataFrame) -> DataFrame:
    """Estimate quarterly, trailing-year and cumulative distinct operator counts from one sketch row per quarter."""
    quarter_window = Window.orderBy(quarter_index(F.col("period")))

    def count_operators_since(start: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(quarter_window.rangeBetween(start, 0))
        )

    return sketches.select(
        "period",
        "n_lines",
        F.hll_sketch_estimate("sketch").alias("quarter_entities"),
        count_operators_since(-3).alias("trailing_entities"),
        count_operators_since(Window.unboundedPreceding).alias("cumulative_entities"),
    )
