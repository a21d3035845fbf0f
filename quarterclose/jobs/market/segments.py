"""Market totals and concentration by modality and quarter."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterclose.functions.numbers import money_sum, safe_ratio
from quarterclose.jobs.ledger.lines import read_ledger
from quarterclose.jobs.registry.current import with_operator_details
from quarterclose.jobs.statements.history import compute_headline_results
from quarterclose.operators.ordering import top_n_per_group
from quarterclose.plans.chart import HEADLINE_MEASURES
from quarterclose.sources.tables import read_table
from quarterclose.workspace import materialize

SEGMENT_KEY = ["period", "modality"]
RANKING_SIZE = 5


def market_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load headline results with trade name and modality. Lines are aggregated before the registry join."""
    results = compute_headline_results(read_ledger(spark, data_dir))
    return with_operator_details(
        results, read_table(spark, data_dir, "operator_registry")
    )


def modality_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum premiums, claims and results per modality and quarter, including a market total for each quarter."""
    totals = (
        market_results(spark, data_dir)
        .groupingSets([SEGMENT_KEY, ["period"]], *SEGMENT_KEY)
        .agg(
            F.count("*").alias("n_entities"),
            F.count_if(F.col("net_result") < 0).alias("n_loss_making"),
            *[money_sum(name).alias(name) for name in HEADLINE_MEASURES],
        )
    )
    level = F.when(F.col("modality").isNull(), "market").otherwise("modality")
    return totals.select(
        level.alias("level"),
        "*",
        safe_ratio(F.col("claims"), F.col("premiums")).alias("loss_ratio"),
    )


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five largest operators per modality and quarter, with market shares and the Herfindahl index."""
    operators = market_results(spark, data_dir).filter(F.col("premiums") > 0)
    operators = materialize(
        operators.select(*SEGMENT_KEY, "entity_id", "trade_name", "premiums")
    )
    concentration = F.sum(F.pow("premiums", 2)) / F.pow(F.sum("premiums"), 2)
    segments = operators.groupBy(*SEGMENT_KEY).agg(
        F.sum("premiums").alias("market"),
        F.count("*").alias("n_entities"),
        F.least(concentration, F.lit(1.0)).alias("concentration"),
    )
    running_window = Window.partitionBy(*SEGMENT_KEY).orderBy("league_rank")
    return (
        top_n_per_group(
            operators,
            SEGMENT_KEY,
            [F.desc("premiums"), "entity_id"],
            RANKING_SIZE,
            "league_rank",
        )
        .join(segments, SEGMENT_KEY)
        .select(
            *SEGMENT_KEY,
            "league_rank",
            "entity_id",
            "trade_name",
            "premiums",
            safe_ratio(F.col("premiums"), F.col("market")).alias("market_share"),
            safe_ratio(F.sum("premiums").over(running_window), F.col("market")).alias(
                "cumulative_share"
            ),
            "n_entities",
            "concentration",
        )
    )
