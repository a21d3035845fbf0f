"""Per-operator trends. Windows run over one row per quarter, regardless of how many lines an operator files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterclose.functions.numbers import money_sum, safe_ratio
from quarterclose.functions.periods import period_from_index, quarter_index
from quarterclose.jobs.ledger.lines import read_ledger
from quarterclose.jobs.statements.history import compute_headline_results
from quarterclose.operators.ledger import FILING_KEY
from quarterclose.workspace import materialize

MIN_STREAK_QUARTERS = 2


def load_indexed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger's headline results and add a ``quarter_index`` column."""
    results = compute_headline_results(read_ledger(spark, data_dir))
    return results.withColumn("quarter_index", quarter_index(F.col("period")))


def trailing_year_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing four-quarter results and year-on-year premium growth per operator and quarter."""
    quarter_window = Window.partitionBy("entity_id").orderBy("quarter_index")
    trailing_window = quarter_window.rangeBetween(-3, 0)
    trailing_totals = {
        name: F.sum(name).over(trailing_window)
        for name in ("premiums", "claims", "net_result")
    }
    year_ago_premiums = F.max("premiums").over(quarter_window.rangeBetween(-4, -4))
    return load_indexed_results(spark, data_dir).select(
        *FILING_KEY,
        F.count("*").over(trailing_window).cast("int").alias("n_quarters"),
        *[total.alias(f"trailing_{name}") for name, total in trailing_totals.items()],
        safe_ratio(trailing_totals["claims"], trailing_totals["premiums"]).alias(
            "trailing_loss_ratio"
        ),
        "premiums",
        year_ago_premiums.alias("year_ago_premiums"),
        safe_ratio(F.col("premiums") - year_ago_premiums, year_ago_premiums).alias(
            "premium_growth"
        ),
    )


def loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List operators with net losses in consecutive calendar quarters."""
    results = materialize(
        load_indexed_results(spark, data_dir).select(
            "entity_id", "quarter_index", "net_result"
        )
    )
    latest_quarter = results.agg(F.max("quarter_index")).scalar()
    # Gaps and islands: quarter index minus row number is constant across an operator's consecutive loss quarters.
    streak_id = F.col("quarter_index") - F.row_number().over(
        Window.partitionBy("entity_id").orderBy("quarter_index")
    )
    return (
        results.filter(F.col("net_result") < 0)
        .withColumns(
            {"streak": streak_id, "is_newest": F.col("quarter_index") == latest_quarter}
        )
        .groupBy("entity_id", "streak")
        .agg(
            period_from_index(F.min("quarter_index")).alias("first_period"),
            period_from_index(F.max("quarter_index")).alias("last_period"),
            F.count("*").cast("int").alias("n_quarters"),
            money_sum("net_result").alias("total_net_result"),
            F.bool_or("is_newest").alias("ongoing"),
        )
        .filter(F.col("n_quarters") >= MIN_STREAK_QUARTERS)
        .drop("streak")
    )
