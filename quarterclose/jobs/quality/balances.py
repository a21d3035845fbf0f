"""Ledger consistency checks: balance continuity and sub-account reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.functions.numbers import MONEY_TYPE
from quarterclose.functions.periods import format_period, extract_quarter, extract_year
from quarterclose.operators.filings import gather_filings
from quarterclose.operators.ledger import FILING_KEY, attributed_lines
from quarterclose.operators.partitioning import estimate_num_partitions
from quarterclose.sources.tables import read_table


def load_keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned ledger lines that have an operator, a period and an account."""
    return attributed_lines(read_table(spark, data_dir, "ledger_lines")).filter(
        F.col("account") != ""
    )


def estimate_shuffle_partitions(spark: SparkSession, data_dir: str) -> int:
    """Estimate the number of partitions needed to shuffle the full ledger."""
    return estimate_num_partitions(read_table(spark, data_dir, "ledger_lines"))


def get_parent_account(account: Column) -> Column:
    """Return the parent account code by dropping the last digit."""
    return F.left(account, F.length(account) - 1)


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose opening balance differs from the previous quarter's closing balance.

    Income statement accounts reset each year, so first quarters are skipped and one aggregation per
    operator, account and year covers every comparison. Lines are repartitioned before aggregating: few
    lines in a file share that key, so map-side aggregation would hold nearly all of them in memory.
    """

    def sum_balance(balance_col: str, quarter: int) -> Column:
        return F.sum(F.when(F.col("quarter") == quarter, F.col(balance_col))).cast(
            MONEY_TYPE
        )

    group_key = ["entity_id", "account", "year"]
    quarter_transitions = [
        F.struct(
            format_period(F.col("year"), F.lit(quarter)).alias("period"),
            sum_balance("closing", quarter - 1).alias("previous_closing"),
            sum_balance("opening", quarter).alias("opening"),
        )
        for quarter in (2, 3, 4)
    ]
    return (
        load_keyed_lines(spark, data_dir)
        .withColumns(
            {
                "year": extract_year(F.col("period")),
                "quarter": extract_quarter(F.col("period")),
            }
        )
        .select(*group_key, "quarter", "opening", "closing")
        .repartition(estimate_shuffle_partitions(spark, data_dir), *group_key)
        .groupBy(*group_key)
        .agg(F.array(*quarter_transitions).alias("handovers"))
        .select("entity_id", "account", F.inline("handovers"))
        .withColumn("difference", F.col("opening") - F.col("previous_closing"))
        .filter(F.col("difference") != 0)
    )


def subaccount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parent accounts whose filed movement differs from the sum of their direct sub-accounts."""
    account = F.col("account")
    is_parent_line = F.col("account") == F.col("total")
    # A parent has at most ten children, so a bitmask of last digits gives a distinct count without a second shuffle.
    child_bit = F.when(~is_parent_line, F.expr("shiftleft(1, int(right(account, 1)))"))
    return (
        load_keyed_lines(spark, data_dir)
        # A parent and its children belong to the same filing, so the aggregation below needs no extra shuffle.
        .transform(gather_filings, counted_by="reg_ans")
        # Emit each line once for its own account and once for its parent to avoid a self-join.
        .withColumn("total", F.explode(F.array(account, get_parent_account(account))))
        .groupBy(*FILING_KEY, "total")
        .agg(
            F.bit_count(F.bit_or(child_bit)).cast("bigint").alias("n_children"),
            F.sum(F.when(is_parent_line, F.col("movement"))).alias("movement"),
            F.sum(F.when(~is_parent_line, F.col("movement"))).alias(
                "children_movement"
            ),
        )
        .withColumnRenamed("total", "account")
        .withColumn("difference", F.col("movement") - F.col("children_movement"))
        .filter(F.col("difference") != 0)
    )
