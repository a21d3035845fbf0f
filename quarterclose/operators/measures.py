"""Aggregate account movements into measures and derive statement results from block totals."""

import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterclose.functions.numbers import MONEY_TYPE, money_sum
from quarterclose.functions.text import build_in_predicate
from quarterclose.operators.ledger import FILING_KEY
from quarterclose.plans.chart import (
    BLOCK_MEASURES,
    RESULT_FORMULAS,
    STATEMENT_MEASURES,
    Block,
    weights_of,
)
from quarterclose.plans.formulas import Weights, flatten


def build_filing_schema(measures: Sequence[str]) -> StructType:
    """Build the schema for a table of ``measures`` keyed by operator and quarter."""
    columns = [
        "entity_id bigint",
        "period string",
        *[f"{name} {MONEY_TYPE}" for name in measures],
    ]
    return StructType.fromDDL(", ".join(columns))


def weighted_sum(weights: Weights) -> Column:
    """Build an aggregate that sums ``movement`` weighted by ``account``, defaulting to zero if no lines match."""
    accounts_by_weight = defaultdict(list)
    for account, weight in weights.items():
        accounts_by_weight[weight].append(account)
    unit_weight_exprs = {1: "movement", -1: "-movement"}
    cases = " ".join(
        f"WHEN {build_in_predicate('account', accounts)} THEN {unit_weight_exprs.get(weight, f'movement * {weight}BD')}"
        for weight, accounts in accounts_by_weight.items()
    )
    return F.expr(f"CAST(coalesce(sum(CASE {cases} END), 0) AS {MONEY_TYPE})")


def build_measure_aggregates(measures: Sequence[str]) -> list[Column]:
    """Build aggregate expressions for the named measures in the chart of accounts.

    One conditional sum per measure needs a single shuffle of pre-aggregated rows; a pivot would need two.
    """
    return [
        weighted_sum(weights).alias(name)
        for name, weights in weights_of(measures).items()
    ]


def aggregate_blocks(movements: DataFrame, blocks: Sequence[Block]) -> DataFrame:
    """Aggregate several blocks into one wide row per filing. Use :func:`rows_of_block` to extract a single block."""
    has_lines = [
        F.bool_or(F.col("block") == block.name).alias(f"has_{block.name}")
        for block in blocks
    ]
    measures = [measure for block in blocks for measure in block.measures]
    return movements.groupBy(*FILING_KEY).agg(
        *has_lines, *build_measure_aggregates(measures)
    )


def rows_of_block(sums: DataFrame, block: Block) -> DataFrame:
    """Select a block's measures for the filings that have at least one line in that block."""
    return sums.filter(f"has_{block.name}").select(*FILING_KEY, *block.measures)


def linear_combination(weights: Weights, columns: Mapping[str, Column]) -> Column:
    """Return the row-wise weighted sum of ``columns``."""
    return reduce(
        operator.add, [columns[name] * weight for name, weight in weights.items()]
    ).cast(MONEY_TYPE)


def consolidate_blocks(block_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the income statement from rows that each contain one block's measures and nulls for the rest.

    Summing the unioned blocks is equivalent to full outer joining them and filling nulls with zero, but takes
    one shuffle and avoids fan-out on duplicate keys. Block totals are not validated.
    """
    totals = block_rows.groupBy(*keys).agg(
        *[money_sum(name).alias(name) for name in BLOCK_MEASURES]
    )
    columns = {name: F.col(name) for name in BLOCK_MEASURES}
    results = {
        name: linear_combination(result.weights, columns)
        for name, result in flatten(RESULT_FORMULAS).items()
    }
    return totals.withColumns(results).select(*keys, *STATEMENT_MEASURES)
