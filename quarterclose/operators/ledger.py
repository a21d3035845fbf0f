"""Parse raw ledger lines into typed columns and select the input lines for a statement.

"Raw lines" have ``archive_path`` and the four string columns of a ledger file. They may come from the
landed ledger, refilings or extracted archives. Already typed lines can be used instead wherever only
lenient parsing is needed, and are not parsed again; see :func:`with_raw_period_columns`.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterclose.functions.numbers import (
    MONEY_TYPE,
    account_code,
    lenient_amount,
    operator_number,
    strict_amount,
    whole_number,
)
from quarterclose.functions.periods import period_of_path
from quarterclose.functions.text import build_in_predicate, trim_whitespace
from quarterclose.operators.frames import with_columns_no_inline
from quarterclose.plans.calendar import (
    MAX_SELECTED_PERIODS,
    archive_path,
    candidate_periods,
)
from quarterclose.plans.chart import BLOCKS, Block

# Identifies a filing: one operator's ledger for one quarter.
FILING_KEY = ["entity_id", "period"]
# Lines that match on these columns are redelivered duplicates.
LINE_DEDUP_KEY = [*FILING_KEY, "account", "opening", "closing"]
LINE_COLUMNS = [*LINE_DEDUP_KEY, "movement"]
# Maps each balance to its raw source column.
RAW_BALANCE_COLUMNS = {"opening": "vl_saldo_inicial", "closing": "vl_saldo_final"}


def clean_lines(raw: DataFrame) -> DataFrame:
    """Add ``LINE_COLUMNS`` to raw lines using lenient parsing. No lines are dropped."""
    return (
        raw
        if _is_typed(raw)
        else _with_amounts(
            raw.withColumns({**_filing_key_columns(), **_account_columns()})
        )
    )


def with_raw_period_columns(typed: DataFrame) -> DataFrame:
    """Add the two raw columns used for period selection to lines with ``period``, ``account`` and ``movement``."""
    path = F.concat(F.substring("period", 3, 4), F.lit("/"), "period", F.lit(".zip"))
    return typed.withColumns(
        {"archive_path": path, "cd_conta_contabil": F.col("account")}
    )


def has_filing_key() -> Column:
    """Return a predicate for cleaned lines with a non-null operator and period."""
    return F.col("entity_id").isNotNull() & F.col("period").isNotNull()


def attributed_lines(
    raw: DataFrame, accounts: Sequence[str] | None = None
) -> DataFrame:
    """Return the :func:`clean_lines` rows that have an operator and a period, optionally filtered to ``accounts``.

    Each step parses only the lines that passed the previous filter, and the expensive amount parsing runs last.
    """
    if _is_typed(raw):
        return raw.filter(has_filing_key()).filter(
            "true" if accounts is None else build_in_predicate("account", accounts)
        )
    if accounts is None:
        with_account = raw.withColumns(_account_columns())
    else:
        with_account = with_columns_no_inline(raw, _account_columns()).filter(
            build_in_predicate("account", accounts)
        )
    return _with_amounts(
        with_columns_no_inline(with_account, _filing_key_columns()).filter(
            has_filing_key()
        )
    )


def filter_valid_lines(raw: DataFrame, accounts: Sequence[str]) -> DataFrame:
    """Return lines that exactly match one of ``accounts`` and whose operator ID and balances are valid numbers."""
    account_lines = raw.withColumn(
        "account", trim_whitespace(F.col("cd_conta_contabil"))
    ).filter(build_in_predicate("account", accounts))
    numeric_columns = {
        "entity_id": whole_number(F.col("reg_ans")),
        "movement": parse_movement_strict(),
    }
    valid_lines = with_columns_no_inline(account_lines, numeric_columns).dropna(
        subset=list(numeric_columns)
    )
    return valid_lines.withColumn("period", period_of_path(F.col("archive_path")))


def parse_movement_strict() -> Column:
    """Return a raw line's closing minus opening balance, or null if either is not a valid number."""
    return (
        strict_amount(F.col("vl_saldo_final"))
        - strict_amount(F.col("vl_saldo_inicial"))
    ).cast(MONEY_TYPE)


def is_in_periods(periods: Iterable[str]) -> Column:
    """Return a predicate on the raw ``archive_path`` that can be pushed down to Parquet to skip other quarters."""
    return F.expr(
        build_in_predicate("archive_path", map(archive_path, sorted(periods)))
    )


def with_block_name(lines: DataFrame, blocks: Sequence[Block] = BLOCKS) -> DataFrame:
    """Add a ``block`` column naming the block that contains each line's account, or null if there is none."""
    cases = " ".join(
        f"WHEN {build_in_predicate('account', block.accounts)} THEN '{block.name}'"
        for block in blocks
    )
    return lines.withColumn("block", F.expr(f"CASE {cases} END"))


def select_periods_by_block(
    raw: DataFrame, run_date: date, blocks: Sequence[Block] = BLOCKS
) -> dict[Block, list[str]]:
    """Return the latest candidate quarters that have data for each block, newest first.

    A quarter counts toward a block's limit even if none of its lines has a valid operator ID. This scans
    two low-cardinality columns and collects at most one row per block and candidate quarter.
    """
    candidates = candidate_periods(run_date)
    raw_accounts = (
        raw.filter(is_in_periods(candidates))
        .select("archive_path", "cd_conta_contabil")
        .distinct()
    )
    accounts = with_block_name(
        raw_accounts.withColumn("account", account_code(F.col("cd_conta_contabil"))),
        blocks,
    )
    block_paths = {
        tuple(row)
        for row in accounts.select("block", "archive_path").distinct().collect()
    }
    return {
        block: [
            period
            for period in candidates
            if (block.name, archive_path(period)) in block_paths
        ][:MAX_SELECTED_PERIODS]
        for block in blocks
    }


def is_in_selected_periods(periods_by_block: Mapping[Block, Sequence[str]]) -> Column:
    """Return a predicate for cleaned lines in their block's selected periods; see :func:`select_periods_by_block`."""
    predicates = [
        f"{build_in_predicate('account', block.accounts)} AND {build_in_predicate('period', periods)}"
        for block, periods in periods_by_block.items()
    ]
    return F.expr(" OR ".join(predicates))


def get_block_movements(
    raw: DataFrame, run_date: date, blocks: Sequence[Block] = BLOCKS
) -> DataFrame:
    """Return the cleaned input lines for the statement as of ``run_date``, tagged with their ``block``."""
    periods_by_block = select_periods_by_block(raw, run_date, blocks)
    period_lines = raw.filter(is_in_periods(set().union(*periods_by_block.values())))
    lines = attributed_lines(
        period_lines, [account for block in blocks for account in block.accounts]
    )
    return with_block_name(
        lines.filter(is_in_selected_periods(periods_by_block)), blocks
    )


def _is_typed(lines: DataFrame) -> bool:
    return {*FILING_KEY, "account", "movement"} <= set(lines.columns)


def _filing_key_columns() -> dict[str, Column]:
    return {
        "entity_id": operator_number(F.col("reg_ans")),
        "period": period_of_path(F.col("archive_path")),
    }


def _account_columns() -> dict[str, Column]:
    return {"account": account_code(F.col("cd_conta_contabil"))}


def _with_amounts(raw: DataFrame) -> DataFrame:
    typed = raw.withColumns(
        {
            name: lenient_amount(F.col(raw_name))
            for name, raw_name in RAW_BALANCE_COLUMNS.items()
        }
    )
    return typed.withColumn(
        "movement", (F.col("closing") - F.col("opening")).cast(MONEY_TYPE)
    )
