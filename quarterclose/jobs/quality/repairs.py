"""Propose repairs for misparsed or missing ledger balances.

A consistent ledger passes two kinds of check: rollup (a total equals the sum of its direct sub-accounts)
and carry-forward (within a year, a quarter's opening balance equals the previous quarter's closing balance).
Each balance appears in up to three checks. A balance that passes any of them is confirmed and left unchanged;
the rest are suspect. Each check implies a value for a suspect balance, which is proposed if two checks agree
on it or if the check has no other suspect.

Balances that share a check are never repaired in the same pass, and a resolved check confirms all its
balances, which narrows the candidates for the next pass. Every pass therefore reduces the number of failing
checks, which guarantees termination. Failures that cannot be attributed to a balance are reported as unresolved.

Nearly all checks pass, so they run on one row per account and year. The row's eight balances are indexed by
*slot*, from Q1 opening to Q4 closing, and sets of slots are stored as bitmasks. Only failing checks are
exploded into rows, with one *term* per balance.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterclose.concurrency import alongside
from quarterclose.functions.numbers import (
    MONEY_TYPE,
    parse_amount_lenient,
    money_sum,
    or_zero,
)
from quarterclose.functions.periods import (
    period_from_index,
    extract_quarter,
    extract_year,
)
from quarterclose.jobs.quality.balances import (
    load_keyed_lines,
    estimate_shuffle_partitions,
    get_parent_account,
)
from quarterclose.operators.frames import union_by_name
from quarterclose.operators.joins import fits_broadcast, skew_safe_join
from quarterclose.operators.ledger import RAW_BALANCE_COLUMNS
from quarterclose.sinks.output import Output
from quarterclose.workspace import materialize

# Checks never span operators or years. Accounts per year are unbounded, so no step collects a whole operator-year.
_ENTITY_YEAR_KEY = ["entity_id", "year"]
_ACCOUNT_KEY = [*_ENTITY_YEAR_KEY, "account"]
# A rollup group is a total and its direct sub-accounts (at most ten).
_ROLLUP_KEY = [*_ENTITY_YEAR_KEY, "total"]
_BALANCE_KEY = [*_ENTITY_YEAR_KEY, "quarter_index", "account", "balance"]
_CHECK_COLUMNS = ["check_quarter_index", "check_account", "check"]
_CHECK_KEY = [*_ENTITY_YEAR_KEY, *_CHECK_COLUMNS]

_N_SLOTS = 8


def propose_balance_repairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Propose balance corrections that resolve failing rollup and carry-forward checks.

    Each row identifies an ``opening`` or ``closing`` balance, its ``filed_amount`` (null if the line is missing),
    the ``proposed_amount``, the likely ``reason``, the number of checks it resolves and the pass that found it.
    Redelivered lines are deduplicated.
    """
    num_partitions = estimate_shuffle_partitions(spark, data_dir)
    accounts = add_missing_accounts(
        aggregate_account_balances(load_keyed_lines(spark, data_dir), num_partitions),
        num_partitions,
    )
    checks = materialize(run_checks(accounts, num_partitions))
    repairs = materialize(repair_balances(get_suspect_terms(checks)))
    proposals = repairs.select(
        "entity_id",
        period_from_index(F.col("quarter_index")).alias("period"),
        "account",
        "balance",
        F.col("amount").alias("filed_amount"),
        "proposed_amount",
        "reason",
        "n_checks",
        "pass_no",
    )
    output = Output(spark, out_dir)
    with alongside(
        spark,
        lambda: output.report(
            "unresolved_balance_checks", get_unresolved_checks(checks, repairs)
        ),
    ):
        return output.table("balance_repairs", proposals)


def aggregate_account_balances(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Aggregate ``amounts`` per operator, year and account, with ``present`` and ``unreadable`` slot bitmasks."""
    period = F.col("period")
    quarter = F.col("quarter")
    parsed_lines = lines.select(
        "entity_id",
        extract_year(period).alias("year"),
        "account",
        (extract_quarter(period) - 1).alias("quarter"),
        *[
            parse_amount_lenient(F.col(raw_name)).alias(name)
            for name, raw_name in RAW_BALANCE_COLUMNS.items()
        ],
    )
    amounts = [
        F.sum(F.when(quarter == n, or_zero(F.col(name))))
        for n in range(4)
        for name in RAW_BALANCE_COLUMNS
    ]
    return materialize(
        parsed_lines.repartition(num_partitions, *_ACCOUNT_KEY)
        .distinct()
        .groupBy(*_ACCOUNT_KEY)
        .agg(
            F.array(*[amount.cast(MONEY_TYPE) for amount in amounts]).alias("amounts"),
            F.bit_or(_quarter_slot_mask(quarter)).alias("present"),
            F.bit_or(
                _quarter_slot_mask(quarter, F.isnull("opening"), F.isnull("closing"))
            ).alias("unreadable"),
        )
    )


def add_missing_accounts(accounts: DataFrame, num_partitions: int) -> DataFrame:
    """Add a placeholder row without amounts where a filing lacks an account found in most of the operator's filings.

    An account found in at most half of them gets placeholders flagged ``is_stray`` for the filings that contain it.
    """
    quarters = F.array(
        *[F.when(_has_slot("present", 2 * n), F.col("year") * 4 + n) for n in range(4)]
    )
    all_quarters = F.array_compact(F.flatten(F.collect_list(quarters)))
    entity_years = accounts.groupBy(*_ENTITY_YEAR_KEY).agg(
        F.bit_or("present").alias("present")
    )
    filings = entity_years.groupBy("entity_id").agg(all_quarters.alias("filings"))
    by_account = accounts.repartition(num_partitions, "entity_id", "account").groupBy(
        "entity_id", "account"
    )
    account_usage = materialize(by_account.agg(all_quarters.alias("used")))
    placeholders = materialize(
        skew_safe_join(account_usage, filings, ["entity_id"])
        .withColumn("absences", F.array_except("filings", "used"))
        .filter(F.size("absences") > 0)
        .withColumn("is_stray", F.size("absences") >= F.size("used"))
        .withColumn(
            "quarter_index",
            F.explode(
                F.when(F.col("is_stray"), F.col("used")).otherwise(F.col("absences"))
            ),
        )
        .withColumn("year", F.shiftright("quarter_index", 2))
        .select(
            *_ACCOUNT_KEY,
            _quarter_slot_mask(F.col("quarter_index") % 4).alias("present"),
            "is_stray",
        )
    )
    return union_by_name([accounts, placeholders])


def run_checks(accounts: DataFrame, num_partitions: int) -> DataFrame:
    """Run every check that has balances on both sides, and return the terms of those that fail.

    Each term has the ``difference`` between the sides, and ``is_confirmed`` if its balance passes another check.
    """
    differences = {
        f"total_{slot}": _rollup_difference(slot) for slot in range(_N_SLOTS)
    }
    differences |= {
        f"carry_{slot}": _carry_forward_difference(slot) for slot in range(_N_SLOTS)
    }
    passed_mask = _slot_mask(
        *[
            (F.col(f"total_{slot}") == 0) | (F.col(f"carry_{slot}") == 0)
            for slot in range(_N_SLOTS)
        ]
    )
    has_failure = F.greatest(*[F.col(name) != 0 for name in differences])
    failure = F.struct(
        "total",
        "amounts",
        "unreadable",
        "is_stray",
        F.array(*differences).alias("differences"),
    )
    return _get_failing_terms(
        _build_rollup_groups(accounts, num_partitions)
        .withColumns(differences)
        .select(
            *_ACCOUNT_KEY,
            passed_mask.alias("passed"),
            F.when(has_failure, failure).alias("failure"),
        )
        # An account is checked in its own rollup group and in its parent's, and either may confirm a balance.
        .repartition(num_partitions, *_ACCOUNT_KEY)
        .withColumn(
            "passed", F.bit_or("passed").over(Window.partitionBy(*_ACCOUNT_KEY))
        )
        .filter(F.col("failure").isNotNull())
        .select(*_ACCOUNT_KEY, "passed", "failure.*")
    )


def get_suspect_terms(checks: DataFrame) -> DataFrame:
    """Return one row per unconfirmed balance and check. The repair passes need only this small subset of the ledger."""
    return checks.filter("NOT is_confirmed").drop("is_confirmed")


def repair_balances(terms: DataFrame) -> DataFrame:
    """Run repair passes until no more repairs are found, and return one row per repaired balance."""
    is_repaired = F.col("repair").isNotNull()
    pass_repairs = []
    can_broadcast = False
    while True:
        evaluated_terms = materialize(_run_repair_pass(terms))
        pass_repairs.append(
            evaluated_terms.filter(is_repaired).select(
                "repair.*", "amount", F.lit(len(pass_repairs) + 1).alias("pass_no")
            )
        )
        if pass_repairs[-1].isEmpty():
            return union_by_name(pass_repairs).distinct()
        delta = F.sum(_repair_delta(F.col("repair.proposed_amount"))).over(
            Window.partitionBy(*_CHECK_KEY)
        )
        # The terms only shrink, so once all their operator-year keys fit in a broadcast, the repaired keys always will.
        can_broadcast = can_broadcast or fits_broadcast(
            evaluated_terms.select(*_ENTITY_YEAR_KEY)
        )
        remaining = skew_safe_join(
            evaluated_terms,
            pass_repairs[-1].select(*_ENTITY_YEAR_KEY).distinct(),
            _ENTITY_YEAR_KEY,
            "left_semi",
            can_broadcast or None,
        )
        terms = _filter_unconfirmed_terms(
            remaining.withColumn(
                "difference", F.col("difference") + or_zero(delta)
            ).drop("repair")
        )


def get_unresolved_checks(checks: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return the checks that still fail after the repairs are applied."""
    deltas = (
        _expand_check_terms(repairs)
        .groupBy(*_CHECK_KEY)
        .agg(F.sum(_repair_delta(F.col("proposed_amount"))).alias("shift"))
    )
    return (
        # Keep one row per check: exactly one term has `adds` set, either the total or the opening balance.
        checks.filter("adds")
        .join(deltas, _CHECK_KEY, "left")
        .select(
            "entity_id",
            period_from_index(F.col("check_quarter_index")).alias("period"),
            F.col("check_account").alias("account"),
            "check",
            (F.col("difference") + or_zero(F.col("shift"))).alias("difference"),
        )
        .filter(F.col("difference") != 0)
    )


def _build_rollup_groups(accounts: DataFrame, num_partitions: int) -> DataFrame:
    """Emit each account-year once with its own code as ``total``, and once with its parent's, if any."""
    return (
        accounts.withColumn(
            "total", F.explode(F.array("account", get_parent_account(F.col("account"))))
        )
        .filter(F.col("total") != "")
        .repartition(num_partitions, *_ROLLUP_KEY)
        .groupBy(*_ROLLUP_KEY, "account")
        .agg(
            F.bit_or("present").alias("present"),
            *[
                F.max(name).alias(name)
                for name in ("amounts", "unreadable", "is_stray")
            ],
        )
        .withColumn("is_total", F.col("account") == F.col("total"))
    )


def _rollup_difference(slot: int) -> Column:
    """Return a rollup group's total minus its sub-accounts; null unless both sides and this account have the slot."""
    rollup_window = Window.partitionBy(*_ROLLUP_KEY)
    is_total = F.col("is_total")
    amount = F.col("amounts")[slot]
    side_masks = [
        F.bit_or(F.when(side, F.col("present"))).over(rollup_window)
        for side in (is_total, ~is_total)
    ]
    difference = or_zero(
        F.sum(F.when(is_total, amount).otherwise(-amount)).over(rollup_window)
    )
    return F.when(
        _has_slot("present", slot)
        & _has_slot(side_masks[0], slot)
        & _has_slot(side_masks[1], slot),
        difference,
    )


def _carry_forward_difference(slot: int) -> Column:
    """Return opening minus previous closing for this slot's pair; null outside the account's own rollup group."""
    opening_slot = slot + slot % 2
    amounts = F.col("amounts")
    if opening_slot in (0, _N_SLOTS):
        return F.lit(None).cast(MONEY_TYPE)
    is_applicable = (
        F.col("is_total")
        & _has_slot("present", opening_slot)
        & _has_slot("present", opening_slot - 1)
    )
    return F.when(
        is_applicable,
        or_zero(amounts[opening_slot]) - or_zero(amounts[opening_slot - 1]),
    )


def _get_failing_terms(accounts: DataFrame) -> DataFrame:
    """Explode non-zero ``differences`` into terms, with a ``state`` for missing, unreadable or stray balances."""
    slot = F.col("position") % _N_SLOTS
    amount = F.col("amounts")[slot]
    state = F.when(amount.isNull(), "missing").when(
        _has_slot("unreadable", slot), "unreadable"
    )
    balances = (
        accounts.select(
            "*", F.posexplode("differences").alias("position", "difference")
        )
        .filter(F.col("difference") != 0)
        .select(
            *_ACCOUNT_KEY,
            (F.col("year") * 4 + F.shiftright(slot, 1)).alias("quarter_index"),
            F.when(slot % 2 == 0, "opening").otherwise("closing").alias("balance"),
            amount.alias("amount"),
            state.when(F.col("is_stray"), "stray").alias("state"),
            _has_slot("passed", slot).alias("is_confirmed"),
            "difference",
            "total",
            (F.col("position") >= _N_SLOTS).alias("is_carry"),
        )
    )
    is_matching_check = (F.col("check_account") == F.col("total")) & (
        (F.col("check") == "carry") == F.col("is_carry")
    )
    return (
        _expand_check_terms(balances)
        .filter(is_matching_check)
        .drop("total", "is_carry")
    )


def _expand_check_terms(balances: DataFrame) -> DataFrame:
    """Expand each balance into one row per check it may appear in, with ``adds`` giving its sign in that check."""
    account = F.col("account")
    quarter = F.col("quarter_index")
    is_opening = F.col("balance") == "opening"
    rollup_check = F.when(is_opening, "opening_total").otherwise("closing_total")
    total_term = [quarter, account, rollup_check, F.lit(True)]
    subaccount_term = [quarter, get_parent_account(account), rollup_check, F.lit(False)]
    carry_term = [
        F.when(is_opening, quarter).otherwise(quarter + 1),
        account,
        F.lit("carry"),
        is_opening,
    ]
    terms = balances.select(
        "*",
        F.stack(F.lit(3), *total_term, *subaccount_term, *carry_term).alias(
            *_CHECK_COLUMNS, "adds"
        ),
    )
    is_cross_year = (F.col("check") == "carry") & (
        F.col("check_quarter_index") % 4 == 0
    )
    return terms.filter(~is_cross_year)


def _filter_unconfirmed_terms(terms: DataFrame) -> DataFrame:
    """Keep the terms whose balance passes none of its checks."""
    passes_any = F.bool_or(F.col("difference") == 0).over(
        Window.partitionBy(*_BALANCE_KEY)
    )
    return (
        terms.withColumn("is_confirmed", passes_any)
        .filter("NOT is_confirmed")
        .drop("is_confirmed")
    )


def _run_repair_pass(terms: DataFrame) -> DataFrame:
    """Run one pass, adding a ``repair`` column with each balance's accepted repair, or null if it has none."""
    check_window = Window.partitionBy(*_CHECK_KEY)
    balance_window = Window.partitionBy(*_BALANCE_KEY)
    amount = or_zero(F.col("amount"))
    implied = F.col("implied")
    state = F.col("state")
    suspected_cause = (
        F.when(
            state.isin("missing", "unreadable") | ((state == "stray") & (implied == 0)),
            state,
        )
        .when(implied == -amount, "sign")
        .when(implied * 100 == amount, "decimal_point")
    )
    is_suspect = F.col("suspicion").isNotNull()
    is_only_suspect = (F.count("*").over(check_window) == 1) | (
        is_suspect & (F.count("suspicion").over(check_window) == 1)
    )
    # Structs compare field by field: the candidate resolving the most checks ranks first; the balance key breaks ties.
    candidate = F.struct(
        "n_checks",
        is_suspect.alias("is_suspect"),
        (F.col("check") == "carry").alias("is_carried"),
        *_BALANCE_KEY,
        implied.alias("proposed_amount"),
        F.coalesce("suspicion", F.lit("outvoted")).alias("reason"),
    )
    return (
        terms.withColumn(
            "implied", (amount - _signed_amount(F.col("difference"))).cast(MONEY_TYPE)
        )
        .withColumn("suspicion", suspected_cause)
        .withColumn(
            "n_checks",
            F.count("*").over(Window.partitionBy(*_BALANCE_KEY, "implied")).cast("int"),
        )
        .withColumn("bid", F.when((F.col("n_checks") > 1) | is_only_suspect, candidate))
        .withColumn("bid", F.max("bid").over(balance_window))
        .withColumn("wins_check", F.col("bid") == F.max("bid").over(check_window))
        .withColumn(
            "repair",
            F.when(F.bool_and("wins_check").over(balance_window), F.col("bid")),
        )
        .select(*terms.columns, "repair")
    )


def _signed_amount(amount: Column) -> Column:
    return F.when(F.col("adds"), amount).otherwise(-amount)


def _repair_delta(proposed_amount: Column) -> Column:
    """Return the change in a check's difference caused by repairing this term."""
    return _signed_amount(proposed_amount - or_zero(F.col("amount")))


def _slot_mask(*conditions: Column) -> Column:
    """Build a bitmask of the slots whose condition is true."""
    return sum(
        F.when(condition, 1 << slot).otherwise(0)
        for slot, condition in enumerate(conditions)
    )


def _quarter_slot_mask(
    quarter: Column, opening: Column | bool = True, closing: Column | bool = True
) -> Column:
    """Build a bitmask of a zero-based quarter's opening and closing slots, setting each if its condition is true."""
    return F.call_function(
        "shiftleft", _slot_mask(F.lit(opening), F.lit(closing)), 2 * quarter
    )


def _has_slot(mask: Column | str, slot: Column | int) -> Column:
    return F.getbit(mask, F.lit(slot)) == 1
