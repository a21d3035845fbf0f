"""Tests for ledger line quarantine and balance repairs. The corrupted amounts are synthetic."""

import json
import random
import re
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import pytest

from quarterclose.jobs.quality.lines import quarantine_ledger_lines
from quarterclose.jobs.quality.repairs import propose_balance_repairs
from quarterclose.workspace import materialize
from tests.support import brute_force
from tests.support.builders import make_ledger_line, read_table_rows, write_tables
from tests.support.compare import (
    collect_dicts,
    run_sql,
    read_output_rows,
    collect_sorted_tuples,
)

LEAF_ACCOUNTS = ["3111", "3112", "312", "32", "411", "412"]
ACCOUNTS = ["3", "31", "311", "4", "41", *LEAF_ACCOUNTS]
BALANCE_COLUMNS = {"opening": "vl_saldo_inicial", "closing": "vl_saldo_final"}


def test_every_line_is_quarantined_or_accepted(spark, odd_dir, out_dir):
    quarantined = collect_dicts(quarantine_ledger_lines(spark, odd_dir, out_dir))
    accepted = read_output_rows(f"{out_dir}/screened_lines/verdict=accepted")
    source_rows = read_table_rows(odd_dir, "ledger_lines")
    assert sorted(row["line_id"] for row in quarantined + accepted) == [
        row["line_id"] for row in source_rows
    ]
    reason_counts = Counter(reason for row in quarantined for reason in row["reasons"])
    assert json.loads(Path(out_dir, "reports/quarantine.json").read_text()) == {
        "lines": len(quarantined),
        **reason_counts,
    }


@pytest.fixture
def sound_ledger():
    """Return year-to-date lines whose totals and carried-forward balances reconcile, keyed by (operator, quarter, account)."""
    rng, ledger = random.Random(8), {}
    for operator in range(1, 13):
        movements = {
            leaf: [rng.randrange(1000, 90000) for _ in range(4)]
            for leaf in LEAF_ACCOUNTS
        }
        for quarter in (1, 2, 3, 4):
            for account in ACCOUNTS:
                leaf_movements = [
                    amounts
                    for leaf, amounts in movements.items()
                    if leaf.startswith(account)
                ]
                opening, closing = (
                    str(sum(sum(series[:end]) for series in leaf_movements))
                    for end in (quarter - 1, quarter)
                )
                ledger[operator, quarter, account] = make_ledger_line(
                    str(operator), f"{quarter}T2024", account, closing, opening
                )
    return ledger


def test_repairs_exactly_the_corrupted_balances(
    spark, like_a_cluster, sound_ledger, tmp_path, out_dir
):
    expected = []

    def corrupt_balance(operator, quarter, account, balance_type, template, reason):
        row = sound_ledger[operator, quarter, account]
        expected.append(
            (
                operator,
                f"{quarter}T2024",
                account,
                balance_type,
                int(row[BALANCE_COLUMNS[balance_type]]),
                reason,
            )
        )
        row[BALANCE_COLUMNS[balance_type]] = template.format(
            row[BALANCE_COLUMNS[balance_type]]
        )

    corrupt_balance(1, 2, "3111", "closing", "n/d", "unreadable")
    corrupt_balance(2, 3, "411", "opening", "{}.00", "decimal_point")
    corrupt_balance(3, 4, "32", "closing", "-{}", "sign")
    corrupt_balance(4, 4, "31", "closing", "1{}", "outvoted")
    for account in ("3", "31", "311"):
        corrupt_balance(5, 4, account, "closing", "", "unreadable")
    for balance_type in BALANCE_COLUMNS:
        corrupt_balance(6, 2, "312", balance_type, "", "missing")
    del sound_ledger[6, 2, "312"]
    lines = [*sound_ledger.values(), sound_ledger[7, 1, "411"]]

    repairs_df = propose_balance_repairs(
        spark, write_tables(tmp_path, ledger_lines=lines), out_dir
    )
    proposed = collect_sorted_tuples(
        repairs_df,
        "entity_id",
        "period",
        "account",
        "balance",
        "proposed_amount",
        "reason",
    )
    assert proposed == sorted(expected)
    assert read_output_rows(f"{out_dir}/reports/unresolved_balance_checks") == []


def test_ambiguous_mismatch_is_reported_as_unresolved(
    spark, sound_ledger, tmp_path, out_dir
):
    sound_ledger[1, 4, "411"]["vl_saldo_final"] += "7"
    assert propose_balance_repairs(
        spark, write_tables(tmp_path, ledger_lines=sound_ledger.values()), out_dir
    ).isEmpty()
    [check] = read_output_rows(f"{out_dir}/reports/unresolved_balance_checks")
    assert list(check.values())[:4] == [1, "4T2024", "41", "closing_total"]


def compute_check_differences(balances):
    """Return the difference for each reconciliation check that has both operands.

    `balances` is keyed by (operator, period, account, balance type).
    """
    differences = {}
    subaccount_totals = defaultdict(int)
    for (operator, period, account, balance_type), amount in balances.items():
        subaccount_totals[operator, period, account[:-1], balance_type] += amount
    for (operator, period, account, balance_type), amount in balances.items():
        if (operator, period, account, balance_type) in subaccount_totals:
            differences[operator, period, account, f"{balance_type}_total"] = (
                amount - subaccount_totals[operator, period, account, balance_type]
            )
        prev_closing_key = (
            operator,
            f"{int(period[0]) - 1}{period[1:]}",
            account,
            "closing",
        )
        if balance_type == "opening" and prev_closing_key in balances:
            differences[operator, period, account, "carry"] = (
                amount - balances[prev_closing_key]
            )
    return differences


def test_repairs_preserve_passing_checks_and_report_remaining_failures(
    spark, data_dir, out_dir
):
    lines = [row for row in run_sql(data_dir, "attributed_lines") if row["account"]]
    balances = defaultdict(int)
    filed_periods = defaultdict(set)
    account_periods = defaultdict(set)
    dedup_columns = ["entity_id", "period", "account", "read_opening", "read_closing"]
    for operator, period, account, *amounts in brute_force.group_rows(
        lines, *dedup_columns
    ):
        filed_periods[operator].add(period)
        account_periods[operator, account].add(period)
        for balance_type, amount in zip(BALANCE_COLUMNS, amounts):
            balances[operator, period, account, balance_type] += amount or 0
    for (operator, account), periods in account_periods.items():
        if 2 * len(periods) > len(filed_periods[operator]):
            balances.update(
                dict.fromkeys(
                    product(
                        [operator],
                        filed_periods[operator] - periods,
                        [account],
                        BALANCE_COLUMNS,
                    ),
                    0,
                )
            )

    repairs = collect_dicts(propose_balance_repairs(spark, data_dir, out_dir))
    proposed = {tuple(row.values())[:4]: row["proposed_amount"] for row in repairs}
    assert 0 < len(proposed) == len(repairs)
    failures_before = {
        check
        for check, difference in compute_check_differences(balances).items()
        if difference
    }
    failures_after = {
        check: difference
        for check, difference in compute_check_differences(balances | proposed).items()
        if difference
    }
    assert failures_after.keys() <= failures_before
    assert len(failures_before) - len(failures_after) == sum(
        row["n_checks"] for row in repairs
    )
    reported = read_output_rows(f"{out_dir}/reports/unresolved_balance_checks")
    assert {
        tuple(row.values())[:4]: row["difference"] for row in reported
    } == failures_after


def test_recovers_held_out_sample_balances(spark, sample_dir, tmp_path):
    lines_by_id = {
        row["line_id"]: row for row in read_table_rows(sample_dir, "ledger_lines")
    }
    lines_by_account = brute_force.group_rows(
        run_sql(sample_dir, "attributed_lines"), "entity_id", "period", "account"
    )
    single_line_keys = sorted(
        key
        for key, rows in lines_by_account.items()
        if len(rows) == 1 and rows[0]["closing"]
    )
    held_out = {
        key: lines_by_account[key][0]
        for key in random.Random(9).sample(single_line_keys, 300)
    }
    for row in held_out.values():
        lines_by_id[row["line_id"]]["vl_saldo_final"] = None
    repairs_df = propose_balance_repairs(
        spark, write_tables(tmp_path, ledger_lines=lines_by_id.values())
    )
    closing_repairs = collect_sorted_tuples(
        repairs_df.filter("balance = 'closing'"),
        "entity_id",
        "period",
        "account",
        "proposed_amount",
    )
    outcomes = [
        row[3] == held_out[row[:3]]["closing"]
        for row in closing_repairs
        if row[:3] in held_out
    ]
    assert len(outcomes) >= 0.75 * len(held_out)
    assert sum(outcomes) >= 0.95 * len(outcomes)


def test_skewed_operator_is_not_shuffled_by_year_before_aggregation(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(
        "quarterclose.jobs.quality.repairs.materialize", explain_and_materialize
    )
    operator_by_account = {f"9{n:04d}": str(n if n % 3 else 0) for n in range(300)}
    lines = [
        make_ledger_line(operator, period, account + suffix, closing, opening)
        for account, operator in operator_by_account.items()
        for suffix in ("", "1")
        for period, opening, closing in (
            ("1T2024", "0", "5" if suffix else "500"),
            ("2T2024", "5", "9"),
        )
    ]
    repairs_df = propose_balance_repairs(
        spark, write_tables(tmp_path, ledger_lines=lines)
    )
    assert collect_sorted_tuples(
        repairs_df, "account", "period", "proposed_amount"
    ) == [(code, "1T2024", 5) for code in operator_by_account]
    unaggregated_shuffle_pattern = (
        r"hashpartitioning\(entity_id#\w+, year#\w+, \d+\).*\n(?!.*Aggregate)"
    )
    assert not re.search(unaggregated_shuffle_pattern, capsys.readouterr().out)


def test_passing_checks_are_not_materialized(
    spark, sound_ledger, tmp_path, monkeypatch
):
    materialized_dfs = []

    def materialize_and_record(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(
        "quarterclose.jobs.quality.repairs.materialize", materialize_and_record
    )
    assert propose_balance_repairs(
        spark, write_tables(tmp_path, ledger_lines=sound_ledger.values())
    ).isEmpty()
    assert sum(df.count() for df in materialized_dfs) <= len(sound_ledger) / 2


def test_repairs_spurious_account_and_account_missing_for_whole_year(spark, tmp_path):
    lines = [
        make_ledger_line("1", f"1T{year}", account, closing, "0")
        for year in (2022, 2023, 2024)
        for account, closing in (("3", "12"), ("31", "5"), ("32", "7"))
        if (year, account) != (2023, "32")
    ]
    lines.append(make_ledger_line("1", "1T2024", "33", "4", "0"))
    repairs_df = propose_balance_repairs(
        spark, write_tables(tmp_path, ledger_lines=lines)
    )
    assert collect_sorted_tuples(
        repairs_df,
        "period",
        "account",
        "balance",
        "filed_amount",
        "proposed_amount",
        "reason",
    ) == [
        ("1T2023", "32", "closing", None, 7, "missing"),
        ("1T2024", "33", "closing", 4, 0, "stray"),
    ]
