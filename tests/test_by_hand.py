"""Small test cases with hand-calculated expected results."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from quarterclose.catalog import JOBS
from tests.support.builders import make_ledger_line, make_movement_row, write_tables
from tests.support.compare import collect_sorted_tuples


@pytest.fixture
def result(spark, tmp_path):
    return lambda job, **tables: collect_sorted_tuples(
        JOBS[job](spark, write_tables(tmp_path, **tables)), "*"
    )


@pytest.fixture(params=["500000", "8"], ids=["small_filings", "large_filings"])
def any_task_size(request, configure):
    """Run a test twice: with filings that fit in one task, and with tasks limited to two ledger lines."""
    configure({"spark.quarterclose.rowsPerTask": request.param})


def make_filing_lines(*filings):
    """Build ledger lines from (operator, period, premiums, claims) tuples."""
    return [
        make_ledger_line(str(operator), period, account, str(amount))
        for operator, period, *amounts in filings
        for account, amount in zip(("311", "411"), amounts)
    ]


def make_registry_rows(*entries):
    return [
        {"registro_operadora": str(operator), "modalidade": modality}
        for operator, modality in entries
    ]


def make_refiling_line(filing_id, day, *args, **kwargs):
    return make_ledger_line(
        *args, filing_id=filing_id, filed_at=datetime(2025, 3, day), **kwargs
    )


def test_peer_benchmark(result):
    lines = make_filing_lines(
        *[(n, "1T2024", 100, claims) for n, claims in enumerate([25, 25, 75, 100, 50])]
    )
    lines += make_filing_lines((5, "1T2024", 0, 9))
    assert result(
        "peer_benchmark",
        ledger_lines=lines,
        operator_registry=make_registry_rows(*[(n, "M") for n in range(4)]),
    ) == [
        (0, "1T2024", "M", 0.25, 4, 0.5, 0),
        (1, "1T2024", "M", 0.25, 4, 0.5, 0),
        (2, "1T2024", "M", 0.75, 4, 0.5, 2 / 3),
        (3, "1T2024", "M", 1, 4, 0.5, 1),
        (4, "1T2024", "unknown", 0.5, 1, 0.5, 0),
    ]


def test_modality_statement(result):
    lines = make_filing_lines(
        (1, "1T2024", 100, 40), (2, "1T2024", 100, 110), (3, "1T2024", 0, 50)
    )
    assert result(
        "modality_statement",
        ledger_lines=lines,
        operator_registry=make_registry_rows((1, "O"), (1, "M"), (2, "M")),
    ) == [
        ("market", "1T2024", None, 3, 2, 200, 200, 0, 0, 1),
        ("modality", "1T2024", "M", 2, 1, 200, 150, 50, 50, 0.75),
        ("modality", "1T2024", "unknown", 1, 1, 0, 50, -50, -50, None),
    ]


def test_trailing_year_results(result):
    lines = make_filing_lines(
        (1, "1T2023", 80, 20), (1, "3T2023", 20, 30), (1, "1T2024", 100, 60)
    )
    assert result("trailing_year_results", ledger_lines=lines) == [
        (1, "1T2023", 1, 80, 20, 60, 0.25, 80, None, None),
        (1, "1T2024", 2, 120, 90, 30, 0.75, 100, 80, 0.25),
        (1, "3T2023", 2, 100, 50, 50, 0.5, 20, None, None),
    ]


def test_loss_streaks(result):
    claims = {
        "3T2023": 11,
        "4T2023": 12,
        "1T2024": 13,
        "2T2024": 10,
        "3T2024": 19,
        "1T2025": 14,
        "2T2025": 15,
    }
    assert result(
        "loss_streaks",
        ledger_lines=make_filing_lines(
            *[(1, period, 10, claims[period]) for period in claims]
        ),
    ) == [
        (1, "1T2025", "2T2025", 2, -9, True),
        (1, "3T2023", "1T2024", 3, -6, False),
    ]


def test_filing_gaps(result):
    published_periods = ["3T2023", "4T2023", "2T2024", "3T2024", "4T2024"]
    filed_periods = {"1": published_periods, "2": ["3T2023", "3T2024"], "3": ["4T2024"]}
    lines = [
        make_ledger_line(operator, period, "1", "0")
        for operator in filed_periods
        for period in filed_periods[operator]
    ]
    assert result("filing_gaps", ledger_lines=lines) == [
        (2, "4T2023", "2T2024", 2, True),
        (2, "4T2024", "4T2024", 1, False),
    ]


def test_operator_name_history(result):
    name_periods = [
        ("Alfa", "1T24"),
        ("Slip", "1T2024"),
        (" ", "2T2024"),
        ("Alfa", "3T2024"),
        ("ALFA", "4T2024"),
    ]
    rows = [
        make_movement_row("w", "1", *entry)
        for entry in [*name_periods, ("Alfa", "1T2025"), ("Never", "5T2025")]
    ]
    assert result("operator_name_history", movement_rows=rows) == [
        ("w", "1", 1, "Alfa", "1T2024", "3T2024", 2, False),
        ("w", "1", 2, "ALFA", "4T2024", "4T2024", 1, False),
        ("w", "1", 3, "Alfa", "1T2025", "1T2025", 1, True),
    ]


def test_restatement_impact(result):
    lines = [
        make_ledger_line("1", "1T2024", account, "10")
        for account in ("311", "311", "411", "35")
    ]
    latest_refiling = [
        make_refiling_line(2, 9, "1", "1T2024", *fields)
        for fields in (("311", "25"), ("411", "10"), ("612", "3"))
    ]
    refilings = [
        *latest_refiling,
        {**latest_refiling[0], "entry_id": 1},
        make_refiling_line(3, 1, "1", "1T2024", "311", "99"),
    ]
    assert result(
        "restatement_impact", ledger_lines=lines, ledger_refilings=refilings
    ) == [
        (1, "1T2024", "311", 2, "changed", 20, 25, 5),
        (1, "1T2024", "35", 2, "removed", 10, None, -10),
        (1, "1T2024", "612", 2, "added", None, 3, 3),
    ]


def test_block_version_changes(result):
    file_dates = ["01_01_2024", "31_12_2024", "01_02_2025"]
    files = [
        {"folder": "f", "file_name": f"base_calculo_dinamico_X_{file_date}.xlsx"}
        for file_date in file_dates
    ]
    records = [
        (1, "9", 1),
        (2, "1", 5),
        (2, "2", 5),
        (2, "3", 5),
        (3, "1", 2),
        (3, "01", 3),
        (3, "2", 7),
        (3, "4", 1),
    ]
    rows = [
        {
            "file_id": file_id,
            "reg_ans": operator,
            "trimestre": "1T2024",
            "x": Decimal(x),
        }
        for file_id, operator, x in records
    ]
    assert [
        row[2:]
        for row in result("block_version_changes", folder_files=files, block_rows=rows)
    ] == [
        (2, "1T2024", "changed", 5, 7, 2),
        (3, "1T2024", "removed", 5, None, -5),
        (4, "1T2024", "added", None, 1, 1),
    ]


def test_ledger_control_totals_edge_cases(result, any_task_size):
    # The malformed values and extreme amounts are synthetic.
    lines = [
        *[make_ledger_line("1", "1T2024", "311", "5", line_id=1)] * 2,
        make_ledger_line("01", "1T2024", "3.1.1", None, "3"),
        make_ledger_line("1", "1T2024", None, "2"),
        make_ledger_line("2", "1T2024", "311", "1"),
        *[
            make_ledger_line(operator, "1T2024", "311", "10")
            for operator in (None, "", "abc")
        ],
        make_ledger_line(
            "1", "2T2024", "41", "999999999999999999,99", "-999999999999999999,99"
        ),
        make_ledger_line("3", "2T2024", "41", "-9999999999999999,99"),
        make_ledger_line(None, "3T2024", "41", "4"),
        make_ledger_line("4", "5T2024", "311", "100"),
    ]
    large_total = Decimal("1989999999999999999.99")
    assert result("ledger_control_totals", ledger_lines=lines) == [
        ("account", "1T2024", "", 1, 1, 1, 2),
        ("account", "1T2024", "311", 7, 2, 1, 38),
        ("account", "2T2024", "41", 2, 2, 1, large_total),
        ("account", "3T2024", "41", 1, 0, 1, 4),
        ("all", None, None, 11, 3, 3, large_total + 44),
        ("period", "1T2024", None, 8, 2, 1, 40),
        ("period", "2T2024", None, 2, 2, 1, large_total),
        ("period", "3T2024", None, 1, 0, 1, 4),
    ]


def test_balance_continuity_breaks(result):
    balances = {
        "3T2023": ("5", "1"),
        "4T2023": ("9", "5"),
        "1T2024": ("4", "0"),
        "2T2024": ("8", "6"),
        "4T2024": "11",
    }
    lines = [
        make_ledger_line("1", period, "311", *balances[period]) for period in balances
    ]
    assert result("balance_continuity_breaks", ledger_lines=lines) == [
        (1, "311", "2T2024", 4, 6, 2)
    ]


def test_subaccount_reconciliation(result):
    amounts = [
        ("3", 10),
        ("31", 10),
        ("311", 4),
        ("311", 1),
        ("312", 3),
        ("4", 7),
        ("411", 2),
    ]
    lines = [
        make_ledger_line("1", "1T2024", account, str(amount))
        for account, amount in amounts
    ]
    assert result("subaccount_reconciliation", ledger_lines=lines) == [
        (1, "1T2024", "31", 2, 10, 8, 2)
    ]


def test_subaccount_reconciliation_edge_cases(result, any_task_size):
    # The malformed values and extreme amounts are synthetic.
    lines = [
        *[make_ledger_line("1", "1T2024", "31", "5", line_id=1)] * 2,
        make_ledger_line("01", "1T2024", "3.1.1", None, "3"),
        make_ledger_line("1", "1T2024", "310", None, None),
        make_ledger_line("1", "1T2024", "3", "10"),
        make_ledger_line("1", "1T2024", None, "2"),
        make_ledger_line("1", "2T2024", "31", "1"),
        *[make_ledger_line("2", "1T2024", "04", "999999999999999999,99")] * 2,
        make_ledger_line("2", "1T2024", "041", "-9999999999999999,99"),
        make_ledger_line("2", "1T2024", "4", "1"),
        *[
            make_ledger_line(None, "1T2024", account, account)
            for account in ("3", "31")
        ],
        *[make_ledger_line("1", "5T2024", account, account) for account in ("3", "31")],
    ]
    parent_total = Decimal("1999999999999999999.98")
    children_total = Decimal("-9999999999999999.99")
    assert result("subaccount_reconciliation", ledger_lines=lines) == [
        (1, "1T2024", "31", 2, 10, -3, 13),
        (
            2,
            "1T2024",
            "04",
            1,
            parent_total,
            children_total,
            parent_total - children_total,
        ),
    ]


def test_statement_as_of_instant(spark, tmp_path):
    lines = [
        *make_filing_lines((1, "1T2024", 10, 4)),
        make_ledger_line("2", "1T2024", "311", "7", landed_at=datetime(2025, 3, 2)),
    ]
    refilings = [
        make_refiling_line(n, day, "1", "1T2024", "311", str(n))
        for n, day in ((30, 2), (20, 2), (40, 3))
    ]
    data_dir = write_tables(tmp_path, ledger_lines=lines, ledger_refilings=refilings)

    def collect_as_of(instant):
        return collect_sorted_tuples(
            JOBS["statement_as_of_instant"](spark, data_dir, instant),
            "filing_id",
            "net_result",
        )

    assert collect_as_of(datetime(2025, 3, 1, 23, 59, 59)) == [(None, 6)]
    assert collect_as_of(
        datetime(2025, 3, 1, 21, tzinfo=timezone(timedelta(hours=-3)))
    ) == [(30, 30), (None, 7)]
