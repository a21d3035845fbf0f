"""Tests for building the income statement from the raw ledger, then storing and publishing it."""

import json
from datetime import date
from pathlib import Path
from quarterclose.jobs.ledger.lines import ledger_movements
from quarterclose.jobs.statements.custom import evaluate_statement_formulas
from quarterclose.plans.calendar import RUN_DATE_ENV_VAR
from tests.support.builders import make_ledger_line, write_tables
from tests.support.compare import collect_sorted_tuples

HEADERS = [
    "REG_ANS",
    "Contraprestações efetivas",
    "Eventos Líquidos",
    "Resultado",
    "331",
    "332",
    "333",
    "34",
    "441",
    "442",
    "Resultado Bruto",
    "Resultado Operacional",
    "Resultado Financeiro Líquido",
    "Resultado Patrimonial",
    "Resultado Antes impostos",
    "6111",
    "6112",
    "6119",
    "612",
    "Resultado Líquido",
]


def test_twelve_quarter_window_is_applied_per_block(spark, tmp_path):
    quarters = [
        f"{q}T{year}"
        for year in range(2021, 2026)
        for q in (1, 2, 3, 4)
        if (q, year) != (2, 2024)
    ]
    lines = [make_ledger_line("1", period, "311", "1") for period in quarters]
    lines += [
        make_ledger_line("no id", "1T2026", "311", "1"),
        make_ledger_line("1", "1T2022", "612", "1"),
        make_ledger_line("1", "4T2021", "612", "1"),
    ]
    actual = collect_sorted_tuples(
        ledger_movements(spark, write_tables(tmp_path, ledger_lines=lines)),
        "block",
        "period",
    )
    assert actual == sorted(
        [("taxes", "1T2022"), *[("underwriting", period) for period in quarters[-11:]]]
    )


def test_circular_measures_are_reported(spark, odd_dir, out_dir):
    evaluate_statement_formulas(spark, odd_dir, out_dir)
    summary = json.loads(Path(out_dir, "reports/statement_formulas.json").read_text())
    assert summary["undefined"] == ["after", "itself", "ping", "pong"]


def test_evaluates_deeply_nested_measures(spark, tmp_path):
    terms = [
        (f"m{n}", operand, 1) for n in range(1, 301) for operand in (f"m{n - 1}", "311")
    ]
    formulas = [
        dict(zip(["measure_name", "operand", "factor"], term))
        for term in [*terms, ("m1", "${x} \\'", 5)]
    ]
    data_dir = write_tables(
        tmp_path,
        statement_formulas=formulas,
        ledger_lines=[make_ledger_line("1", "1T2024", "311", "2")],
    )
    amounts = collect_sorted_tuples(
        evaluate_statement_formulas(spark, data_dir), "depth", "amount"
    )
    assert amounts == [(n, 2 * n) for n in range(1, 301)]
