"""Tests for rerunning the import, close and export steps after new files arrive."""

import os
from datetime import date

import pytest

from quarterclose import files
from quarterclose.jobs.operating.export import export_operating_workbooks
from tests.support.builders import make_movement_row, write_tables
from tests.support.compare import read_latest_export

EMPTY_TABLES = dict.fromkeys(["ledger_refilings", "movement_rows", "block_rows"], [])


def registry_csv(*entries):
    return "\n".join(["Registro;Nome_Fantasia;Modalidade", *entries]).encode()


def test_latest_export_excludes_report_that_fails_audit_on_rerun(
    spark, tmp_path, out_dir
):
    for rows in (
        [make_movement_row("A", "1", "Alfa"), make_movement_row("B", "1", "Alfa")],
        [make_movement_row("B", "1", "Beta")],
    ):
        export_operating_workbooks(
            spark, write_tables(tmp_path, movement_rows=rows), out_dir
        )
    assert list(read_latest_export(out_dir, "operating_workbooks")) == [
        "A_1T2024_30_06_2026.xlsx"
    ]
