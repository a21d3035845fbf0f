"""Tests for consolidating manually edited block workbooks. The corrupt files are synthetic."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from quarterclose.jobs.blocks.consolidation import consolidate_stored_blocks
from quarterclose.jobs.blocks.workbooks import consolidate_block_workbooks
from tests.support import brute_force
from tests.support.builders import (
    BLOCK_HEADERS,
    make_block_workbooks,
    read_table_rows,
    write_tables,
)
from tests.support.compare import assert_same_rows, run_sql

BLOCK_TOTALS = [100, 0, 0, 0, 30]
UNDERWRITING_FILE, *_, TAX_FILE = make_block_workbooks(BLOCK_TOTALS)
COLUMNS_BY_HEADER = {
    "Contraprestações efetivas": "contraprestacoes",
    "Eventos Líquidos": "eventos_liquidos",
    "Resultado": "resultado",
    "AuxResBru": "aux_res_bru",
    "X": "x",
    "Resultado Financeiro Líquido": "resultado_financeiro",
    "Resultado Patrimonial": "resultado_patrimonial",
    "Resultado Final": "resultado_final",
}


def parse_amount(cell):
    text = (
        re.sub("[^0-9,-]", "", cell).replace(",", ".")
        if isinstance(cell, str)
        else brute_force.as_text(cell or 0.0)
    )
    if not re.fullmatch(r"-?(\d+\.?\d*|\.\d+)", text) or abs(Decimal(text)) >= 10**18:
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def parse_block_rows(file, content):
    """Parse a selected workbook into ``block_rows`` records, or return None if it is unreadable or invalid."""
    [headers] = [
        headers
        for prefix, headers in BLOCK_HEADERS.items()
        if file["file_name"].startswith(prefix)
    ]
    try:
        sheet = brute_force.Sheet({**file, "inbox": None, "content": content})
    except brute_force.READ_ERRORS:
        return None
    rows = sheet.rows.values()
    if not all(map(sheet.has, ["REG_ANS", "Trimestre", *headers])):
        return None
    if any(isinstance(sheet.cell(row, headers[-1]), str) for row in rows):
        return None
    return [
        {"file_id": file["file_id"]}
        | {
            header.lower(): brute_force.as_text(sheet.cell(row, header))
            for header in ("REG_ANS", "Trimestre")
        }
        | {
            COLUMNS_BY_HEADER.get(header, f"c{header}"): parse_amount(
                sheet.cell(row, header)
            )
            for header in headers
        }
        for row in rows
    ]


def test_consolidated_statements_match_reference(spark, data_dir, tmp_path):
    contents = {
        file["file_id"]: file["content"]
        for file in read_table_rows(data_dir, "block_workbooks")
    }
    latest_files = run_sql(data_dir, "latest_block_files")
    parsed_files = [
        parse_block_rows(file, contents.get(file["file_id"])) for file in latest_files
    ]
    valid_files = [
        file for file, rows in zip(latest_files, parsed_files) if rows is not None
    ]
    empty_tables = dict.fromkeys(
        ["ledger_lines", "ledger_refilings", "movement_rows", "operator_registry"], []
    )
    reference_dir = write_tables(
        tmp_path,
        folder_files=valid_files,
        block_rows=sum(filter(None, parsed_files), []),
        **empty_tables,
    )
    expected = run_sql(reference_dir, "consolidate_stored_blocks")
    assert expected
    assert_same_rows(consolidate_block_workbooks(spark, data_dir), expected)
