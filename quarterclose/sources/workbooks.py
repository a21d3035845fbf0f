"""Bulk reader for spreadsheets of any layout."""

from collections.abc import Iterator
from decimal import Decimal
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterclose.functions.text import MISSING_MARKERS
from quarterclose.sources.decoding import (
    CHUNK_ROWS,
    HEADER,
    RECORD,
    Chunk,
    decode_files,
    repartition_for_decoding,
)
from quarterclose.sources.xlsx import iter_first_sheet_rows

_DECODED_COLUMNS = """
    row_no int, record_no bigint,
    cells array<struct<column_no:int, header:string, is_leftmost:boolean, text:string, number:double>>"""
_MISSING_VALUES = frozenset(MISSING_MARKERS)
_MAX_INT32 = 2**31 - 1


def decode_workbooks(files_df: DataFrame) -> DataFrame:
    """Decode each workbook's first sheet into a header (row 1), a record per non-empty data row, and an outcome.

    A row stores its ``cells`` in one array, so selecting columns by header needs no shuffle. Every cell has a
    ``text``, which for numbers is the shortest decimal form; ``number`` is null in a text cell. ``is_leftmost``
    is false for columns that duplicate an earlier header.
    """
    return decode_files(
        repartition_for_decoding(files_df), _decode_workbook, _DECODED_COLUMNS
    )


def get_cell_by_header(header: str) -> Column:
    """Return a decoded row's cell in the leftmost column with exactly this header, or null if there is none."""
    return F.get(
        F.filter(
            "cells", lambda cell: (cell["header"] == header) & cell["is_leftmost"]
        ),
        0,
    )


def _decode_workbook(content: bytes) -> Iterator[Chunk]:
    rows = _iter_non_empty_rows(content)
    record_counter = count(1)
    while chunk := list(islice(rows, CHUNK_ROWS)):
        if chunk[0][0] == 1:
            yield HEADER, {"row_no": [1], "cells": [chunk.pop(0)[1]]}
        if chunk:
            row_numbers, cells = zip(*chunk)
            record_numbers = list(islice(record_counter, len(chunk)))
            yield RECORD, {
                "row_no": row_numbers,
                "record_no": record_numbers,
                "cells": cells,
            }


def _iter_non_empty_rows(content: bytes) -> Iterator[tuple[int, list[tuple]]]:
    headers: dict[int, tuple[str, bool]] = {}
    for row_no, values in iter_first_sheet_rows(content):
        if max(row_no, *values, 0) > _MAX_INT32:
            raise ValueError(f"row {row_no} lies outside any sheet")
        cells = [
            (
                (column_no, value, None)
                if isinstance(value, str)
                else (column_no, _format_decimal(value), value)
            )
            for column_no, value in sorted(values.items())
            if value not in _MISSING_VALUES
        ]
        if row_no == 1:
            leftmost_columns = {
                text: column_no for column_no, text, _ in reversed(cells)
            }
            headers = {
                column_no: (text, leftmost_columns[text] == column_no)
                for column_no, text, _ in cells
            }
        if cells and row_no > 0:
            yield row_no, [
                (column_no, *headers.get(column_no, (None, False)), text, number)
                for column_no, text, number in cells
            ]


def _format_decimal(number: float) -> str:
    shortest_repr = repr(number + 0.0)
    return (
        format(Decimal(shortest_repr), "f")
        if "e" in shortest_repr
        else shortest_repr.removesuffix(".0")
    )
