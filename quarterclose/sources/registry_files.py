"""CSV files of the operator registry."""

import io
from collections.abc import Iterator

from pyspark.sql import DataFrame

from quarterclose.functions.text import MISSING_MARKERS
from quarterclose.plans.headers import REGISTRY_PREFIXES
from quarterclose.sources.decoding import HEADER, RECORD, Chunk, decode_files

_MISSING_VALUES = frozenset(MISSING_MARKERS)


def _format_csv_line(cells: list[str]) -> str:
    return (
        ",".join('"' + text.replace('"', '""') + '"' if text else "" for text in cells)
        + "\n"
    )


def _make_headers_unique(headers: list[str]) -> list[str]:
    """Suffix empty and duplicate headers with their column number to avoid column name collisions."""
    unique_names: dict[str, str] = {}
    for column_no, name in enumerate(headers, 1):
        while not name or name.lower() in unique_names:
            name = f"{name}_{column_no}"
        unique_names[name.lower()] = name
    return list(unique_names.values())
