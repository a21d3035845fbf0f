"""Helpers for collecting and comparing test results."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from quarterclose.sql import build_sql


def collect_dicts(df):
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the selected columns as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns))),
        key=_sort_key,
    )


def run_sql(data_dir, query_name):
    """Run the library's named SQL query in DuckDB and return the rows as dictionaries."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.sql(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        result = connection.sql(build_sql(query_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def read_output_rows(folder):
    """Read an output folder's Parquet files in file name order, preserving row order within each file."""
    return [
        row
        for part in sorted(Path(folder).glob("*.parquet"))
        for row in pq.ParquetFile(part).read().to_pylist()
    ]


def read_latest_export(out_dir, name, run_date="2026-06-30"):
    """Read the latest complete export for the run date as a mapping of relative path to content."""
    marker = max(Path(out_dir, name, str(run_date)).glob("*/COMPLETE"))
    paths = (
        path
        for path in marker.parent.rglob("*")
        if path.is_file() and "COMPLETE" not in path.name
    )
    return {str(path.relative_to(marker.parent)): path.read_bytes() for path in paths}


def list_subfolders(folder):
    """Return the sorted names of a folder's subfolders."""
    return sorted(path.name for path in Path(folder).iterdir() if path.is_dir())


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order. Floats are compared with a small tolerance."""
    actual = actual if isinstance(actual, list) else collect_dicts(actual)
    assert len(actual) == len(expected)
    sorted_results = [
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    ]
    for got, wanted in zip(*sorted_results):
        assert list(got) == list(wanted)
        assert all(
            map(_values_match, got.values(), wanted.values())
        ), f"{got} differs from {wanted}"


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted


def _sort_key(values):
    return [(value is None, 0 if value is None else value) for value in values]
