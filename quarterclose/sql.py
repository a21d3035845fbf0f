"""Load the ``.sql`` files stored next to the jobs, which compute the same results in DuckDB.

A file may start with ``-- uses: a, b`` to read the results of other files as tables.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql(name: str) -> bool:
    """Return whether a SQL file exists for the named result."""
    return name in _load_sql_files()


def build_sql(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies inlined as CTEs."""
    sql_by_name = _load_sql_files()
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[current])
            for dep in line.split(", ")
        ]
        pending.extend(dependencies[current])
    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
