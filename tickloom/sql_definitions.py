"""Single-machine reference SQL (DuckDB dialect) that defines each query's expected result.

Each ``<name>.sql`` is stored next to the code for query ``<name>``, and the tests compare their
results. A ``-- uses: a, b`` header on the first line lets a file read other files' results as tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    uses_match = re.match(r"-- uses: (.+)", sql)
    ctes: dict[str, str] = {}
    for dependency in uses_match[1].split(", ") if uses_match else ():
        ctes |= _resolve_dependencies(dependency)
    return ctes | {name: sql}


def sql_definition(name: str) -> str | None:
    """Return a self-contained statement over the input tables, or None if the query has no SQL equivalent."""
    if name not in _find_sql_files():
        return None
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
