"""DuckDB reference queries for validating results against a second engine.

Each ``.sql`` file contains one SELECT and may reference other files by name as if they were tables.
"""

import re
from collections.abc import Iterable
from graphlib import TopologicalSorter
from pathlib import Path

_PACKAGE = Path(__file__).parent
_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statements(extra_folders: Iterable[Path] = ()) -> dict[str, str]:
    """Load all SQL statements, keyed by file stem, with their dependencies inlined as CTEs."""
    queries = {
        file.stem: file.read_text(encoding="utf-8")
        for folder in (_PACKAGE, *extra_folders)
        for file in sorted(folder.rglob("*.sql"))
    }
    return {name: _inline_dependencies(name, queries) for name in queries}


def _inline_dependencies(name: str, queries: dict[str, str]) -> str:
    deps, pending = {}, [name]
    while pending:
        current = pending.pop()
        if current not in deps:
            deps[current] = [
                t for t in _TABLE_NAME.findall(queries[current]) if t in queries
            ]
            pending.extend(deps[current])
    ctes = [
        f"{cte} AS (\n{queries[cte]})" for cte in TopologicalSorter(deps).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
