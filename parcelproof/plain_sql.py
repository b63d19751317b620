"""Single-node SQL versions of the queries, used to cross-check the Spark jobs with DuckDB.

Each statement is a file in the ``sql`` folder of its query's package, and references input tables
and other statements by name. A ``{name}`` placeholder inlines that statement, so it reads any
tables that the enclosing ``WITH`` clause redefines.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Return the raw SQL of every statement, keyed by name."""
    folders = [*_PACKAGE_DIR.glob("*/sql"), *extra_folders]
    files = (file for folder in folders for file in folder.glob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_standalone_sql(name: str, *extra_folders: Path) -> str:
    """Build a self-contained query that depends only on the ten input tables."""
    return _prepend_ctes(name, load_statements(*extra_folders))


def _prepend_ctes(
    name: str, statements: Mapping[str, str], outer_ctes: frozenset[str] = frozenset()
) -> str:
    """Return a statement with its dependencies prepended as CTEs, excluding ``outer_ctes``."""
    ctes: dict[str, str] = {}

    def visit(current: str) -> None:
        sql = statements[current]
        defined = outer_ctes.union(re.findall(r"(\w+) AS \(", sql))
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if table in statements and table not in defined and table not in ctes:
                visit(table)
        ctes[current] = re.sub(
            r"\{(\w+)\}", lambda m: _prepend_ctes(m[1], statements, defined), sql
        )

    visit(name)
    clauses = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
