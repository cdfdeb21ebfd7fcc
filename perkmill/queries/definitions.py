"""DuckDB SQL definitions of the queries, written against views named after the input tables.

A SQL file can select from another by name. The ``:outer_space`` placeholder expands to a regex
matching leading and trailing whitespace.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_WHITESPACE_PATTERN = r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]"


def load_sql_definition(name: str, *extra_folders: Path) -> str:
    """Load ``<name>.sql`` as a single statement, with its dependencies included as CTEs."""
    paths = {
        path.stem: path
        for f in (SQL_FOLDER, *extra_folders)
        for path in f.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in paths and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql.replace(
            ":outer_space", f"'^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$'"
        )

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
