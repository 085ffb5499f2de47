"""Unoptimized DuckDB SQL reference implementations of the queries, for testing the Spark plans.

Each file contains one SELECT over the snapshot's tables. A `-- uses: a, b` line lists the CTEs in
`shared/` that it depends on. Listing a variant, `a.variant`, first overrides `a` throughout the
statement. Timestamps are returned in UTC without a time zone.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__)


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    filenames = (entry.name for entry in _SQL_FOLDER.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def duckdb_sql(query_name: str) -> str:
    """Return the complete SQL statement for a query, including its shared CTEs."""
    return with_shared_ctes(
        (_SQL_FOLDER / f"{query_name}.sql").read_text(encoding="utf-8")
    )


def with_shared_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs that `select_sql` depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for stem in dependencies.split(", "):
                name = stem.partition(".")[0]
                if name not in ctes:
                    cte_sql = (_SQL_FOLDER / "shared" / f"{stem}.sql").read_text(
                        encoding="utf-8"
                    )
                    collect_ctes(cte_sql)
                    ctes[name] = cte_sql

    collect_ctes(select_sql)
    if not ctes:
        return select_sql
    cte_clauses = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_clauses}\nSELECT * FROM (\n{select_sql})"
