"""Brute-force DuckDB reference SQL for testing the queries that can be expressed in SQL."""

from __future__ import annotations

from importlib.resources import files


def read_reference_sql(query_name: str) -> str:
    return (files(__package__) / f"{query_name}.sql").read_text(encoding="utf-8")
