"""Helpers for quoting and building Spark SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

Scalar = str | bool | int | float | date | datetime | None


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for `agg` and `groupBy`, which do not accept SQL directly."""
    return [expr(expression) for expression in expressions]


def quote(name: str) -> str:
    """Quote `name` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_name(existing_names: Iterable[str], name: str) -> str:
    """Append underscores to `name` until it is not in `existing_names` (case-insensitive)."""
    lowercase_names = {existing.lower() for existing in existing_names}
    while name.lower() in lowercase_names:
        name += "_"
    return name


def literal(value: Scalar) -> str:
    """Render `value` as a typed SQL literal. Naive datetimes are treated as UTC."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, datetime):
        timestamp = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
        return f"TIMESTAMP '{timestamp.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    # Spark substitutes ${...} variables even inside quotes, so Unicode-escape the dollar sign.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def literals(values: Iterable[Scalar]) -> str:
    """Render `values` as comma-separated literals for `IN (...)` and `array(...)`."""
    return ", ".join(literal(value) for value in values)


def full_match(text: str, pattern: str) -> str:
    """Check that the entire string matches. Unlike `$`, this does not allow a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"{text} RLIKE {literal(anchored)}"


def labels_where(conditions: Mapping[str, str]) -> str:
    """Build an array of the labels whose condition is true, in order; may be empty, never null."""
    parts = [
        f"IF({condition}, array({literal(label)}), array())"
        for label, condition in conditions.items()
    ]
    return f"concat({', '.join([*parts, 'CAST(array() AS array<string>)'])})"


def struct_array(rows: Iterable[Mapping[str, str]]) -> str:
    """Build an array of structs for `inline`, one per mapping of field name to expression."""
    structs = (
        ", ".join(f"{value} AS {quote(name)}" for name, value in row.items())
        for row in rows
    )
    return f"array({', '.join(f'struct({fields})' for fields in structs)})"


def pushdown_barrier(expression: str) -> str:
    """Wrap a select expression so that predicate pushdown cannot duplicate it.

    Catalyst pushes a filter below a projection by inlining the projected expression. It cannot do
    so through a generator, so a one-element `explode` ensures an expensive parse runs only once.
    """
    return f"explode(array({expression}))"
