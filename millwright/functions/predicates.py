"""SQL predicates for data quality rules. Each evaluates to null for null input."""

from __future__ import annotations

from collections.abc import Sequence

from millwright.functions.sql import Scalar, full_match, literal, literals


def in_range(value: str, lower: float, upper: float) -> str:
    """Check `value` against inclusive bounds. NaN fails, since Spark orders it above infinity."""
    return f"({value} >= {literal(lower)} AND {value} <= {literal(upper)})"


def one_of(value: str, allowed: Sequence[Scalar]) -> str:
    """Check that `value` exactly matches one of the `allowed` values (case-sensitive)."""
    return f"{value} IN ({literals(allowed)})" if allowed else f"{value} != {value}"


def matches(value: str, pattern: str) -> str:
    """Check that `value`, cast to string, fully matches the regular expression."""
    return full_match(f"string({value})", pattern)


def contains(value: str, part: str) -> str:
    """Check that `value`, cast to string, contains the substring `part` (case-sensitive)."""
    return f"contains(string({value}), {literal(part)})"
