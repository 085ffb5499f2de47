"""DataFrame and SQL helpers that are safe to use regardless of the input's other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr

from millwright.functions.sql import quote, unique_name

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str) -> str:
    """Return SQL that casts to string, replacing null with '' and invalid UTF-8 with U+FFFD."""
    return f"coalesce(make_valid_utf8(CAST({quote(column)} AS string)), '')"


def uniform(*exprs: str) -> str:
    """Return SQL that hashes `exprs` to a deterministic pseudorandom number in [0, 1)."""
    return f"(shiftrightunsigned(xxhash64({', '.join(exprs)}), 11) / {2**53}D)"


def let(expression: str, /, **bindings: str) -> str:
    """Return SQL that evaluates `expression` with named bindings, each computed once.

    A binding may reference earlier ones. Unlike a projected column, it is never inlined into a
    lambda by the optimizer, and it is only evaluated if its enclosing CASE branch is reached.
    """
    for name, value in reversed(bindings.items()):
        expression = f"transform(array({value}), {name} -> {expression})[0]"
    return expression


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of `struct_column` as a column. Downstream filters do not recompute it."""
    temp_column = unique_name(df.columns, "_record")
    struct_df = df.withColumn(temp_column, explode(array(struct_column)))
    fields = {
        name: col(temp_column)[name]
        for name in struct_df.schema[temp_column].dataType.names
    }
    return struct_df.withColumns(fields).drop(temp_column)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows, selected by row hash."""
    hash_expr = uniform(*map(quote, df.columns))
    fraction = 2 * max_rows / max(df.count(), 1)
    return (
        df.filter(f"{hash_expr} < {fraction}D").orderBy(expr(hash_expr)).limit(max_rows)
    )
