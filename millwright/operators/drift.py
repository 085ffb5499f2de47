"""Schema drift reports that compare landed files with their contracts."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame

from millwright.contracts import Contract
from millwright.functions.delimited import (
    header_differences,
    parse_rescued_data,
    split_fields,
)
from millwright.functions.sql import exprs, literal, literals, quote, struct_array


def _feed_from_path(file_path: str, feeds: Collection[str]) -> str:
    """Return SQL that resolves a CSV file's feed by longest prefix match, or null if none matches."""
    file_name = f"substring_index({file_path}, '/', -1)"
    matches = f"filter(array({literals(feeds)}), feed -> startswith({file_name}, feed))"
    return f"IF(endswith({file_name}, '.csv'), array_max({matches}), NULL)"


def header_drift(files_df: DataFrame, contracts: Collection[Contract]) -> DataFrame:
    """Compare each file's header with its feed's contract. Requires `file_path` and `first_line`."""

    def expected_columns_sql(contract: Contract) -> str:
        return f"array({literals(contract.column_names)})"

    def actual_columns_sql(contract: Contract) -> str:
        header_fields = split_fields("first_line", contract.delimiter)
        return header_fields if contract.has_header else expected_columns_sql(contract)

    def build_feed_case(columns_sql: Callable[[Contract], str]) -> str:
        when_clauses = " ".join(
            f"WHEN feed = {literal(c.name)} THEN {columns_sql(c)}" for c in contracts
        )
        return (
            f"CASE WHEN first_line IS NULL THEN array() {when_clauses} ELSE array() END"
        )

    status = """CASE
        WHEN feed IS NULL THEN 'unmatched'
        WHEN first_line IS NULL THEN 'empty'
        WHEN size(missing_columns) > 0 THEN 'breaking'
        WHEN size(added_columns) > 0 THEN 'additive'
        WHEN header != declared THEN 'reordered'
        ELSE 'ok' END"""
    return (
        files_df.selectExpr(
            "*", f"{_feed_from_path('file_path', [c.name for c in contracts])} AS feed"
        )
        .selectExpr(
            "*",
            f"{build_feed_case(actual_columns_sql)} AS header",
            f"{build_feed_case(expected_columns_sql)} AS declared",
        )
        .selectExpr("*", *header_differences("header", "declared"))
        .selectExpr(
            "file_path",
            "feed",
            f"{status} AS status",
            "added_columns",
            "missing_columns",
        )
    )


def loaded_files(raw_df: DataFrame, contract: Contract) -> DataFrame:
    """Count rows, rows with rescued data and null cells per source file of a raw table."""
    null_count = " + ".join(
        f"count_if({quote(name)} IS NULL)" for name in contract.column_names
    )
    file_columns = (
        "_source_file",
        "_ingest_date",
        "_source_file_mod_time",
        "_source_file_size",
    )
    return raw_df.groupBy(
        *exprs(f"{literal(contract.name)} AS feed", *file_columns)
    ).agg(
        *exprs(
            "count(*) AS row_count",
            "count(_rescued_data) AS rescued_rows",
            f"{null_count} AS null_cells",
        )
    )


def added_column_fill(
    raw_df: DataFrame, contract: Contract, added_columns: Mapping[str, str]
) -> DataFrame:
    """Profile each of `added_columns` (a map of header name to column name) per ingest date."""
    column_structs = struct_array(
        {"column_name": literal(name), "value": quote(column)}
        for name, column in added_columns.items()
    )
    return (
        raw_df.selectExpr(
            f"{literal(contract.name)} AS feed",
            "_ingest_date",
            f"inline(CAST({column_structs} AS array<struct<column_name: string, value: string>>))",
        )
        .groupBy("feed", "column_name", "_ingest_date")
        .agg(
            *exprs(
                "count(*) AS row_count",
                "count(value) AS filled",
                "count(DISTINCT value) AS distinct_values",
                "min(value) AS least_value",
                "max(value) AS greatest_value",
            )
        )
    )


def rescued_values(raw_df: DataFrame, contract: Contract) -> DataFrame:
    """Return one row per rescued field: an unparseable number or an extra field not in the header."""
    is_declared = f"column_name IN ({literals(contract.column_names)})"
    rescued_df = raw_df.selectExpr(
        "*", f"explode({parse_rescued_data()}) AS (column_name, raw_text)"
    )
    return rescued_df.selectExpr(
        f"{literal(contract.name)} AS feed",
        "_source_file",
        "uid",
        "column_name",
        f"IF({is_declared}, 'not_a_number', 'surplus') AS cause",
        "raw_text",
    )
