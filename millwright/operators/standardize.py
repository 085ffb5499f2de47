"""Standardize raw batch or streaming data to the schema declared in its contract."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millwright.contracts import LINEAGE, Contract, DeclaredColumn, DerivedColumn
from millwright.functions.assets import hierarchy_levels
from millwright.functions.delimited import parse_number
from millwright.functions.sql import (
    pushdown_barrier,
    labels_where,
    literal,
    literals,
    quote,
    struct_array,
)
from millwright.functions.times import parse_date, parse_time
from millwright.kinds import SensorKind
from millwright.operators.joins import union_all

# Fields of the `measurements` struct shared by all feeds.
CANONICAL_MEASUREMENTS = {
    "acceleration": "double",
    "velocity": "double",
    "peak_to_peak": "double",
    "hertz": "double",
    "degrees": "double",
    "unit": "string",
    "status": "string",
}


def _typed_value(column: DeclaredColumn, source_type: str, contract: Contract) -> str:
    value = quote(column.name)
    if source_type == column.type:
        return value
    text = value if source_type == "string" else f"string({value})"
    if column.type == "timestamp":
        primary_format = column.from_format or contract.time_format
        return parse_time(text, contract.time_zone, primary_format, contract.time_forms)
    if column.type == "date":
        return parse_date(text, column.from_format or contract.date_format)
    return parse_number(text) if column.type == "double" else text


def typed_values(raw: DataFrame, contract: Contract) -> dict[str, str]:
    """Return SQL that casts each contract column to its declared type, or null if parsing fails.

    Columns that already have the declared type are unchanged, and missing columns are null.
    """
    source_types = {name.lower(): data_type for name, data_type in raw.dtypes}
    return {
        column.name: (
            _typed_value(column, source_types[column.name.lower()], contract)
            if column.name.lower() in source_types
            else f"CAST(NULL AS {column.type})"
        )
        for column in contract.columns
    }


def derive_columns(df: DataFrame, columns: Iterable[DerivedColumn]) -> DataFrame:
    """Add derived columns in order, so each expression can reference the earlier ones."""
    for column in columns:
        df = df.withColumn(column.name, expr(column.expression).try_cast(column.type))
    return df


def standardize_readings(raw: DataFrame, contract: Contract) -> DataFrame:
    """Return the typed contract columns with `event_ts`, computed columns and lineage.

    The raw device timestamp is kept alongside `event_ts` so that parse failures can be
    investigated. Undeclared columns are dropped.
    """
    cast_exprs = typed_values(raw, contract)
    time_col = contract.time_column.name
    typed = raw.selectExpr(
        *(
            f"{sql} AS {quote(name)}"
            for name, sql in {**cast_exprs, time_col: quote(time_col)}.items()
        ),
        f"{pushdown_barrier(cast_exprs[time_col])} AS event_ts",
        *LINEAGE,
    )
    return derive_columns(typed, contract.computed)


def standardize_registry(raw: DataFrame, contract: Contract) -> DataFrame:
    """Return the typed contract columns with hierarchy levels, computed columns and lineage.

    Every registry gets all five levels. A level defined in the contract overrides the default.
    """
    typed = raw.selectExpr(
        *(
            f"{sql} AS {quote(name)}"
            for name, sql in typed_values(raw, contract).items()
        ),
        *hierarchy_levels("path"),
        *LINEAGE,
    )
    return derive_columns(typed, contract.computed)


def enforce_contract(landing_df: DataFrame, contract: Contract) -> DataFrame:
    """Validate parsed landing rows against the contract's schema, without applying quality rules.

    Adds `typed`, a struct of the declared columns cast to their types; `failed_columns`, the
    required columns that are null in it; and `outcome`: 'missing_column' if the file header lacks a
    required column, else 'missing_value' if any column failed, else 'promoted'.
    """
    required_cols = [column.name for column in contract.columns if column.required]
    fields = (
        f"{sql} AS {quote(name)}"
        for name, sql in typed_values(landing_df, contract).items()
    )
    failed_cols_expr = labels_where(
        {name: f"typed.{quote(name)} IS NULL" for name in required_cols}
    )
    has_missing_column = (
        f"arrays_overlap(_missing_columns, array({literals(required_cols)}))"
    )
    return (
        landing_df.selectExpr("*", f"struct({', '.join(fields)}) AS typed")
        .selectExpr("*", f"{failed_cols_expr} AS failed_columns")
        .selectExpr(
            "*",
            f"CASE WHEN {has_missing_column} THEN 'missing_column' "
            "WHEN size(failed_columns) > 0 THEN 'missing_value' ELSE 'promoted' END AS outcome",
        )
    )


def derived_values(raw: DataFrame, contract: Contract) -> DataFrame:
    """Unpivot computed columns to one row per raw row and column, so all feeds share one schema."""

    def build_entry(name: str, value: str, is_numeric: bool) -> dict[str, str]:
        return {
            "column_name": literal(name),
            "value_string": "string(NULL)" if is_numeric else f"string({value})",
            "value_double": value if is_numeric else "double(NULL)",
        }

    entries = [
        build_entry(c.name, quote(c.name), c.type == "double")
        for c in contract.computed
    ]
    empty_array = f"slice({struct_array([build_entry('', 'NULL', False)])}, 1, 0)"
    with_origin = raw.selectExpr("*", "struct(uid, sensor_id, _source_file) AS _origin")
    return derive_columns(with_origin, contract.computed).selectExpr(
        f"{literal(contract.name)} AS feed",
        "_origin.*",
        f"inline({struct_array(entries) if entries else empty_array})",
    )


def to_canonical(
    readings: Mapping[SensorKind, DataFrame], registries: Mapping[SensorKind, DataFrame]
) -> DataFrame:
    """Union the standardized rows of all feeds into one nested canonical schema.

    The `measurements` struct holds the shared fields plus any column a contract tags as a measure.
    """
    measure_types = {
        c.name: c.type
        for kind in readings
        for c in kind.readings.columns
        if c.is_measure
    }

    def build_id_columns(contract: Contract) -> tuple[str, ...]:
        return f"{literal(contract.name)} AS feed", "uid", "sensor_id"

    def build_measurements_struct(df: DataFrame) -> str:
        fields = (
            f"CAST({quote(name) if name in df.columns else 'NULL'} AS {data_type}) {quote(name)}"
            for name, data_type in (CANONICAL_MEASUREMENTS | measure_types).items()
        )
        return f"struct({', '.join(fields)}) AS measurements"

    reading_dfs = [
        df.selectExpr(
            *build_id_columns(kind.readings), "event_ts", build_measurements_struct(df)
        )
        for kind, df in readings.items()
    ]
    registry_dfs = [
        df.selectExpr(
            *build_id_columns(kind.registry), "path", "installation_date", "name"
        )
        for kind, df in registries.items()
    ]
    return union_all([*reading_dfs, *registry_dfs])
