"""Data model for parsed source contracts."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from millwright.functions.delimited import parse_number
from millwright.functions.predicates import contains, in_range, matches, one_of
from millwright.functions.times import (
    ALL_TIME_FORMS,
    DEFAULT_DATE_FORMAT,
    DEFAULT_TIME_FORMAT,
)

# Metadata columns added to every raw row during ingestion.
LINEAGE = {
    "_rescued_data": StringType(),
    "_ingest_ts": TimestampType(),
    "_ingest_date": StringType(),
    "_source_file": StringType(),
    "_source_file_mod_time": TimestampType(),
    "_source_file_size": LongType(),
}

COLUMN_TYPES = ("string", "double", "date", "timestamp")
ENCODINGS = ("utf-8", "us-ascii", "iso-8859-1")

# Schema evolution modes: add undeclared columns to the raw table, or store them in `_rescued_data`.
ON_UNEXPECTED_COLUMNS = ("capture", "rescue")

# Failing an error rule quarantines a reading; failing a warning rule is only reported.
RULE_SEVERITIES = {
    "between": "error",
    "in": "error",
    "regex": "warn",
    "contains": "warn",
}

DEFAULT_DELIMITER = "\t"
DEFAULT_MAX_LAG_MINUTES = 1440


class ContractError(ValueError):
    """Raised when a contract is malformed, or data violates it in a way that must stop the run."""


def _require(condition: object, message: str) -> None:
    if not condition:
        raise ContractError(message)


@dataclass(frozen=True)
class Rule:
    """A data quality rule from a column's `quality` list."""

    name: str
    argument: Any

    def __post_init__(self) -> None:
        _require(self.name in RULE_SEVERITIES, f"unknown quality rule {self.name!r}")

    @property
    def severity(self) -> str:
        return RULE_SEVERITIES[self.name]

    @property
    def bounds(self) -> tuple[float, float]:
        """The lower and upper bounds of a `between` rule; an omitted bound is infinite."""
        return float(self.argument.get("min", -math.inf)), float(
            self.argument.get("max", math.inf)
        )

    def predicate(self, value: str) -> str:
        """Return a SQL predicate that checks `value` against the rule; null for null input."""
        if self.name == "between":
            return in_range(value, *self.bounds)
        predicate_fn = {"in": one_of, "regex": matches, "contains": contains}[self.name]
        return predicate_fn(value, self.argument)


@dataclass(frozen=True)
class DeclaredColumn:
    """A column expected in the feed's source files."""

    name: str
    type: str = "string"
    required: bool = False
    source_type: str | None = None
    from_format: str | None = None
    rules: tuple[Rule, ...] = ()
    tags: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _require(
            self.type in COLUMN_TYPES,
            f"column {self.name!r} has unknown type {self.type!r}",
        )

    @property
    def lands_as_number(self) -> bool:
        """Whether the raw type is double. All others, even timestamps, are strings until bronze."""
        return (self.source_type or self.type) == "double"

    @property
    def is_measure(self) -> bool:
        return self.tags.get("role") == "measure"

    def satisfies(self, rule: Rule, value: str) -> str:
        """Return SQL applying `rule` to this column's `value`. Non-numeric text fails `between`."""
        if rule.name == "between" and self.type != "double":
            number = parse_number(f"string({value})")
            return f"IF({value} IS NULL, NULL, {rule.predicate(number)} IS TRUE)"
        return rule.predicate(value)


@dataclass(frozen=True)
class DerivedColumn:
    """A column computed by a Spark SQL expression."""

    name: str
    type: str
    expression: str
    tags: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Contract:
    """The schema, parsing options, quality rules and governance metadata for one feed."""

    name: str
    columns: tuple[DeclaredColumn, ...]
    description: str = ""
    derived: tuple[DerivedColumn, ...] = ()
    standardized: tuple[DerivedColumn, ...] = ()
    primary_key: tuple[str, ...] = ()
    natural_key: tuple[str, ...] = ()
    delimiter: str = DEFAULT_DELIMITER
    has_header: bool = True
    encoding: str = "utf-8"
    on_unexpected_columns: str = "capture"
    time_zone: str = "UTC"
    time_format: str = DEFAULT_TIME_FORMAT
    time_forms: tuple[str, ...] = ALL_TIME_FORMS
    date_format: str = DEFAULT_DATE_FORMAT
    max_lag_minutes: int = DEFAULT_MAX_LAG_MINUTES
    freshness_column: str = "_ingest_ts"
    table_tags: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _require(
            re.fullmatch(r"[A-Za-z]\w*", self.name, re.ASCII),
            f"bad feed name {self.name!r}",
        )
        names = [name.lower() for name in (*self.column_names, *LINEAGE)]
        _require(self.columns, f"{self.name} declares no columns")
        _require(len(set(names)) == len(names), f"{self.name} repeats a column name")
        _require(
            len(self.delimiter) == 1, f"{self.name} needs a one-character delimiter"
        )
        _require(
            self.encoding in ENCODINGS,
            f"{self.name} must be encoded as one of {ENCODINGS}",
        )
        _require(
            self.on_unexpected_columns in ON_UNEXPECTED_COLUMNS,
            f"{self.name} must treat unexpected columns by one of {ON_UNEXPECTED_COLUMNS}",
        )
        _require(
            self.time_forms and set(self.time_forms) <= set(ALL_TIME_FORMS),
            f"{self.name} must take its time forms from {ALL_TIME_FORMS}",
        )

    @classmethod
    def from_json(cls, text: str) -> Contract:
        """Parse a contract document, ignoring unknown keys and treating nulls as missing."""
        try:
            return _build_contract(json.loads(text, object_hook=_without_nulls))
        except KeyError as missing_key:
            raise ContractError(f"a contract lacks the key {missing_key}") from None
        except json.JSONDecodeError as error:
            raise ContractError(f"a contract is not valid JSON: {error}") from None

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def computed(self) -> tuple[DerivedColumn, ...]:
        """The computed columns in evaluation order: derived first, then standardised."""
        return (*self.derived, *self.standardized)

    @property
    def time_column(self) -> DeclaredColumn:
        """The event-time column of a reading feed, which is its first declared timestamp."""
        timestamp_columns = [
            column for column in self.columns if column.type == "timestamp"
        ]
        _require(timestamp_columns, f"{self.name} declares no timestamp column")
        return timestamp_columns[0]

    def parsed_names(self, names: Iterable[str]) -> list[str]:
        """Replace the event-time column in `names` with `event_ts` to compare parsed timestamps."""
        return ["event_ts" if name == self.time_column.name else name for name in names]

    @property
    def retention_days(self) -> int | None:
        """The retention period in days, parsed from a tag such as `365d`."""
        match = re.fullmatch(r"([0-9]+)d", str(self.table_tags.get("retention", "")))
        return int(match[1]) if match else None

    @property
    def raw_schema(self) -> StructType:
        """The raw table schema before schema evolution adds any undeclared columns."""
        source_types = {
            column.name: DoubleType() if column.lands_as_number else StringType()
            for column in self.columns
        }
        return StructType(
            [StructField(*column) for column in {**source_types, **LINEAGE}.items()]
        )


def _without_nulls(entries: dict[str, Any]) -> dict[str, Any]:
    return {key: value for key, value in entries.items() if value is not None}


def _parse_declared_column(entry: Mapping[str, Any]) -> DeclaredColumn:
    return DeclaredColumn(
        name=entry["name"],
        type=entry["type"],
        required=not entry.get("nullable", True),
        source_type=entry.get("source_type"),
        from_format=entry.get("parse", {}).get("from_format"),
        rules=tuple(
            Rule(rule["rule"], rule["expr"]) for rule in entry.get("quality", ())
        ),
        tags=entry.get("tags", {}),
    )


def _parse_derived_column(entry: Mapping[str, Any]) -> DerivedColumn:
    return DerivedColumn(
        entry["name"], entry["type"], entry["expression"], entry.get("tags", {})
    )


def _build_contract(document: Mapping[str, Any]) -> Contract:
    name = document["name"]
    csv_options = document.get("csv_options", {})
    parsing = document.get("parsing", {})
    schema_evolution = document.get("schema_evolution", {})
    freshness = document.get("freshness", {})
    _require(
        document.get("file_format", "csv") == "csv",
        f"{name}: only CSV feeds are supported",
    )
    _require(not csv_options.get("multiLine"), f"{name}: fields cannot span lines")
    return Contract(
        name=name,
        columns=tuple(map(_parse_declared_column, document["columns"])),
        description=document.get("description", ""),
        derived=tuple(map(_parse_derived_column, document.get("derived_columns", ()))),
        standardized=tuple(
            map(_parse_derived_column, document.get("standardization", ()))
        ),
        primary_key=tuple(document.get("primary_key", ())),
        natural_key=tuple(document.get("natural_key", ())),
        delimiter=csv_options.get("delimiter", DEFAULT_DELIMITER),
        has_header=csv_options.get("header", True),
        encoding=csv_options.get("encoding", "utf-8").lower(),
        on_unexpected_columns=schema_evolution.get("on_unexpected_columns", "capture"),
        time_zone=parsing.get("timezone", "UTC"),
        time_format=parsing.get("timestamp_format", DEFAULT_TIME_FORMAT),
        time_forms=tuple(parsing.get("time_forms", ALL_TIME_FORMS)),
        date_format=parsing.get("installation_date_format", DEFAULT_DATE_FORMAT),
        max_lag_minutes=int(
            freshness.get("max_ingest_lag_minutes", DEFAULT_MAX_LAG_MINUTES)
        ),
        freshness_column=freshness.get("timestamp_column", "_ingest_ts"),
        table_tags=document.get("governance", {}).get("table_tags", {}),
    )
