"""Data quality checks that classify readings as valid or quarantined, in batch or streaming."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millwright.contracts import Contract, DeclaredColumn, Rule
from millwright.functions.delimited import parse_decimal_comma, parse_rescued_data
from millwright.functions.sql import labels_where, literal, quote
from millwright.operators.standardize import derive_columns, standardize_readings

# Column name aliases used in the published flag columns and failure messages.
FLAG_STEMS = {
    "sensor_id": "sid",
    "hertz": "hz",
    "degrees": "deg",
    "acceleration": "acc",
    "velocity": "vel",
    "peak_to_peak": "p2p",
}
MESSAGE_NAMES = {"uid": "UID"}


@dataclass(frozen=True)
class Check:
    """A SQL predicate evaluated into column `flag`. False fails the row; null skips the check."""

    flag: str
    predicate: str
    message: str


def _rules_by_name(column: DeclaredColumn, name: str) -> list[Rule]:
    return [rule for rule in column.rules if rule.name == name]


def _rules_predicate(column: DeclaredColumn, rules: Sequence[Rule]) -> str:
    return " AND ".join(column.satisfies(rule, quote(column.name)) for rule in rules)


def _flag_name(column: DeclaredColumn, suffix: str) -> str:
    return f"_q_{FLAG_STEMS.get(column.name, column.name.lower())}_{suffix}"


def _value_checks(contract: Contract) -> Iterator[Check]:
    for column in contract.columns:
        name = MESSAGE_NAMES.get(column.name, column.name)
        is_not_null = f"{quote(column.name)} IS NOT NULL"
        if column == contract.time_column:
            yield Check("_q_ts_ok", "event_ts IS NOT NULL", "timestamp parse failed")
        elif enum_rules := _rules_by_name(column, "in"):
            is_allowed = _rules_predicate(column, enum_rules)
            codes = "/".join(str(code) for code in enum_rules[0].argument)
            predicate = (
                f"{is_not_null} AND {is_allowed}" if column.required else is_allowed
            )
            yield Check(_flag_name(column, "ok"), predicate, f"{name} not in {codes}")
        elif column.required:
            reason = "not numeric" if column.type == "double" else "is null"
            yield Check(_flag_name(column, "ok"), is_not_null, f"{name} {reason}")


def _range_checks(contract: Contract) -> Iterator[Check]:
    for column in contract.columns:
        if ranges := _rules_by_name(column, "between"):
            low = max(r.bounds[0] for r in ranges)
            high = min(r.bounds[1] for r in ranges)
            range_text = f"{low:g}..{high:g}" if low < 0 else f"{low:g}-{high:g}"
            message = f"{column.name} out of range ({range_text})"
            yield Check(
                _flag_name(column, "rng"), _rules_predicate(column, ranges), message
            )


def reading_checks(contract: Contract) -> list[Check]:
    """Build checks from the contract's error rules: value checks first, then range checks.

    A range check evaluates to null for a missing value, which the value checks already report.
    """
    return [*_value_checks(contract), *_range_checks(contract)]


def flag_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add a flag column per check, the failure messages, and a non-null `_is_valid` column."""
    reasons = labels_where(
        {check.message: f"NOT {quote(check.flag)}" for check in checks}
    )
    is_valid = " AND ".join(f"{quote(check.flag)} IS NOT FALSE" for check in checks)
    flagged = df.selectExpr("*", *(f"{c.predicate} AS {quote(c.flag)}" for c in checks))
    return flagged.selectExpr(
        "*",
        f"IF({is_valid}, array(), {reasons}) AS _quarantine_reason",
        f"{is_valid} AS _is_valid",
    )


def check_readings(raw: DataFrame, contract: Contract) -> DataFrame:
    """Standardize all raw readings and add data quality flags."""
    return flag_rows(standardize_readings(raw, contract), reading_checks(contract))


def valid_rows(checked: DataFrame) -> DataFrame:
    """Return the rows that passed validation, with their flags."""
    return checked.filter("_is_valid").drop("_is_valid")


def quarantined_rows(checked: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their flags and quarantine reasons."""
    return checked.filter("NOT _is_valid").drop("_is_valid")


def repair_readings(quarantined: DataFrame, contract: Contract) -> DataFrame:
    """Apply unambiguous repairs to quarantined rows and revalidate them.

    Codes are trimmed, and upper-cased if all of the contract's allowed codes are upper case. A
    missing number is recovered from rescued data that uses a decimal comma. IDs, timestamps and
    out-of-range values are left unchanged.
    """
    repairs = {}
    for column in contract.columns:
        value = quote(column.name)
        if column.type == "double":
            rescued = f"{parse_rescued_data()}[{literal(column.name)}]"
            repairs[column.name] = f"coalesce({value}, {parse_decimal_comma(rescued)})"
        elif codes := [
            code for rule in _rules_by_name(column, "in") for code in rule.argument
        ]:
            all_uppercase = all(code == code.upper() for code in codes)
            repairs[column.name] = (
                f"upper(trim({value}))" if all_uppercase else f"trim({value})"
            )
    checks = reading_checks(contract)
    unflagged = quarantined.drop(
        "_quarantine_reason", *(check.flag for check in checks)
    )
    repaired = unflagged.withColumns({name: expr(sql) for name, sql in repairs.items()})
    return flag_rows(derive_columns(repaired, contract.computed), checks)
