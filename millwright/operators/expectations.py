"""Pass/fail metrics for data quality expectations. Monitoring only: rows are never dropped."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation

from millwright.contracts import Contract
from millwright.functions.sql import exprs, literal, quote, struct_array
from millwright.operators.standardize import typed_values
from millwright.operators.validation import reading_checks

# Published expectation names, mapped to the predicate or check flag that each evaluates.
REGISTRY_EXPECTATIONS = {
    "uid_not_null": "uid IS NOT NULL",
    "path_not_null": "path IS NOT NULL",
    "sensor_id_not_null": "sensor_id IS NOT NULL",
    "installation_date_parsed": "installation_date IS NOT NULL",
    "name_not_null": "name IS NOT NULL",
}
COMMON_READING_EXPECTATIONS = {
    "uid_not_null": "_q_uid_ok",
    "sensor_id_not_null": "_q_sid_ok",
    "timestamp_parsed": "_q_ts_ok",
}
FEED_EXPECTATIONS = {
    "power_readings": {"status_is_on_off": "_q_status_ok"},
    "speed_readings": {"hertz_numeric": "_q_hz_ok", "hertz_range": "_q_hz_rng"},
    "temp_readings": {"degrees_numeric": "_q_deg_ok", "unit_is_c_or_f": "_q_unit_ok"},
    "vibration_readings": {
        "acc_numeric": "_q_acc_ok",
        "vel_numeric": "_q_vel_ok",
        "p2p_numeric": "_q_p2p_ok",
    },
}

_RULE_RESULT_TYPE = (
    "struct<column_name: string, rule: string, severity: string, "
    "rows_checked: bigint, failed: bigint, files_affected: bigint>"
)


def not_null_expectations(*columns: str) -> dict[str, str]:
    """Build a `<column>_not_null` expectation for each column."""
    return {f"{column}_not_null": f"{column} IS NOT NULL" for column in columns}


def reading_expectations(contract: Contract) -> dict[str, str]:
    """Return expectations for checked readings. A feed with no published list gets one per check."""
    flags = [check.flag for check in reading_checks(contract)]
    feed_expectations = FEED_EXPECTATIONS.get(contract.name) or {
        flag.removeprefix("_q_"): flag
        for flag in flags
        if flag not in COMMON_READING_EXPECTATIONS.values()
    }
    all_expectations = {**COMMON_READING_EXPECTATIONS, **feed_expectations}
    return {
        name: quote(flag) for name, flag in all_expectations.items() if flag in flags
    }


def _aggregate_metrics(
    df: DataFrame,
    row_count_expr: str,
    pass_count_exprs: Mapping[str, str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    pass_counts = struct_array(
        {"expectation": literal(name), "passed": sql}
        for name, sql in pass_count_exprs.items()
    )
    count_aggs = exprs(f"{row_count_expr} AS rows_checked", f"{pass_counts} AS passes")
    counts_df = (
        df.groupBy(*group_by).agg(*count_aggs) if group_by else df.select(*count_aggs)
    )
    return counts_df.selectExpr("*", "inline(passes)").selectExpr(
        "expectation",
        "rows_checked",
        "passed",
        "rows_checked - passed AS failed",
        "try_divide(passed, rows_checked) AS pass_rate",
        *group_by,
    )


def expectation_metrics(
    df: DataFrame, expectations: Mapping[str, str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute metrics per expectation and group in one scan. A null result counts as a failure."""
    pass_count_exprs = {
        name: f"count_if({predicate})" for name, predicate in expectations.items()
    }
    return _aggregate_metrics(df, "count(*)", pass_count_exprs, group_by)


def observe_expectations(
    df: DataFrame, expectations: Mapping[str, str]
) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Collect expectation metrics with an `Observation` to avoid an extra scan.

    Returns the DataFrame to write and a function that returns its metrics after the write.
    """
    observation = Observation()
    count_aggs = (
        f"count_if({sql}) AS {quote(name)}" for name, sql in expectations.items()
    )

    def get_metrics() -> DataFrame:
        observed = observation.get
        pass_count_exprs = {name: f"{observed.get(name, 0)}L" for name in expectations}
        return _aggregate_metrics(
            df.sparkSession.sql("SELECT 1"),
            f"{observed.get('_rows', 0)}L",
            pass_count_exprs,
        )

    return (
        df.observe(observation, *exprs("count(*) AS _rows", *count_aggs)),
        get_metrics,
    )


def _rule_failure_conditions(
    raw: DataFrame, contract: Contract
) -> dict[tuple[str, str, str], str]:
    """Map each (column, rule, severity) to a SQL predicate that matches failing rows."""
    typed_exprs = typed_values(raw, contract)
    failure_conditions = defaultdict(list)
    for column in contract.columns:
        raw_value = quote(column.name)
        typed_value = typed_exprs[column.name]
        if column.required:
            failure_conditions[column.name, "not_null", "error"].append(
                f"{typed_value} IS NULL"
            )
        for rule in column.rules:
            is_valid = column.satisfies(
                rule, typed_value if column.type == "double" else raw_value
            )
            violates_rule = f"{raw_value} IS NOT NULL AND ({is_valid}) IS NOT TRUE"
            failure_conditions[column.name, rule.name, rule.severity].append(
                violates_rule
            )
    return {
        key: " OR ".join(conditions) for key, conditions in failure_conditions.items()
    }


def failed_warnings(raw: DataFrame, contract: Contract) -> DataFrame:
    """Return each raw row's `feed` and `warnings`, an array of the warn-level rules that it fails."""
    rules = struct_array(
        {"column_name": literal(column), "rule": literal(rule), "fails": condition}
        for (column, rule, severity), condition in _rule_failure_conditions(
            raw, contract
        ).items()
        if severity == "warn"
    )
    typed_rules = f"CAST({rules} AS array<struct<column_name: string, rule: string, fails: boolean>>)"
    warnings_expr = f"filter({typed_rules}, rule -> rule.fails) AS warnings"
    return raw.selectExpr(f"{literal(contract.name)} AS feed", warnings_expr)


def rule_results(raw: DataFrame, contract: Contract) -> DataFrame:
    """Count the failing rows and affected files for each contract rule in one scan."""
    failure_conditions = _rule_failure_conditions(raw, contract)
    file_counts_df = raw.groupBy("_source_file").agg(
        *exprs(
            "count(*) AS rows",
            *(
                f"count_if({condition}) AS failed_{i}"
                for i, condition in enumerate(failure_conditions.values())
            ),
        )
    )
    result_structs = struct_array(
        {
            "column_name": literal(column),
            "rule": literal(rule),
            "severity": literal(severity),
            "rows_checked": "coalesce(sum(rows), 0)",
            "failed": f"coalesce(sum(failed_{i}), 0)",
            "files_affected": f"count_if(failed_{i} > 0)",
        }
        for i, (column, rule, severity) in enumerate(failure_conditions)
    )
    totals_df = file_counts_df.selectExpr(
        f"CAST({result_structs} AS array<{_RULE_RESULT_TYPE}>) AS results"
    )
    return totals_df.selectExpr(f"{literal(contract.name)} AS feed", "inline(results)")
