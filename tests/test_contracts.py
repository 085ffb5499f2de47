"""Tests for data contract parsing and contract-driven behavior."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from millwright.contracts import (
    Contract,
    ContractError,
    parse_contracts,
    read_documents,
)
from millwright.kinds import Measure, SensorKind
from millwright.operators.deliveries import ingest_freshness
from millwright.operators.expectations import reading_expectations, rule_results
from millwright.operators.standardize import derived_values
from millwright.operators.validation import check_readings
from tests.compare import assert_rows
from tests.helpers import minute, make_raw_rows, write_files

IDENTITY_COLUMNS = [
    {"name": "uid", "type": "string", "nullable": False},
    {"name": "sensor_id", "type": "string", "nullable": False},
    {
        "name": "event_time",
        "type": "timestamp",
        "source_type": "string",
        "nullable": False,
    },
]
FLOW_COLUMN = {
    "name": "litres",
    "type": "double",
    "quality": [{"rule": "between", "expr": {"min": 0}}],
}


def build_contract_json(*columns, **keys):
    return json.dumps(
        {"name": "flow_readings", "columns": [*IDENTITY_COLUMNS, *columns], **keys}
    )


def contract(*columns, **keys):
    return Contract.from_json(build_contract_json(*columns, **keys))


def test_contract_defaults():
    parsed = contract(governance=None)
    assert (parsed.delimiter, parsed.has_header, parsed.max_lag_minutes) == (
        "\t",
        True,
        1440,
    )
    assert parsed.retention_days is None


@pytest.mark.parametrize(
    "text",
    [
        "{",
        '{"name": "x"}',
        build_contract_json(name="../x"),
        build_contract_json({"name": "UID", "type": "string"}),
        build_contract_json({"name": "x", "type": "blob"}),
        build_contract_json(
            {"name": "x", "type": "string", "quality": [{"rule": "odd", "expr": 1}]}
        ),
        build_contract_json(csv_options={"multiLine": True}),
        build_contract_json(csv_options={"encoding": "utf-16"}),
        build_contract_json(file_format="json"),
    ],
)
def test_rejects_malformed_contracts(text):
    with pytest.raises(ContractError):
        Contract.from_json(text)


def test_loads_contracts_from_directory_or_package(spark, tmp_path):
    contracts_dir = write_files(
        tmp_path, {"flow.json": build_contract_json(), "notes.txt": "not a contract"}
    )
    assert list(parse_contracts(read_documents(spark, contracts_dir))) == [
        "flow_readings"
    ]
    assert len(parse_contracts(read_documents(spark))) == 8
    write_files(tmp_path, {"copy.json": build_contract_json()})
    with pytest.raises(ContractError, match="more than one"):
        parse_contracts(read_documents(spark, contracts_dir))


def test_new_sensor_kind_derives_measures_and_expectations_from_contract():
    feed = contract(FLOW_COLUMN)
    kind = SensorKind.from_contracts(
        "flow", {"flow_readings": feed, "flow_components": feed}
    )
    assert kind.measures == (Measure("flow_litres", "litres"),)
    assert list(reading_expectations(feed))[3:] == ["litres_rng"]


def test_nullable_column_is_validated_only_when_not_null(spark):
    feed = contract(FLOW_COLUMN)
    raw_df = make_raw_rows(spark, feed, {}, {"litres": -1.0}, {"litres": 1e9})
    expected = [(None, True), (-1.0, False), (1e9, True)]
    assert_rows(check_readings(raw_df, feed).select("litres", "_is_valid"), expected)


def test_accepts_alternate_column_names_and_typed_input(spark):
    columns = [
        {**IDENTITY_COLUMNS[0], "name": "UID"},
        IDENTITY_COLUMNS[1],
        {**IDENTITY_COLUMNS[2], "name": "timestamp"},
    ]
    feed = contract(columns=columns)
    raw_df = make_raw_rows(spark, feed, {}).selectExpr(
        "* EXCEPT (timestamp)",
        "timestamp_seconds(60) AS timestamp",
        "'2.10' AS firmware",
    )
    checked_df = check_readings(raw_df, feed)
    assert "firmware" not in checked_df.columns
    expected = [(datetime(1970, 1, 1, 0, 1), False, ["UID is null"])]
    assert_rows(
        checked_df.select("event_ts", "_q_uid_ok", "_quarantine_reason"), expected
    )


def test_rule_results_are_aggregated_by_column_and_rule_name(spark):
    rules = [{"rule": "regex", "expr": "a.*"}, {"rule": "regex", "expr": ".*z"}]
    feed = contract({"name": "code", "type": "string", "quality": rules})
    raw_df = make_raw_rows(
        spark, feed, *({"code": code} for code in ("az", "ab", "xaz", "az\n", None))
    )
    results_df = rule_results(raw_df, feed).filter("column_name = 'code'")
    assert_rows(results_df, [("flow_readings", "code", "regex", "warn", 5, 3, 1)])
    assert check_readings(raw_df, feed).filter("NOT _is_valid").isEmpty()


def test_derived_column_expressions_are_evaluated_in_order(spark):
    feed = contract(
        FLOW_COLUMN,
        derived_columns=[
            {"name": "cubic", "type": "double", "expression": "litres / 1000"}
        ],
        standardization=[
            {"name": "sensor_id", "type": "int", "expression": "cubic * 2 -- twice"}
        ],
    )
    derived_df = derived_values(make_raw_rows(spark, feed, {"litres": 1500.0}), feed)
    expected = [("s", "cubic", None, 1.5), ("s", "sensor_id", "3", None)]
    assert_rows(derived_df.drop("feed", "uid", "_source_file"), expected)


@pytest.mark.parametrize(("as_of", "stale"), [(60, False), (60.5, True), (-1, True)])
def test_freshness_uses_contract_max_ingest_lag(spark, as_of, stale):
    feed = contract(freshness={"max_ingest_lag_minutes": 60})
    raw_df = make_raw_rows(
        spark, feed, {"_ingest_ts": minute(0)}, {"_ingest_ts": minute(999)}
    )
    assert ingest_freshness(raw_df, feed, minute(as_of)).first().stale is stale
