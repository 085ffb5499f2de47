"""End-to-end job and CLI tests, using one sensor kind and three synthetic landing folders."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime
from unittest import mock

import pytest

from millwright.cli import main
from millwright.kinds import VIBRATION
from millwright.queries.quality import layer_reconciliation
from millwright.sources.catalog import publish
from millwright.sources.lake import LAYERS
from millwright.sources.table import Table
from tests.compare import assert_rows, collect_rows
from tests.helpers import make_raw_rows, write_files


def readings(*rows):
    lines = (
        f"u,{sensor},2025-01-{time},1,{velocity},1" for sensor, time, velocity in rows
    )
    return "\n".join(
        ("uid,sensor_id,event_time,acceleration,velocity,peak_to_peak", *lines)
    )


def build_registry_csv(sensor):
    return f"uid,path,installation_date,sensor_id,name\nu,e/s/a/m/{sensor},01/01/2024,{sensor},"


LANDING_FILES = {
    "20250102/vibration_components.csv": build_registry_csv("early"),
    "20250102/vibration_readings.csv": readings(
        ("early", "01 10:00", 1),
        ("early", "01 10:01", 1),
        ("late", "01 10:00", 5),
        ("early", "01", '"1,0"'),
    ),
    "20250103/vibration_readings.csv": readings(
        ("early", "02 10:00", 9), ("early", "01 10:01", 3)
    ),
    "20250104/vibration_components.csv": build_registry_csv("late"),
    "20250104/vibration_readings.csv": readings(("late", "03 10:00", 5)),
}
EXPECTED_MINUTE_ROWS = [
    ("early", datetime(2025, 1, 1, 10, 0), 1.0),
    ("early", datetime(2025, 1, 1, 10, 1), 2.0),
    ("early", datetime(2025, 1, 2, 10, 0), 9.0),
    ("late", datetime(2025, 1, 3, 10, 0), 5.0),
    ("late", datetime(2025, 1, 1, 10, 0), 5.0),
]


@pytest.fixture
def landing(tmp_path):
    write_files(tmp_path / "landing", LANDING_FILES)
    return tmp_path / "landing"


def minutes(lake):
    health_df = lake.spark.table(f"{lake.schema_name('gold')}.component_health_1m")
    return health_df.select("uns_component", "time_bucket", "avg_vibration_velocity")


def test_snapshot_reconciliation_detects_rows_lost_on_write(
    spark, odd_snapshot, caplog
):
    original_write = Table._write

    def lossy_write(table, df, *args):
        original_write(
            table, df.limit(9) if table.name == "speed_readings" else df, *args
        )

    with mock.patch.object(Table, "_write", lossy_write):
        counts_df = layer_reconciliation(spark, str(odd_snapshot))
    mismatched_df = counts_df.filter("raw_rows > valid_rows + quarantined_rows")
    assert_rows(mismatched_df.select("feed").distinct(), [("speed_readings",)])
    assert "the layers disagree" in caplog.text


def test_cli_end_to_end(spark, lake, landing, tmp_path, capsys):
    lake_args = ["--lake", lake.root.path, "--schema-prefix", lake.schema_prefix]
    lake_args += ["--kinds", "vibration"]
    write_files(
        tmp_path, {"advice.json": '[{"reasons": [], "text": "Call the fitter."}]'}
    )
    job_args = [
        *lake_args,
        "--landing",
        str(landing),
        "--advice",
        str(tmp_path / "advice.json"),
    ]

    def run_cli(*args, status=0):
        assert main(args) == status
        return capsys.readouterr().out

    run_cli(
        "ingest", *lake_args, "--landing", str(landing), "--ingest-date", "20250102"
    )
    assert lake.raw(VIBRATION.readings).partitions() == ["20250102"]
    assert "Call the fitter." in run_cli("daily", *job_args, "--ingest-date", "*")
    assert "Call the fitter." in run_cli(
        "backfill", *job_args, "--ingest-date", "20250103"
    )
    assert "all 3 files" in run_cli("reconcile", *lake_args)
    assert "avg_vibration_velocity" in run_cli("report", *lake_args)
    assert "speed_readings" in run_cli("freshness", *lake_args, status=1)
    run_cli("repair", *lake_args)
    assert lake.quarantine(VIBRATION.readings).read().isEmpty()
    assert "daily_run" in run_cli("queries")
    period_args = ["--set", "first_day=2025-01-02", "--set", "last_day=2025-01-02"]
    findings = run_cli("query", "lake_findings_report", *lake_args[:4], *period_args)
    assert "e/s/a/m/early" in findings and "e/s/a/m/late" not in findings

    assert all(
        spark.catalog.databaseExists(lake.schema_name(layer)) for layer in LAYERS
    )
    raw_table_name = f"{lake.schema_name('raw')}.vibration_readings_raw"
    properties = dict(collect_rows(spark.sql(f"SHOW TBLPROPERTIES {raw_table_name}")))
    assert (properties["tag.layer"], properties["tag.retention"]) == ("raw", "365d")
    column_tags = json.loads(
        spark.table(raw_table_name).schema["velocity"].metadata["comment"]
    )
    assert column_tags == {"classification": "telemetry", "role": "measure"}


def test_cli_reports_missing_contract(lake, capsys):
    assert main(["repair", "--lake", lake.root.path, "--kinds", "pressure"]) == 1
    assert "needs a contract for 'pressure_readings'" in capsys.readouterr().err


def test_cli_query_writes_parquet_output(spark, odd_snapshot, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            ["query", "registry_conflicts", str(odd_snapshot), "--output", output_path]
        )
        == 0
    )
    assert not spark.read.parquet(output_path).isEmpty()
