"""Tests that the cost of a small incremental batch is independent of stored history size."""

from __future__ import annotations

from contextlib import suppress

import pytest
from py4j.protocol import Py4JJavaError

from millwright.kinds import POWER, VIBRATION
from millwright.plans.upserts import EarlyArrivingFacts, DeduplicatedReadings
from millwright.sources.lake import Lake
from millwright.streaming.aggregates import maintain_health, maintain_sessions
from millwright.streaming.transitions import PowerTransitions
from tests.helpers import make_df, minute

READINGS_SCHEMA = (
    "kind string, uid string, sensor_id string, component_key string, event_ts timestamp, "
    "power_state string, _ingest_date string, _source_file string, _ingest_ts timestamp, "
    "speed_hz double, vibration_velocity double, "
    "acceleration double, velocity double, peak_to_peak double"
)
REGISTRY_SCHEMA = "kind string, sensor_id string, path string, _ingest_date string, installation_date date"
YEAR_2000_OFFSET_MINUTES = -25 * 365 * 1440


def make_power_reading(sensor, offset):
    return (
        "power",
        f"{sensor} {offset}",
        sensor,
        sensor,
        minute(offset),
        ("ON", "OFF")[offset // 60 % 2],
    )


def make_streaming_runner(job):
    def run_batch(lake, date, rows):
        source_path = (lake.root / "inbox").path
        rows.write.mode("append").parquet(source_path)
        job(lake, lake.spark.readStream.schema(READINGS_SCHEMA).parquet(source_path))

    return run_batch


def hold(lake, date, rows):
    registry_df = make_df(
        lake.spark, REGISTRY_SCHEMA, [("power", "new", "path", "20250402")]
    )
    EarlyArrivingFacts(lake, [POWER]).merge(
        {date: rows.drop("component_key")}, registry_df
    )


JOBS = {
    "health": make_streaming_runner(maintain_health),
    "sessions": make_streaming_runner(maintain_sessions),
    "transitions": make_streaming_runner(
        lambda lake, stream: PowerTransitions(lake).run(stream)
    ),
    "unique": lambda lake, date, rows: DeduplicatedReadings(
        lake, VIBRATION.readings
    ).merge({date: rows}),
    "holding": hold,
}


def count_rows_written(spark, action):
    """Run `action` and return the total shuffle write and output records across its stages."""
    scala_context = spark.sparkContext._jsc.sc()
    first_stage_id = scala_context.dagScheduler().nextStageId()
    action()
    scala_context.listenerBus().waitUntilEmpty()
    rows_written = 0
    for stage_id in range(first_stage_id, scala_context.dagScheduler().nextStageId()):
        # In long sessions Spark evicts skipped stages from the status store; they wrote no rows.
        with suppress(Py4JJavaError):
            stage = scala_context.statusStore().lastStageAttempt(stage_id)
            rows_written += stage.shuffleWriteRecords() + stage.outputRecords()
    return rows_written


@pytest.mark.parametrize("job", JOBS)
def test_rows_written_by_small_batch_do_not_scale_with_history(spark, job):
    batch_df = make_df(
        spark,
        READINGS_SCHEMA,
        [
            make_power_reading("a", offset)
            for offset in (YEAR_2000_OFFSET_MINUTES, -1380, 5)
        ],
    ).coalesce(1)

    def measure_batch_cost(days):
        lake = Lake.temporary(spark)
        history = [
            make_power_reading(sensor, -60 * hour)
            for sensor in "ab"
            for hour in range(24 * days)
        ]
        JOBS[job](
            lake,
            "20250401",
            make_df(spark, READINGS_SCHEMA, [*history, make_power_reading("new", 0)]),
        )
        return count_rows_written(spark, lambda: JOBS[job](lake, "20250402", batch_df))

    assert 0 < measure_batch_cost(days=100) <= 1.2 * measure_batch_cost(days=10)
