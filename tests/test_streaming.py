"""Test streaming tables against batch SQL, using out-of-order micro-batches and a simulated crash."""

from __future__ import annotations

import shutil
from functools import partial
from itertools import groupby, pairwise
from random import Random
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from millwright.kinds import POWER, SPEED, VIBRATION
from millwright.operators.health import resample
from millwright.queries.sql import duckdb_sql
from millwright.queries.telemetry import SCORED_KINDS, Telemetry
from millwright.sources.lake import Lake
from millwright.sources.table import Table
from millwright.streaming.aggregates import (
    maintain_health,
    maintain_latest_values,
    maintain_quality_alerts,
    maintain_sessions,
    maintain_sliding_vibration,
)
from millwright.streaming.alerts import AnomalyAlerts
from millwright.streaming.dedup import append_deduplicated
from millwright.streaming.transitions import PowerTransitions
from tests.compare import assert_matches_sql, assert_rows
from tests.helpers import make_df, minute, submit_selected_checks

# The last micro-batch is deliberately small so that it leaves most partitions and sensors untouched.
MICRO_BATCH_SLICES = (slice(0, 400), slice(400, -6), slice(-6, None))

JOBS = {
    "stream_health_1m": lambda lake, read: maintain_health(lake, read().mapped),
    "stream_latest_values": lambda lake, read: maintain_latest_values(
        lake, read().facts
    ),
    "stream_activity_sessions": lambda lake, read: maintain_sessions(
        lake, read().mapped
    ),
    "stream_sliding_vibration": lambda lake, read: maintain_sliding_vibration(
        lake, read([VIBRATION]).mapped
    ),
    "stream_quality_alerts": lambda lake, read: maintain_quality_alerts(
        lake, read().all_feeds("sensor_id", "_ingest_date", "_is_valid")
    ),
    "stream_dedup_readings": lambda lake, read: append_deduplicated(
        lake, SPEED.readings, read([SPEED]).valid[SPEED]
    ),
    "stream_power_transitions": lambda lake, read: PowerTransitions(lake).run(
        read([POWER]).readings
    ),
    "stream_anomaly_alerts": lambda lake, read: AnomalyAlerts(lake).run(
        read(SCORED_KINDS).mapped.filter("_ingest_date > '20250331'")
    ),
}


@pytest.fixture(scope="module")
def in_instalments(request, spark, odd_snapshot, tmp_path_factory):
    prefixes_to_crash = set()
    original_write = Table._write

    def write_with_injected_crash(table, *args):
        original_write(table, *args)
        schema_prefix = table.schema_name.rpartition("_")[0]
        if schema_prefix in prefixes_to_crash:
            prefixes_to_crash.remove(schema_prefix)
            raise RuntimeError("made-up crash")

    def check_job(name):
        source_dir = tmp_path_factory.mktemp(name)
        lake = Lake.temporary(spark)
        run_job = partial(
            JOBS[name], lake, partial(Telemetry, spark, str(source_dir), streaming=True)
        )
        for registry_path in odd_snapshot.glob("*_components.parquet"):
            shutil.copy(registry_path, source_dir)
        if name == "stream_anomaly_alerts":
            history_df = Telemetry(spark, str(odd_snapshot), SCORED_KINDS).mapped
            AnomalyAlerts(lake).freeze(
                resample(history_df.filter("_ingest_date <= '20250331'"))
            )
        for batch_index, batch_slice in enumerate(MICRO_BATCH_SLICES):
            for feed_path in odd_snapshot.glob("*_readings.parquet"):
                (source_dir / feed_path.name).mkdir(exist_ok=True)
                rows = pq.read_table(feed_path)[batch_slice]
                pq.write_table(
                    rows, source_dir / feed_path.name / f"{batch_index}.parquet"
                )
            if batch_index == 1:
                prefixes_to_crash.add(lake.schema_prefix)
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    run_job()
            else:
                actual_df = run_job()
        assert_matches_sql(actual_df, duckdb_sql(name), odd_snapshot)

    with mock.patch.object(Table, "_write", write_with_injected_crash):
        return submit_selected_checks(request, check_job)


@pytest.mark.parametrize("name", JOBS)
def test_results_are_independent_of_batching_and_restarts(in_instalments, name):
    in_instalments[name].result()


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a Parquet directory and reads it as a stream."""

    def append_and_read_stream(schema, *rows):
        make_df(spark, schema, rows).write.mode("append").parquet(str(tmp_path))
        return spark.readStream.schema(schema).parquet(str(tmp_path))

    return append_and_read_stream


def test_late_reading_merges_two_sessions_across_midnight(lake, deliver):
    schema = "component_key string, event_ts timestamp, speed_hz double, vibration_velocity double"
    stream_df = deliver(
        schema, ("c", minute(-10), 1.0, None), ("c", minute(10), 2.0, None)
    )
    assert maintain_sessions(lake, stream_df).count() == 2
    merged_df = maintain_sessions(lake, deliver(schema, ("c", minute(0), None, 3.0)))
    assert_rows(merged_df, [("c", minute(-10), minute(10), 3, 1.5, 3.0)])


def test_late_reading_retracts_alert(spark, lake, deliver):
    alerts = AnomalyAlerts(lake)
    health_schema = (
        "component_key string, avg_temp_c double, avg_vibration_velocity double"
    )
    alerts.freeze(make_df(spark, health_schema, [("c", None, 1.0), ("c", None, 3.0)]))
    schema = "component_key string, event_ts timestamp, temp_c double, vibration_velocity double"
    alerts_df = alerts.run(deliver(schema, ("c", minute(0), 99.0, 4.0)))
    assert_rows(alerts_df, [("c", "vibration_velocity", minute(0), 1, 4.0, 2.0)])
    assert alerts.run(deliver(schema, ("c", minute(0.5), None, 2.0))).isEmpty()


def test_late_reading_removes_transitions_on_later_days(lake, deliver):
    schema = "sensor_id string, event_ts timestamp, power_state string"
    days = [minute(1440 * day) for day in range(4)]
    transitions = PowerTransitions(lake)
    states = [("s", day, state) for day, state in zip(days, ("OFF", "ON", "OFF", "ON"))]
    assert transitions.run(deliver(schema, *states)).count() == 3
    corrected_df = transitions.run(deliver(schema, ("s", days[1], "OFF")))
    assert_rows(corrected_df, [("s", days[3], "ON", days[0], 3 * 86400.0)])


def test_transitions_with_sparse_out_of_order_readings(lake, deliver):
    schema = "sensor_id string, event_ts timestamp, power_state string"
    rng, states = Random(0), {}
    for readings_per_sensor in (8, 3, 1, 2):
        batch = [
            (
                f"s{sensor}",
                minute(720 * rng.randrange(30)),
                rng.choice(["ON", "ON", "OFF"]),
            )
            for sensor in rng.sample(range(60), 50) * readings_per_sensor
        ]
        for sensor, ts, state in batch:
            states[sensor, ts] = min(state, states.get((sensor, ts), "ON"))
        actual_df = PowerTransitions(lake).run(deliver(schema, *batch))
    run_starts = [
        next(run)
        for _, run in groupby(sorted(states), lambda key: (key[0], states[key]))
    ]
    expected = [
        (*curr, states[curr], prev[1])
        for prev, curr in pairwise(run_starts)
        if prev[0] == curr[0]
    ]
    assert_rows(actual_df.drop("previous_seconds"), expected)
