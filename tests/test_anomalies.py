"""Hand-computed tests for sensor mapping, resampling, anomaly detection and recommendations."""

from __future__ import annotations

import math
from datetime import date

import pytest

from millwright.operators.anomalies import (
    DEFAULT_ADVICE,
    TEMP_SPIKE,
    VIBRATION_SPIKE,
    Advice,
    Limits,
    component_baselines,
    flag_anomalies,
    recommend,
    score_minutes,
)
from millwright.operators.conform import (
    attach_components,
    build_dimension,
    build_sensor_map,
)
from millwright.operators.health import resample
from tests.compare import assert_rows
from tests.helpers import make_df, minute

REGISTRY_SCHEMA = (
    "kind string, path string, installation_date date, sensor_id string, name string"
)
HEALTH_SCHEMA = "component_key string, time_bucket timestamp, avg_temp_c double, avg_vibration_velocity double"


def anomalies(spark, temps, velocities, thresholds=Limits()):
    rows = [
        ("c", minute(n), *values) for n, values in enumerate(zip(temps, velocities))
    ]
    health_df = make_df(spark, HEALTH_SCHEMA, rows)
    return flag_anomalies(
        score_minutes(health_df, component_baselines(health_df)), thresholds
    )


def test_replaced_sensor_is_excluded_from_dimension_but_still_mapped(spark):
    registry_df = make_df(
        spark,
        REGISTRY_SCHEMA,
        [
            ("speed", "a/b", date(2024, 1, 1), "old", "first"),
            ("speed", "a/b", date(2025, 1, 1), "new", "second"),
            ("speed", "a/b", date(2025, 1, 1), "new", "second"),
            ("power", "a/b", None, "p", None),
            ("speed", None, date(2026, 1, 1), "old", "nowhere"),
        ],
    )
    columns = ("component_name", "sensor_id_speed", "sensor_id_temp")
    assert_rows(
        build_dimension(registry_df).select(*columns), [("second", "new", None)]
    )
    readings = [("speed", "old"), ("speed", "new"), ("temp", "new")]
    readings_df = make_df(spark, "kind string, sensor_id string", readings)
    mapped_df = attach_components(readings_df, build_sensor_map(registry_df))
    assert_rows(mapped_df.drop("component_key"), readings[:2])


def test_power_ratio_is_count_based_and_missing_metrics_stay_null(spark):
    schema = (
        "component_key string, event_ts timestamp, power_state string, speed_hz double"
    )
    power_rows = [
        ("c", minute(n / 10), state, None)
        for n, state in enumerate(("ON", "ON", "OFF"))
    ]
    health_df = resample(
        make_df(spark, schema, [*power_rows, ("c", minute(5), None, 0.0)])
    )
    assert_rows(health_df, [("c", minute(0), None, 2 / 3), ("c", minute(5), 0.0, None)])


@pytest.mark.parametrize(
    ("temps", "velocities", "flagged"),
    [
        ([None] * 2, [1.0, 3.0], []),
        ([5.0] * 3, [0.1] * 3, []),
        ([None] * 3, [1.0, 1.0, 4.0], [(None, math.sqrt(2), [VIBRATION_SPIKE])]),
        ([0.0] * 10 + [11.0], [None] * 11, [(math.sqrt(10), None, [TEMP_SPIKE])]),
        ([0.0] * 10 + [-11.0], [None] * 11, []),
    ],
    ids=["on the limit", "constant", "vibration alone", "temperature alone", "dip"],
)
def test_flags_z_scores_above_threshold(spark, temps, velocities, flagged):
    result_df = anomalies(spark, temps, velocities)
    assert_rows(
        result_df.select("z_temp", "z_vibration_velocity", "anomaly_reason"), flagged
    )


def test_thresholds_and_advice_are_configurable(spark):
    spike = [0.0] * 10 + [11.0]
    dimension_df = build_dimension(make_df(spark, REGISTRY_SCHEMA, []))
    columns = ("anomaly_count", "anomaly_reasons", "recommendation")
    default_df = recommend(anomalies(spark, spike, spike), dimension_df).select(
        *columns
    )
    assert_rows(
        default_df, [(1, [TEMP_SPIKE, VIBRATION_SPIKE], DEFAULT_ADVICE[0].text)]
    )

    advice = [
        Advice((TEMP_SPIKE,), "Let it cool."),
        Advice((), "Have a look at what's wrong."),
    ]
    custom_df = recommend(
        anomalies(spark, spike, spike, Limits(temp_c=4)), dimension_df, advice
    )
    assert_rows(custom_df.select(*columns), [(1, [VIBRATION_SPIKE], advice[1].text)])
