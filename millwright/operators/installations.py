"""Sensor installation history and the effect of relocations and replacements on readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millwright.functions.sql import exprs, literal, quote, struct_array
from millwright.functions.statistics import snap_to_zero
from millwright.kinds import SensorKind
from millwright.operators.conform import SENSOR_KEY
from millwright.operators.health import with_event_day
from millwright.operators.joins import lookup_join, union_all
from millwright.operators.series import with_lag

_HAS_SENSOR_AND_PATH = "sensor_id IS NOT NULL AND path IS NOT NULL"


def find_conflicts(registry: DataFrame) -> DataFrame:
    """Find sensors registered on multiple paths and paths with multiple sensors of one kind."""
    conflict_candidates = struct_array(
        [
            {
                "conflict_type": "'sensor_on_many_paths'",
                "subject": "sensor_id",
                "member": "path",
            },
            {
                "conflict_type": "'path_with_many_sensors'",
                "subject": "path",
                "member": "sensor_id",
            },
        ]
    )
    return (
        registry.filter(_HAS_SENSOR_AND_PATH)
        .selectExpr("kind", f"inline({conflict_candidates})")
        .groupBy("kind", "conflict_type", "subject")
        .agg(*exprs("sort_array(collect_set(member)) AS members"))
        .selectExpr("*", "bigint(size(members)) AS member_count")
        .filter("member_count > 1")
    )


def installation_intervals(registry: DataFrame) -> DataFrame:
    """Build validity intervals per sensor and path, with the replacement date if there is one.

    `valid_to` is exclusive. All windows run over one row per date, regardless of how many registry
    rows a sensor or path has.
    """
    sensor_window = "PARTITION BY kind, sensor_id ORDER BY valid_from"
    intervals = (
        registry.filter(f"{_HAS_SENSOR_AND_PATH} AND installation_date IS NOT NULL")
        .groupBy(*exprs(*SENSOR_KEY, "installation_date AS valid_from"))
        .agg(*exprs("max(path) AS path"))
        .selectExpr("*", f"lag(path) OVER ({sensor_window}) AS previous_path")
        .filter("path IS DISTINCT FROM previous_path")
        .selectExpr(
            *SENSOR_KEY,
            "valid_from",
            f"lead(valid_from) OVER ({sensor_window}) AS valid_to",
            "path",
        )
    )
    # A sensor can be reinstalled on a path only after its previous interval there has ended, so
    # any installation up to and including `valid_to` belongs to a different sensor.
    join_keys = ["kind", "path", "valid_from"]
    next_install_date = (
        "lead(valid_from) OVER (PARTITION BY kind, path ORDER BY valid_from)"
    )
    installations = (
        intervals.select(join_keys)
        .distinct()
        .selectExpr("*", f"{next_install_date} AS next_arrival")
    )
    return intervals.join(installations, join_keys).selectExpr(
        *SENSOR_KEY,
        "valid_from",
        "valid_to",
        "path",
        "IF(next_arrival > valid_to, NULL, next_arrival) AS replaced_on",
    )


def with_path_as_of_reading(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the sensor's `current_path` and its path as of the reading date, `path_then`.

    The as-of lookup is computed once per sensor and day, so readings need only an equi-join no
    matter how often the sensor has moved. A registration without a date is treated as the oldest.
    """
    dated_readings = with_event_day(readings, "event_ts")
    sensor_day_keys = (*SENSOR_KEY, "event_day")
    timeline = union_all(
        [
            dated_readings.selectExpr(*sensor_day_keys).distinct(),
            registry.filter(_HAS_SENSOR_AND_PATH).selectExpr(
                *SENSOR_KEY, "installation_date AS event_day", "path"
            ),
        ]
    )
    running_window = "PARTITION BY kind, sensor_id ORDER BY event_day NULLS FIRST"
    unbounded_window = (
        f"{running_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    daily_paths = (
        timeline.groupBy(*sensor_day_keys)
        .agg(*exprs("max(path) AS path"))
        .selectExpr(
            *sensor_day_keys,
            f"last(path) IGNORE NULLS OVER ({unbounded_window}) AS current_path",
            f"last(path) IGNORE NULLS OVER ({running_window}) AS path_then",
        )
        .filter("current_path IS NOT NULL")
    )
    return lookup_join(dated_readings, daily_paths, sensor_day_keys).selectExpr(
        "kind",
        "uid",
        "sensor_id",
        "event_ts",
        "current_path",
        "path_then",
        "(path_then != current_path) IS TRUE AS moved",
    )


def replacement_shifts(
    readings: DataFrame, sensors: DataFrame, kinds: Sequence[SensorKind]
) -> DataFrame:
    """Compute the change in mean between consecutive sensors, per component and measurement."""
    summaries = struct_array(
        {
            "measurement": literal(measure.name),
            "readings": f"count({quote(measure.name)})",
            "mean": f"avg({quote(measure.name)})",
        }
        for kind in kinds
        for measure in kind.measures
        if measure.numeric
    )
    sensor_stats = (
        readings.groupBy(*SENSOR_KEY)
        .agg(*exprs(f"{summaries} AS summaries"))
        .join(sensors, list(SENSOR_KEY))
        .selectExpr(
            "component_key", "sensor_id", "installation_date", "inline(summaries)"
        )
        .filter("readings > 0")
    )
    lagged_stats = with_lag(
        sensor_stats,
        keys=("component_key", "measurement"),
        order="installation_date NULLS FIRST, sensor_id",
        block="coalesce(string(installation_date), 'undated')",
        value="struct(sensor_id, readings, mean)",
        name="old",
    )
    return lagged_stats.filter("old IS NOT NULL").selectExpr(
        "component_key",
        "measurement",
        "sensor_id AS new_sensor_id",
        "old.sensor_id AS old_sensor_id",
        "installation_date AS installed_on",
        "old.readings AS old_readings",
        "readings AS new_readings",
        "old.mean AS old_mean",
        "mean AS new_mean",
        f"{snap_to_zero('mean - old.mean')} AS shift",
    )
