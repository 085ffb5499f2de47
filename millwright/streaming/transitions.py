"""Start and stop events from the power stream, corrected for late-arriving readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from millwright.functions.sql import exprs
from millwright.functions.times import elapsed
from millwright.operators.health import with_event_day
from millwright.operators.power import resolve_power_states
from millwright.operators.series import find_constant_runs, with_lag_or_lead
from millwright.session import map_concurrently, persisted
from millwright.sources.keyed import KeyedTable
from millwright.sources.lake import Lake
from millwright.streaming.runner import run_available_now, empty_batch

_STATE_COLUMNS = ("sensor_id", "event_ts", "power_state")
_SENSOR_DAY_KEYS = ["sensor_id", "event_day"]
_EMPTY_DATE_ARRAY = "CAST(array() AS array<date>)"


class PowerTransitions:
    """Maintains each sensor's `states`, constant-state `runs`, and a `calendar` of their days.

    A new reading can start or end runs only on its own day and on the sensor's next day with a
    state. Those days are recomputed and linked to the nearest runs before and after them. The
    calendar indexes these few days, so the cost of a batch does not grow with the history.
    """

    def __init__(self, lake: Lake) -> None:
        self.states = lake.keyed(
            "silver",
            "power_states",
            "One state per sensor and time.",
            ("sensor_id", "event_ts"),
            "event_day",
        )
        self.runs = lake.keyed(
            "gold",
            "power_transitions",
            "Changes of power state. A sensor's first state has no previous_since.",
            ("sensor_id", "changed_at"),
            "event_day",
        )
        self.calendar = lake.keyed(
            "silver",
            "power_calendar",
            "The days with states and with changes.",
            ("sensor_id",),
        )

    def run(self, readings: DataFrame) -> DataFrame:
        """Process the new measurements in the `readings` stream and return the transitions."""
        power = readings.selectExpr(*_STATE_COLUMNS)
        run_available_now(power, self.runs.versions.checkpoint, self._update)
        self.runs.declare(_linked(empty_batch(power)))
        map_concurrently(
            power.sparkSession,
            KeyedTable.publish,
            [self.states, self.runs, self.calendar],
        )
        return self.runs.read().filter("previous_since IS NOT NULL").drop("event_day")

    def _update(self, readings: DataFrame, batch_id: int) -> None:
        self.states.fold(batch_id, readings, _sensor_states)
        updated_states = self.states.written(batch_id)
        if batch_id:
            self._revise(updated_states, batch_id)
            return
        runs = find_constant_runs(
            updated_states, ["sensor_id"], "event_ts", "power_state"
        )
        self.runs.upsert(
            batch_id, _linked(runs.select("sensor_id", "run_start", "run_value"))
        )
        run_days = _collect_sensor_days(self.runs.written(batch_id), "run_days")
        self.calendar.upsert(
            batch_id,
            _collect_sensor_days(updated_states, "state_days").join(
                run_days, "sensor_id"
            ),
        )

    def _revise(self, updated_states: DataFrame, batch_id: int) -> None:
        existing_calendar = self.calendar.before(
            batch_id, among=updated_states.select("sensor_id")
        )
        sensors = _collect_sensor_days(updated_states, "new_days").join(
            existing_calendar, "sensor_id", "left"
        )
        sensors = sensors.selectExpr(
            "sensor_id",
            f"array_union(new_days, nvl(state_days, {_EMPTY_DATE_ARRAY})) AS state_days",
            f"nvl(run_days, {_EMPTY_DATE_ARRAY}) AS run_days",
            f"{_with_adjacent_days('new_days', 'state_days', later=True)} AS redone_days",
        )
        with persisted(sensors), persisted(
            _affected_sensor_days(sensors)
        ) as affected_days:
            partitions = self.runs.partitions_of(affected_days)
            days_to_rebuild = affected_days.filter("redone").select(_SENSOR_DAY_KEYS)
            existing_runs = self.runs.before(
                batch_id, partitions, affected_days.select(_SENSOR_DAY_KEYS)
            )
            retained_runs = existing_runs.join(
                days_to_rebuild, _SENSOR_DAY_KEYS, "left_anti"
            )
            rebuilt_runs = _rebuild_runs(
                retained_runs, self.states.after(batch_id, partitions, days_to_rebuild)
            )
            days_to_relink = affected_days.filter("relinked")
            old_runs, new_runs = (
                runs.join(days_to_relink, _SENSOR_DAY_KEYS, "left_semi")
                for runs in (existing_runs, rebuilt_runs)
            )
            self.runs.replace(batch_id, old_runs, new_runs)

            rebuilt_run_days = _collect_sensor_days(
                self.runs.after(batch_id, partitions, days_to_rebuild), "found_days"
            )
            run_days = f"concat(array_except(run_days, redone_days), nvl(found_days, {_EMPTY_DATE_ARRAY}))"
            calendar = sensors.join(rebuilt_run_days, "sensor_id", "left")
            self.calendar.upsert(
                batch_id,
                calendar.selectExpr(
                    "sensor_id", "state_days", f"{run_days} AS run_days"
                ),
            )


def _sensor_states(readings: DataFrame) -> DataFrame:
    return with_event_day(resolve_power_states(readings, "sensor_id"), "event_ts")


def _collect_sensor_days(df: DataFrame, alias: str) -> DataFrame:
    return df.groupBy("sensor_id").agg(*exprs(f"collect_set(event_day) AS {alias}"))


def _with_adjacent_days(days: str, candidate_days: str, later: bool) -> str:
    """Return SQL for `days` plus each one's nearest later or earlier day in `candidate_days`."""
    array_func, comparison = ("array_min", ">") if later else ("array_max", "<")
    nearest = f"transform({days}, day -> {array_func}(filter({candidate_days}, other -> other {comparison} day)))"
    return f"array_union({days}, array_compact({nearest}))"


def _affected_sensor_days(sensors: DataFrame) -> DataFrame:
    """Return the (sensor, day) pairs to read.

    Runs may change on `redone` days, and their links to the previous run on `relinked` days.
    """
    days_to_relink = _with_adjacent_days("redone_days", "run_days", later=True)
    days_to_read = f"array_union(relinked_days, {_with_adjacent_days('redone_days', 'run_days', later=False)})"
    days = sensors.selectExpr("*", f"{days_to_relink} AS relinked_days")
    return days.selectExpr("*", f"explode({days_to_read}) AS event_day").selectExpr(
        *_SENSOR_DAY_KEYS,
        "array_contains(redone_days, event_day) AS redone",
        "array_contains(relinked_days, event_day) AS relinked",
    )


def _rebuild_runs(retained_runs: DataFrame, states: DataFrame) -> DataFrame:
    """Return `retained_runs` plus the runs started by state changes in `states`, relinked."""
    timeline = states.selectExpr(*_STATE_COLUMNS, "false AS stands").union(
        retained_runs.selectExpr("sensor_id", "changed_at", "new_state", "true")
    )
    lagged = with_lag_or_lead(
        timeline, ["sensor_id"], "event_ts", "power_state", "previous_state"
    )
    return _linked(
        lagged.filter("stands OR NOT power_state <=> previous_state").select(
            *_STATE_COLUMNS
        )
    )


def _linked(run_starts: DataFrame) -> DataFrame:
    runs = run_starts.toDF("sensor_id", "changed_at", "new_state")
    lagged = with_lag_or_lead(
        runs, ["sensor_id"], "changed_at", "changed_at", "previous_since"
    )
    seconds = elapsed("previous_since", "changed_at", timedelta(seconds=1))
    return with_event_day(
        lagged.selectExpr("*", f"{seconds} AS previous_seconds"), "changed_at"
    )
