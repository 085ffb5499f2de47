"""The conformed model, computed from a snapshot's raw tables or read from a lake's layers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from millwright.contracts import Contract
from millwright.functions.sql import literal, literals
from millwright.kinds import SPEED, STANDARD_KINDS, TEMP, VIBRATION, SensorKind
from millwright.operators.anomalies import component_baselines, score_minutes
from millwright.operators.conform import (
    attach_components,
    build_dimension,
    combine_readings,
    combine_registries,
    build_sensor_map,
    to_long,
)
from millwright.operators.health import BUCKET_KEYS, HEALTH_COLUMNS, resample
from millwright.operators.joins import union_all
from millwright.operators.standardize import standardize_registry
from millwright.operators.validation import check_readings, valid_rows
from millwright.scratch import materialize
from millwright.sources.snapshot import Snapshot, Source
from millwright.sources.table import BATCH_COLUMN, Table

NUMERIC_KINDS = (SPEED, TEMP, VIBRATION)

# Anomaly scoring uses only these two sensor kinds.
SCORED_KINDS = (TEMP, VIBRATION)
_SCORED_COLUMNS = ("avg_temp_c", "avg_vibration_velocity")


class Telemetry:
    """Lazily built DataFrames of the conformed model. Only the tables for `kinds` are read.

    With `streaming`, readings are streaming DataFrames; registries are always read in batch mode.
    If the source is a lake, stored layers are read as is, without repeating parsing, validation or
    resampling.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Source,
        kinds: Sequence[SensorKind] = STANDARD_KINDS,
        streaming: bool = False,
    ) -> None:
        self.snapshot = Snapshot(spark, folder)
        self.kinds = kinds
        self._lake = self.snapshot.lake
        self._read = self.snapshot.stream if streaming else self.snapshot.raw
        self._streaming = streaming

    def _stored(self, table: Table) -> DataFrame:
        return (table.stream() if self._streaming else table.read()).drop(
            BATCH_COLUMN, "event_day"
        )

    @property
    def _measurements(self) -> list[str]:
        return [measure.name for kind in self.kinds for measure in kind.measures]

    @cached_property
    def registries(self) -> dict[SensorKind, DataFrame]:
        if self._lake:
            return {
                k: self._lake.bronze(k.registry).read().drop(BATCH_COLUMN)
                for k in self.kinds
            }
        return {
            kind: standardize_registry(self.snapshot.raw(kind.registry), kind.registry)
            for kind in self.kinds
        }

    @cached_property
    def registry(self) -> DataFrame:
        return combine_registries(self.registries)

    @cached_property
    def dimension(self) -> DataFrame:
        return build_dimension(self.registry, self.kinds)

    @cached_property
    def sensors(self) -> DataFrame:
        return build_sensor_map(self.registry)

    @cached_property
    def checked(self) -> dict[SensorKind, DataFrame]:
        """All raw readings with their validation flags, keyed by sensor kind."""
        if self._lake:
            return {
                kind: valid_df.selectExpr("*", "true AS _is_valid").union(
                    self._stored(self._lake.quarantine(kind.readings)).selectExpr(
                        "*", "false"
                    )
                )
                for kind, valid_df in self.valid.items()
            }
        return {
            kind: check_readings(self._read(kind.readings), kind.readings)
            for kind in self.kinds
        }

    @cached_property
    def valid(self) -> dict[SensorKind, DataFrame]:
        if self._lake:
            return {
                kind: self._stored(self._lake.bronze(kind.readings))
                for kind in self.kinds
            }
        return {kind: valid_rows(df) for kind, df in self.checked.items()}

    def all_feeds(self, *columns: str) -> DataFrame:
        """Union the checked readings of all kinds, selecting the `feed` name and `columns`."""
        return union_all(
            df.selectExpr(f"{literal(kind.readings.name)} AS feed", *columns)
            for kind, df in self.checked.items()
        )

    @cached_property
    def readings(self) -> DataFrame:
        """The valid readings of all kinds, converted to their conformed measures."""
        return combine_readings(self.valid)

    @cached_property
    def mapped(self) -> DataFrame:
        """The valid readings from registered sensors, with their `component_key`."""
        return attach_components(self.readings, self.sensors)

    @cached_property
    def facts(self) -> DataFrame:
        if self._lake:
            facts_df = self._stored(self._lake.facts)
            return facts_df.filter(f"measurement IN ({literals(self._measurements)})")
        return to_long(self.mapped, self.kinds)

    @cached_property
    def minutes(self) -> DataFrame:
        """The health columns for `kinds` per component and minute, without dimension attributes."""
        if self._lake:
            columns = [
                c for name, c in HEALTH_COLUMNS.items() if name in self._measurements
            ]
            return (
                self._lake.health.read()
                .select(*BUCKET_KEYS, *columns)
                .dropna("all", subset=columns)
            )
        return resample(self.mapped)

    def stored_minutes(self, *columns: str) -> DataFrame:
        """Return materialized health columns, for operators that read them more than once."""
        minutes_df = self.minutes.selectExpr(*BUCKET_KEYS, *columns)
        return minutes_df if self._lake else materialize(minutes_df)

    def scored_minutes(self, *extra_columns: str) -> DataFrame:
        """Return per-minute rows with their temperature and vibration anomaly scores."""
        minutes_df = self.stored_minutes(*_SCORED_COLUMNS, *extra_columns)
        return score_minutes(minutes_df, component_baselines(minutes_df))


def for_each_contracted_table(
    spark: SparkSession,
    folder: Source,
    report_fn: Callable[[DataFrame, Contract], DataFrame],
) -> DataFrame:
    """Apply `report_fn` to each raw snapshot table that has a contract and union the results."""
    snapshot = Snapshot(spark, folder)
    raw_tables = snapshot.raw_as_stored(snapshot.contracts.values())
    return union_all(report_fn(raw_df, contract) for contract, raw_df in raw_tables)
