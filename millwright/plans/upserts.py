"""Silver tables maintained incrementally, one ingest date at a time.

Each job's `merge` takes `batches`, a mapping from ingest date to all rows of that date. Merges are
idempotent: a date that is already committed is skipped, and an interrupted date can safely be
retried.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from millwright.contracts import Contract
from millwright.functions.sql import exprs, literal, quote
from millwright.kinds import STANDARD_KINDS, SensorKind
from millwright.operators.conform import (
    SENSOR_KEY,
    attach_components,
    current_sensors,
    dimension_attributes,
    orphaned_readings,
    build_sensor_map,
    to_long,
)
from millwright.session import map_concurrently, persisted, run_concurrently
from millwright.sources.catalog import publish, publish_view
from millwright.sources.lake import Lake
from millwright.sources.merge import (
    recover_rewrite,
    commit_step,
    committed_steps,
    get_pending_steps,
    rewrite,
)
from millwright.sources.table import BATCH_COLUMN, with_batch_id

_COMPACTED = "compacted"


class DeduplicatedReadings:
    """A feed's valid readings, deduplicated by primary key to keep the latest ingested version.

    A resent reading can be of any age, so an upsert would have to scan every stored key. The table
    is therefore merge-on-read: each date appends one row per key to `versions`, and `read` and the
    catalog view resolve the latest version. `compact` persists that result to keep reads cheap.
    """

    def __init__(self, lake: Lake, contract: Contract) -> None:
        self._name = f"{contract.name}_unique"
        comment = "The latest delivered version of each reading."
        self.versions = lake.table(
            "silver", f"{self._name}_versions", comment, (BATCH_COLUMN,)
        )
        self._key = [quote(name) for name in contract.primary_key]
        excluded_cols = (*contract.primary_key, contract.time_column.name)
        value_cols = [
            quote(name) for name in contract.column_names if name not in excluded_cols
        ]
        self._precedence = ("_ingest_ts", "event_ts", *value_cols)
        latest_expr = f"max(struct({', '.join(self._precedence)}))"
        self._resolved = [
            *(f"{latest_expr}.{name} AS {name}" for name in self._precedence),
            "min(first_ingest_ts) AS first_ingest_ts",
            "sum(deliveries) AS deliveries",
        ]

    def merge(self, batches: Mapping[str, DataFrame]) -> None:
        """Merge each date's valid readings. Dates may arrive in any order and run concurrently."""
        recover_rewrite(self.versions)
        pending_dates = set(batches) - set(committed_steps(self.versions))
        map_concurrently(
            self.versions.spark,
            lambda date: self._append(date, batches[date]),
            pending_dates,
        )
        publish(self.versions)
        key_sql = ", ".join(self._key)
        agg_sql = ", ".join(self._resolved)
        query = f"SELECT {key_sql}, {agg_sql} FROM {self.versions.catalog_name} GROUP BY {key_sql}"
        publish_view(self.versions, self._name, query)

    def _append(self, ingest_date: str, valid_df: DataFrame) -> None:
        versions = valid_df.selectExpr(
            *self._key,
            *self._precedence,
            "_ingest_ts AS first_ingest_ts",
            "1L AS deliveries",
        )
        self.versions.replace_partition(
            ingest_date, with_batch_id(self._latest(versions), ingest_date)
        )
        commit_step(self.versions, ingest_date)

    def _latest(self, versions: DataFrame) -> DataFrame:
        return versions.groupBy(*self._key).agg(*exprs(*self._resolved))

    def read(self) -> DataFrame:
        """Return the latest row per key across all committed dates."""
        return self._latest(
            self.versions.read([_COMPACTED, *committed_steps(self.versions)])
        )

    def compact(self) -> None:
        """Keep only the latest version per key. This scans the full table, so run it sparingly."""
        recover_rewrite(self.versions)
        rewrite(self.versions, with_batch_id(self.read(), _COMPACTED), None)
        publish(self.versions)


class TrackedDimension:
    """The component dimension, with each component's first-seen and last-changed dates.

    Each row also stores the current installation per sensor kind, so earlier registry rows are
    never reread. Each date writes only rows that are new or whose current installation changed.
    """

    def __init__(
        self, lake: Lake, kinds: Sequence[SensorKind] = STANDARD_KINDS
    ) -> None:
        comment = "One row per component, with its change history."
        self.table = lake.keyed("silver", "dim_component_tracked", comment, ("path",))
        self._kinds = kinds
        self._winners = [f"current_{kind.name}" for kind in kinds]

    def merge(self, batches: Mapping[str, DataFrame]) -> None:
        """Upsert each date's registry rows, in ascending date order."""
        for ingest_date in get_pending_steps(self.table.versions, batches):
            incoming = current_sensors(batches[ingest_date], self._kinds).selectExpr(
                "*",
                f"{literal(ingest_date)} AS first_seen",
                f"{literal(ingest_date)} AS last_changed",
                "0L AS versions",
            )
            if self.table.exists:
                existing = self.table.before(
                    ingest_date, among=batches[ingest_date][["path"]]
                )
                merged = self._apply(existing.select(incoming.columns).union(incoming))
                self.table.replace(ingest_date, existing, merged)
            else:
                self.table.upsert(ingest_date, self._apply(incoming))
            commit_step(self.table.versions, ingest_date)
        self.table.publish(
            done_through=max(committed_steps(self.table.versions), default="")
        )

    def _apply(self, df: DataFrame) -> DataFrame:
        """Merge each path's existing row with its incoming row, which has `versions` = 0."""
        name_fields = ", ".join(f"{column}.name" for column in self._winners)
        sensor_fields = ", ".join(
            f"{c}.sensor_id, {c}.installation_date" for c in self._winners
        )
        tracked_struct = f"struct(coalesce({name_fields}), {sensor_fields})"
        merged = df.groupBy("path").agg(
            *exprs(
                *(f"max({column}) AS {column}" for column in self._winners),
                f"max(IF(versions > 0, {tracked_struct}, NULL)) AS before",
                "min(first_seen) AS first_seen",
                "min(last_changed) AS changed_before",
                "max(last_changed) AS today",
                "max(versions) AS versions_before",
            )
        )
        return merged.selectExpr(
            "*", f"{tracked_struct} <=> before AS unchanged"
        ).selectExpr(
            *dimension_attributes(self._kinds),
            "first_seen",
            "IF(unchanged, changed_before, today) AS last_changed",
            "versions_before + IF(unchanged, 0, 1) AS versions",
            *self._winners,
        )

    def read(self) -> DataFrame:
        """Return the dimension with `first_seen`, `last_changed` and `versions`."""
        return self.table.read().drop(*self._winners)


class EarlyArrivingFacts:
    """A long-format fact table that defers readings until their sensor is registered.

    An unmatched reading is appended to `held` on its ingest date, then to `releases` and `facts` on
    the date its sensor's registration is ingested. Rows are never rewritten, and held readings are
    loaded only from the partitions that contain a newly registered sensor.
    """

    def __init__(
        self, lake: Lake, kinds: Sequence[SensorKind] = STANDARD_KINDS
    ) -> None:
        self.facts = lake.table(
            "silver",
            "fact_measurement_as_registered",
            "One row per reading and measurement, from the day that its sensor was known.",
            partition_by=(BATCH_COLUMN,),
        )
        self.held = lake.table(
            "silver",
            "held_readings",
            "Readings that came before their registration.",
            (BATCH_COLUMN,),
        )
        self.releases = lake.table(
            "silver",
            "released_readings",
            "Held readings that have reached the fact.",
            (BATCH_COLUMN,),
        )
        self._kinds = kinds

    def merge(self, batches: Mapping[str, DataFrame], registry: DataFrame) -> None:
        """Map each date's new and held readings to components, in ascending date order.

        Each date uses only the `registry` rows ingested on or before it.
        """
        for ingest_date in get_pending_steps(self.held, batches):
            self._merge_date(ingest_date, batches[ingest_date], registry)
        map_concurrently(
            registry.sparkSession, publish, [self.facts, self.held, self.releases]
        )

    def _merge_date(
        self, ingest_date: str, readings: DataFrame, registry: DataFrame
    ) -> None:
        def get_sensor_map_as_of(date: str) -> DataFrame:
            return build_sensor_map(registry.filter(f"_ingest_date <= {literal(date)}"))

        committed = committed_steps(self.held)
        self.held.declare(with_batch_id(readings, ingest_date).schema)
        with persisted(get_sensor_map_as_of(ingest_date)) as sensor_map:
            # Materialize the cache so the planner has accurate size statistics for the map.
            sensor_map.count()
            new_sensors = sensor_map.join(
                get_sensor_map_as_of(max(committed, default="")),
                list(SENSOR_KEY),
                "left_anti",
            )
            partitions = self.held.partitions_of(
                self.held.read(committed).join(new_sensors, list(SENSOR_KEY), "semi")
            )
            releasable = (
                self.held.read(partitions)
                .drop(BATCH_COLUMN)
                .join(new_sensors, list(SENSOR_KEY), "semi")
            )
            facts = to_long(
                attach_components(readings.unionByName(releasable), sensor_map),
                self._kinds,
            )
            run_concurrently(
                registry.sparkSession,
                lambda: self.facts.append(facts, ingest_date),
                lambda: self.releases.append(
                    attach_components(releasable, sensor_map), ingest_date
                ),
                lambda: self.held.append(
                    orphaned_readings(readings, sensor_map), ingest_date
                ),
            )
        commit_step(self.held, ingest_date)

    def waiting(self) -> DataFrame:
        """Return the held readings whose sensor is still unregistered."""
        registered = self.releases.read().select(*SENSOR_KEY).distinct()
        return orphaned_readings(self.held.read().drop(BATCH_COLUMN), registered)

    def released(self) -> DataFrame:
        """Return previously held readings with the date they were loaded into the fact table."""
        return self.releases.read().withColumnRenamed(BATCH_COLUMN, "released_on")
