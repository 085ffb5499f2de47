"""Data lake layout: the layer, location and partitioning of each table."""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import SparkSession

from millwright.contracts import Contract
from millwright.files import HadoopDirectory
from millwright.scratch import scratch_folder
from millwright.sources.catalog import create_schema
from millwright.sources.counts import RowCounts
from millwright.sources.keyed import KeyedTable
from millwright.sources.table import BATCH_COLUMN, Table

LAYERS = ("raw", "bronze", "silver", "gold", "audit")

_INGEST_BATCH_PARTITIONING = ("_ingest_date", BATCH_COLUMN)


class Lake:
    """Tables stored under `<root>/<layer>/` and registered as `<catalog>.<schema>.<table>`.

    A layer's schema is `<schema_prefix>_<layer>` unless overridden in `schemas`. Job progress is
    stored in `state`, which defaults to `<root>/state`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema_prefix: str = "iot",
        *,
        catalog: str = "spark_catalog",
        schemas: Mapping[str, str] | None = None,
        state: str | None = None,
    ) -> None:
        if unknown_layers := set(schemas or ()) - set(LAYERS):
            raise ValueError(f"there is no layer {', '.join(sorted(unknown_layers))}")
        self.spark = spark
        self.root = HadoopDirectory(spark, root).qualified()
        self.state = (
            HadoopDirectory(spark, state).qualified() if state else self.root / "state"
        )
        self.schema_prefix = schema_prefix
        self.catalog = catalog
        self.row_counts = RowCounts()
        self._schemas = dict(schemas or {})

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Return an empty lake in the shared scratch area, for one-off runs."""
        return cls(spark, scratch_folder(spark).path, f"iot_{uuid4().hex[:12]}")

    def schema_name(self, layer: str) -> str:
        return self._schemas.get(layer, f"{self.schema_prefix}_{layer}")

    def create_layers(self) -> None:
        """Create each layer's schema if it does not exist."""
        for layer in LAYERS:
            folder = self.root / layer
            create_schema(
                self.spark, self.catalog, self.schema_name(layer), folder.path
            )

    def table(
        self,
        layer: str,
        name: str,
        comment: str = "",
        partition_by: tuple[str, ...] = (),
    ) -> Table:
        return Table(
            schema_name=self.schema_name(layer),
            name=name,
            folder=self.root / layer / name,
            state=self.state / layer / name,
            comment=comment,
            partition_by=partition_by,
            catalog=self.catalog,
        )

    def keyed(
        self,
        layer: str,
        name: str,
        comment: str,
        key: tuple[str, ...],
        partition_col: str = "",
    ) -> KeyedTable:
        """Return a table that is upserted by `key` plus `partition_col`, if given."""
        partition_cols = (partition_col,) if partition_col else ()
        versions = self.table(
            layer, f"{name}_versions", comment, (*partition_cols, BATCH_COLUMN)
        )
        return KeyedTable(name, (*key, *partition_cols), versions)

    def raw(self, feed: Contract) -> Table:
        comment = f"Rows of {feed.name} as received. {feed.description}".strip()
        return self.table(
            "raw", f"{feed.name}_raw", comment, _INGEST_BATCH_PARTITIONING
        )

    def bronze(self, feed: Contract) -> Table:
        comment = f"Standardised rows of {feed.name}. {feed.description}".strip()
        return self.table("bronze", feed.name, comment, _INGEST_BATCH_PARTITIONING)

    def quarantine(self, feed: Contract) -> Table:
        comment = f"Rows of {feed.name} that failed validation, with the reasons."
        return self.table(
            "bronze", f"{feed.name}_quarantine", comment, _INGEST_BATCH_PARTITIONING
        )

    @property
    def dimension(self) -> Table:
        return self.table("silver", "dim_component", "One row per physical component.")

    @property
    def facts(self) -> Table:
        comment = "One row per valid, mapped reading and measurement."
        return self.table(
            "silver", "fact_measurement_long", comment, ("event_day", BATCH_COLUMN)
        )

    @property
    def orphans(self) -> Table:
        comment = "Valid readings that the fact leaves out, because their sensor is not registered."
        return self.table("silver", "orphan_readings", comment, (BATCH_COLUMN,))

    @property
    def health(self) -> Table:
        comment = "All signals of a component side by side, per minute."
        return self.table("gold", "component_health_1m", comment, ("event_day",))

    @property
    def baselines(self) -> Table:
        return self.table(
            "gold", "component_stats", "Each component's all-history baseline."
        )

    @property
    def anomalies(self) -> Table:
        return self.table(
            "gold", "component_anomalies", "Minutes far above the baseline."
        )

    @property
    def recommendations(self) -> Table:
        return self.table(
            "gold", "maintenance_recommendations", "Advice per anomalous component."
        )

    @property
    def expectation_metrics(self) -> Table:
        comment = "Pass and fail counts per table, batch and expectation."
        return self.table(
            "audit", "expectation_metrics", comment, ("table_name", BATCH_COLUMN)
        )

    @property
    def run_log(self) -> Table:
        return self.table(
            "audit", "daily_runs", "Row counts per run and feed.", ("ingest_date",)
        )

    @property
    def warnings(self) -> Table:
        comment = "Failures per run, feed and warning rule."
        return self.table("audit", "rule_warnings", comment, ("ingest_date",))

    @property
    def contracts(self) -> Table:
        return self.table("audit", "source_contracts", "The contracts of the last run.")

    @property
    def tags(self) -> Table:
        return self.table(
            "audit", "governance_tags", "Tags of schemas, tables and columns."
        )
