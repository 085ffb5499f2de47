"""A folder of `<table>.parquet` exports: raw feeds, contracts, landing files and work orders."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from millwright.contracts import Contract, parse_contracts
from millwright.files import HadoopDirectory
from millwright.functions.assets import component_key
from millwright.functions.sql import quote
from millwright.scratch import scratch_folder
from millwright.session import map_concurrently
from millwright.sources.archive import restore_landing
from millwright.sources.lake import Lake
from millwright.sources.landing import LandingFeed, landing_feeds
from millwright.sources.table import (
    BATCH_COLUMN,
    RATE_LIMITED_STREAM_OPTIONS,
    empty_frame,
)

_CONTRACTS_SCHEMA = "feed string, contract_json string"
_LANDING_FILES_SCHEMA = "file_path string, modified_at timestamp, file_text string"
_WORK_ORDERS_SCHEMA = (
    "work_order_id bigint, path string, order_type string, fault_cause string, "
    "opened_at timestamp, closed_at timestamp, note string"
)
_HEALTH_HISTORY_SCHEMA = (
    "path string, day_start timestamp, avg_temp_c double, avg_vibration_velocity double, "
    "avg_vibration_acceleration double, avg_vibration_peak_to_peak double"
)

# Query input: a snapshot path, or a lake built by the daily job.
Source = str | Lake


class Snapshot:
    """Reader for the tables in a folder. Each may be a single file or a folder of files.

    For a lake, raw feeds and contracts come from its tables and other exports from its root folder.
    """

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        self.lake = source if isinstance(source, Lake) else None
        self.folder = (
            self.lake.root if self.lake else HadoopDirectory(spark, str(source))
        )

    def _path(self, table: str) -> str:
        return f"{self.folder.path}/{table}.parquet"

    def _export(self, table: str, schema: str) -> DataFrame:
        if not self.folder.contains(f"{table}.parquet"):
            raise FileNotFoundError(f"this query needs {self._path(table)}")
        return self.spark.read.schema(schema).parquet(self._path(table))

    def has_raw(self, feed: Contract) -> bool:
        if self.lake:
            return self.lake.raw(feed).stored_schema() is not None
        return self.folder.contains(f"{feed.name}.parquet")

    def raw(self, feed: Contract) -> DataFrame:
        """Read the declared and lineage columns of a feed's raw table."""
        if self.lake:
            return self.lake.raw(feed).read().select(*map(quote, feed.raw_schema.names))
        return self.spark.read.schema(feed.raw_schema).parquet(self._path(feed.name))

    def raw_or_empty(self, feed: Contract) -> DataFrame:
        """Like `raw`, but return an empty DataFrame if the table does not exist yet."""
        return (
            self.raw(feed)
            if self.has_raw(feed)
            else empty_frame(self.spark, feed.raw_schema)
        )

    def stream(self, feed: Contract) -> DataFrame:
        """Like `raw`, but return a streaming DataFrame."""
        if self.lake:
            return (
                self.lake.raw(feed).stream().select(*map(quote, feed.raw_schema.names))
            )
        reader = self.spark.readStream.schema(feed.raw_schema).options(
            **RATE_LIMITED_STREAM_OPTIONS
        )
        # The file source requires a folder or a glob; braces let it accept a single file too.
        return reader.parquet(self._path(f"{{{feed.name}}}"))

    def raw_as_stored(
        self, feeds: Iterable[Contract]
    ) -> list[tuple[Contract, DataFrame]]:
        """Return each feed that has a raw table with its data, including undeclared columns."""

        def read_feed(feed: Contract) -> tuple[Contract, DataFrame]:
            if self.lake:
                return feed, self.lake.raw(feed).read().drop(BATCH_COLUMN)
            return feed, self.spark.read.parquet(self._path(feed.name))

        return map_concurrently(self.spark, read_feed, filter(self.has_raw, feeds))

    def contract_documents(self) -> DataFrame:
        if self.lake:
            return self.lake.contracts.read()
        return self._export("source_contracts", _CONTRACTS_SCHEMA)

    @cached_property
    def contracts(self) -> dict[str, Contract]:
        return parse_contracts(self.contract_documents())

    def landing_archive(self) -> DataFrame:
        return self._export("landing_files", _LANDING_FILES_SCHEMA)

    def restored_landing(self) -> str:
        """Restore the archived landing files to a scratch folder and return its path."""
        landing = scratch_folder(self.spark).path
        restore_landing(self.landing_archive(), landing)
        return landing

    def restored_feeds(self) -> dict[str, LandingFeed]:
        """Return a `LandingFeed` for each contract, backed by a newly restored landing area."""
        return landing_feeds(self.spark, self.restored_landing(), self.contracts)

    def work_orders(self) -> DataFrame:
        return self._export("work_orders", _WORK_ORDERS_SCHEMA)

    def work_order_history(self) -> DataFrame:
        """Read the historical orders that predate `work_orders`."""
        return self._export("work_order_history", _WORK_ORDERS_SCHEMA)

    def health_history(self) -> DataFrame:
        """Read daily means of purged readings in the per-minute layout, replacing NaN with null."""
        daily_df = self._export("health_history", _HEALTH_HISTORY_SCHEMA).filter(
            "path IS NOT NULL"
        )
        mean_exprs = (f"nanvl({name}, NULL) AS {name}" for name in daily_df.columns[2:])
        key_expr = f"{component_key('path')} AS component_key"
        return daily_df.selectExpr(key_expr, "day_start AS time_bucket", *mean_exprs)
