"""A Parquet table in the lake. Writes are idempotent, so retries never duplicate rows."""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from itertools import groupby
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StringType, StructType

from millwright.files import WRITE_OPTIONS, HadoopDirectory
from millwright.functions.sql import exprs, literal, quote
from millwright.session import map_concurrently, shared_settings

BATCH_COLUMN = "_batch"

# Spark's file source skips files more than a week older than the newest it has seen, but
# late-arriving files must be loaded regardless of age.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d"}

# Split a backlog into micro-batches to bound cache size and the work lost on failure.
RATE_LIMITED_STREAM_OPTIONS = {**FILE_STREAM_OPTIONS, "maxFilesPerTrigger": "20000"}

# Maximum concurrent partition writers per task. By default Spark first sorts all of a task's rows
# by partition, using memory proportional to the row count; now only the overflow is sorted.
MAX_OPEN_FILES = 64

WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES,
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "zstd",
}

# The characters that Spark percent-encodes in partition folder names.
_ESCAPED_IN_FOLDER_NAMES = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

_DECLARE_LOCK = Lock()

# Leaf folders of a table, each with its files.
Listing = frozenset[tuple[str, tuple[str, ...]]]


@dataclass(frozen=True)
class Table:
    """A table with Parquet files in `data`, and its schema and writer progress in `state`.

    A "partition" below is the string value of the first `partition_by` column. Tables that are
    appended to have `BATCH_COLUMN` as their last partition column. Each partition has one writer
    at a time.

    Rebuilds alternate between `folder` and a sibling folder (blue/green). New data is written to
    the `draft`, and readers see the old data until `switch` is called.
    """

    schema_name: str
    name: str
    folder: HadoopDirectory
    state: HadoopDirectory
    comment: str = ""
    partition_by: tuple[str, ...] = ()
    catalog: str = "spark_catalog"
    is_draft: bool = False

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    @property
    def catalog_name(self) -> str:
        return ".".join(map(quote, (self.catalog, self.schema_name, self.name)))

    @property
    def switches(self) -> int:
        return (self.state / "switches").count()

    @property
    def _side(self) -> str:
        build_number = self.switches + self.is_draft
        return ".alt" if build_number and build_number % 2 == 0 else ""

    @property
    def data(self) -> HadoopDirectory:
        return self.folder.with_suffix(self._side)

    def draft(self) -> Table:
        """Return the table's next build, which may still hold data from two builds earlier."""
        return replace(self, is_draft=True)

    def switch(self) -> None:
        """Atomically promote the draft to the live table."""
        (self.state / "switches").write_text(f"{self.switches:06d}", str(self.edition))

    def companion(
        self, suffix: str, comment: str, partition_by: tuple[str, ...]
    ) -> Table:
        """Return a table in the same layer, with `suffix` appended to this table's name."""
        folder = self.folder.with_suffix(suffix)
        state = self.state.with_suffix(suffix)
        name = self.name + suffix
        return Table(
            self.schema_name, name, folder, state, comment, partition_by, self.catalog
        )

    @property
    def checkpoint(self) -> HadoopDirectory:
        """The checkpoint location of the stream that writes this table."""
        return self.state / "checkpoint"

    def stored_schema(self) -> StructType | None:
        """Return the table's schema, or None before its first write.

        The schema is stored rather than inferred, so that empty tables can be read and schema
        evolution needs no scan of all file footers.
        """
        schema_folder = self.state / f"schemas{self._side}"
        versions = schema_folder.names()
        if not versions:
            return None
        return StructType.fromJson(json.loads(schema_folder.read_text(versions[-1])))

    def declare(self, schema: StructType) -> None:
        """Create the table or evolve its schema. New columns read as null from older files."""
        fields = [field for field in schema if field.name not in self.partition_by]
        schema = StructType(
            [*fields, *(schema[name] for name in self.partition_by)]
        ).toNullable()
        if schema == self.stored_schema():
            return
        self.data.create()
        schema_folder = self.state / f"schemas{self._side}"
        with _DECLARE_LOCK:
            schema_folder.write_text(f"{schema_folder.count():06d}.json", schema.json())

    def _schema(self) -> StructType:
        schema = self.stored_schema()
        if schema is None:
            raise FileNotFoundError(
                f"table {self.schema_name}.{self.name} has not been built yet"
            )
        return schema

    def _partition_folders(self) -> dict[str, HadoopDirectory]:
        data_folder = self.data
        prefix = f"{self.partition_by[0]}="
        return {
            unquote(name.removeprefix(prefix)): data_folder / name
            for name in data_folder.names()
            if name.startswith(prefix)
        }

    def partitions(self) -> list[str]:
        """Return the stored partitions in ascending order."""
        return sorted(self._partition_folders())

    def leaf_folders(self, pattern: str = "*") -> list[str]:
        """List leaf folders, such as `day=1/_batch=0`, whose last value matches `pattern`."""
        *parent_cols, leaf_col = self.partition_by
        return self.data.glob(
            "/".join([*(f"{name}=*" for name in parent_cols), f"{leaf_col}={pattern}"])
        )

    def listing(self, pattern: str = "*") -> Listing:
        """Return the matching `leaf_folders` with their current files."""
        files = self.leaf_folders(f"{pattern}/[!.]*")
        return frozenset(
            (leaf, tuple(leaf_files))
            for leaf, leaf_files in groupby(files, posixpath.dirname)
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only `partitions` without listing other partitions' files."""
        if partitions is None:
            return self.spark.read.schema(self._schema()).parquet(self.data.path)
        folders = self._partition_folders()
        return self._read(
            [folders[value].path for value in partitions if value in folders]
        )

    def read_batch(self, batch_id: str) -> DataFrame:
        """Read the rows appended by one batch."""
        data_folder = self.data
        return self._read(
            [(data_folder / folder).path for folder in self.leaf_folders(batch_id)]
        )

    def read_listed(self, listing: Listing) -> DataFrame:
        """Read the leaf folders in `listing`."""
        data_folder = self.data
        # Spark reads paths as globs, and `}` is the only glob character it does not percent-encode.
        return self._read(
            [
                (data_folder / leaf.replace("}", r"\}")).path
                for leaf, _ in sorted(listing)
            ]
        )

    def _read(self, paths: list[str]) -> DataFrame:
        schema = self._schema()
        if not paths:
            return empty_frame(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.data.path)
            .parquet(*paths)
        )

    def stream(
        self, options: Mapping[str, str] = RATE_LIMITED_STREAM_OPTIONS
    ) -> DataFrame:
        """Stream rows as they are appended."""
        reader = self.spark.readStream.schema(self._schema()).options(**options)
        return reader.parquet(self.data.path)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df`, in ascending order."""
        partitions_df = df.selectExpr(f"string({self.partition_by[0]})").distinct()
        return sorted(value for (value,) in partitions_df.collect())

    def _write(
        self, df: DataFrame, mode: str, partition_folder: HadoopDirectory | None = None
    ) -> None:
        partition_cols = (
            self.partition_by[1:] if partition_folder else self.partition_by
        )
        if partition_folder:
            df = df.drop(self.partition_by[0])
        options = {**WRITE_OPTIONS, **_parquet_statistics_options(df.schema)}
        writer = df.write.mode("overwrite").options(
            partitionOverwriteMode=mode, **options
        )
        with shared_settings(df.sparkSession, WRITE_SETTINGS):
            writer.partitionBy(*partition_cols).parquet(
                (partition_folder or self.data).path
            )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`."""
        self.declare(df.schema)
        self._write(df, "static")

    def replace_partition(self, value: str, df: DataFrame) -> None:
        """Overwrite one partition, including all of its existing batches, with `df`."""
        self.declare(df.schema)
        escaped = _ESCAPED_IN_FOLDER_NAMES.sub(
            lambda match: f"%{ord(match[0]):02X}", value
        )
        self._write(df, "static", self.data / f"{self.partition_by[0]}={escaped}")

    def replace_partitions(self, partitions: Collection[str], df: DataFrame) -> None:
        """Overwrite `partitions` with `df`, truncating those that receive no rows."""
        self.declare(df.schema)
        if len(self.partition_by) > 1:
            # A dynamic overwrite would leave stale batch subpartitions that receive no rows.
            partition_col = df[self.partition_by[0]].cast("string")
            map_concurrently(
                self.spark,
                lambda v: self.replace_partition(v, df[partition_col == v]),
                partitions,
            )
            return
        observation = Observation()
        metrics = exprs(f"collect_set(string({self.partition_by[0]})) AS filled")
        self._write(df.observe(observation, *metrics), "dynamic")
        if unwritten_partitions := set(partitions) - set(
            observation.get.get("filled", ())
        ):
            for value in unwritten_partitions.intersection(self.partitions()):
                self.replace_partition(value, self.read([]))

    def append(self, df: DataFrame, batch_id: int | str) -> None:
        """Append a batch, overwriting the output of any earlier attempt at the same batch."""
        self.replace_batches(with_batch_id(df, batch_id))

    def replace_batches(self, df: DataFrame) -> None:
        """Like `append`, for rows that already have a batch id."""
        self.declare(df.schema)
        self._write(df, "dynamic")

    @property
    def edition(self) -> int:
        """A counter incremented when stored rows are invalidated, telling readers to reprocess."""
        return (self.state / "editions").count()

    @property
    def edition_basis(self) -> str | None:
        """The `basis` recorded by the latest `start_edition` call, if any."""
        edition = self.edition
        return (
            (self.state / "editions").read_text(f"{edition - 1:06d}")
            if edition
            else None
        )

    @property
    def is_rebuilding(self) -> bool:
        """Whether the current edition has been started but not yet promoted by `switch`."""
        switches = self.switches
        live_edition = (
            int((self.state / "switches").read_text(f"{switches - 1:06d}"))
            if switches
            else 0
        )
        return live_edition != self.edition

    def start_edition(self, basis: str) -> None:
        """Record a new edition. Call this before replacing stored rows."""
        (self.state / "editions").write_text(f"{self.edition:06d}", basis)


def _parquet_statistics_options(schema: StructType) -> dict[str, str]:
    """Return Parquet options that disable size statistics and string min/max statistics.

    Comparing every id, key and file name byte by byte with the min and max slows writes markedly.
    Rows are not sorted by these columns, so their statistics would rarely enable data skipping.
    """
    string_cols = (
        field.name for field in schema if isinstance(field.dataType, StringType)
    )
    option_keys = (f"parquet.column.statistics.enabled#{name}" for name in string_cols)
    return dict.fromkeys(("parquet.size.statistics.enabled", *option_keys), "false")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with `schema` that the optimizer recognizes as empty."""
    return spark.range(0).select().filter("false").to(schema.toNullable())


def with_batch_id(df: DataFrame, batch_id: int | str) -> DataFrame:
    """Add `batch_id` to `df` as the batch column."""
    return df.selectExpr("*", f"{literal(str(batch_id))} AS {BATCH_COLUMN}")
