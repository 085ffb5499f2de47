"""Helpers for building small test inputs, injecting failures and running checks concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwright.contracts import Contract
from millwright.sources.table import Table

MIDNIGHT = datetime(2025, 4, 1, tzinfo=timezone.utc)


def minute(offset: float) -> datetime:
    return MIDNIGHT + timedelta(minutes=offset)


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_raw_rows(spark: SparkSession, contract: Contract, *rows: dict) -> DataFrame:
    """Create raw rows for a feed, with valid defaults for the key and lineage columns."""
    defaults = {
        "uid": "u",
        "sensor_id": "s",
        "event_time": "01/04/2025 00:00",
        "_ingest_date": "20250402",
        "_source_file": "20250402/file.csv",
    }
    return make_df(spark, contract.raw_schema, [{**defaults, **row} for row in rows])


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


@contextmanager
def crash_after_writing(table: Table, lose_rows: bool = False) -> Iterator[None]:
    """Inject a failure right after a write to `table` and assert that the block raises it.

    With `lose_rows`, that write overwrites its partitions with only some of their rows, simulating
    a job killed mid-commit.
    """
    original_write = Table._write

    def write_then_fail(self: Table, df: DataFrame, *args: Any) -> None:
        is_target = self.folder.path == table.folder.path
        original_write(
            self, df.where("hash(*) % 2 = 0") if is_target and lose_rows else df, *args
        )
        if is_target:
            raise RuntimeError("made-up crash")

    with mock.patch.object(Table, "_write", write_then_fail), pytest.raises(
        Exception, match="made-up crash"
    ):
        yield


def submit_selected_checks(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run `check(name)` concurrently for every selected test that uses the calling fixture.

    Query planning dominates on small inputs, so this makes the suite several times faster.
    """
    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        names = [item.callspec.params["name"] for item in selected_tests]
        return {name: pool.submit(check, name) for name in names}
