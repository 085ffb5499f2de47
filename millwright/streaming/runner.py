"""Run streams with the available-now trigger and rebuild their targets when needed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from millwright.files import HadoopDirectory
from millwright.sources.catalog import publish
from millwright.sources.table import BATCH_COLUMN, Table, empty_frame, with_batch_id

# PySpark starts its callback server on the first `foreachBatch`, which is not thread-safe.
_STREAM_START_LOCK = Lock()


def run_available_now(
    stream: DataFrame,
    checkpoint: HadoopDirectory,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `process_batch(batch_df, batch_id)` for each new micro-batch of `stream`, then stop.

    An interrupted batch is replayed with the same rows and ID, so `process_batch` must be
    idempotent.
    """
    with _STREAM_START_LOCK:
        writer = stream.writeStream.foreachBatch(process_batch)
    query = (
        writer.option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def source_version_token(*sources: Table) -> str:
    """Return a token that changes whenever any of `sources` retracts rows."""
    return " ".join(
        f"{source.name}:{source.edition}.{source.switches}" for source in sources
    )


@contextmanager
def deriving(
    target: Table,
    schema: StructType,
    basis: str,
    full_refresh: bool = False,
    checkpoint: HadoopDirectory | None = None,
) -> Iterator[tuple[Table, HadoopDirectory]]:
    """Yield the sink and checkpoint for a stream that writes `target`, then publish `target`.

    On a `full_refresh`, or if `basis` has changed since the last run, the table gets a new edition
    with a fresh checkpoint. It is staged as a draft, so readers see the old rows until the block
    succeeds, and the next run resumes an interrupted rebuild. If one stream writes two tables,
    pass the first table's `checkpoint` for the second.
    """
    if BATCH_COLUMN in target.partition_by:
        schema = StructType([*schema, StructField(BATCH_COLUMN, StringType())])
    if full_refresh or basis != target.edition_basis:
        target.start_edition(basis)
    checkpoint = checkpoint or target.checkpoint / str(target.edition)
    sink = target.draft() if target.is_rebuilding else target
    sink.declare(schema)
    yield sink, checkpoint
    if sink.is_draft:
        if not (checkpoint / "commits").count():
            # No batch was committed, so the new edition is empty.
            sink.replace(sink.read([]))
        target.switch()
    publish(target)


def write_batch(target: Table, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch. Batch 0 overwrites any output from a previous stream."""
    if batch_id == 0:
        target.replace(with_batch_id(batch_df, batch_id))
    else:
        target.append(batch_df, batch_id)


def empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the stream's schema."""
    return empty_frame(stream.sparkSession, stream.schema)
