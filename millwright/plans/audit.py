"""Write expectation metrics and reconciliation results to the audit layer."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from millwright.contracts import Contract
from millwright.functions.sql import exprs, literal
from millwright.kinds import STANDARD_KINDS, SensorKind
from millwright.operators.conform import combine_registries, build_sensor_map
from millwright.operators.expectations import expectation_metrics, observe_expectations
from millwright.operators.reconciliation import Layers, model_checks, reconcile
from millwright.session import run_concurrently
from millwright.sources.catalog import store
from millwright.sources.lake import Lake
from millwright.sources.table import BATCH_COLUMN, Table, with_batch_id

logger = logging.getLogger(__name__)


class ReconciliationError(RuntimeError):
    """Raised when rows are lost between layers or the conformed model is inconsistent."""


@contextmanager
def expecting(
    lake: Lake,
    table: Table,
    rows: DataFrame,
    expectations: Mapping[str, str],
    batch: int = 0,
) -> Iterator[DataFrame]:
    """Yield `rows` to be written once, then record their expectation metrics for `table`.

    Batch 0 rebuilds the table, so it also overwrites the table's previously recorded metrics.
    """
    observed, get_metrics = observe_expectations(rows, expectations)
    yield observed
    _write_metrics(lake, table, with_batch_id(get_metrics(), batch), afresh=batch == 0)


def record_partition_metrics(
    lake: Lake,
    table: Table,
    expectations: Mapping[str, str],
    partitions: Sequence[str] | None,
) -> None:
    """Recompute and replace the metrics for a table's overwritten `partitions` (all if None)."""
    rows = table.read(partitions).selectExpr(
        "*", f"string({table.partition_by[0]}) AS {BATCH_COLUMN}"
    )
    # Include zero counts so that a table with no partitions still appears in the totals.
    zero_counts = with_batch_id(expectation_metrics(table.read([]), expectations), 0)
    metrics = expectation_metrics(rows, expectations, [BATCH_COLUMN]).union(zero_counts)
    _write_metrics(lake, table, metrics, afresh=partitions is None)


def _write_metrics(lake: Lake, table: Table, metrics: DataFrame, afresh: bool) -> None:
    counts = metrics.selectExpr(
        "*",
        "current_timestamp() AS recorded_at",
        f"{literal(table.name)} AS table_name",
    )
    if afresh:
        lake.expectation_metrics.replace_partition(table.name, counts)
    else:
        lake.expectation_metrics.replace_batches(counts)


def expectation_totals(lake: Lake) -> DataFrame:
    """Aggregate the recorded metrics across batches, per table and expectation."""
    totals = (
        f"sum({column}) AS {column}" for column in ("rows_checked", "passed", "failed")
    )
    return (
        lake.expectation_metrics.read()
        .groupBy("table_name", "expectation")
        .agg(*exprs(*totals))
        .selectExpr("*", "try_divide(passed, rows_checked) AS pass_rate")
    )


def read_layers(
    lake: Lake,
    kinds: Sequence[SensorKind] = STANDARD_KINDS,
    read_raw: Callable[[Contract], DataFrame] | None = None,
) -> Layers:
    """Read the layers from the lake. Pass `read_raw` to read raw tables stored elsewhere."""
    read_raw = read_raw or (lambda contract: lake.raw(contract).read())
    registry = combine_registries(
        {kind: lake.bronze(kind.registry).read() for kind in kinds}
    )
    return Layers(
        raw={kind: read_raw(kind.readings) for kind in kinds},
        valid={kind: lake.bronze(kind.readings).read() for kind in kinds},
        quarantined={kind: lake.quarantine(kind.readings).read() for kind in kinds},
        sensors=build_sensor_map(registry),
        dimension=lake.dimension.read(),
        facts=lake.facts.read(),
    )


def audit_layers(lake: Lake, layers: Layers, strict: bool = False) -> DataFrame:
    """Store the per-file row counts and model check results, and return the row counts.

    Failures are logged as an error, or raised as a `ReconciliationError` if `strict` is set.
    """
    counts_table = lake.table(
        "audit", "layer_reconciliation", "Rows per file in each layer."
    )
    checks_table = lake.table(
        "audit", "model_checks", "Tests of the silver tables' keys."
    )
    counts, checks = run_concurrently(
        lake.spark,
        partial(store, counts_table, reconcile(layers)),
        partial(store, checks_table, model_checks(layers)),
    )
    failures = [
        f"{check.expectation} fails {check.failed} time(s)"
        for check in checks.filter("failed > 0").collect()
    ]
    if unbalanced_count := counts.filter("NOT balanced").count():
        failures.append(f"the layers disagree on {unbalanced_count} file(s)")
    if failures and strict:
        raise ReconciliationError("; ".join(failures))
    if failures:
        logger.error("reconciliation: %s", "; ".join(failures))
    return counts
