"""Track committed steps and rewrite partitions from their existing data.

An in-place rewrite cannot simply be retried after a crash, so the new data is written to staging
first and copied from there. A failure during staging leaves the table unchanged; an interrupted
copy is completed on recovery. A `step` is an identifier such as an ingest date.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from millwright.files import WRITE_OPTIONS
from millwright.sources.table import Table

Step = int | str

_STAGED_MANIFEST = "_staged.json"
_COPIED_MARKER = "_copied"


def commit_step(table: Table, step: Step) -> None:
    (table.state / "merged").write_text(f"step-{quote(str(step), safe='')}")


def committed_steps(table: Table) -> list[str]:
    return [
        unquote(name.removeprefix("step-")) for name in (table.state / "merged").names()
    ]


def get_pending_steps(table: Table, steps: Iterable[str]) -> list[str]:
    """Return uncommitted `steps` in ascending order. Raise if one precedes a committed step."""
    committed = committed_steps(table)
    pending = sorted(set(steps) - set(committed))
    if pending and committed and pending[0] < max(committed):
        raise ValueError(
            f"{pending[0]} comes after the later date {max(committed)} was merged"
        )
    return pending


def rewrite(
    table: Table,
    df: DataFrame,
    partitions: Sequence[str] | None,
    step: Step | None = None,
) -> None:
    """Overwrite `partitions`, or the whole table, with `df` and commit `step` if given."""
    staging = table.state / "staging"
    writer = df.write.mode("overwrite").options(
        **WRITE_OPTIONS, partitionOverwriteMode="static"
    )
    writer.partitionBy(*table.partition_by[:1]).parquet(staging.path)
    manifest = {
        "step": step,
        "edition": table.edition,
        "partitions": partitions,
        "schema": df.schema.jsonValue(),
    }
    staging.write_text(_STAGED_MANIFEST, json.dumps(manifest))
    recover_rewrite(table)


def recover_rewrite(table: Table) -> None:
    """Complete any interrupted `rewrite` so that the table is safe to read."""
    staging = table.state / "staging"
    if not staging.contains(_STAGED_MANIFEST) or staging.contains(_COPIED_MARKER):
        return
    manifest = json.loads(staging.read_text(_STAGED_MANIFEST))
    if manifest["edition"] != table.edition:
        return
    staged_df = table.spark.read.schema(
        StructType.fromJson(manifest["schema"])
    ).parquet(staging.path)
    if manifest["partitions"] is None:
        table.replace(staged_df)
    else:
        table.replace_partitions(manifest["partitions"], staged_df)
    if manifest["step"] is not None and str(manifest["step"]) not in committed_steps(
        table
    ):
        commit_step(table, manifest["step"])
    staging.write_text(_COPIED_MARKER)
