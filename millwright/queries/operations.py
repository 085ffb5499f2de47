"""Queries that simulate production runs of the daily job over the landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millwright.functions.sql import literal
from millwright.kinds import STANDARD_FEEDS, STANDARD_KINDS
from millwright.operators.joins import union_all
from millwright.plans.daily import DailyJob
from millwright.plans.gate import BreakingChange
from millwright.plans.ingest import import_history
from millwright.plans.run_log import count_new_files, stored_rows
from millwright.scratch import materialize
from millwright.session import map_concurrently
from millwright.sources.lake import Lake
from millwright.sources.landing import ALL_DATES
from millwright.sources.snapshot import Snapshot, Source
from millwright.sources.table import empty_frame

_BREAKING_CHANGES_SCHEMA = (
    "feed string, breaking_files bigint, missing_columns array<string>"
)


def _job_with_history(snapshot: Snapshot) -> DailyJob:
    """Create a daily job for the snapshot's landing files, seeding a new lake with its raw data."""
    spark = snapshot.spark
    lake = Lake.temporary(snapshot.spark)
    map_concurrently(
        spark,
        lambda feed: import_history(lake, feed, snapshot.raw(feed)),
        STANDARD_FEEDS,
    )
    return DailyJob(
        lake, snapshot.restored_landing(), snapshot.contract_documents(), STANDARD_KINDS
    )


def daily_run(spark: SparkSession, folder: Source) -> DataFrame:
    """Process the raw history and all landing files to gold and return the recommendations."""
    return _job_with_history(Snapshot(spark, folder)).run(ALL_DATES)


def daily_run_audit(spark: SparkSession, folder: Source) -> DataFrame:
    """Run once per landing folder and report loaded, quarantined, warned and orphaned rows."""
    job = _job_with_history(Snapshot(spark, folder))
    # If there are no landing folders, run once anyway so the run log is created.
    for ingest_date in job.folders() or [ALL_DATES]:
        job.run(ingest_date)
    run_log = job.lake.run_log.read().filter(f"ingest_date != '{ALL_DATES}'")
    return run_log.selectExpr("ingest_date", "* EXCEPT (ingest_date)")


def breaking_change_gate(spark: SparkSession, folder: Source) -> DataFrame:
    """Run each folder with `fail_on_breaking_change`, retrying without it if a column is missing.

    Returns the outcome, breaking file count and resulting row counts per attempt and feed.
    """
    job = _job_with_history(Snapshot(spark, folder))
    no_changes = empty_frame(spark, StructType.fromDDL(_BREAKING_CHANGES_SCHEMA))

    def summarize_run(
        ingest_date: str, attempt: int, outcome: str, changes: DataFrame
    ) -> DataFrame:
        count_new_files(job.lake, job.kinds)
        summary = materialize(
            stored_rows(job.lake, job.kinds).join(changes, "feed", "left")
        )
        return summary.selectExpr(
            f"{literal(ingest_date)} AS ingest_date",
            f"{attempt} AS attempt",
            "feed",
            f"'{outcome}' AS outcome",
            "nvl(breaking_files, 0) AS breaking_files",
            "nvl(missing_columns, array()) AS missing_columns",
            "* EXCEPT (feed, breaking_files, missing_columns)",
        )

    job.rebuild()
    attempts = []
    for ingest_date in job.folders():
        try:
            job.run(ingest_date, fail_on_breaking_change=True)
            attempts.append(summarize_run(ingest_date, 1, "completed", no_changes))
        except BreakingChange as exc:
            attempts.append(summarize_run(ingest_date, 1, "failed", exc.feeds))
            job.run(ingest_date)
            attempts.append(summarize_run(ingest_date, 2, "completed", exc.feeds))
    return union_all(attempts or [summarize_run("", 0, "", no_changes).limit(0)])
