"""Merging a few late-arriving readings must not shuffle all rows of the affected days."""

from __future__ import annotations

import pytest

from millwright.operators.anomalies import component_baselines
from millwright.operators.health import resample
from millwright.plans.incremental_gold import IncrementalGold
from millwright.session import setting
from tests.compare import assert_rows
from tests.test_incremental_cost import count_rows_written

STORED_MINUTES = 40 * 1440


def readings(spark, num_rows):
    """Generate `num_rows` per-minute readings, filling one day for each component in turn."""
    return spark.range(num_rows).selectExpr(
        "sha2(string(id DIV 1440), 256) AS component_key",
        "timestamp_seconds(id % 1440 * 60) AS event_ts",
        *(
            f"double(id + {num_rows}) AS {signal}"
            for signal in ("speed_hz", "temp_c", "vibration_velocity")
        ),
    )


@pytest.mark.parametrize(
    ("threshold", "most_moved"),
    [("2k", STORED_MINUTES / 10), ("-1", 2.1 * STORED_MINUTES)],
)
def test_late_data_merge_cost_is_bounded_when_keys_exceed_broadcast_threshold(
    spark, lake, threshold, most_moved
):
    gold = IncrementalGold(lake)
    initial_df = readings(spark, STORED_MINUTES)
    late_df = readings(spark, 100)
    gold.merge({"20250101": initial_df})
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        assert (
            0
            < count_rows_written(spark, lambda: gold.merge({"20250102": late_df}))
            < most_moved
        )
    changes_df = gold.history.read(["20250102"]).select(
        "inserted_minutes", "updated_minutes"
    )
    assert_rows(changes_df, [(0, 100)])
    baselines_df = component_baselines(resample(initial_df.union(late_df)))
    assert_rows(gold.baselines.read().select(baselines_df.columns), baselines_df)


def test_merge_handles_null_keys_duplicates_and_empty_batches(spark, lake):
    valid_df = readings(spark, 3)
    null_key_df = valid_df.selectExpr(
        "string(NULL) AS component_key", "* EXCEPT (component_key)"
    )
    df = valid_df.union(null_key_df)
    gold = IncrementalGold(lake)
    gold.merge({"1": df.limit(0), "2": df, "3": df.limit(0), "4": df.union(df)})
    changes_df = gold.history.read().select(
        "_ingest_date", "inserted_minutes", "updated_minutes"
    )
    assert_rows(changes_df, [("2", 3, 0), ("4", 0, 3)])
    assert_rows(gold.minutes.read().select("readings"), [(3,)] * 6)
    # Readings with a null component key produce minute aggregates but no baseline.
    baselines_df = component_baselines(resample(valid_df))
    assert_rows(gold.baselines.read().select(baselines_df.columns), baselines_df)
