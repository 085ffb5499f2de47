"""Tests for the resource cost of steps that reprocess the full history on every daily run."""

from __future__ import annotations
from millwright.session import setting, limit_shuffle_partition_size

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_advisory_partition_size_is_lowered_but_never_raised(spark):
    with setting(spark, ADVISORY_PARTITION_SIZE_KEY, "2k"):
        for max_bytes, expected in ((1024, "1024"), (4096, "2048")):
            with limit_shuffle_partition_size(spark, max_bytes):
                assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == expected
        assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == "2k"
