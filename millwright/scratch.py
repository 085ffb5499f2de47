"""Materialization of intermediate results on shared storage that survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from millwright.files import WRITE_OPTIONS, HadoopDirectory
from millwright.functions.sql import exprs
from millwright.session import shared_settings
from millwright.sources.table import WRITE_SETTINGS


def scratch_folder(spark: SparkSession) -> HadoopDirectory:
    """A new folder under `spark.checkpoint.dir`, kept until the application exits."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return HadoopDirectory(spark, base_dir).create_for_this_run("millwright")


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to a scratch directory as Parquet and read it back.

    This truncates the lineage, lets several consumers share one computation with column pruning,
    and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_folder(spark).path
    # Hold the settings for partitioned writes. Otherwise, a write planned without a sort under a
    # concurrent table write's settings would fail if that write finished first and restored them.
    with shared_settings(spark, WRITE_SETTINGS if partition_by else {}):
        df.write.mode("append").options(**WRITE_OPTIONS).partitionBy(
            *partition_by
        ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_totals(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and return it with the SQL aggregate values observed during the write."""
    observation = Observation()
    metrics = exprs(
        *(f"{aggregate} AS {name}" for name, aggregate in aggregates.items())
    )
    return materialize(df.observe(observation, *metrics)), observation.get
