"""Landing area archives, stored as a table of `file_path`, `modified_at` and `file_text`."""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from millwright.files import HadoopDirectory
from millwright.functions.sql import literal

_ARCHIVED_TIMES_PATH = "_archived_times"


def restore_landing(archive_df: DataFrame, landing_path: str) -> None:
    """Write the archived files to `landing_path` from the executors.

    On a mounted file system, each file's archived modification time is restored. Remote stores are
    written through PyArrow and set their own modification times, so the archived times are saved
    in a sidecar dataset instead.
    """
    landing_dir = HadoopDirectory(archive_df.sparkSession, landing_path)
    landing_dir.create()
    root_uri = landing_dir.resolved()
    if not root_uri.startswith("file:"):
        record_archived_times(archive_df, landing_dir)

    # Nested so that it is pickled by value and executors do not need this package installed.
    def write_files(rows: Iterable[Row]) -> None:
        for file_path, mtime_seconds, content in rows:
            if posixpath.isabs(file_path) or ".." in file_path.split("/"):
                raise ValueError(f"archived path {file_path!r} leaves the landing area")
            if root_uri.startswith("file:"):
                if not os.path.isdir(root_uri.removeprefix("file:")):
                    raise FileNotFoundError(
                        f"{root_uri} is not shared with this executor"
                    )
                path = posixpath.join(root_uri.removeprefix("file:"), file_path)
                os.makedirs(posixpath.dirname(path), exist_ok=True)
                with open(path, "wb") as file:
                    file.write(content)
                os.utime(path, (mtime_seconds, mtime_seconds))
            else:
                from pyarrow.fs import FileSystem

                fs, base_path = FileSystem.from_uri(root_uri.replace("s3a://", "s3://"))
                path = posixpath.join(base_path, file_path)
                fs.create_dir(posixpath.dirname(path))
                with fs.open_output_stream(path, compression=None) as file:
                    file.write(content)

    files_df = archive_df.selectExpr(
        "file_path", "unix_seconds(modified_at)", "binary(file_text)"
    )
    files_df.foreachPartition(write_files)


def record_archived_times(archive_df: DataFrame, landing_dir: HadoopDirectory) -> None:
    """Append each file's `modified_at` to the sidecar dataset read by `with_archived_times`."""
    mtimes_df = archive_df.selectExpr("file_path AS _source_file", "modified_at")
    mtimes_df.write.mode("append").parquet(
        (landing_dir / _ARCHIVED_TIMES_PATH / "files").path
    )


def with_archived_times(df: DataFrame, landing_dir: HadoopDirectory) -> DataFrame:
    """Replace `_source_file_mod_time` with the archived modification time, where one exists."""
    if not landing_dir.contains(_ARCHIVED_TIMES_PATH):
        return df
    sidecar_df = landing_dir.spark.read.parquet(
        (landing_dir / _ARCHIVED_TIMES_PATH / "files").path
    )
    mtimes_df = sidecar_df.groupBy("_source_file").agg(
        F.max("modified_at").alias("modified_at")
    )
    mtime = coalesce("modified_at", "_source_file_mod_time")
    joined_df = df.join(mtimes_df, "_source_file", "left").withColumn(
        "_source_file_mod_time", mtime
    )
    return joined_df.drop("modified_at")


def first_lines(archive_df: DataFrame) -> DataFrame:
    """Extract each archived file's first non-empty line as `first_line`, or null if it has none."""
    pattern = literal(r"\A\uFEFF?+(?:\r?\n)*+([^\n]*?)\r?(?:\n|\z)")
    return archive_df.selectExpr(
        "file_path",
        f"nullif(regexp_extract(file_text, {pattern}, 1), '') AS first_line",
    )
