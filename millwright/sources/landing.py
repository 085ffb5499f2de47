"""Read CSV files from the landing area: `<landing>/<yyyyMMdd>/<feed>*.csv`.

Files are read as splittable text, so one large file is spread over many tasks. Each file's header
is extracted by an aggregation and joined back to its lines, so columns can be resolved by name in
one scan even when files have different schemas.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from millwright.contracts import Contract
from millwright.files import HadoopDirectory
from millwright.functions.delimited import (
    split_raw_fields,
    header_differences,
    parse_number,
    split_fields,
    unquote_field,
)
from millwright.functions.sql import exprs, literal, literals, quote, struct_array
from millwright.operators.joins import lookup_join
from millwright.sources.archive import with_archived_times
from millwright.sources.table import RATE_LIMITED_STREAM_OPTIONS

ALL_DATES = "*"

_FILE_METADATA_COLUMNS = ("_source_file_mod_time", "_source_file_size")

# Hadoop's default local file system fails its checksum lookup if a file name contains a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def resolve_ingest_date(ingest_date: str | None) -> str:
    """Return a validated yyyyMMdd folder name or `ALL_DATES`, defaulting to today in UTC."""
    if not ingest_date:
        return datetime.now(timezone.utc).strftime("%Y%m%d")
    if ingest_date != ALL_DATES and not re.fullmatch(r"[0-9]{8}", ingest_date):
        raise ValueError(f"ingest date {ingest_date!r} is not written as yyyyMMdd")
    return ingest_date


def _folder_pattern(ingest_date: str | None) -> str:
    ingest_date = resolve_ingest_date(ingest_date)
    # Always use a glob, since Spark would reject a plain folder name that does not exist yet.
    return "[0-9]*" if ingest_date == ALL_DATES else f"{{{ingest_date}}}"


class LandingFeed:
    """Reader for one feed's files in the `landing` folder.

    `all_feeds` names every feed with a contract. It matters only when one name is a prefix of
    another: a file then belongs to the feed with the longest matching name.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        contract: Contract,
        all_feeds: Iterable[str] = (),
    ) -> None:
        self.contract = contract
        self._spark = spark
        self._area = HadoopDirectory(spark, landing).qualified()
        self._longer_names = [
            name
            for name in all_feeds
            if name != contract.name and name.startswith(contract.name)
        ]
        # `recursiveFileLookup` is only a workaround. Without it, one file with a bracket in its
        # name makes Spark's file stream deliver all the other files of its batch twice.
        self._options = {
            "pathGlobFilter": f"{contract.name}*.csv",
            "recursiveFileLookup": "true",
            "lineSep": "\n",
            **_NO_CHECKSUM_OPTIONS,
        }

    def folders(self) -> list[str]:
        """Return the ingest dates that have a folder, in ascending order."""
        return self._area.glob(_folder_pattern(ALL_DATES))

    def read(self, ingest_date: str | None) -> DataFrame:
        """Return the parsed rows for one ingest date or all dates, without writing anything."""
        lines_df = self.read_lines(ingest_date)
        return self.parse(lines_df, self.headers(lines_df))

    def read_lines(self, ingest_date: str | None) -> DataFrame:
        """Read the files' non-empty lines. A missing folder yields no rows."""
        folder_names = self._area.glob(_folder_pattern(ingest_date))
        paths = [(self._area / name).path for name in folder_names]
        text_df = self._spark.read.options(**self._options).text(paths)
        return _with_fixed_splits(self._non_empty_lines(text_df))

    def stream_lines(self, ingest_date: str | None) -> DataFrame:
        """Like `read_lines`, but stream each file once. A file never spans micro-batches."""
        reader = self._spark.readStream.options(
            **self._options, **RATE_LIMITED_STREAM_OPTIONS
        )
        return self._non_empty_lines(
            reader.text((self._area / _folder_pattern(ingest_date)).path)
        )

    def _non_empty_lines(self, text_df: DataFrame) -> DataFrame:
        is_latin1 = self.contract.encoding == "iso-8859-1"
        line = (
            "decode(binary(value), 'iso-8859-1')"
            if is_latin1
            else "make_valid_utf8(value)"
        )
        return text_df.filter(r"value NOT IN ('', '\r')").selectExpr(
            rf"IF(endswith(value, '\r'), left({line}, length({line}) - 1), {line}) AS line",
            "_metadata.file_path AS file_uri",
            "_metadata.file_block_start AS split_start",
            "_metadata.file_modification_time AS _source_file_mod_time",
            "_metadata.file_size AS _source_file_size",
        )

    def headers(self, lines_df: DataFrame) -> DataFrame:
        """Return the header, schema drift and lineage of each file that has data lines."""
        declared_header = f"array({literals(self.contract.column_names)})"
        # With a `collect_set` present, Spark computes `min` by hash aggregation instead of sorting.
        aggregations = exprs(
            "min(struct(split_start, line_id, line)) AS first",
            "count(*) AS lines",
            *(
                f"collect_set({column})[0] AS {column}"
                for column in _FILE_METADATA_COLUMNS
            ),
        )
        files_df = _with_line_ids(lines_df).groupBy("file_uri").agg(*aggregations)
        if self.contract.has_header:
            files_df = files_df.filter("lines > 1")
            header = split_fields("first.line", self.contract.delimiter)
            header_id = "first.line_id"
        else:
            header, header_id = declared_header, "-1L"
        path_filters = [
            f"size(split(file_uri, '/')) = {len(self._area.path.split('/')) + 2}",
            *(
                f"NOT startswith(split_part(file_uri, '/', -1), '{n}')"
                for n in self._longer_names
            ),
        ]
        # Spark reports paths as URIs, where a plus sign is literal, not an encoded space.
        relative_path = (
            "url_decode(replace(substring_index(file_uri, '/', -2), '+', '%2B'))"
        )
        headers_df = files_df.filter(" AND ".join(path_filters)).selectExpr(
            "file_uri",
            f"{header} AS header",
            f"{header_id} AS header_id",
            f"{relative_path} AS _source_file",
            *_FILE_METADATA_COLUMNS,
        )
        timestamped_df = with_archived_times(headers_df, self._area)
        return timestamped_df.selectExpr(
            "*", *header_differences("header", declared_header)
        )

    def parse(
        self,
        lines_df: DataFrame,
        headers_df: DataFrame,
        added_columns: Mapping[str, str] | None = None,
        max_tasks: int | None = None,
    ) -> DataFrame:
        """Parse lines into raw rows with declared, added and lineage columns.

        `added_columns` maps header names to column names. Non-numeric values in numeric columns
        and fields beyond the header go to `_rescued_data`, as do undeclared columns if the contract
        says so. `_added_columns` and `_missing_columns` describe the header of the row's file.

        Splits are coalesced to `max_tasks` before the header join. Coalescing afterwards would make
        each task initialize the join again for every split.
        """
        declared_columns = self.contract.columns
        columns = {
            **{column.name: column.name for column in declared_columns},
            **(added_columns or {}),
        }
        indexes = {name: index for index, name in enumerate(columns)}
        numeric_indexes = {
            column.name: indexes[column.name]
            for column in declared_columns
            if column.lands_as_number
        }

        position_exprs = (
            f"int(array_position(header, {literal(name)})) AS at_{n}"
            for name, n in indexes.items()
        )
        layouts_df = headers_df.selectExpr(
            "*",
            "size(header) AS width",
            "substring_index(_source_file, '/', 1) AS _ingest_date",
            *position_exprs,
        )
        field_exprs = (
            f"get(fields, at_{n} - 1) AS field_{n}" for n in indexes.values()
        )
        text_exprs = (
            f"nullif({unquote_field(f'field_{n}')}, '') AS text_{n}"
            for n in indexes.values()
        )
        number_exprs = (
            f"{parse_number(f'text_{n}')} AS number_{n}"
            for n in numeric_indexes.values()
        )
        output_exprs = (
            f"{'number' if name in numeric_indexes else 'text'}_{indexes[name]} AS {quote(column)}"
            for name, column in columns.items()
        )
        numbered_df = _with_line_ids(lines_df).drop(*_FILE_METADATA_COLUMNS)
        if max_tasks:
            numbered_df = numbered_df.coalesce(max_tasks)
        return (
            lookup_join(numbered_df, layouts_df, ["file_uri"])
            .filter("line_id != header_id")
            .selectExpr(
                "*", f"{split_raw_fields('line', self.contract.delimiter)} AS fields"
            )
            .selectExpr("*", *field_exprs)
            .selectExpr("*", *text_exprs)
            .selectExpr("*", *number_exprs)
            .selectExpr(
                *output_exprs,
                f"{_rescued_data(numeric_indexes, self.contract)} AS _rescued_data",
                "current_timestamp() AS _ingest_ts",
                "_ingest_date",
                "_source_file",
                *_FILE_METADATA_COLUMNS,
                "added_columns AS _added_columns",
                "missing_columns AS _missing_columns",
            )
        )


def landing_feeds(
    spark: SparkSession, landing: str, contracts: Mapping[str, Contract]
) -> dict[str, LandingFeed]:
    """Return a `LandingFeed` for each contract, keyed by feed name."""
    return {
        name: LandingFeed(spark, landing, contracts[name], contracts)
        for name in contracts
    }


def _with_fixed_splits(lines_df: DataFrame) -> DataFrame:
    """Pin the file splits by planning the scan once, as Spark does for a micro-batch.

    Otherwise each pass would size its splits by the executors active at that moment, and line
    ids could differ between the header pass and the data pass.
    """
    spark, jdf = lines_df.sparkSession, lines_df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _with_line_ids(lines_df: DataFrame) -> DataFrame:
    """Add ids that increase within a split and are stable for the same splits, even on retry."""
    return lines_df.selectExpr("*", "monotonically_increasing_id() AS line_id")


def _rescued_data(numeric_indexes: Mapping[str, int], contract: Contract) -> str:
    invalid_numbers = {
        name: f"IF(number_{n} IS NULL, text_{n}, NULL)"
        for name, n in numeric_indexes.items()
    }
    invalid_entries = struct_array(
        {"name": literal(name), "text": text} for name, text in invalid_numbers.items()
    )
    name, is_extra, has_extra = (
        "concat('_c', at)",
        "at >= width",
        "size(fields) > width",
    )
    if contract.on_unexpected_columns == "rescue":
        header_name = "get(header, at)"
        is_first = f"array_position(header, {header_name}) = at + 1"
        name = (
            f"IF(at >= width OR {header_name} RLIKE '^_c[0-9]', {name}, {header_name})"
        )
        is_extra += f" OR array_contains(added_columns, {header_name}) AND {is_first}"
        has_extra += " OR size(added_columns) > 0"
    extra_entries = (
        "transform(fields, (field, at) -> "
        f"struct({name} AS name, IF({is_extra}, {unquote_field('field')}, NULL) AS text))"
    )
    entries = (
        f"filter(concat({invalid_entries}, {extra_entries}), entry -> entry.text != '')"
    )
    needs_rescue = " OR ".join(
        [has_extra, *(f"{text} IS NOT NULL" for text in invalid_numbers.values())]
    )
    return f"IF({needs_rescue}, nullif(to_json(map_from_entries({entries})), '{{}}'), NULL)"
