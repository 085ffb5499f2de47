"""Registration of lake tables in Spark's catalog, for SQL users and governance tools."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from millwright.functions.sql import literal, quote
from millwright.sources.table import Table

_LOCATION_PROPERTY = "millwright.location"
_DATA_PROPERTY = "millwright.data"


def _column_types(fields: Iterable[StructField]) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in fields}


def _columns_ddl(types: Mapping[str, str]) -> str:
    return ", ".join(f"{quote(name)} {data_type}" for name, data_type in types.items())


def create_schema(spark: SparkSession, catalog: str, name: str, path: str) -> None:
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote(catalog)}.{quote(name)} LOCATION {literal(path)}"
    )


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def publish(table: Table) -> None:
    """Sync the table's catalog entry with its location, schema and partitions in storage.

    The entry is an external table, so dropping it never deletes data files. An existing entry that
    does not belong to this table is left unchanged and raises `ValueError`.
    """
    spark = table.spark
    name = table.catalog_name
    schema = table.stored_schema()
    if schema is None:
        return
    stored_types = _column_types(schema)
    if not spark.catalog.tableExists(name):
        _register_table(table, stored_types)
        return
    props = table_properties(spark, name)
    catalog_types = _column_types(spark.table(name).schema)
    if props.get(_LOCATION_PROPERTY) != table.folder.path:
        raise ValueError(
            f"{name} belongs to something else; choose another schema prefix"
        )
    if not catalog_types.items() <= stored_types.items():
        spark.sql(f"DROP TABLE {name}")
        _register_table(table, stored_types)
        return
    if new_columns := {
        col: stored_types[col] for col in stored_types if col not in catalog_types
    }:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_columns_ddl(new_columns)})")
    _sync_partitions(table, moved=props.get(_DATA_PROPERTY) != table.data.path)
    spark.catalog.refreshTable(name)


def publish_view(table: Table, name: str, select_sql: str) -> None:
    """Create or replace a view in the same catalog schema as `table`, reusing its comment."""
    if table.stored_schema():
        qualified_name = replace(table, name=name).catalog_name
        comment = literal(table.comment)
        table.spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name} COMMENT {comment} AS {select_sql}"
        )


def store(table: Table, rows: DataFrame) -> DataFrame:
    """Overwrite, publish and read back a table. Old data stays readable during the write."""
    table.draft().replace(rows)
    table.switch()
    publish(table)
    return table.read()


def _sync_partitions(table: Table, moved: bool) -> None:
    """Add and drop only changed partitions. `REPAIR TABLE` would list every data file each time."""
    spark = table.spark
    name = table.catalog_name
    registered = set()
    stored = set()
    if table.partition_by:
        registered = {row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
        stored = set(table.leaf_folders())
    unchanged = set() if moved else registered & stored
    _alter_partitions(table, "DROP IF EXISTS", registered - unchanged, separator=", ")
    if moved:
        path = literal(table.data.path)
        spark.sql(f"ALTER TABLE {name} SET LOCATION {path}")
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{_DATA_PROPERTY}' = {path})")
    _alter_partitions(table, "ADD IF NOT EXISTS", stored - unchanged)


def _alter_partitions(
    table: Table, action: str, partition_paths: Iterable[str], separator: str = " "
) -> None:
    specs = (
        (segment.split("=") for segment in path.split("/")) for path in partition_paths
    )
    clauses = [
        f"PARTITION ({', '.join(f'{key} = {literal(unquote(value))}' for key, value in spec)})"
        for spec in specs
    ]
    if clauses:
        table.spark.sql(
            f"ALTER TABLE {table.catalog_name} {action} {separator.join(clauses)}"
        )


def _register_table(table: Table, types: Mapping[str, str]) -> None:
    folder = table.folder.path
    path = literal(table.data.path)
    create_schema(
        table.spark, table.catalog, table.schema_name, folder.rpartition("/")[0]
    )
    partitioning = (
        f"PARTITIONED BY ({', '.join(table.partition_by)})"
        if table.partition_by
        else ""
    )
    table.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table.catalog_name} ({_columns_ddl(types)}) USING parquet "
        f"{partitioning} COMMENT {literal(table.comment)} LOCATION {path} "
        f"TBLPROPERTIES ('{_LOCATION_PROPERTY}' = {literal(folder)}, '{_DATA_PROPERTY}' = {path})"
    )
    if table.partition_by:
        _alter_partitions(table, "ADD IF NOT EXISTS", table.leaf_folders())
