"""The conformed model: one component dimension and one long-format fact table for all sensor kinds.

Between bronze and the fact table, readings use a wide ("measured") format: one row per reading,
with `kind` and a column per measurement, null for other kinds. Aggregations use the wide format
directly, because it has a third as many vibration rows as the long format.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from millwright.functions.assets import LEVEL_COLUMNS, component_key, hierarchy_levels
from millwright.functions.sql import exprs, literal, literals, quote, struct_array
from millwright.kinds import STANDARD_KINDS, Measure, SensorKind
from millwright.operators.joins import lookup_join, union_all

# Sensor ids are unique only within their kind.
SENSOR_KEY = ("kind", "sensor_id")
DESCRIPTIVE_COLUMNS = ("path", "component_name", *LEVEL_COLUMNS)


def combine_registries(registries_by_kind: Mapping[SensorKind, DataFrame]) -> DataFrame:
    """Union the standardised registries, adding a `kind` discriminator column."""
    columns = ("uid", "path", "installation_date", "sensor_id", "name", "_ingest_date")
    return union_all(
        df.selectExpr(f"{literal(kind.name)} AS kind", *columns)
        for kind, df in registries_by_kind.items()
    )


def combine_readings(readings_by_kind: Mapping[SensorKind, DataFrame]) -> DataFrame:
    """Union the valid readings of all kinds in wide format. Supports batch and streaming."""
    return union_all(
        df.selectExpr(
            f"{literal(kind.name)} AS kind",
            "uid",
            "sensor_id",
            "event_ts",
            "_ingest_date",
            "_source_file",
            *(
                f"{quote(measure.column)} AS {quote(measure.name)}"
                for measure in kind.measures
            ),
        )
        for kind, df in readings_by_kind.items()
    )


def current_sensors(
    registry_df: DataFrame, kinds: Sequence[SensorKind] = STANDARD_KINDS
) -> DataFrame:
    """Return the latest installation of each kind per path, as `current_<kind>` columns.

    Each is a struct of installation date, sensor id and name, so struct comparison selects the
    latest date and breaks ties by the greatest id, then name.
    """
    latest_expr = "max(struct(installation_date, sensor_id, name))"
    latest_aggs = (
        f"{latest_expr} FILTER (WHERE kind = '{k.name}') AS current_{k.name}"
        for k in kinds
    )
    return (
        registry_df.filter("path IS NOT NULL").groupBy("path").agg(*exprs(*latest_aggs))
    )


def dimension_attributes(kinds: Sequence[SensorKind]) -> list[str]:
    """Return select expressions that derive the dimension columns from `current_sensors` output."""
    name_columns = ", ".join(f"current_{kind.name}.name" for kind in kinds)
    return [
        f"{component_key('path')} AS component_key",
        "path",
        f"coalesce({name_columns}) AS component_name",
        *hierarchy_levels("path"),
        *(
            f"current_{kind.name}.{attribute} AS {attribute}_{kind.name}"
            for kind in kinds
            for attribute in ("sensor_id", "installation_date")
        ),
    ]


def build_dimension(
    registry_df: DataFrame, kinds: Sequence[SensorKind] = STANDARD_KINDS
) -> DataFrame:
    """Build the component dimension, deduplicated to one row per path in a single aggregation."""
    return current_sensors(registry_df, kinds).selectExpr(*dimension_attributes(kinds))


def build_sensor_map(registry_df: DataFrame) -> DataFrame:
    """Map each sensor to the component of its latest registration, breaking ties by greatest path.

    Replaced sensors stay in the map, so their historical readings still join to a component.
    """
    return (
        registry_df.filter("sensor_id IS NOT NULL AND path IS NOT NULL")
        .groupBy(*SENSOR_KEY)
        .agg(*exprs("max(struct(installation_date, path)) AS newest"))
        .selectExpr(
            *SENSOR_KEY, "newest.*", f"{component_key('newest.path')} AS component_key"
        )
    )


def attach_components(
    readings_df: DataFrame, sensor_map_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `component_key` from a sensor map. Unmapped readings are dropped unless `how` is left."""
    return lookup_join(
        readings_df,
        sensor_map_df.selectExpr(*SENSOR_KEY, "component_key"),
        SENSOR_KEY,
        how,
    )


def orphaned_readings(readings_df: DataFrame, sensor_map_df: DataFrame) -> DataFrame:
    """Return readings with no match in the sensor map, which `attach_components` drops."""
    return lookup_join(
        readings_df, sensor_map_df.selectExpr(*SENSOR_KEY), SENSOR_KEY, "left_anti"
    )


def with_component_attributes(
    df: DataFrame, dimension_df: DataFrame, columns: Sequence[str] = DESCRIPTIVE_COLUMNS
) -> DataFrame:
    """Add component dimension attributes. Call after aggregating to avoid shuffling them."""
    attributes_df = dimension_df.selectExpr("component_key", *columns)
    return lookup_join(df, attributes_df, ["component_key"], "left")


def _fact_fields(measure: Measure) -> dict[str, str]:
    value = quote(measure.name)
    return {
        "measurement": literal(measure.name),
        "value_double": f"double({value if measure.numeric else 'NULL'})",
        "value_string": f"string({'NULL' if measure.numeric else value})",
        "unit": f"string({literal(measure.unit)})",
    }


def to_long(
    mapped_df: DataFrame, kinds: Sequence[SensorKind] = STANDARD_KINDS
) -> DataFrame:
    """Unpivot to one fact row per mapped reading and measurement. Supports batch and streaming."""
    when_clauses = " ".join(
        f"WHEN {literal(kind.name)} THEN {struct_array(map(_fact_fields, kind.measures))}"
        for kind in kinds
    )
    facts_df = mapped_df.selectExpr(
        "event_ts",
        "component_key",
        "sensor_id",
        f"inline(CASE kind {when_clauses} END)",
        "_ingest_date",
        "_source_file",
    )
    if optional_measures := literals(
        m.name for kind in kinds for m in kind.measures if m.optional
    ):
        has_value = "value_double IS NOT NULL OR value_string IS NOT NULL"
        return facts_df.filter(
            f"measurement NOT IN ({optional_measures}) OR {has_value}"
        )
    return facts_df


def from_long(
    facts_df: DataFrame, kinds: Sequence[SensorKind] = STANDARD_KINDS
) -> DataFrame:
    """Filter to known measurements and project each into its own column, keeping one row per fact."""
    measures = [measure for kind in kinds for measure in kind.measures]
    value_exprs = (
        f"IF(measurement = {literal(m.name)}, value_{'double' if m.numeric else 'string'}, NULL) "
        f"AS {quote(m.name)}"
        for m in measures
    )
    known_facts_df = facts_df.filter(
        f"measurement IN ({literals(measure.name for measure in measures)})"
    )
    return known_facts_df.selectExpr(
        "* EXCEPT (value_double, value_string, unit)", *value_exprs
    )
