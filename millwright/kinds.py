"""Sensor kinds, each defined by a readings feed, a component registry and its measures."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from millwright.contracts import Contract, ContractError, bundled_contract


@dataclass(frozen=True)
class Measure:
    """A measurement in the long-format fact table and its bronze source column.

    If a reading is missing an `optional` measure, no fact row is emitted for that measure.
    """

    name: str
    column: str
    unit: str | None = None
    numeric: bool = True
    optional: bool = False


# Published measurement names and units for the four standard kinds. The key order also sets the
# precedence used to resolve a component's name.
STANDARD_MEASURES = {
    "power": (Measure("power_state", "status", numeric=False),),
    "speed": (Measure("speed_hz", "hertz", "Hz"),),
    "temp": (Measure("temp_c", "degrees_c", "C"),),
    "vibration": (
        Measure("vibration_acceleration", "acceleration", "m/s^2"),
        Measure("vibration_velocity", "velocity", "mm/s"),
        Measure("vibration_peak_to_peak", "peak_to_peak", "mm"),
    ),
}


@dataclass(frozen=True)
class SensorKind:
    """A kind of sensor, identified by its name."""

    name: str
    readings: Contract = field(compare=False, repr=False)
    registry: Contract = field(compare=False, repr=False)
    measures: tuple[Measure, ...] = field(compare=False, repr=False)

    @classmethod
    def from_contracts(cls, name: str, contracts: Mapping[str, Contract]) -> SensorKind:
        """Build a sensor kind from the `<name>_readings` and `<name>_components` contracts."""
        try:
            readings = contracts[f"{name}_readings"]
            registry = contracts[f"{name}_components"]
        except KeyError as missing_feed:
            raise ContractError(
                f"sensor kind {name!r} needs a contract for {missing_feed}"
            ) from None
        if name in STANDARD_MEASURES:
            return cls(
                name,
                readings,
                registry,
                STANDARD_MEASURES[name] + _added_measures(readings),
            )
        return cls(name, readings, registry, _declared_measures(name, readings))

    @property
    def feeds(self) -> tuple[Contract, Contract]:
        return self.readings, self.registry


def _added_measures(contract: Contract) -> tuple[Measure, ...]:
    """Return the measures that a standard kind's contract adds to the bundled contract."""
    bundled_columns = bundled_contract(contract.name).column_names
    return tuple(
        Measure(
            c.name,
            c.name,
            c.tags.get("unit"),
            c.type == "double",
            optional=not c.required,
        )
        for c in contract.columns
        if c.is_measure and c.name.lower() not in bundled_columns
    )


def _declared_measures(kind_name: str, contract: Contract) -> tuple[Measure, ...]:
    """Return a custom kind's measures: its standardized columns, or else its raw double columns."""
    measures = tuple(
        Measure(entry.name, entry.name, entry.tags.get("unit"), entry.type == "double")
        for entry in contract.standardized
    ) or tuple(
        Measure(f"{kind_name}_{column.name}", column.name, column.tags.get("unit"))
        for column in contract.columns
        if column.type == "double"
    )
    if not measures:
        raise ContractError(f"{contract.name} declares nothing to measure")
    return measures


def _load_standard_kind(name: str) -> SensorKind:
    feeds = (f"{name}_readings", f"{name}_components")
    return SensorKind.from_contracts(
        name, {feed: bundled_contract(feed) for feed in feeds}
    )


STANDARD_KINDS = tuple(_load_standard_kind(name) for name in STANDARD_MEASURES)
POWER, SPEED, TEMP, VIBRATION = STANDARD_KINDS
STANDARD_FEEDS = tuple(feed for kind in STANDARD_KINDS for feed in kind.feeds)
