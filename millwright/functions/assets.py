"""Keys and levels of the asset hierarchy, `enterprise/site/area/machine/component`."""

from __future__ import annotations

LEVELS = ("enterprise", "site", "area", "machine", "component")
LEVEL_COLUMNS = tuple(f"uns_{level}" for level in LEVELS)


def component_key(path: str) -> str:
    """Return a component's stable surrogate key: the SHA-256 of its path, without normalisation."""
    return f"sha2({path}, 256)"


def hierarchy_levels(path: str) -> list[str]:
    """Return one aliased expression per level. Missing levels are null; empty ones stay empty."""
    return [
        f"get(split({path}, '/'), {index}) AS {column}"
        for index, column in enumerate(LEVEL_COLUMNS)
    ]


def ancestor_path(path: str, level: str) -> str:
    """Truncate the path after `level`, or return null if it has too few levels."""
    depth = LEVELS.index(level) + 1
    return f"IF(size(split({path}, '/')) >= {depth}, substring_index({path}, '/', {depth}), NULL)"
