"""Scores and aggregates that are robust to floating-point summation order."""

from __future__ import annotations

from millwright.functions.sql import literal

# Treat differences this small as rounding error. Otherwise a constant series could get a tiny
# standard deviation and huge scores, and a score equal to its threshold could exceed it by one bit.
TOLERANCE = 1e-9


def snap_to_zero(value: str, tolerance: float = TOLERANCE) -> str:
    """Return exactly 0 if `value` is within `tolerance` of 0, otherwise `value`."""
    return f"IF(abs({value}) <= {literal(tolerance)}, 0D, {value})"


def has_variance(spread: str) -> str:
    """Check that a standard deviation or similar measure of spread is more than rounding error."""
    return f"{spread} >= {literal(TOLERANCE)}"


def population_stddev(value: str) -> str:
    """Return the population standard deviation aggregate; exactly 0 for a constant series."""
    return snap_to_zero(f"stddev_pop({value})")


def z_score(value: str, centre: str, scale: str) -> str:
    """Compute `(value - centre) / scale`; null if the baseline has no variance."""
    return f"IF({has_variance(scale)}, {snap_to_zero(f'try_divide({value} - {centre}, {scale})')}, NULL)"


def exceeds(score: str, threshold: float) -> str:
    """Check that `score` exceeds `threshold` by more than `TOLERANCE`; null for a null score."""
    return f"{score} > {literal(threshold + TOLERANCE)}"


def correlation(x: str, y: str) -> str:
    """Return the Pearson correlation aggregate over rows where both values are non-null.

    The result is null if either input is constant, where Spark's `corr` fails under ANSI mode.
    """
    pair_count, sxx, syy, sxy = (
        f"regr_{stat}({y}, {x})" for stat in ("count", "sxx", "syy", "sxy")
    )
    min_stddev = f"sqrt(try_divide(least({sxx}, {syy}), {pair_count}))"
    coefficient = f"try_divide({sxy}, sqrt({sxx} * {syy}))"
    return f"IF({has_variance(min_stddev)}, {snap_to_zero(coefficient)}, NULL)"
