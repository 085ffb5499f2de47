"""Cluster all components' minutes into operating modes by k-means on speed and vibration z-scores.

Each k-means iteration is a full scan, so the goal is to minimize iterations. A single aggregation
bins the points into a grid of bounded size, which is used to find good initial centroids. These
are then refined on the full data, usually converging in one pass.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from millwright.functions.sql import exprs, literal, literals
from millwright.operators.anomalies import baseline_score
from millwright.operators.health import BUCKET_KEYS
from millwright.operators.joins import lookup_join

Centroid = tuple[float, float]

AXES = ("z_speed", "z_vibration_velocity")

# The grid is log-scaled (asinh), so the number of cells stays small even with extreme outliers.
GRID_STEP = 0.05

CONVERGENCE_TOLERANCE = 0.02
NUM_INITS = 8

# Means are rounded so that summation order cannot change the centroids.
_MEANS = tuple(f"round(avg({axis}), 7) AS {axis}" for axis in AXES)


def standardized_points(health: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return speed and vibration z-scores per minute, dropping rows where either is missing."""
    scores = (baseline_score("speed_hz"), baseline_score("vibration_velocity"))
    joined = lookup_join(health, baselines, ["component_key"])
    return joined.selectExpr(
        *BUCKET_KEYS, *(f"{z} AS {axis}" for z, axis in zip(scores, AXES))
    ).dropna()


def _nearest_centroid(centroids: list[Centroid]) -> str:
    distances = ", ".join(
        " + ".join(
            f"power({axis} - {literal(coord)}, 2)"
            for axis, coord in zip(AXES, centroid)
        )
        for centroid in centroids
    )
    return f"int(array_position(array({distances}), array_min(array({distances}))) - 1)"


def _cluster_cells(
    cells: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, list[Centroid]]:
    """Run weighted k-means from one k-means++ initialization and return the cost and centroids."""
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centroids) ** 2).sum(axis=2)

    centroids = rng.choice(cells, 1, p=weights / weights.sum())
    while (
        len(centroids) < k
        and (cell_costs := weights * squared_distances(centroids).min(axis=1)).any()
    ):
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=cell_costs / cell_costs.sum())]
        )
    prev_cost = math.inf
    while (
        cost := float(weights @ squared_distances(centroids).min(axis=1))
    ) < prev_cost:
        labels = squared_distances(centroids).argmin(axis=1)
        prev_cost = cost
        for mode in np.unique(labels):
            centroids[mode] = np.average(
                cells[labels == mode], 0, weights[labels == mode]
            )
    return cost, sorted(map(tuple, centroids.tolist()))


def _init_centroids(points: DataFrame, k: int) -> list[Centroid]:
    cell_keys = (f"floor(asinh({axis}) / {literal(GRID_STEP)})" for axis in AXES)
    grid = points.groupBy(*exprs(*cell_keys)).agg(*exprs(*_MEANS, "count(*) AS weight"))
    cells = np.array(sorted(grid.select(*AXES, "weight").collect()))
    if not len(cells):
        return []
    return min(
        _cluster_cells(cells[:, :2], cells[:, 2], k, seed) for seed in range(NUM_INITS)
    )[1]


def fit_centroids(
    points: DataFrame, k: int = 4, max_passes: int = 200
) -> list[Centroid]:
    """Fit `k` centroids, slowest first, each within `CONVERGENCE_TOLERANCE` of its cluster's mean.

    While fewer than `k` clusters are non-empty, one is split at its min and max points, so fewer
    centroids are returned only if there are fewer than `k` distinct points. Raises `RuntimeError`
    if the centroids do not converge within `max_passes`.
    """
    centroids = _init_centroids(points, k)
    extremes = [f"{agg}(struct({', '.join(AXES)})) AS {agg}" for agg in ("min", "max")]
    for _ in range(max_passes):
        by_mode = assign_modes(points, centroids).groupBy("mode_id")
        modes = sorted(by_mode.agg(*exprs(*_MEANS, *extremes)).collect())
        means = {mode.mode_id: tuple(mode[axis] for axis in AXES) for mode in modes}
        splittable = [mode for mode in modes if mode.min != mode.max]
        if len(modes) < k and splittable:
            del means[splittable[0].mode_id]
            centroids = sorted(
                [*means.values(), tuple(splittable[0].min), tuple(splittable[0].max)]
            )
        elif all(
            math.dist(centroids[mode], mean) <= CONVERGENCE_TOLERANCE
            for mode, mean in means.items()
        ):
            return [centroids[mode] for mode in means]
        else:
            centroids = sorted(means.values())
    raise RuntimeError(f"the operating modes did not settle in {max_passes} passes")


def assign_modes(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the index and coordinates of each point's nearest centroid."""
    centroids = centroids or [(0.0, 0.0)]
    speeds, vibrations = zip(*centroids)
    return points.selectExpr(
        "*", f"{_nearest_centroid(centroids)} AS mode_id"
    ).selectExpr(
        "*",
        f"array({literals(speeds)})[mode_id] AS centre_speed",
        f"array({literals(vibrations)})[mode_id] AS centre_vibration",
    )
