"""Geospatial nearest-neighbour join using haversine distance."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import (
    AXES,
    METRES_PER_DEGREE,
    SearchGrid,
    haversine_distance_m,
)
from kerbline.operators.salting import salt_skewed_join
from kerbline.sources.scratch import materialize

# Each step of the search widens the radius by this factor.
_RADIUS_GROWTH_FACTOR = 4

# Cells with more points than this are salted to spread them across tasks.
_POINTS_PER_SALT = 100_000

# Exceeds the floating-point difference between two machines computing the same distance.
_DISTANCE_TOLERANCE_M = 1e-6


def _build_search_grid(radius_m: float) -> SearchGrid:
    return SearchGrid(radius_m, cell_m=radius_m * 2)


def _distance() -> Column:
    return haversine_distance_m("target_latitude", "target_longitude")


def _join_targets_in_range(
    points: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    radius_m: float,
    use_broadcast: bool,
    max_distance_m: Column,
) -> DataFrame:
    """Left join each point to all targets within ``max_distance_m``, which must not exceed ``radius_m``."""
    grid = _build_search_grid(radius_m)
    join_keys = ["cell", *keys]
    point_cells = grid.with_home_cell(points)
    target_cells = grid.with_reached_cells(targets)
    if not use_broadcast:
        point_cells, target_cells = salt_skewed_join(
            point_cells, target_cells, join_keys, _POINTS_PER_SALT
        )
        join_keys.append("salt")
    target_cells = target_cells.withColumnsRenamed(
        {name: f"target_{name}" for name in (*join_keys, *AXES)}
    )

    join_conditions = [
        *[F.col(name) == F.col(f"target_{name}") for name in join_keys],
        # This latitude prefilter rules out most pairs without any trigonometry.
        F.abs(F.col("target_latitude") - F.col("latitude")) * METRES_PER_DEGREE
        <= max_distance_m * 1.001,
        _distance() <= max_distance_m,
    ]
    return point_cells.join(
        target_cells.hint("broadcast" if use_broadcast else "merge"),
        join_conditions,
        "left",
    )


def _find_nearest_in_radius(
    points: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    radius_m: float,
    use_broadcast: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the points matched to their nearest target within the radius, and the unmatched points.

    Spark computes a numeric minimum without sorting, but needs a sort aggregate for a struct minimum.
    The minimum distance is therefore computed first, and only the targets at that distance are compared.
    """
    pairs = _join_targets_in_range(
        points, targets, keys, radius_m, use_broadcast, F.lit(radius_m)
    )
    min_distances = materialize(
        pairs.groupBy(*points.columns).agg(F.min(_distance()).alias("distance_m"))
    )
    cutoff_m = F.least(F.col("distance_m") + _DISTANCE_TOLERANCE_M, F.lit(radius_m))
    matched = (
        _join_targets_in_range(
            min_distances.filter("distance_m IS NOT NULL"),
            targets,
            keys,
            radius_m,
            use_broadcast,
            cutoff_m,
        )
        .groupBy(*points.columns)
        .agg(
            F.min(F.struct(_distance().alias("distance_m"), "target")).alias("nearest")
        )
        .select(*points.columns, "nearest.*")
    )
    return matched, min_distances.filter("distance_m IS NULL").select(*points.columns)


def with_nearest(
    points: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    radius_m: float,
    crowded_cell: int = 64,
    broadcast_targets: int = 100_000,
) -> DataFrame:
    """Return each distinct row of ``points`` with its nearest ``target`` within the radius and ``distance_m``.

    Only targets with matching ``keys`` are considered, and ties are broken by the smallest ``target``.
    Points with null coordinates or no target in range get nulls.

    If any cell holds more than ``crowded_cell`` targets, the search starts with a smaller radius and
    widens it only for unmatched points. A match at any step is the exact nearest neighbour.

    Targets are broadcast if there are at most ``broadcast_targets``. They are counted explicitly because
    each is replicated to about four cells, which Spark's size estimate does not account for.
    """
    targets = materialize(
        targets.groupBy(*keys, *AXES).agg(F.min("target").alias("target"))
    )
    cell_counts = (
        _build_search_grid(radius_m)
        .with_home_cell(targets)
        .groupBy("cell", *keys)
        .count()
    )
    num_targets, max_per_cell = cell_counts.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    use_broadcast = num_targets <= broadcast_targets
    num_expansions = math.ceil(
        math.log(max(max_per_cell / crowded_cell, 1), _RADIUS_GROWTH_FACTOR**2)
    )

    points = points.distinct() if use_broadcast else materialize(points.distinct())
    # Points without coordinates all have a null cell key, so they would skew the join and never match.
    has_coordinates = F.isnotnull("latitude") & F.isnotnull("longitude")
    points, null_points, matches = (
        points.filter(has_coordinates),
        points.filter(~has_coordinates),
        [],
    )
    for step in range(num_expansions, -1, -1):
        matched, points = _find_nearest_in_radius(
            points, targets, keys, radius_m / _RADIUS_GROWTH_FACTOR**step, use_broadcast
        )
        matches.append(matched)
    return reduce(DataFrame.union, matches).unionByName(
        points.union(null_points), allowMissingColumns=True
    )
