"""Spatiotemporal proximity joins between events.

An event has an ``event_id``, coordinates and a ``minute``. Nearby events in the same minute are grouped
into a *block*, and blocks are joined on a space-time grid. Two blocks that are entirely within range of each
other are handled as one pair, regardless of their event counts. Only blocks that straddle the radius boundary
are expanded, and the same test is repeated on their parts (sub-blocks). A dense cluster of n events therefore
costs O(n^(5/3)) in the worst case rather than O(n^2).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import prevent_filter_pushdown, row_count, sum_columns
from kerbline.functions.geo import (
    AXES,
    METRES_PER_DEGREE,
    SearchGrid,
    haversine_distance_m,
)
from kerbline.operators.components import connected_components, merge_components
from kerbline.operators.salting import broadcast_if_small, lookup, salt_skewed_join
from kerbline.sources.scratch import frees_scratch, materialize

# Ratio of search cell width to search range, in both space and time. Wider cells replicate
# fewer rows to neighbouring cells, but need more comparisons within each cell.
_CELL_TO_RANGE = 5

# Ratio of the radius to the block width, chosen so that all events in a block are within range of
# each other.
_BLOCKS_PER_RADIUS = 4

# Search cells with more blocks than this are salted to spread them across tasks.
_BLOCKS_PER_SALT = 500

# A block is split into parts when its event count exceeds the cube of this value.
_PART_COARSENESS = 2
_PART_KEYS = ["block_id", "part"]


def _add_other_prefix(df: DataFrame, shared: Sequence[str] = ()) -> DataFrame:
    return df.toDF(
        *[name if name in shared else f"other_{name}" for name in df.columns]
    )


def _distance() -> Column:
    return haversine_distance_m("other_latitude", "other_longitude")


def _bounds_aggregates() -> list[Column]:
    """Return aggregate expressions for a group's bounding circle: its centre and its radius, ``spread_m``."""
    diagonal = F.hypot(*[F.max(axis) - F.min(axis) for axis in AXES])
    centre = [((F.min(axis) + F.max(axis)) / 2).alias(axis) for axis in AXES]
    return [*centre, (diagonal / 2 * METRES_PER_DEGREE).alias("spread_m")]


class _Blocks:
    """Events grouped into blocks, with one ``summary`` row per block. ``events`` and ``summary`` join on ``key``."""

    def __init__(
        self, events: DataFrame, radius_m: float, keys: Sequence[str] = ()
    ) -> None:
        self.radius_m = radius_m
        self.match_keys = list(keys)
        self.key = [*keys, "minute", "block_cell"]
        self.degrees = radius_m / _BLOCKS_PER_RADIUS / METRES_PER_DEGREE
        row, column = (F.floor(F.col(axis) / self.degrees) for axis in AXES)
        self.events = materialize(
            events.withColumn("block_cell", F.shiftleft(row, 32) + column)
        )
        aggregates = (
            F.min("event_id").alias("block_id"),
            row_count("events"),
            *_bounds_aggregates(),
        )
        self.summary = materialize(self.events.groupBy(*self.key).agg(*aggregates))

    def close_pairs(self, lags: range) -> DataFrame:
        """Pair each block with every other block, ``lags`` minutes earlier, that may have an event in range.

        ``is_inside`` indicates that every event in one block is within range of every event in the other.
        """
        search_radius_m = self.radius_m * (1 + math.sqrt(2) / _BLOCKS_PER_RADIUS)
        grid = SearchGrid(search_radius_m, cell_m=search_radius_m * _CELL_TO_RANGE)
        minute = F.col("minute")
        period_minutes = len(lags) * _CELL_TO_RANGE
        later_periods = F.sequence(
            *[F.floor((minute + lag) / period_minutes) for lag in (lags[0], lags[-1])]
        )
        left = grid.with_home_cell(self.summary).withColumn(
            "period", F.floor(minute / period_minutes)
        )
        right = grid.with_reached_cells(self.summary).withColumn(
            "period", F.explode(later_periods)
        )
        # A single well-distributed hash key sorts much faster than a composite key.
        left, right = (
            side.withColumn("cell", F.xxhash64("cell", "period"))
            for side in (left, right)
        )
        left, right = salt_skewed_join(left, right, ["cell"], _BLOCKS_PER_SALT)

        join_keys = ["cell", "salt", *self.match_keys]
        combined_spread = F.col("spread_m") + F.col("other_spread_m")
        # Both sides grow with the event count, so force a sort-merge join rather than a broadcast.
        return (
            left.join(
                _add_other_prefix(right, shared=join_keys).hint("merge"), join_keys
            )
            .withColumn("minutes_after", minute - F.col("other_minute"))
            .filter(
                F.col("minutes_after").between(lags[0], lags[-1])
                & grid.is_level_with("other_latitude")
            )
            .filter("block_id != other_block_id")
            .filter(_distance() - combined_spread <= self.radius_m)
            .withColumn("is_inside", _distance() + combined_spread <= self.radius_m)
        )

    def _positions(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct positions in the paired blocks, each assigned to a ``part`` of its block.

        A block of n events is split into about n^(2/3) parts, which balances the number of parts to test
        against the number of positions in parts that straddle the radius boundary.
        """
        block_ids = pairs.selectExpr(
            "explode(array(block_id, other_block_id)) AS block_id"
        ).distinct()
        part_degrees = self.degrees / F.ceil(F.cbrt("events") / _PART_COARSENESS)
        paired_blocks = self.summary.join(block_ids, "block_id", "left_semi")
        paired_blocks = paired_blocks.select(
            *self.key, "block_id", part_degrees.alias("part_degrees")
        )
        part_id = F.xxhash64(
            *[F.floor(F.col(axis) / F.col("part_degrees")) for axis in AXES]
        )
        return materialize(
            self.events.join(paired_blocks, self.key)
            .groupBy("block_id", part_id.alias("part"), "minute", *AXES)
            .agg(F.min("event_id").alias("event_id"), row_count("events"))
        )

    def opened(self, pairs: DataFrame) -> DataFrame:
        """Expand block pairs, matching each position in ``block_id`` to its neighbours in ``other_block_id``.

        A part that is entirely within range is matched as one row; otherwise its positions are matched individually.
        """
        positions = self._positions(pairs)
        parts = materialize(
            positions.groupBy(*_PART_KEYS, "minute").agg(
                *_bounds_aggregates(),
                F.min("event_id").alias("event_id"),
                *sum_columns("events"),
            )
        )
        bounds = parts.select(*_PART_KEYS, *AXES, "spread_m")
        whole_parts = parts.drop("spread_m").withColumn("is_whole", F.lit(True))
        targets = positions.withColumn("is_whole", F.lit(False)).unionByName(
            whole_parts
        )

        # Even a tiny table of pairs can fan out heavily, so repartition by part regardless of its size.
        num_partitions = int(
            pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        pair_parts = lookup(pairs, parts.select(*_PART_KEYS), ["block_id"], "inner")
        probes = pair_parts.repartition(num_partitions, *_PART_KEYS).join(
            broadcast_if_small(positions), _PART_KEYS
        )
        candidate_parts = (
            lookup(probes, _add_other_prefix(bounds), ["other_block_id"], "inner")
            .withColumn("to_centre_m", prevent_filter_pushdown(_distance()))
            .filter(F.col("to_centre_m") - F.col("other_spread_m") <= self.radius_m)
            .withColumn(
                "other_is_whole",
                F.col("to_centre_m") + F.col("other_spread_m") <= self.radius_m,
            )
            .drop("other_latitude", "other_longitude")
        )
        join_keys = ["other_block_id", "other_part", "other_is_whole"]
        candidates = candidate_parts.join(
            broadcast_if_small(_add_other_prefix(targets)), join_keys
        )
        return candidates.filter(
            F.col("other_is_whole") | (_distance() <= self.radius_m)
        )


def _count_boundary_neighbours(blocks: _Blocks, pairs: DataFrame) -> DataFrame:
    """Count each event's ``neighbours`` in the blocks paired with its own, and find the ``latest`` one."""
    position_keys = ["minute", *AXES]
    per_minute = (
        blocks.opened(pairs)
        .groupBy(
            *position_keys,
            (F.col("minute") - F.col("other_minute")).alias("minutes_after"),
        )
        .agg(
            F.sum("other_events").alias("neighbours"),
            F.min("other_event_id").alias("latest_id"),
        )
    )
    latest = F.min(F.struct("minutes_after", "latest_id")).alias("latest")
    return blocks.events.join(
        per_minute.groupBy(*position_keys).agg(*sum_columns("neighbours"), latest),
        position_keys,
    )


@frees_scratch
def earlier_neighbours(
    events: DataFrame, radius_m: float, max_minutes: int
) -> DataFrame:
    """Return each event that has neighbours within the radius, 1 to ``max_minutes`` minutes earlier.

    ``neighbours`` is their count. ``latest_id`` is the most recent one, with ties broken by smallest id, and
    ``minutes_after`` and ``distance_m`` are measured from that event.
    """
    blocks = _Blocks(events, radius_m)
    boundary_block = F.when(~F.col("is_inside"), F.col("other_block_id")).alias(
        "rim_block"
    )
    latest = F.min(
        F.struct("minutes_after", F.col("other_block_id").alias("latest_id"))
    ).alias("latest")
    # For each block, all blocks entirely within range are aggregated into one row with a null rim_block.
    matches = materialize(
        blocks.close_pairs(range(1, max_minutes + 1))
        .groupBy(*blocks.key, "block_id", boundary_block)
        .agg(F.sum("other_events").alias("neighbours"), latest)
    )

    columns = ("event_id", *AXES, "neighbours", "latest")
    neighbour_counts = blocks.events.join(
        matches.filter("rim_block IS NULL"), blocks.key
    ).select(*columns)
    boundary_pairs = matches.filter("rim_block IS NOT NULL").selectExpr(
        "block_id", "rim_block AS other_block_id"
    )
    if not boundary_pairs.isEmpty():
        neighbour_counts = (
            neighbour_counts.union(
                _count_boundary_neighbours(blocks, boundary_pairs).select(*columns)
            )
            .groupBy("event_id", *AXES)
            .agg(*sum_columns("neighbours"), F.min("latest").alias("latest"))
        )
    with_latest = neighbour_counts.join(
        _add_other_prefix(blocks.events),
        F.col("latest.latest_id") == F.col("other_event_id"),
    )
    return with_latest.select(
        "event_id",
        "neighbours",
        "latest.latest_id",
        "latest.minutes_after",
        _distance().alias("distance_m"),
    )


def _find_block_components(blocks: _Blocks, max_minutes: int) -> DataFrame:
    """Return the ``component`` of each block that is linked to another, with the block id as ``node``."""
    pairs = blocks.close_pairs(range(max_minutes + 1))
    pairs = materialize(pairs.select("block_id", "other_block_id", "is_inside"))
    components = connected_components(
        pairs.filter("is_inside").drop("is_inside").toDF("a", "b")
    )

    # In dense clusters, boundary pairs are nearly always connected transitively and need not be expanded.
    boundary_pairs = pairs.filter("NOT is_inside")
    if boundary_pairs.isEmpty():
        return components
    unresolved_pairs = materialize(
        boundary_pairs.join(components.toDF("block_id", "a"), "block_id", "left")
        .join(components.toDF("other_block_id", "b"), "other_block_id", "left")
        .withColumns(
            {"a": F.coalesce("a", "block_id"), "b": F.coalesce("b", "other_block_id")}
        )
        .filter("a != b")
    )
    return (
        components
        if unresolved_pairs.isEmpty()
        else merge_components(components, blocks.opened(unresolved_pairs))
    )


@frees_scratch
def linked_groups(
    events: DataFrame, radius_m: float, max_minutes: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each linked event with its ``group_id`` (the smallest event id in the group) and ``group_size``.

    Two events with the same ``keys`` are linked if they are within the radius and at most ``max_minutes``
    apart. A group is a connected component of the resulting graph.
    """
    blocks = _Blocks(events, radius_m, keys)
    components = _find_block_components(blocks, max_minutes).toDF(
        "block_id", "component"
    )
    labelled_blocks = materialize(
        blocks.summary.join(components, "block_id", "left")
        .filter("component IS NOT NULL OR events > 1")
        .select(
            *blocks.key,
            "block_id",
            "events",
            F.coalesce("component", "block_id").alias("component"),
        )
    )
    groups = labelled_blocks.groupBy("component").agg(
        F.min("block_id").alias("group_id"), F.sum("events").alias("group_size")
    )
    members = blocks.events.join(labelled_blocks.join(groups, "component"), blocks.key)
    return members.select("event_id", "group_id", "group_size")
