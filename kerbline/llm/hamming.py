"""Cluster 64-bit fingerprints by Hamming distance using pivot distance tables.

Each row of the table holds one fingerprint's distances to a set of pivot fingerprints. By the triangle
inequality, the difference between two rows in any column is a lower bound on the fingerprints' distance,
so most pairs are pruned without a direct comparison and only the remaining candidates are verified.

The table for a whole corpus would not fit in one task, so fingerprints are first bucketed into cells. The
bits are split into blocks, and a matching pair differs in at most ``max_distance`` of them. For each choice
of the remaining blocks, fingerprints that agree on them share a cell, so every matching pair shares a cell.
"""

import functools
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.tasks import map_batches
from kerbline.operators.components import connected_components, merge_components
from kerbline.operators.salting import lookup
from kerbline.sources.scratch import frees_scratch, materialize

_BITS = 64
_TARGET_CELL_SIZE = 64
_CELL_COLUMNS = ["mask", "cell"]


def cell_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return the bit masks that define cells, using the fewest masks that keep the expected cell size small."""
    for num_blocks in range(max_distance + 1, _BITS + 1):
        if (
            num_fingerprints / 2 ** (_BITS * (1 - max_distance / num_blocks))
            <= _TARGET_CELL_SIZE
        ):
            break
    block_masks = [
        sum(1 << bit for bit in range(block, _BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(selected)
        for selected in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply union-find to the given row pairs and return the root of each row."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _iter_candidate_pairs(
    cells: np.ndarray, distances: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-cell row pairs whose sorted pivot ``distances`` differ by at most ``max_distance``, batched by lag."""
    left, lag = np.arange(len(cells) - 1), 1
    while len(left):
        left = left[
            (cells[left + lag] == cells[left])
            & (distances[left + lag] - distances[left] <= max_distance)
        ]
        yield left, left + lag
        lag += 1
        left = left[left + lag < len(cells)]


def find_spanning_edges(
    members: pa.ListArray, pivots: np.ndarray, max_distance: int
) -> list[np.ndarray]:
    """Return edges connecting the fingerprints within ``max_distance`` in each list, at most one per fingerprint."""
    fingerprints = members.flatten().to_numpy().view(np.uint64)
    cells = np.repeat(np.arange(len(members)), members.value_lengths().to_numpy())
    fingerprints = fingerprints[
        np.lexsort((np.bitwise_count(fingerprints ^ pivots[0]), cells))
    ]
    pivot_distances = np.stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in pivots], axis=1
    ).view(np.int8)

    roots = np.arange(len(fingerprints))
    for left, right in _iter_candidate_pairs(
        cells, pivot_distances[:, 0].copy(), max_distance
    ):
        is_disjoint = roots[left] != roots[right]
        left = left[is_disjoint]
        right = right[is_disjoint]
        is_candidate = (
            np.abs(pivot_distances[left] - pivot_distances[right]).max(axis=1)
            <= max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        roots = _union_components(roots, left[is_match], right[is_match])
    non_roots = np.flatnonzero(fingerprints[roots] != fingerprints)
    return [
        fingerprints[non_roots].view(np.int64),
        fingerprints[roots[non_roots]].view(np.int64),
    ]


def _hash_partition_id(num_partitions_col: str) -> Column:
    return F.pmod(
        F.xxhash64("node", F.lit(num_partitions_col)),
        F.coalesce(num_partitions_col, F.lit(1)),
    )


def _explode_partition_ids(num_partitions_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_partitions_col) - 1))


def _assign_cells(nodes: DataFrame, masks: Column, *passthrough_cols: str) -> DataFrame:
    """Return one row per ``node`` and ``mask``, with the masked bits as its ``cell``."""
    return nodes.select(
        "node", *passthrough_cols, F.explode(masks).alias("mask")
    ).withColumn("cell", F.expr("node & mask"))


def _refine_masks(num_blocks: int) -> Column:
    """Split the unset bits of ``mask`` into ``num_blocks`` blocks and return one extended mask per block."""
    unset_bits = f"filter(sequence(0, {_BITS - 1}), bit -> getbit(mask, bit) = 0)"
    block_bits = f"filter({unset_bits}, (bit, rank) -> rank % {num_blocks} = block)"
    refined_mask = (
        f"aggregate({block_bits}, mask, (bits, bit) -> bits | shiftleft(1L, bit))"
    )
    return F.expr(f"transform(sequence(0, {num_blocks - 1}), block -> {refined_mask})")


def _find_multi_component_cells(members: DataFrame, tile_size: int) -> DataFrame:
    """Return the cells with multiple components, along with each cell's ``largest`` component and partition counts.

    ``slices`` is the partition count for the whole cell, and ``parties`` for members outside the largest component.
    """
    return (
        members.groupBy(*_CELL_COLUMNS, "component")
        .count()
        .groupBy(*_CELL_COLUMNS)
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.ceil(F.sum("count") / tile_size).alias("slices"),
            F.ceil((F.sum("count") - F.max("count")) / tile_size).alias("parties"),
        )
        .filter("parties > 0")
    )


def _build_cross_component_tiles(
    members: DataFrame, labels: DataFrame, max_distance: int, tile_size: int
) -> Iterator[DataFrame]:
    """Yield tiles that pair each member outside its cell's largest component with every slice of the cell.

    This replicates a cell once per partition of those members. If it needs less replication, the cell is instead
    subdivided by its unmasked bits: a matching pair agrees on at least one of any ``max_distance + 1`` blocks.
    """
    members = members.select("node", *_CELL_COLUMNS).join(labels, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    replication_factor = num_blocks = max_distance + 1
    while True:
        members = materialize(members)
        refined_masks = F.when(
            F.col("parties") > replication_factor, _refine_masks(num_blocks)
        )
        cells = materialize(
            _find_multi_component_cells(members, tile_size).withColumn(
                "finer", refined_masks
            )
        )
        members = lookup(members, cells, _CELL_COLUMNS, "inner")
        members_to_tile = members.filter("finer IS NULL")
        outside_largest = members_to_tile.filter("component != largest")
        yield members_to_tile.select(
            "node",
            *_CELL_COLUMNS,
            _hash_partition_id("slices").alias("slice"),
            _explode_partition_ids("parties").alias("party"),
        )
        yield outside_largest.select(
            "node",
            *_CELL_COLUMNS,
            _explode_partition_ids("slices").alias("slice"),
            _hash_partition_id("parties").alias("party"),
        )
        if cells.filter("finer IS NOT NULL").isEmpty():
            return
        members = _assign_cells(members, F.col("finer"), "component")
        replication_factor = replication_factor * num_blocks


@frees_scratch
def hamming_components(
    nodes: DataFrame, max_distance: int, pivots: int = 32, tile_size: int = 512
) -> DataFrame:
    """Label each distinct fingerprint ``node`` within ``max_distance`` of another with its connected ``component``.

    A skewed cell of more than ``tile_size`` fingerprints, such as one holding a large near-duplicate cluster,
    is split into slices that are linked separately. The cluster then forms one component whose members need
    not be compared with each other again, so only the rest of the cell is compared with every slice. If that
    remainder is large, as with pages from one template, the cell is first subdivided by additional bits.
    No edge between components is missed.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    pivot_fingerprints = np.random.default_rng(0).integers(
        1 << _BITS, size=pivots, dtype=np.uint64
    )

    def find_tile_edges(members: DataFrame, *keys: str) -> DataFrame:
        tiles = members.groupBy(*_CELL_COLUMNS, *keys).agg(
            F.collect_list("node").alias("nodes")
        )
        return map_batches(
            tiles.filter("size(nodes) > 1").select("nodes"),
            lambda batch: find_spanning_edges(
                batch["nodes"], pivot_fingerprints, max_distance
            ),
            "a long, b long",
        )

    masks = F.array(
        *[F.lit(mask).cast("long") for mask in cell_masks(nodes.count(), max_distance)]
    )
    members = _assign_cells(nodes, masks)
    skewed_cells = materialize(
        members.groupBy(*_CELL_COLUMNS).count().filter(F.col("count") > tile_size)
    )
    if skewed_cells.isEmpty():
        return connected_components(find_tile_edges(members))

    slice_counts = skewed_cells.select(
        *_CELL_COLUMNS, F.ceil(F.col("count") / tile_size).alias("slices")
    )
    members = lookup(
        members, slice_counts, _CELL_COLUMNS, key_counts=skewed_cells
    ).withColumn("slice", _hash_partition_id("slices"))
    labels = connected_components(find_tile_edges(members, "slice"))
    tiles = _build_cross_component_tiles(
        members.filter("slices > 1"), labels, max_distance, tile_size
    )
    edges = find_tile_edges(functools.reduce(DataFrame.union, tiles), "slice", "party")
    for endpoint in ("a", "b"):
        edges = edges.join(labels.toDF(endpoint, "component"), endpoint, "left")
        edges = edges.withColumn(endpoint, F.coalesce("component", endpoint)).drop(
            "component"
        )
    return materialize(merge_components(labels, edges))
