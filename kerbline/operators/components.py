"""Connected components for general graphs and for adjacent grid cells."""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.operators.salting import (
    broadcast_join,
    fits_broadcast,
    lookup,
    salted_join,
)
from kerbline.sources.scratch import frees_scratch, materialize

_LeftJoin = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def _to_undirected_edges(links: DataFrame) -> DataFrame:
    return materialize(
        links.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_components(
    labels: DataFrame, mapping: DataFrame, join: _LeftJoin
) -> DataFrame:
    """Replace each component label with its entry in ``mapping``, if it has one."""
    joined = join(labels, mapping.toDF("component", "merged_into"), ["component"])
    return joined.selectExpr("node", "coalesce(merged_into, component) AS component")


def _choose_representatives(links: DataFrame, seed: int, join: _LeftJoin) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours, then apply one pointer-jumping step."""

    def priority(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    representative = F.when(priority("a") <= priority("b"), F.col("a")).otherwise(
        F.col("b")
    )
    representatives = materialize(
        links.select(
            F.explode(F.array("a", "b")).alias("node"), representative.alias("leader")
        )
        .groupBy("node")
        .agg(F.min_by("leader", priority("leader")).alias("component"))
    )
    return _relabel_components(representatives, representatives, join)


@frees_scratch
def connected_components(links: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by one of the component's nodes.

    ``links`` is an edge list with columns ``a`` and ``b``. Each iteration contracts nodes into nearby
    representatives and keeps only the edges between different representatives (randomised contraction:
    Bögeholz, Brand and Todor, 2020). The graph shrinks by a constant factor regardless of topology, so even
    a long chain takes a logarithmic number of iterations, and no adjacency list is ever collected in one place.
    """
    links, mappings = _to_undirected_edges(links), []
    # Each table of representatives has at most two rows per initial edge.
    join = broadcast_join if fits_broadcast(links) else salted_join
    for seed in itertools.count():
        representatives = _choose_representatives(links, seed, join)
        mappings.append(representatives)
        for endpoint in ("a", "b"):
            links = join(
                links, representatives.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
            )
        links = _to_undirected_edges(links.selectExpr("leader_a AS a", "leader_b AS b"))
        if links.isEmpty():
            break

    # Compose the mappings in reverse so that the small tables from later iterations are joined first.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel_components(mapping, labels, join)
    return materialize(labels)


def merge_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Update component labels with additional ``links``, whose endpoints are components or unlabelled nodes."""
    mapping = connected_components(links)
    return _relabel_components(labels, mapping, lookup).union(
        mapping.join(labels, "node", "left_anti")
    )


@frees_scratch
def with_regions(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add a ``region`` label for each connected component of cells that share a side or corner.

    ``cells`` has one row per ``keys``, ``cell_row`` and ``cell_column``. Cells with different keys are
    never adjacent. Consecutive cells in a grid row are merged first (gaps and islands), which greatly
    shrinks the graph; the grid width bounds the size of each window partition.
    """
    row = F.col("cell_row")
    column = F.col("cell_column")
    row_window = Window.partitionBy(*keys, "cell_row").orderBy("cell_column")
    run_id = F.struct(
        *keys, row, (column - F.row_number().over(row_window)).alias("gaps_before")
    )
    runs = materialize(cells.withColumn("node", run_id))

    join_keys = [*keys, "cell_row", "cell_column"]
    cells_above = runs.select(
        *keys, row + 1, F.explode(F.sequence(column - 1, column + 1)), "node"
    )
    links = cells_above.toDF(*join_keys, "a").join(
        runs.withColumnRenamed("node", "b"), join_keys
    )
    return runs.join(connected_components(links), "node", "left").select(
        *cells.columns, F.coalesce("component", "node").alias("region")
    )
