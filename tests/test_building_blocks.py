"""Test connected components, spatial joins and running totals against brute-force references."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbline.operators.components import connected_components, with_regions
from kerbline.operators.nearest import with_nearest
from kerbline.operators.ordering import with_running_totals
from kerbline.operators.proximity import earlier_neighbours, linked_groups
from kerbline.operators.salting import salt_skewed_join
from kerbline.sources.scratch import materialize
from tests.builders import table
from tests.comparison import assert_rows

EVENTS_SCHEMA = "event_id bigint, latitude double, longitude double, minute bigint"
CENTRES = [(41.0, -45.0), (-20.0, 180.0), (89.999, 0.0), (0.0, 0.0)]


def distance_metres(a, b):
    def to_unit_vector(latitude, longitude):
        phi = math.radians(latitude)
        lam = math.radians(longitude)
        return (
            math.cos(phi) * math.cos(lam),
            math.cos(phi) * math.sin(lam),
            math.sin(phi),
        )

    return (
        2 * 6_371_000 * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)
    )


def random_nearby_point(rng, stddev_degrees):
    latitude, longitude = rng.choice(CENTRES)
    longitude += (
        rng.uniform(-180, 180) if latitude > 89 else rng.gauss(0, stddev_degrees)
    )
    return latitude - abs(rng.gauss(0, stddev_degrees)), (longitude + 180) % 360 - 180


def to_member_sets(node_labels):
    members = {}
    for node, label in node_labels:
        members.setdefault(label, set()).add(node)
    return {frozenset(group) for group in members.values()}


def brute_force_components(edges):
    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return set(map(frozenset, components))


@pytest.mark.parametrize("broadcast_rows", [10_000, -1], ids=["broadcast", "salted"])
def test_connected_components_of_path_star_and_random_graphs(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("kerbline.operators.salting.BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr("kerbline.operators.salting.ROWS_PER_SALT", 100)
    rng = random.Random(3)
    edges = [
        *itertools.pairwise(range(-600, 0)),
        *[(5000, leaf) for leaf in range(5001, 5400)] * 2,
        *[tuple(rng.sample(range(1000, 1500), 2)) for _ in range(300)],
    ]
    labels = connected_components(
        table(spark, "a bigint, b bigint", [*edges, (9999, 9999)])
    ).collect()
    assert to_member_sets(labels) == brute_force_components(edges)
    assert len(labels) == len({node for edge in edges for node in edge})


def test_regions_group_adjacent_cells_with_same_key(spark):
    rng = random.Random(4)
    cells = rng.sample(list(itertools.product("ab", range(-8, 8), range(-8, 8))), 170)
    adjacent_pairs = [
        (p, q)
        for p in cells
        for q in cells
        if p[0] == q[0] and max(abs(p[1] - q[1]), abs(p[2] - q[2])) <= 1
    ]
    grid = table(spark, "key string, cell_row int, cell_column int", cells)
    regions = with_regions(grid, ["key"]).collect()
    assert to_member_sets(
        (row[:3], row.region) for row in regions
    ) == brute_force_components(adjacent_pairs)


def make_clustered_events(rng, count, stddev_degrees):
    locations = [random_nearby_point(rng, stddev_degrees) for _ in range(count // 2)]
    return [
        (event_id, *rng.choice(locations), rng.choice([-1, 0, 1, 5, 6, 24, 25, 31]))
        for event_id in range(count)
    ]


@pytest.mark.parametrize("blocks_per_salt", [500, 10], ids=["plain", "salted"])
def test_earlier_neighbours_match_brute_force_worldwide(
    spark, monkeypatch, blocks_per_salt
):
    monkeypatch.setattr(
        "kerbline.operators.proximity._BLOCKS_PER_SALT", blocks_per_salt
    )
    events = make_clustered_events(random.Random(5), 900, 0.0012)
    expected = []
    for event_id, *origin, minute in events:
        candidates = [
            (minute - time, other_id, distance_metres(origin, coords))
            for other_id, *coords, time in events
        ]
        neighbours = [
            (lag, other_id, distance)
            for lag, other_id, distance in candidates
            if 1 <= lag <= 5 and distance <= 100
        ]
        if neighbours:
            lag, other_id, distance = min(neighbours)
            expected.append(
                (event_id, len(neighbours), other_id, lag, round(distance, 3))
            )
    actual = earlier_neighbours(table(spark, EVENTS_SCHEMA, events), 100, 5)
    assert_rows(actual.withColumn("distance_m", F.round("distance_m", 3)), expected)


def test_dense_blocks_on_radius_boundary_are_split_and_counted_exactly(
    spark, monkeypatch
):
    monkeypatch.setattr("kerbline.operators.salting.BROADCAST_ROWS", -1)
    rng = random.Random(8)
    events = [
        (i, 41 + rng.random() * 1.3e-3, 7 + rng.random() * 4e-4, i % 2)
        for i in range(1400)
    ]
    expected = []
    for event_id, *origin, _ in events[1::2]:
        neighbours = [
            other_id
            for other_id, *coords, _ in events[::2]
            if distance_metres(origin, coords) <= 100
        ]
        expected.append((event_id, len(neighbours), neighbours[0]))
    actual = earlier_neighbours(table(spark, EVENTS_SCHEMA, events), 100, 5)
    assert_rows(actual.select("event_id", "neighbours", "latest_id"), expected)


def test_linked_groups_match_brute_force_worldwide(spark):
    events = make_clustered_events(random.Random(6), 1200, 0.005)
    events += [
        (-event_id - 1, lat - 1e-4, lon, minute)
        for event_id, lat, lon, minute in events[:600]
    ]
    edges = [
        (a[0], b[0])
        for a, b in itertools.combinations(events, 2)
        if abs(a[3] - b[3]) <= 5 and distance_metres(a[1:3], b[1:3]) <= 100
    ]
    expected = [
        (event_id, min(group), len(group))
        for group in brute_force_components(edges)
        for event_id in group
    ]
    assert_rows(linked_groups(table(spark, EVENTS_SCHEMA, events), 100, 5), expected)


def test_proximity_operators_scale_to_hotspot_with_billions_of_pairs(spark):
    position = [
        (F.rand(seed) * 3e-4 + 41).alias(axis)
        for seed, axis in enumerate(["latitude", "longitude"])
    ]
    events = spark.range(200_000).select(
        F.col("id").alias("event_id"), *position, F.expr("id % 2 AS minute")
    )
    neighbour_counts = (
        earlier_neighbours(events, 200, 60).groupBy("neighbours", "latest_id").count()
    )
    assert_rows(neighbour_counts, [(100_000, 0, 100_000)])
    assert_rows(
        linked_groups(events, 25, 10).groupBy("group_id", "group_size").count(),
        [(0, 200_000, 200_000)],
    )


def test_salting_splits_hot_key_and_preserves_join_result(spark):
    left = spark.range(300).selectExpr("if(id < 200, 0, id % 7) AS key", "id AS a")
    right = spark.range(20).selectExpr("id % 10 AS key", "id AS b")
    salted, replicated = salt_skewed_join(left, right, ["key"], rows_per_salt=50)
    assert_rows(
        salted.join(replicated, ["key", "salt"]).drop("salt"), left.join(right, "key")
    )
    assert salted.groupBy("key", "salt").count().agg(F.max("count")).first()[0] < 75


@pytest.mark.parametrize(
    "options",
    [{}, {"crowded_cell": 1}, {"broadcast_targets": 0}],
    ids=["broadcast", "widening", "shuffled"],
)
def test_nearest_target_matches_brute_force_worldwide(spark, monkeypatch, options):
    monkeypatch.setattr("kerbline.operators.nearest._POINTS_PER_SALT", 5)
    rng = random.Random(7)
    points = [(i, i % 2, *random_nearby_point(rng, 0.06)) for i in range(300)]
    locations = [random_nearby_point(rng, 0.02) for _ in range(100)]
    targets = [(f"T{i}", i % 2, *rng.choice(locations)) for i in range(250)]

    expected = [(-1, None, None)]
    for point_id, point_key, *origin in points:
        distance, name = min(
            (distance_metres(origin, coords), name)
            for name, key, *coords in targets
            if key == point_key
        )
        expected.append(
            (point_id, round(distance, 3), name)
            if distance <= 5000
            else (point_id, None, None)
        )
    actual = with_nearest(
        table(
            spark,
            "id int, key int, latitude double, longitude double",
            points * 2 + [(-1, 0, None, None)],
        ),
        table(
            spark, "target string, key int, latitude double, longitude double", targets
        ),
        ["key"],
        5000,
        **options,
    )
    assert_rows(actual.select("id", F.round("distance_m", 3), "target"), expected)


def test_nearest_search_peak_memory_does_not_grow_with_targets_in_range(
    spark, monkeypatch
):
    def sum_peak_bytes(node):
        metric = node.metrics().get("peakMemory")
        children = node.children()
        child_bytes = sum(
            sum_peak_bytes(children.apply(i)) for i in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    def record_peak_memory(df):
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        peaks[-1] = max(peaks[-1], sum_peak_bytes(execution.executedPlan()))
        return df

    session, peaks = spark.newSession(), []
    session.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(
        "kerbline.operators.nearest.materialize",
        lambda df: materialize(record_peak_memory(df)),
    )
    points = session.range(20_000).selectExpr(
        "id", "40 + id / 1e7 AS latitude", "-74d AS longitude"
    )
    for count in (2, 60):
        targets = session.range(count).selectExpr(
            "id AS target", "40 + id / 1e4 AS latitude", "-74d AS longitude"
        )
        peaks.append(0)
        assert (
            record_peak_memory(with_nearest(points, targets, [], 5000)).dropna().count()
            == 20_000
        )
    assert peaks[1] < 1.5 * peaks[0]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_accumulate_across_partitions(many_tasks, keys):
    rows = [
        ("hot" if position % 5 else f"k{position % 15}", position, position % 7)
        for position in range(500)
    ]
    totals, expected = Counter(), []
    for key, position, amount in reversed(rows):
        group = key if keys else None
        totals[group] += amount
        expected.append((key, position, amount, totals[group]))
    df = table(many_tasks, "key string, position int, amount int", rows)
    assert_rows(
        with_running_totals(df, keys, [F.desc("position")], {"total": F.col("amount")}),
        expected,
    )
