"""Tests for street name resolution and the high-injury network, using synthetic data with known results."""

import itertools

import pytest

from kerbline.analytics.corridors import high_injury_corridors
from kerbline.analytics.street_names import resolve_street_names
from kerbline.analytics.streets import dangerous_intersections
from kerbline.functions.geo import METRES_PER_DEGREE
from kerbline.operators.crashes import parse_raw_reports
from kerbline.queries import analytics
from tests.builders import crash, raw_crashes, typed_crashes
from tests.comparison import assert_rows


class CrashGridBuilder:
    """Build crash rows at offsets in metres north and east of an origin near the equator."""

    def __init__(self):
        self.rows = []

    def add(self, name, north, east=0, column="on_street_name", **fields):
        coordinates = {
            "latitude": 0.5 + north / METRES_PER_DEGREE,
            "longitude": 10 + east / METRES_PER_DEGREE,
        }
        self.rows.append(
            crash(len(self.rows), **{column: name, **coordinates, **fields})
        )

    def along(self, name, count, east=0, **fields):
        for north in itertools.islice(itertools.cycle(range(0, 2000, 100)), count):
            self.add(name, north, east, **fields)


def resolve_streets(spark, grid):
    return resolve_street_names(raw_crashes(spark, grid.rows * 2))


def collect_corridors(spark, grid, **options):
    reports_df = parse_raw_reports(raw_crashes(spark, grid.rows * 2))
    return high_injury_corridors(
        reports_df, resolve_streets(spark, grid), **options
    ).collect()


def test_spelling_variants_resolve_to_same_canonical_name(spark):
    variants = {
        "MØRLAND STREET": (200, "none"),
        " Mørland   street\t": (3, "case_or_spacing"),
        "MØRLAND ST.": (9, "abbreviation_or_accent"),
        "MORLAND STREET": (9, "abbreviation_or_accent"),
        "MØRLND STREET": (10, "typo"),
        "MØRLNAD ST": (1, "typo"),
        "MØRLANDE STREET": (6, "typo"),
        "MØRLEND STREET": (6, "typo"),
        "MØRLND STRET": (1, "typo"),
    }
    grid = CrashGridBuilder()
    for name, (count, _) in variants.items():
        grid.along(name, count)
    grid.along(" ", 3)
    grid.along(None, 3)
    total = sum(count for count, _ in variants.values())
    expected = [
        (name, "MØRLAND STREET", kind, count, total)
        for name, (count, kind) in variants.items()
    ]
    assert_rows(resolve_streets(spark, grid), expected)


def test_distinct_streets_with_similar_names_are_not_merged(spark):
    grid = CrashGridBuilder()
    for name in ("HALE ROAD", "12 STREET", "AVENUE J"):
        grid.along(name, 100)
    grid.along("HALL ROAD", 10, east=5000)
    grid.along("VALE ROAD", 60)
    grid.along("13 STREET", 1)
    grid.along("AVENUE K", 1)
    assert all(
        row.street_name == row.canonical_street
        for row in resolve_streets(spark, grid).collect()
    )


def test_rare_fuzzy_match_is_typo_only_if_nearby_or_missing_coordinates(spark):
    grid = CrashGridBuilder()
    grid.along("HALE ROAD", 100)
    grid.along("HALL ROAD", 3, east=50_000)
    grid.along("HALT ROAD", 1, east=50_000)
    grid.along("HALO ROAD", 1, east=230)
    grid.along("HALF ROAD", 2, latitude=None)
    typos_df = resolve_streets(spark, grid).filter("difference = 'typo'")
    assert_rows(typos_df.select("street_name"), [("HALO ROAD",), ("HALF ROAD",)])


def test_typo_resolves_to_fuzzy_match_at_same_location(spark):
    grid = CrashGridBuilder()
    grid.along("BRANDALE ROAD", 300, east=5000)
    grid.along("BRANVALE ROAD", 60, column="cross_street_name")
    grid.along("7   BRANALE ROAD", 5, column="off_street_name")
    grid.along("near the BRANALE ROAD gate", 5, column="off_street_name")
    canonical_names = {
        row.street_name: row.canonical_street
        for row in resolve_streets(spark, grid).collect()
    }
    assert canonical_names == {
        "BRANDALE ROAD": "BRANDALE ROAD",
        "BRANVALE ROAD": "BRANVALE ROAD",
        "BRANALE ROAD": "BRANVALE ROAD",
    }


def test_name_resolution_merges_intersection_variants(spark):
    grid = CrashGridBuilder()
    grid.along("HALE ROAD", 20, cross_street_name="MILL LANE", injured=1)
    grid.along("Mill Ln", 4, cross_street_name="HALE RD", injured=1)
    grid.along("HAL ROAD", 1, cross_street_name="MILL LANE", injured=1)
    grid.along("HALE ROAD", 1, cross_street_name="HALE RD", injured=1)
    crashes_df = typed_crashes(spark, grid.rows)
    assert dangerous_intersections(crashes_df).count() == 4
    ranking_df = dangerous_intersections(crashes_df, resolve_streets(spark, grid))
    assert_rows(ranking_df.drop("last_crash"), [(1, "HALE ROAD", "MILL LANE", 25, 25)])


def test_corridors_match_known_high_injury_segments(spark):
    grid = CrashGridBuilder()
    for north in range(0, 10_000, 50):
        grid.add("LONG ROAD", north, injured=int(north % 1000 == 0))
        grid.add(
            "SLANT AVENUE",
            north * 0.6,
            3000 + north * 0.8,
            injured=int(north % 1000 == 0),
        )
    for north in (*range(2550, 2800, 50), *range(3050, 3500, 50)):
        grid.add("Long Rd", north, injured=9, killed=1)
    for distance in range(6550, 7500, 50):
        grid.add(
            "4 SLANT AVE",
            distance * 0.6,
            3000 + distance * 0.8,
            "off_street_name",
            injured=3,
        )
    grid.add("LONG ROAD", 900_000)
    grid.add("LONG ROAD", 0, injured=500, latitude=None)
    grid.add(None, 0, injured=500)

    first, second = collect_corridors(spark, grid, target_share=0.85)
    assert [(row.rank, row.street, row.killed) for row in (first, second)] == [
        (1, "LONG ROAD", 14),
        (2, "SLANT AVENUE", 0),
    ]
    assert (first.length_km, second.length_km) == pytest.approx((1.0, 1.0), abs=0.11)
    endpoint_offsets = sorted(
        (latitude - 0.5) * METRES_PER_DEGREE
        for latitude in (first.from_latitude, first.to_latitude)
    )
    assert endpoint_offsets == pytest.approx([2550, 3450], abs=100)
    assert second.casualty_share >= 0.85
    assert second.length_share == pytest.approx(0.1, abs=0.01)


def test_distant_streets_with_same_name_are_separate_corridors(spark):
    grid = CrashGridBuilder()
    grid.along("HIGH STREET", 20, injured=1)
    grid.along("HIGH STREET", 20, east=30_000, injured=1)
    corridors = collect_corridors(spark, grid, target_share=1.0)
    assert [row.injured for row in corridors] == [20, 20]
    assert [row.length_km for row in corridors] == pytest.approx([2.0, 2.0], abs=0.11)


def test_sample_network_covers_most_casualties_on_small_share_of_road_length(
    spark, sample_root
):
    corridors = analytics.high_injury_corridors(
        spark, str(sample_root / "sf0.01")
    ).collect()
    assert [row.rank for row in corridors] == list(range(1, len(corridors) + 1))
    assert corridors[-1].casualty_share >= 0.6
    assert corridors[-1].length_share < corridors[-1].casualty_share / 2
