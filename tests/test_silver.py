"""Tests for cleaning collision, holiday and weather data and writing the silver tables."""

import json

import pytest

from kerbline.config import CollisionLayout
from kerbline.operators.silver import (
    clean_collisions,
    clean_holidays,
    clean_station_weather,
    clean_weather,
)
from kerbline.plans import layers
from kerbline.schemas import INJURED, export_header
from kerbline.sources.writers import write_csv
from tests.builders import (
    JOB_FAILURE,
    crash,
    list_data_files,
    day,
    holiday,
    list_partitions,
    raw_crashes,
    weather_reading,
    table,
)
from tests.comparison import assert_rows

CRASHES = [
    crash(1, "12/31/2023", injured=1),
    crash(2, "1/1/2024", injured=None, borough=None, zip_code=None),
    crash(3, "01/01/2019", injured="two", borough=" south "),
    crash(3, "01/01/2019", injured="two", borough=" south "),
    crash(4, None),
]


def test_collision_cleaning_casts_types_fills_nulls_and_drops_only_null_dates(
    spark, tmp_path
):
    silver_df = layers.build_silver_collisions(
        spark, raw_crashes(spark, CRASHES), tmp_path
    )
    assert_rows(
        silver_df.select("date", "borough", "zip_code", INJURED, "is_weekend"),
        [
            (day("2023-12-31"), "NORTH", "01001", 1, True),
            (day("2024-01-01"), "UNKNOWN", None, 0, False),
            *[(day("2019-01-01"), " south ", "01001", 0, False)] * 2,
        ],
    )
    assert list_partitions(tmp_path) == {
        "year=2019/month=1",
        "year=2023/month=12",
        "year=2024/month=1",
    }


def test_csv_input_matches_dataframe_input_regardless_of_column_order(spark, tmp_path):
    raw_df = raw_crashes(spark, CRASHES)
    reordered_df = raw_df.select(*reversed(raw_df.columns))
    write_csv(
        reordered_df.toDF(*map(export_header, reordered_df.columns)),
        tmp_path / "export",
    )
    assert_rows(
        layers.build_silver_collisions(spark, tmp_path / "export", tmp_path / "silver"),
        clean_collisions(raw_df),
    )


def test_layout_selects_renames_and_orders_columns(spark):
    rename_map = {
        "HURT": "hurt",
        "Day.Of": "crash_date",
        "AREA": "borough",
        "ZIP": "zip_code",
        "NOTE": "note",
    }
    raw_df = table(
        spark,
        "`Day.Of` string, AREA string, ZIP int, HURT bigint, NOTE string, OTHER string",
        [("1/6/2024", None, 10001, 2, " 3", "unused")],
    )
    cleaned_df = clean_collisions(
        raw_df, CollisionLayout(rename_map, metrics=["hurt", "hurt"])
    )
    assert cleaned_df.columns == [
        *rename_map.values(),
        "date",
        "is_weekend",
        "year",
        "month",
    ]
    assert_rows(
        cleaned_df,
        [(2, "1/6/2024", "UNKNOWN", "10001", " 3", day("2024-01-06"), True, 2024, 1)],
    )


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="ZIP CODE"):
        clean_collisions(raw_crashes(spark, CRASHES).drop("zip_code"))


def test_unknown_on_invalid_policy_is_rejected(spark):
    with pytest.raises(ValueError, match="'fial'"):
        clean_collisions(raw_crashes(spark, CRASHES), on_invalid="fial")


def test_invalid_date_raises_even_on_count(spark):
    with pytest.raises(JOB_FAILURE, match="02/30/2024"):
        clean_collisions(raw_crashes(spark, [crash(1, "02/30/2024")])).count()


def test_holidays_are_deduplicated_by_date_name_and_types(spark, tmp_path):
    records = [
        holiday("2024-01-01", types=["Public", "Bank"]),
        holiday("2024-01-01", types=["Public", "Bank"], local_name="Lanterntide"),
        holiday("2024-01-01", types=["Bank", "Public"]),
        holiday("2025-12-25", None, types=[]),
        holiday("2025-12-25", None, types=None),
        holiday(None),
    ]
    expected = [
        (day("2024-01-01"), "Lantern Day", ["Public", "Bank"], 2024, 1),
        (day("2024-01-01"), "Lantern Day", ["Bank", "Public"], 2024, 1),
        (day("2025-12-25"), None, [], 2025, 12),
        (day("2025-12-25"), None, None, 2025, 12),
        (None, "Lantern Day", ["Public"], None, None),
    ]
    (tmp_path / "feed.json").write_text(json.dumps(records, indent=2))
    for source in (table(spark, "holidays_raw", records), tmp_path / "feed.json"):
        assert_rows(
            layers.build_silver_holidays(spark, source, tmp_path / "silver"), expected
        )


def test_holiday_types_are_cast_to_strings(spark):
    raw_df = table(
        spark,
        "date string, name string, types array<int>",
        [("2024-01-01", "Kite Day", [7, None])],
    )
    assert_rows(clean_holidays(raw_df).select("types"), [(["7", None],)])


def test_weather_cleaning_filters_by_date_converts_units_and_adds_flags(
    spark, tmp_path
):
    (tmp_path / "weather.csv").write_text(
        "DATE,NAME,TMAX,TMIN,PRCP,SNOW,WT01,WT02\n"
        "2019-12-31,old,junk,0,0,0,0,0\n"
        '2020-01-01,"HILL, TOP",  250,\t150 ,50,0,1,0\n'
        "2024-01-02,,-50,-100,0,10,x,01\n"
        "2024-01-03,,,,,,,\n"
    )
    assert_rows(
        layers.build_silver_weather(
            spark, tmp_path / "weather.csv", tmp_path / "silver"
        ),
        [
            (day("2020-01-01"), 25.0, 15.0, 5.0, 0.0, True, True, False, 2020, 1),
            (day("2024-01-02"), -5.0, -10.0, 0.0, 10.0, True, False, True, 2024, 1),
            (day("2024-01-03"), None, None, None, None, False, False, False, 2024, 1),
        ],
    )


def test_invalid_weather_reading_drops_row_or_becomes_null(spark):
    raw_df = table(
        spark,
        "weather_raw",
        [weather_reading("2024-01-01", tmax="abc")] * 2
        + [weather_reading("2024-02-30")],
    )
    assert clean_weather(raw_df, on_invalid="drop").isEmpty()
    assert_rows(
        clean_station_weather(raw_df).select("temp_max_c", "temp_min_c"), [(None, 5.0)]
    )


def test_station_coordinates_are_preserved(spark, tmp_path):
    (tmp_path / "stations.csv").write_text(
        "STATION,DATE,LATITUDE,LONGITUDE,TMAX,TMIN,PRCP,SNOW,WT01,WT02\n"
        "S1,2024-01-01,41.5,-45.25,10,0,0,0,,\n"
    )
    silver_df = layers.build_silver_stations(
        spark, tmp_path / "stations.csv", tmp_path / "silver"
    )
    assert_rows(
        silver_df.select("station", "latitude", "longitude", "temp_max_c"),
        [("S1", 41.5, -45.25, 1.0)],
    )


@pytest.mark.parametrize(
    ("build", "source", "good", "bad"),
    [
        (
            layers.build_silver_collisions,
            "collisions_raw",
            crash(1),
            crash(2, "02/30/2024"),
        ),
        (
            layers.build_silver_holidays,
            "holidays_raw",
            holiday("2024-01-01"),
            holiday("soon"),
        ),
        (
            layers.build_silver_weather,
            "weather_raw",
            weather_reading("2024-01-01"),
            weather_reading("2024-01-02", prcp="T"),
        ),
    ],
)
def test_failed_rebuild_preserves_existing_files(
    spark, tmp_path, build, source, good, bad
):
    silver_df = build(spark, table(spark, source, [good]), tmp_path)
    original_files = list_data_files(tmp_path)
    with pytest.raises(JOB_FAILURE, match="Invalid value"):
        build(spark, table(spark, source, [good, bad]), tmp_path)
    assert list_data_files(tmp_path) == original_files
    assert silver_df.count() == 1


@pytest.mark.parametrize(
    "build",
    [
        layers.build_silver_collisions,
        layers.build_silver_holidays,
        layers.build_silver_weather,
    ],
)
def test_input_must_be_dataframe_or_path(spark, tmp_path, build):
    with pytest.raises(TypeError, match="not int"):
        build(spark, 123, tmp_path)
