"""Tests for gold-layer enrichment, aggregation, publishing and reports."""

import csv

import pytest

from kerbline.operators import gold, reports
from kerbline.plans import analysis, layers
from kerbline.plans.layers import publish_gold
from kerbline.queries.layers import gold_daily_stats
from kerbline.schemas import (
    IMPACT_TAGS,
    INJURED,
    MONTH_KEYS,
    WEATHER_FLAGS,
    gold_schema,
)
from kerbline.sources.readers import read_csv_export
from kerbline.sources.writers import write_parquet
from tests.builders import (
    JOB_FAILURE,
    crash,
    list_data_files,
    day,
    days_from,
    holiday,
    weather_reading,
    silver_crashes,
    silver_holidays,
    silver_weather,
    table,
)
from tests.comparison import assert_rows
from tests.failures import failing_call


def silver(spark, crashes, holidays=(), weather=()):
    return (
        silver_crashes(spark, crashes),
        silver_holidays(spark, holidays),
        silver_weather(spark, weather),
    )


@pytest.fixture
def tangled(spark):
    """Return silver inputs with duplicate join keys in both lookups and CSV edge-case strings."""
    boroughs = ["NORTH", ' A, "B" ', "", "SÜD\nOST"]
    crashes = [
        crash(
            i,
            date,
            injured=i % 3,
            borough=boroughs[i % 4],
            zip_code=["007", "", None][i % 3],
        )
        for i, date in enumerate(days_from("2019-12-30", 7) * 5)
    ]
    holidays = [
        holiday("2020-01-01"),
        holiday("2020-01-01", types=["Bank"]),
        holiday("2020-01-02", None),
    ]
    weather = [
        weather_reading("2020-01-01"),
        weather_reading("2020-01-01", tmax="5"),
        *[weather_reading("2020-01-03", prcp="9")] * 2,
    ]
    return silver(spark, crashes, holidays, weather)


def test_enrich_joins_holidays_and_weather_to_crashes_since_2020(spark):
    inputs = silver(
        spark,
        [crash(1, "01/01/2020"), crash(2, "12/31/2019")],
        [holiday("2020-01-01", types=["National", "Public"])],
        [weather_reading("2020-01-01", tmax="105", prcp="3")],
    )
    enriched_df = gold.enrich(*inputs).select(
        "collision_id", "holiday_name", *IMPACT_TAGS, *WEATHER_FLAGS, "max_temp"
    )
    assert_rows(
        enriched_df, [(1, "Lantern Day", True, False, False, True, False, False, 10.5)]
    )


def test_enrich_keeps_date_only_rows_when_lookups_are_empty(spark):
    dates_df = table(spark, "date date", [(day("2024-06-01"),)])
    enriched_df = gold.enrich(dates_df, silver_holidays(spark), silver_weather(spark))
    expected = ("Non-Holiday", *[False] * 6, None, None)
    assert_rows(
        enriched_df.select(
            "holiday_name", *IMPACT_TAGS, *WEATHER_FLAGS, "max_temp", "min_temp"
        ),
        [expected],
    )


def test_daily_stats_groups_null_keys_together(spark):
    stats_df = gold.build_daily_stats(
        *silver(
            spark,
            [crash(1, injured=1, zip_code=None), crash(2, injured=2, zip_code=None)],
        )
    )
    assert_rows(
        stats_df.select("zip_code", "max_temp", "total_accidents", INJURED),
        [(None, None, 2, 3)],
    )


@pytest.mark.parametrize(
    ("second_holiday", "expected"),
    [
        (
            holiday("2024-01-01", "Kite Day"),
            [("Kite Day", 1, 3), ("Lantern Day", 1, 3)],
        ),
        (holiday("2024-01-01", types=["Bank"]), [("Lantern Day", 2, 6)]),
    ],
)
def test_duplicate_holiday_dates_double_count_crashes_unless_deduplicated(
    spark, second_holiday, expected
):
    inputs = silver(
        spark, [crash(1, injured=3)], [holiday("2024-01-01"), second_holiday]
    )
    assert_rows(
        gold.build_daily_stats(*inputs).select(
            "holiday_name", "total_accidents", INJURED
        ),
        expected,
    )
    assert_rows(
        gold.build_deduplicated_daily_stats(*inputs).select("total_accidents", INJURED),
        [(1, 3)],
    )


def test_pre_aggregation_matches_aggregation_after_joins(tangled):
    assert_rows(
        gold.build_daily_stats(*tangled), gold.aggregate_enriched(gold.enrich(*tangled))
    )


def test_deduplicated_daily_stats_ignores_duplicate_rows(tangled):
    assert_rows(
        gold.build_deduplicated_daily_stats(*[df.union(df) for df in tangled]),
        gold.build_deduplicated_daily_stats(*tangled),
    )


def test_publish_gold_writes_parquet_and_date_sorted_csv(
    spark, many_tasks, tmp_path, tangled
):
    silver_dirs = [tmp_path / name for name in ("collisions", "holidays", "weather")]
    for df, silver_dir in zip(tangled, silver_dirs):
        write_parquet(df, silver_dir, MONTH_KEYS)
    expected = gold.build_daily_stats(*tangled).collect()

    for inputs in (tangled, silver_dirs):
        output_paths = publish_gold(spark, *inputs, tmp_path / "gold")
        assert_rows(spark.read.parquet(output_paths.parquet), expected)
        assert_rows(read_csv_export(spark, output_paths.csv, gold_schema()), expected)

    parts = sorted((tmp_path / "gold" / "daily_stats.csv").glob("part-*"))
    dates = [
        row["date"]
        for part in parts
        for row in csv.DictReader(part.read_text().splitlines(keepends=True))
    ]
    assert dates == sorted(str(row.date) for row in expected)


def test_failed_publish_preserves_existing_gold(spark, tmp_path):
    publish_gold(spark, *silver(spark, [crash(1)]), tmp_path)
    files_before = list_data_files(tmp_path)
    with pytest.raises(JOB_FAILURE):
        publish_gold(spark, *silver(spark, [crash(1, "never")]), tmp_path)
    with pytest.raises(TypeError, match="collisions"):
        publish_gold(spark, None, None, None, tmp_path)
    assert list_data_files(tmp_path) == files_before


def test_failed_csv_export_preserves_existing_parquet_and_csv(
    spark, tmp_path, monkeypatch
):
    publish_gold(spark, *silver(spark, [crash(1)]), tmp_path)
    files_before = list_data_files(tmp_path)
    with failing_call(monkeypatch, layers, "write_csv"):
        publish_gold(spark, *silver(spark, [crash(2, injured=5)]), tmp_path)
    assert list_data_files(tmp_path) == files_before


def test_publish_gold_rejects_directory_with_unexpected_files(spark, tmp_path):
    (tmp_path / "stale.csv").write_text("keep me")
    with pytest.raises(FileExistsError, match="stale.csv"):
        publish_gold(spark, *silver(spark, [crash(1)]), tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["stale.csv"]


def test_missing_silver_column_fails_before_writing_gold(spark, tmp_path):
    collisions_df, *lookups = silver(spark, [crash(1)])
    write_parquet(collisions_df.drop("zip_code"), tmp_path / "silver", MONTH_KEYS)
    with pytest.raises(JOB_FAILURE, match="zip_code"):
        publish_gold(spark, tmp_path / "silver", *lookups, tmp_path / "gold")
    assert not (tmp_path / "gold").exists()


def test_gold_query_is_sorted_by_date(many_tasks, sample_root):
    dates = [
        row.date
        for row in gold_daily_stats(many_tasks, str(sample_root / "sf0.001")).collect()
    ]
    assert dates == sorted(dates) and dates[0] < dates[-1]


def test_weather_precedence_is_snow_rain_fog_and_defaults_to_clear(spark):
    crashes = [crash(i, date) for i, date in enumerate(days_from("2024-01-01", 4))]
    weather = [
        weather_reading("2024-01-01", snow="1", prcp="1", wt01="1"),
        weather_reading("2024-01-02", prcp="1", wt01="1"),
        weather_reading("2024-01-03", wt02="1"),
    ]
    report_df = reports.weather_impact(
        gold.build_daily_stats(*silver(spark, crashes, weather=weather))
    )
    assert_rows(
        report_df, [(label, 1.0, 0.0, 1) for label in ("Snow", "Rain", "Fog", "Clear")]
    )


def test_weather_averages_round_half_up(spark):
    crashes = [crash(i, injured=int(i < 3), zip_code=str(i % 20)) for i in range(23)]
    assert_rows(
        reports.weather_impact(gold.build_daily_stats(*silver(spark, crashes))),
        [("Clear", 1.2, 0.2, 20)],
    )


def test_top_holidays_requires_two_gold_rows_and_breaks_ties_by_name(spark):
    accidents = {
        "Once": [9],
        "Non-Holiday": [9, 9],
        "b": [1, 3],
        "a": [2, 2],
        "Z": [2, 2],
        "Top": [1, 6],
    }
    rows = [(name, count) for name, counts in accidents.items() for count in counts]
    report_df = reports.top_holidays(
        table(spark, "holiday_name string, total_accidents bigint", rows), count=3
    )
    assert list(map(tuple, report_df.collect())) == [
        ("Top", 3.5),
        ("Z", 2.0),
        ("a", 2.0),
    ]


def test_standard_reports_on_gold_view_are_sorted(spark, tmp_path):
    crashes = [
        crash(1, "03/01/2024", injured=1, killed=1, borough="SOUTH"),
        crash(2, "01/06/2024", borough="SOUTH"),
        crash(3, "01/01/2024", injured=3),
        crash(4, "01/01/2024", borough=None),
    ]
    view = analysis.register_gold_view(
        spark, publish_gold(spark, *silver(spark, crashes), tmp_path).parquet
    )
    rows_by_report = {
        name: list(map(tuple, df.collect()))
        for name, df in analysis.build_standard_reports(view).items()
    }
    assert rows_by_report["borough_severity"] == [("SOUTH", 2, 1.0), ("NORTH", 1, 3.0)]
    assert rows_by_report["monthly_trend"] == [
        (day("2024-01-01"), 3, 3),
        (day("2024-03-01"), 1, 1),
    ]
    assert spark.sql("SELECT sum(total_accidents) FROM gold_data").first()[0] == 4
