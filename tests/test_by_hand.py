"""Test audits, repairs and analytics on boundary cases with hand-computed expected results."""

import math

from kerbline.analytics import calendar_effects, weather_effects, zip_areas
from kerbline.analytics.factors import factor_pairs
from kerbline.analytics.vehicles import vehicle_type_odds
from kerbline.operators import versions
from kerbline.operators.crashes import parse_raw_reports
from kerbline.operators.days import build_daily_series
from kerbline.operators.gold import build_daily_stats
from kerbline.quality import audits, feeds, repairs
from kerbline.quality.profile import profile_columns
from kerbline.schemas import (
    COLLISION_FIELDS,
    FACTORS,
    METRICS,
    VEHICLE_TYPES,
    export_header,
)
from tests.builders import (
    crash,
    days_from,
    download,
    holiday,
    raw_crashes,
    weather_reading,
    silver_crashes,
    silver_holidays,
    silver_weather,
    table,
    typed_crashes,
    update,
)
from tests.comparison import assert_rows

JAN = [None, *days_from("2024-01-01", 31)]
STATION_DAYS_SCHEMA = "station string, date date, temp_max_c double"


def make_january_crashes(counts_by_day, **fields):
    """Build January 2024 crash rows from a mapping of day of month to crash count."""
    return [
        crash(100 * day + i, JAN[day], **fields)
        for day, count in counts_by_day.items()
        for i in range(count)
    ]


def test_casualty_audit_flags_mismatched_totals_treating_unparseable_counts_as_zero(
    spark,
):
    rows = [
        crash(1, injured=2, **{METRICS[2]: "2"}),
        crash(2, injured=1, killed="x", **{METRICS[5]: " 1"}),
    ]
    assert_rows(
        audits.find_inconsistent_casualties(typed_crashes(spark, rows * 2)),
        [(2, "injured", JAN[1], 1, 0, False), (2, "killed", JAN[1], 0, 1, True)],
    )


def test_row_counts_reconcile_from_raw_to_gold(spark):
    rows = [crash(1), crash(1), crash(2, "12/31/2019"), crash(3, None)]
    holidays = [
        holiday(date, name)
        for date in ("2024-01-01", "2024-01-09", "2019-12-31")
        for name in "AB"
    ]
    lookups = silver_holidays(spark, holidays), silver_weather(
        spark, [weather_reading("2024-01-01")] * 3
    )
    fanout = audits.audit_join_fanout(typed_crashes(spark, rows), *lookups)
    assert_rows(fanout, [(JAN[1], 2, 3, 2, 12, 10), (JAN[9], 2, 0, 0, 0, 0)])
    gold = build_daily_stats(silver_crashes(spark, rows), *lookups)
    assert_rows(
        audits.reconcile_layers(
            parse_raw_reports(raw_crashes(spark, rows)), *lookups, gold
        ),
        [
            (2024, 2, 1, 2, 0, 10, 2, 12),
            (2019, 1, 0, 1, 1, 0, 0, 0),
            (None, 1, 0, 0, 0, 0, 0, 0),
        ],
    )


def test_weather_gaps_span_reporting_start_to_last_crash(spark):
    crashes = typed_crashes(spark, make_january_crashes({2: 1, 3: 2, 5: 1}))
    weather = silver_weather(spark, [weather_reading(JAN[2])])
    assert_rows(
        audits.find_weather_gaps(crashes, weather, 2024),
        [(JAN[1], JAN[1], 1, 0), (JAN[3], JAN[5], 3, 3)],
    )


def test_zip_borough_conflicts_ignore_case_and_whitespace(spark):
    areas = [
        ("00001", "b"),
        ("00001", "A"),
        ("00001", " "),
        ("00002", "a "),
        ("00002", "A"),
    ]
    areas += [("3", "A"), ("3", "B")]
    rows = [
        crash(i, zip_code=code, borough=borough)
        for i, (code, borough) in enumerate(areas)
    ]
    assert_rows(
        audits.find_zip_borough_conflicts(raw_crashes(spark, rows + rows[:1])),
        [("00001", 2, "A", 2, 1)],
    )


def test_profile_distinguishes_nulls_from_blanks_and_breaks_ties_by_value(spark):
    df = table(
        spark,
        "a string, b string",
        [(text,) for text in [None, None, None, "\t", "éé", "z", "z", "éé"]],
    )
    assert_rows(
        profile_columns(df, ["a", "b"]),
        [("a", 8, 3, 1, 3, 2, "z", 2), ("b", 8, 8, 0, 0, None, None, 0)],
    )


def test_backfills_areas_from_grid_cell_without_overwriting(spark):
    location = {"latitude": 41.001, "longitude": 7.001}
    null_area = {"borough": None, "zip_code": None}
    rows = [
        *[crash(1, zip_code="00009", **location)] * 3,
        crash(2, zip_code="00002", borough="SOUTH", **location),
        crash(3, **null_area, **location),
        crash(4, zip_code=None, **location),
        crash(5, **null_area, latitude=41.006, longitude=7.001),
        crash(6, **null_area),
    ]
    assert_rows(
        repairs.backfill_areas(raw_crashes(spark, rows)),
        [
            (3, "SOUTH", "00002", 1),
            (4, "NORTH", "00002", 1),
            (5, "UNKNOWN", None, 0),
            (6, "UNKNOWN", None, 0),
        ],
    )


def test_forward_fills_temperature_for_at_most_three_days(spark):
    readings = table(
        spark,
        STATION_DAYS_SCHEMA,
        [("S", JAN[1], 1.5), ("S", JAN[3], None), ("S", JAN[6], 2.5)],
    )
    filled = [(1.5, JAN[1])] * 4 + [(None, None), (2.5, JAN[6])]
    assert_rows(
        repairs.fill_temperature_gaps(readings),
        [("S", *row) for row in zip(JAN[1:], *zip(*filled))],
    )


def test_outliers_require_minimum_deviation_and_sparse_days_are_marked_not_judged(
    spark,
):
    readings = [
        (f"S{i}", JAN[1], value) for i, value in enumerate([10.0] * 5 + [12.0, 7.9])
    ]
    actual = feeds.find_temperature_outliers(
        table(spark, STATION_DAYS_SCHEMA, [*readings, ("S0", JAN[2], 99.0)])
    )
    assert_rows(
        actual,
        [
            ("S6", JAN[1], 7.9, 10.0, 7, "outlier"),
            ("S0", JAN[2], 99.0, 99.0, 1, "not_judged"),
        ],
    )


def test_export_layouts_ignore_column_order(spark):
    columns = sorted(map(export_header, COLLISION_FIELDS))
    files = [
        download(i, ",".join(header))
        for i, header in enumerate([columns, columns[::-1], columns[1:]])
    ]
    layouts = feeds.summarize_export_layouts(
        table(spark, "collision_exports", [*files, download(9, "X", completed=False)])
    )
    assert_rows(
        layouts.select("downloads", "missing_columns"), [(2, []), (1, ["BOROUGH"])]
    )


def test_amendment_is_classified_by_first_matching_category(spark):
    changes = [
        update(1, 1, 1, "1/2/2024", injured=3),
        update(2, 1, 2, change_type="delete"),
        update(3, 1, 3, killed=1),
    ]
    history = versions.build_version_history(
        versions.to_published_versions(raw_crashes(spark, [crash(1, injured=1)])),
        versions.to_amended_versions(table(spark, "collision_updates", changes)),
    )
    expected = [("date_moved", 1, 2, 0), ("withdrawn", 1, -3, 0), ("revived", 1, 0, 1)]
    assert_rows(feeds.summarize_amendments(history).drop("month_start"), expected)


def test_rolling_totals_cover_exactly_7_and_28_days(spark):
    crashes = typed_crashes(
        spark, make_january_crashes({1: 1, 7: 2, 8: 4, 28: 8, 29: 16}, injured=2)
    )
    totals = {
        1: (1, 1, 1, 2),
        7: (2, 3, 3, 6),
        8: (4, 6, 7, 14),
        28: (8, 8, 15, 30),
        29: (16, 24, 30, 60),
    }
    assert_rows(
        zip_areas.rolling_totals(crashes),
        [("01001", JAN[day], *row) for day, row in totals.items()],
    )


def test_zip_ranking_breaks_ties_by_crash_count_then_zip_code(spark):
    zip_injuries = [
        ("d", 1),
        ("d", 1),
        ("c", 2),
        ("b", 2),
        ("e", 2),
        ("a", 1),
        (None, 9),
    ]
    rows = [
        crash(i, zip_code=code, injured=injured)
        for i, (code, injured) in enumerate(zip_injuries)
    ]
    ranking = zip_areas.top_zips(
        typed_crashes(spark, [*rows, crash(9, injured=9, borough=None)])
    )
    assert_rows(ranking.select("rank", "zip_code"), [(1, "d"), (2, "b"), (3, "c")])


def test_spike_must_strictly_exceed_four_standard_deviations(spark):
    for count, expected in [(5, []), (6, [("01001", JAN[29], 6, 1.0, 1.0)])]:
        crashes = typed_crashes(
            spark, make_january_crashes(dict.fromkeys(range(1, 29, 2), 2) | {29: count})
        )
        assert_rows(zip_areas.spike_days(crashes), expected)


def test_longest_streak_breaks_ties_by_earliest_start(spark):
    rows = make_january_crashes({4: 2, 8: 1}, killed=1) + make_january_crashes(
        {1: 1, 10: 1}, zip_code="safe"
    )
    streaks = zip_areas.fatality_free_streaks(typed_crashes(spark, rows))
    assert_rows(streaks, [("01001", 2, 3, JAN[1], 2), ("safe", 0, 10, JAN[1], 10)])


def test_daily_means_include_days_without_a_crash(spark):
    weather = [
        weather_reading(JAN[5], tmax="-1", prcp="99"),
        weather_reading(JAN[6], tmax="50", prcp="100"),
    ]
    holidays = silver_holidays(spark, [holiday("2024-01-05", name) for name in "AB"])
    crashes = typed_crashes(spark, make_january_crashes({5: 4, 7: 1}, injured=2))
    days = build_daily_series(crashes, holidays, silver_weather(spark, weather))
    assert_rows(
        calendar_effects.day_type_averages(days).select("label", "days", "avg_crashes"),
        [
            ("Holiday", 1, 4.0),
            ("Regular Day", 2, 0.5),
            ("Weekday", 1, 4.0),
            ("Weekend", 2, 0.5),
        ]
        + [("Rain", 2, 2.0), ("Unknown", 1, 1.0)],
    )
    assert_rows(
        weather_effects.temperature_rain_bands(days),
        [
            (-5, "light", 1, 4, 4.0, 2.0),
            (5, "heavy", 1, 0, 0.0, None),
            (None, None, 1, 1, 1.0, 2.0),
        ],
    )


def test_holiday_is_assigned_its_highest_impact_tier(spark):
    types_by_day = {
        1: ["School", "Bank"],
        2: ["Optional", "School"],
        3: ["Observance"],
        4: ["public"],
    }
    holidays = silver_holidays(
        spark,
        [holiday(str(JAN[day]), types=types) for day, types in types_by_day.items()],
    )
    crashes = silver_crashes(
        spark, make_january_crashes({day: day for day in range(1, 7)})
    )
    tiers = calendar_effects.impact_tiers(
        build_daily_stats(crashes, holidays, silver_weather(spark))
    )
    assert_rows(
        tiers.select("tier", "accidents_per_date"),
        [
            ("High", 1.0),
            ("Partial", 2.0),
            ("Low", 3.0),
            ("Unclassified", 4.0),
            ("Regular Day", 5.5),
        ],
    )


def test_holiday_lift_excludes_other_holidays_from_control_days(spark):
    holidays = silver_holidays(
        spark, [holiday("2024-01-01"), holiday("2024-01-08", None)]
    )
    days = build_daily_series(
        typed_crashes(spark, make_january_crashes({1: 6, 8: 50, 22: 4})),
        holidays,
        silver_weather(spark),
    )
    lifts = calendar_effects.holiday_lift(days, holidays).drop(
        "holiday_date", "holiday_name"
    )
    assert_rows(lifts, [(0, 6, 2, 2.0, 3.0), (1, 0, 2, 0.0, None)])


def test_weather_effects_by_zip_code_and_by_factor(spark):
    readings = [
        weather_reading(JAN[1], prcp="30"),
        weather_reading(JAN[2]),
        weather_reading(JAN[3]),
    ]
    rows = (
        make_january_crashes({1: 2}, **{FACTORS[0]: " Glare"})
        + make_january_crashes({3: 1})
        + [crash(7, JAN[1], zip_code=None)]
    )
    crashes = typed_crashes(spark, rows)
    weather = silver_weather(spark, readings)
    sensitivity = weather_effects.zip_sensitivity(
        crashes, silver_holidays(spark), weather
    )
    assert_rows(sensitivity, [("01001", 3, 4.0, math.sqrt(3) / 2, None)])
    assert_rows(
        weather_effects.factors_by_weather(crashes, weather),
        [
            ("Rain", "glare", 2, 2 / 3, 4 / 3),
            ("Rain", None, 1, 1 / 3, 2 / 3),
            ("Clear", None, 1, 1.0, 2.0),
        ],
    )


def test_factor_pairs_require_at_least_five_crashes(spark):
    baskets = (
        [["Ice", "glare", "ICE "]] * 5 + [["ice", "fog"]] * 4 + [["fog"]] * 9 + [[" "]]
    )
    rows = [crash(i, **dict(zip(FACTORS, basket))) for i, basket in enumerate(baskets)]
    assert_rows(
        factor_pairs(raw_crashes(spark, rows * 2)), [("glare", "ice", 5, 5, 9, 2.0)]
    )


def test_vehicle_odds_control_for_contributing_factor(spark):
    # Injury rates are equal within each factor, but bikes are overrepresented in the higher-risk stratum.
    counts = {
        ("Bike", "Speed"): (6, 2),
        ("Van", "speed"): (3, 1),
        (" BIKE", None): (1, 3),
        ("Van", ""): (2, 6),
    }
    cases = [
        (*key, injured)
        for key, (a, b) in counts.items()
        for injured in [1] * a + [0] * b
    ] + [(" ", None, 1)]
    rows = [
        crash(
            i, None, injured, **{VEHICLE_TYPES[i % 5]: vehicle_type, FACTORS[0]: factor}
        )
        for i, (vehicle_type, factor, injured) in enumerate(cases)
    ]
    rows.append(crash(-1, **dict.fromkeys(VEHICLE_TYPES[:2], "Bus")))
    odds = vehicle_type_odds(parse_raw_reports(raw_crashes(spark, rows * 2)))
    assert_rows(odds, [("bike", 12, 7, 1.0), ("van", 12, 5, 1.0), ("bus", 1, 0, None)])
