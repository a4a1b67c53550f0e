"""Tests for the column-level functions."""

import csv
import datetime
import io
import math

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbline.functions import cells, dates, geo, labels, numbers, streets, text
from tests.builders import day, days_from, table
from tests.comparison import assert_rows

# The corrupt values in this module are synthetic test data.


def evaluate_rule(spark, rule, values, data_type="string"):
    df = table(spark, f"position int, value {data_type}", enumerate(values))
    return [
        row[1]
        for row in sorted(df.select("position", rule).collect(), key=lambda row: row[0])
    ]


def assert_rule(spark, rule, cases):
    assert dict(zip(cases, evaluate_rule(spark, rule, cases))) == cases


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(spark, settings, request):
    settings("spark.sql.ansi.enabled", request.param)
    return spark


def test_integer_parsing_accepts_only_signed_32_bit_values(either_mode):
    valid = {
        "7": 7,
        " 12\t": 12,
        "\u20033\xa0": 3,
        "+4": 4,
        "-2147483648": -(2**31),
        "0" * 30 + "5": 5,
    }
    invalid = [
        "",
        " ",
        "-",
        "x",
        "1.0",
        "1e2",
        "1 2",
        "\x011",
        "٣",
        "2147483648",
        "1L",
        None,
    ]
    assert_rule(
        either_mode, numbers.parse_integer("value"), valid | dict.fromkeys(invalid)
    )
    assert_rule(
        either_mode, numbers.count_or_zero("value"), valid | dict.fromkeys(invalid, 0)
    )


def test_parse_double_accepts_only_finite_decimals(either_mode):
    valid = {"  -50 ": -50.0, ".5": 0.5, "5.": 5.0, "+1e2": 100.0}
    invalid = [
        "",
        ".",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "1e999",
        "-1e999",
        "1,5",
        None,
    ]
    assert_rule(
        either_mode, numbers.parse_double("value"), valid | dict.fromkeys(invalid)
    )


def test_us_date_rejects_invalid_dates_and_extra_padding(either_mode):
    valid = {
        "12/31/2023": day("2023-12-31"),
        "2/9/2024": day("2024-02-09"),
        "02/29/2000": day("2000-02-29"),
    }
    invalid = [
        "02/29/2023",
        "13/01/2022",
        "7/4/21",
        " 1/1/2024",
        "1/1/2024\n",
        "001/1/2024",
        "1/1/0000",
        "",
        None,
    ]
    assert_rule(either_mode, dates.us_date("value"), valid | dict.fromkeys(invalid))


def test_iso_date_requires_exact_format(either_mode):
    invalid = ["2024-1-2", "2024-02-30", "2024-01-02T00", "2024", " 2024-01-02", None]
    assert_rule(
        either_mode,
        dates.iso_date("value"),
        {"2024-01-02": day("2024-01-02")} | dict.fromkeys(invalid),
    )


def test_hour_of_day_requires_valid_24_hour_time(either_mode):
    invalid = ["24:00", "9:75", "9:5", "0930", "noon", " 9:30", None]
    assert_rule(
        either_mode,
        dates.hour_of_day("value"),
        {"0:00": 0, "09:30": 9, "23:59": 23} | dict.fromkeys(invalid),
    )


def test_local_timestamps_ignore_daylight_saving(spark):
    dst_gap_time = datetime.datetime(2024, 3, 10, 2, 30)
    row = (dst_gap_time.date(), "2:30", dst_gap_time + datetime.timedelta(minutes=45))
    timestamp = dates.to_local_timestamp("date", "time")
    df = table(spark, "date date, time string, later timestamp_ntz", [row])
    assert_rows(
        df.select(timestamp, dates.hours_between(timestamp, F.col("later"))),
        [(dst_gap_time, 0.75)],
    )


def test_is_weekend_matches_saturday_and_sunday(spark):
    friday_to_monday = days_from("2024-01-05", 4)
    assert evaluate_rule(
        spark, dates.is_weekend("value"), friday_to_monday, "date"
    ) == [False, True, True, False]


def test_trim_whitespace_is_consistent_with_space_pattern(spark):
    characters = [chr(code_point) for code_point in range(0x3100)]
    is_consistent = (text.trim_whitespace("value") == "") == F.col("value").rlike(
        text.SPACE
    )
    assert all(evaluate_rule(spark, is_consistent, characters))


def test_normalizes_label_case_and_whitespace(spark):
    assert_rule(
        spark, text.category("value"), {"\tDÉTOUR ": "détour", " ": None, None: None}
    )
    assert_rule(
        spark,
        text.normalize_street("value"),
        {" élan \xa0 way\n": "ÉLAN WAY", "\t": None},
    )


@pytest.mark.parametrize(
    ("tags", "flags"),
    [
        (["Bank", "School"], [True, True, False]),
        ([None, "Observance"], [False, False, True]),
        (["public"], [False] * 3),
        ([None], [False] * 3),
        ([], [False] * 3),
        (None, [False] * 3),
    ],
)
def test_impact_flags_are_independent_and_never_null(spark, tags, flags):
    all_flags = F.array(*labels.impact_flags("value").values())
    assert evaluate_rule(spark, all_flags, [tags], "array<string>") == [flags]


def test_fog_flag_is_set_only_for_code_one(spark):
    cases = {
        "1": True,
        " 01\t": True,
        "0": False,
        "2": False,
        "x": False,
        "1.0": False,
        None: False,
    }
    assert_rule(spark, labels.any_code_set("value"), cases)


@hypothesis.settings(max_examples=10, deadline=None, database=None)
@hypothesis.given(
    st.lists(
        st.lists(st.text('a é,"\\\r', max_size=5), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_cells_round_trip_through_standard_csv_writer(spark, rows):
    def to_csv_line(row):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(row)
        return buffer.getvalue()

    parsed_cells = F.transform(cells.split_cells("value"), cells.cell_text)
    assert evaluate_rule(spark, parsed_cells, map(to_csv_line, rows)) == rows


def test_split_cells_returns_null_for_malformed_quoting(spark):
    assert_rule(
        spark,
        cells.split_cells("value"),
        dict.fromkeys(['"open', 'a,"b"c', 'a"b",c', '"', 'a, "b"']),
    )


def test_long_cell_is_not_truncated(spark):
    line = 'a,"' + '"",x' * 50_000 + '"'
    assert evaluate_rule(
        spark, cells.cell_text(cells.split_cells("value")[1]), [line]
    ) == ['",x' * 50_000]


def test_haversine_returns_great_circle_distance(spark):
    df = table(
        spark,
        "latitude double, longitude double, a double, b double",
        [(0.0, 179.5, 0.0, -179.5)],
    )
    assert df.select(geo.haversine_distance_m("a", "b")).first()[0] == pytest.approx(
        6_371_000 * math.pi / 180
    )


def test_expands_street_abbreviations_by_position(spark):
    cases = {
        "st. marks st": "SAINT MARKS STREET",
        "W 42nd  St.": "WEST 42 STREET",
        "Ave N": "AVENUE N",
        "E St": "E STREET",
        "Dr Lane Dr": "DR LANE DRIVE",
        " . ": None,
    }
    assert_rule(spark, streets.standardize_street_name("value"), cases)


def test_street_extraction_requires_leading_house_number(spark):
    cases = {
        "12-14   Elm St": "Elm St",
        " 7B 5 Avenue": "5 Avenue",
        "behind the mill": None,
        "12": None,
    }
    assert_rule(spark, streets.extract_street_from_address("value"), cases)
