"""Synthetic raw tables that cover malformed text, ties, duplicates and extreme coordinates."""

import datetime
import json
import random
from pathlib import Path

from kerbline.schemas import (
    COLLISION_FIELDS,
    FACTORS,
    METRICS,
    VEHICLE_TYPES,
    export_header,
)
from tests.builders import days_from, download, holiday, write_table

# Dates around the reporting cut-off, a leap day and a daylight saving time transition.
_DAYS = [
    *days_from("2019-12-30", 5),
    *days_from("2020-02-28", 3),
    *days_from("2020-03-08", 1),
]
_LATER_DAYS = [*days_from("2021-01-01", 2), *days_from("2024-12-31", 3)]

_INVALID_DATES = [
    None,
    "",
    "02/30/2020",
    " 01/01/2020",
    "01/01/2020\n",
    "1/1/20",
    "2020-01-01",
    "13/01/2020",
]
_TIMES = [
    *"0:00 0:05 00:10 1:00 1:59 2:30 3:00 23:00 23:55 23:59 24:00 9:5".split(),
    None,
]
_EDGE_CASE_COUNTS = [
    " 3\t",
    "\xa04",
    "+1",
    "-1",
    "007",
    "1.0",
    "x",
    "",
    "2147483647",
    "2147483648",
    None,
]
_COUNTS = ["0"] * 8 + ["1", "2", *_EDGE_CASE_COUNTS]
_BOROUGHS = ["NORTH"] * 4 + [
    "north",
    " NORTH ",
    "SÜD",
    "UNKNOWN",
    'A, "B"',
    "two\nlines",
    "",
    " ",
    None,
]
_ZIPS = ["01001"] * 4 + ["01002", "1001", "01001\n", "", " ", None]
_STREETS = [
    "Elm  Street",
    " ELM STREET\t",
    "ELM ST",
    "oak\xa0road",
    "Élan Way",
    "ÉLAN WAY",
    " ",
    "",
    None,
]
_FACTORS = ["Glare", " glare ", "Speed, excessive", "Détour", "DÉTOUR", " ", None, None]
_READINGS = ["0", "0", " 12", "\t-35 ", "100", "251", "1e1", "+7", None]
_CENTRES = [
    (41.0, -45.9),
    (41.0, -45.9),
    (41.001, -45.9),
    (10.0, 180.0),
    (89.9995, 0.0),
    (0.0, 0.001),
]
_INVALID_COORDINATES = [
    (None, None),
    (0.0, 0.0),
    (91.0, 5.0),
    (41.0, None),
    (5.0, 181.0),
    (float("nan"), 5.0),
]


def _random_position(rng: random.Random, stddev: float) -> dict:
    latitude, longitude = rng.choice(_CENTRES)
    if rng.random() < 0.1:
        latitude, longitude = rng.choice(_INVALID_COORDINATES)
    elif rng.random() < 0.7:
        longitude += rng.uniform(-180, 180) if latitude > 89 else rng.gauss(0, stddev)
        latitude = min(latitude + rng.gauss(0, stddev), 89.9999)
        longitude = (longitude + 180) % 360 - 180
    return {"latitude": latitude, "longitude": longitude}


def _random_crash_fields(rng: random.Random) -> dict:
    date = rng.choice(_DAYS * 3 + _LATER_DAYS)
    date_str = rng.choice([f"{date:%m/%d/%Y}", f"{date.month}/{date.day}/{date.year}"])
    return {
        "crash_date": rng.choice(_INVALID_DATES) if rng.random() < 0.1 else date_str,
        "crash_time": rng.choice(_TIMES),
        "borough": rng.choice(_BOROUGHS),
        "zip_code": rng.choice(_ZIPS),
        **{name: rng.choice(_COUNTS) for name in METRICS},
        **{name: rng.choice(_FACTORS) for name in FACTORS},
    }


def _random_timestamp(rng: random.Random) -> datetime.datetime:
    hours = rng.choice([0, 0, 1, 720, 721, -5])
    return datetime.datetime(2020, 2, 7, 2, 30) + datetime.timedelta(hours=hours)


def _random_report(rng: random.Random, collision_id: int) -> dict:
    return {
        "collision_id": collision_id,
        "published_at": _random_timestamp(rng),
        "on_street_name": rng.choice(_STREETS),
        "cross_street_name": rng.choice(_STREETS),
        "off_street_name": rng.choice([None, "12  Elm Street", "by the gate " * 200]),
        VEHICLE_TYPES[0]: rng.choice(["Van", " van", "Car", " ", None]),
        **_random_position(rng, 0.001),
        **_random_crash_fields(rng),
    }


def _random_amendment(rng: random.Random, update_id: int) -> dict:
    return {
        "update_id": update_id,
        "collision_id": rng.choice(
            [0, rng.randrange(-50, 50), rng.randrange(1150, 1250)]
        ),
        "change_type": rng.choice(["upsert", "upsert", "delete", "DELETE"]),
        "updated_at": _random_timestamp(rng),
        **_random_crash_fields(rng),
    }


def _random_weather_reading(rng: random.Random, station: str, date: str | None) -> dict:
    return {
        "station": station,
        "date": date,
        "name": rng.choice(['HILL, "TOP"', " pad ", "", "back\\slash"]),
        **{
            name: rng.choice(_READINGS * 3 + ["NaN", "1d", ""])
            for name in ("tmax", "tmin", "prcp")
        },
        "snow": rng.choice(["0", "0", "0", "5", None]),
        **{
            name: rng.choice([None, None, "1", " 01", "0", "x", "1.0"])
            for name in ("wt01", "wt02")
        },
    }


def _random_csv_export(rng: random.Random) -> str:
    def format_field(text: str | None) -> str:
        text = (text or "").replace("\n", " ")
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or rng.random() < 0.2
            else text
        )

    columns = [*COLLISION_FIELDS, "collision_id", "extra", "borough"]
    columns = rng.sample(columns, len(columns) - (rng.random() < 0.2))
    lines = [
        rng.choice(["", "\ufeff"])
        + ",".join(format_field(export_header(name)) for name in columns)
    ]
    for _ in range(rng.choice([0, 1, 25])):
        valid_counts = dict.fromkeys(METRICS[rng.choice([1, 8]) :], "1")
        extras = {
            "collision_id": rng.choice(["7", " 8", "9" * 19]),
            "extra": rng.choice(["1.5", "2e3", ""]),
        }
        line = ",".join(
            format_field((_random_crash_fields(rng) | valid_counts | extras)[name])
            for name in columns
        )
        lines.append(
            rng.choice(
                [line] * 6
                + ["", " ", line + ",more", line[:20], line + '"', '"x"y,' + line]
            )
        )
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choice(["", line_ending])


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    """Write all seven raw tables to a directory as Parquet files."""
    rng = random.Random(seed)
    dates = [str(date) for date in _DAYS + _LATER_DAYS] + [
        "2020-02-30",
        "2020-1-2",
        "soon",
    ]
    holiday_types = [
        ["Public"],
        ["Bank", "School"],
        ["School", "Bank"],
        ["public"],
        ["Observance", None],
        [],
        None,
    ]
    names = ["Lantern Day", "Kite Day", " Kite Day", "Non-Holiday", None]
    response_bodies = [
        "[]",
        "{}",
        "[1]",
        "[null]",
        '[{"date": "a"}] x',
        '[{"date": ',
        None,
        '[{}, {"date": "a"}, {"date": "a"}]',
    ]
    station_positions = {f"S{i}": _random_position(rng, 0.03) for i in range(40)}
    tables = {
        "collisions_raw": _with_duplicates(
            rng, [_random_report(rng, i) for i in range(1200)]
        ),
        "collision_updates": _with_duplicates(
            rng, [_random_amendment(rng, i) for i in range(-5, 300)]
        ),
        "holidays_raw": [
            holiday(
                rng.choice([*dates[::2], None]),
                rng.choice(names),
                rng.choice(holiday_types),
            )
            for _ in range(30)
        ],
        "weather_raw": [
            _random_weather_reading(rng, "MAIN", rng.choice([*dates, None]))
            for _ in range(30)
        ],
        "station_weather": _with_duplicates(
            rng,
            [
                _random_weather_reading(rng, station, date) | position
                for station, position in station_positions.items()
                for date in rng.sample(dates, 9)
            ],
        ),
        "holiday_responses": [
            ("2020/US", "US", 2020, 200, json.dumps([holiday("2020-01-01")], indent=1)),
            *[
                (f"{year}/XA", "XA", year, 200, body)
                for year, body in enumerate(response_bodies, 2000)
            ],
        ],
        "collision_exports": [
            download(
                fetch_id,
                rng.choice([_random_csv_export(rng)] * 8 + [None, ""]),
                rng.choice("abcdefghi"),
                rng.randrange(3),
                fetch_id % 5 > 0,
            )
            for fetch_id in range(60)
        ],
    }
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
