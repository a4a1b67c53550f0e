"""The cleaning rules that turn raw crashes, holidays and weather into silver tables."""

from collections.abc import Mapping, Sequence
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.config import DEFAULT_LAYOUT, FIRST_YEAR, CollisionLayout
from kerbline.functions.columns import prevent_filter_pushdown, quoted
from kerbline.functions.dates import (
    is_weekend,
    iso_date,
    month_partition_columns,
    us_date,
)
from kerbline.functions.labels import any_code_set, is_positive, null_as_label
from kerbline.functions.numbers import celsius, count_or_zero, parse_double, from_tenths
from kerbline.schemas import UNKNOWN_BOROUGH, export_header

# How to handle a row with an invalid date or reading: fail the job, drop the row, or
# keep the row with the invalid value set to null.
OnInvalid = Literal["fail", "drop", "keep"]

READINGS = ("tmax", "tmin", "prcp", "snow")
FOG_CODES = ("wt01", "wt02")


def select_by_header(
    raw: DataFrame, rename_map: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then the mapped columns under their new names. Raise if any is missing.

    A header such as ``CRASH DATE`` and the table column ``crash_date`` are interchangeable.
    """
    columns_by_header = {export_header(name): name for name in raw.columns} | {
        name: name for name in raw.columns
    }
    projection = [(export_header(name), name) for name in keep] + list(
        rename_map.items()
    )
    missing = [header for header, _ in projection if header not in columns_by_header]
    if missing:
        raise ValueError(f"The source lacks these columns: {missing}")
    return raw.selectExpr(
        *[
            f"{quoted(columns_by_header[header])} AS {quoted(name)}"
            for header, name in projection
        ]
    )


def _handle_invalid_rows(
    df: DataFrame, parsed_to_source: Mapping[str, str], on_invalid: OnInvalid
) -> DataFrame:
    """Apply the ``on_invalid`` policy to rows where a parsed column is null but its source column is not."""
    if on_invalid not in get_args(OnInvalid):
        raise ValueError(
            f"on_invalid must be one of {get_args(OnInvalid)}, not {on_invalid!r}"
        )
    if on_invalid == "keep":
        return df
    checks = {
        parsed: f"({parsed} IS NOT NULL OR {source} IS NULL)"
        for parsed, source in parsed_to_source.items()
    }
    if on_invalid == "fail":
        # The column itself raises if a downstream filter evaluates it first; otherwise the filter below raises.
        for parsed, source in parsed_to_source.items():
            error = f"raise_error('Invalid value in {source}: ' || {source})"
            df = df.withColumn(
                parsed, F.expr(f"if({checks[parsed]}, {parsed}, {error})")
            )
    return df.filter(" AND ".join(checks.values()))


def clean_collisions(
    raw: DataFrame,
    layout: CollisionLayout = DEFAULT_LAYOUT,
    on_invalid: OnInvalid = "fail",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return silver crashes: the layout's columns, then ``date``, ``is_weekend``, ``year`` and ``month``.

    A missing borough becomes ``UNKNOWN`` and a missing or unparseable count becomes 0. Other strings and
    duplicate rows are preserved. Rows without a date are dropped unless ``on_invalid`` is ``keep``.
    The ``keep`` columns are passed through as the leading columns.
    """
    df = select_by_header(raw, layout.rename_map, keep)
    if on_invalid != "keep":
        df = df.filter("crash_date IS NOT NULL")
    cleaned_columns = {name: count_or_zero(name) for name in layout.metrics}
    cleaned_columns["borough"] = null_as_label("borough", UNKNOWN_BOROUGH)
    if "zip_code" in layout.rename_map.values():
        cleaned_columns["zip_code"] = F.expr("string(zip_code)")
    if on_invalid == "fail":
        # No more rows are dropped, so cleaning first wastes no work. After date parsing, codegen would put all
        # the cleaning expressions inside one loop, which can take the JVM gigabytes of memory to compile.
        df = df.withColumns(cleaned_columns)
        cleaned_columns = {}
    df = df.withColumn("date", prevent_filter_pushdown(us_date("crash_date")))
    derived_columns = {"is_weekend": is_weekend("date"), **month_partition_columns()}
    return _handle_invalid_rows(df, {"date": "crash_date"}, on_invalid).withColumns(
        cleaned_columns | derived_columns
    )


def clean_holidays(raw: DataFrame, on_invalid: OnInvalid = "fail") -> DataFrame:
    """Return silver holidays, deduplicated on date, name and types.

    A date can have multiple rows, and records without a date are kept.
    """
    df = select_by_header(raw, {}, keep=("date", "name", "types")).withColumn(
        "day", iso_date("date")
    )
    return (
        _handle_invalid_rows(df, {"day": "date"}, on_invalid)
        .selectExpr(
            "day AS date",
            "name AS holiday_name",
            "CAST(types AS array<string>) AS types",
        )
        .distinct()
        .withColumns(month_partition_columns())
    )


def filter_raw_since_year(raw: DataFrame, year: int) -> DataFrame:
    """Filter to ``year`` or later by comparing date strings, so older rows are dropped unparsed at the scan."""
    return raw.filter(f"date >= '{year:04d}-01-01'")


def clean_weather(
    raw: DataFrame,
    first_year: int = FIRST_YEAR,
    on_invalid: OnInvalid = "fail",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return silver weather since ``first_year`` in Celsius and millimetres, with fog, rain and snow flags.

    Missing readings stay null, and dates are not deduplicated.
    """
    readings = {f"{name}_value": name for name in READINGS}
    parsed_columns = {"day": iso_date("date")} | {
        parsed: parse_double(source) for parsed, source in readings.items()
    }
    df = select_by_header(raw, {}, keep=(*keep, "date", *READINGS, *FOG_CODES))
    df = filter_raw_since_year(df, first_year).withColumns(parsed_columns)
    df = _handle_invalid_rows(df, {"day": "date"} | readings, on_invalid)
    cleaned_columns = {
        "date": F.col("day"),
        "temp_max_c": celsius("tmax_value"),
        "temp_min_c": celsius("tmin_value"),
        "precipitation_mm": from_tenths("prcp_value"),
        "snow_mm": F.col("snow_value"),
        "is_foggy": any_code_set(*FOG_CODES),
        "has_rain": is_positive("prcp_value"),
        "has_snow": is_positive("snow_value"),
        **month_partition_columns("day"),
    }
    return df.select(*keep, *cleaned_columns.values()).toDF(*keep, *cleaned_columns)


def clean_station_weather(raw: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Return silver weather for a station network, with one row per station and day.

    Unparseable readings become null so that one faulty station does not fail the whole job.
    """
    df = clean_weather(
        raw, first_year, on_invalid="keep", keep=("station", "latitude", "longitude")
    )
    return df.filter("date IS NOT NULL").distinct()
