"""The gold table: crashes by day and area, enriched with holidays and weather.

Holidays and weather are joined on date only, so a date with several holiday or weather rows fans
out and its crashes are counted several times. :func:`build_daily_stats` preserves that behaviour;
:func:`build_deduplicated_daily_stats` counts each crash once.

The joins have no broadcast hints, because the number of lookup rows per date is unbounded. Spark
broadcasts a lookup table when it is small enough, and otherwise shuffles and splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.config import FIRST_YEAR
from kerbline.functions.columns import quoted, row_count, sum_columns
from kerbline.functions.labels import impact_flags, null_as_false, null_as_label
from kerbline.operators.crashes import deduplicate_reports, filter_since_year
from kerbline.operators.days import aggregate_weather_by_date
from kerbline.schemas import (
    AREA_DAY_KEYS,
    GOLD_KEYS,
    IMPACT_TAGS,
    METRICS,
    NO_HOLIDAY,
    WEATHER_FLAGS,
)

_HOLIDAY_COLUMNS = ("holiday_name", "types")
_WEATHER_COLUMNS = ("temp_max_c", "temp_min_c", *WEATHER_FLAGS)


def _total_aggregates(metrics: Sequence[str]) -> list[Column]:
    return [row_count("total_accidents"), *sum_columns(*metrics)]


def _fill_null_flags(flags: Sequence[str]) -> dict[str, Column]:
    return {flag: null_as_false(flag) for flag in flags}


def _fill_holiday_name() -> dict[str, Column]:
    return {"holiday_name": null_as_label("holiday_name", NO_HOLIDAY)}


def gold_temperature_columns() -> dict[str, Column]:
    """Map the gold temperature column names to their silver source columns."""
    return {"max_temp": F.col("temp_max_c"), "min_temp": F.col("temp_min_c")}


def _join_on_date(
    rows: DataFrame, lookup: DataFrame, columns: Sequence[str]
) -> DataFrame:
    joined = rows.join(lookup.select("date", *columns), "date", "left")
    return joined.selectExpr(*map(quoted, rows.columns), *columns)


def join_holidays(rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Left join holidays on date, producing one row per match. Unmatched rows get a null name and tags."""
    return _join_on_date(rows, holidays, _HOLIDAY_COLUMNS)


def join_weather(rows: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join weather on date, producing one row per match. Unmatched rows get null readings."""
    return _join_on_date(rows, weather, _WEATHER_COLUMNS)


def enrich(
    collisions: DataFrame,
    holidays: DataFrame,
    weather: DataFrame,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Enrich silver crashes from ``first_year`` onward with holidays, impact flags and weather."""
    return (
        filter_since_year(collisions, first_year)
        .transform(join_holidays, holidays)
        .transform(join_weather, weather)
        .withColumns(
            _fill_holiday_name()
            | impact_flags()
            | _fill_null_flags(WEATHER_FLAGS)
            | gold_temperature_columns()
        )
    )


def aggregate_enriched(
    enriched: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Aggregate already enriched crashes into gold rows, for example after filtering them."""
    return enriched.groupBy(*GOLD_KEYS).agg(*_total_aggregates(metrics))


def aggregate_area_totals(
    collisions: DataFrame,
    metrics: Sequence[str] = METRICS,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Count crashes and sum metrics by day, borough and ZIP code. Also supports streaming DataFrames."""
    return (
        filter_since_year(collisions, first_year)
        .groupBy(*AREA_DAY_KEYS)
        .agg(*_total_aggregates(metrics))
    )


def enrich_area_totals(
    totals: DataFrame,
    holidays: DataFrame,
    weather: DataFrame,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Build gold rows from the output of :func:`aggregate_area_totals`.

    Lookup rows with the same gold key values are grouped and counted, and the totals are multiplied by
    those counts. The joined rows then need no further aggregation.
    """
    holiday_counts = (
        holidays.withColumns(_fill_holiday_name() | impact_flags())
        .groupBy("date", "holiday_name", *IMPACT_TAGS)
        .agg(row_count("holiday_rows"))
    )
    weather_counts = weather.groupBy("date", *_WEATHER_COLUMNS).agg(
        row_count("weather_rows")
    )
    fan_out = "coalesce(holiday_rows, 1) * coalesce(weather_rows, 1)"
    scaled_metrics = [
        f"{name} * {fan_out} AS {name}"
        for name in map(quoted, ["total_accidents", *metrics])
    ]
    return (
        totals.join(holiday_counts, "date", "left")
        .join(weather_counts, "date", "left")
        .withColumns(
            _fill_holiday_name()
            | _fill_null_flags([*IMPACT_TAGS, *WEATHER_FLAGS])
            | gold_temperature_columns()
        )
        .selectExpr(*GOLD_KEYS, *scaled_metrics)
    )


def build_daily_stats(
    collisions: DataFrame,
    holidays: DataFrame,
    weather: DataFrame,
    metrics: Sequence[str] = METRICS,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Build the unsorted gold table.

    Equivalent to ``aggregate_enriched(enrich(...))``, but crashes are pre-aggregated on four keys
    instead of thirteen, and only the aggregates are joined.
    """
    return enrich_area_totals(
        aggregate_area_totals(collisions, metrics, first_year),
        holidays,
        weather,
        metrics,
    )


def sort_by_date_and_area(gold: DataFrame) -> DataFrame:
    """Sort gold by date and area. Including the area lets Spark split a skewed date across tasks."""
    return gold.orderBy("date", "borough", "zip_code")


def build_deduplicated_daily_stats(
    collisions: DataFrame,
    holidays: DataFrame,
    weather: DataFrame,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Return one row per day, borough and ZIP code, counting every crash exactly once.

    ``collisions`` is the silver table with ``collision_id``. Each date's holidays are aggregated into a list
    of names and its weather into min/max readings, so duplicate rows cannot affect the metrics.
    """
    keys = ("date", "borough", "zip_code")
    flags = (*IMPACT_TAGS, *WEATHER_FLAGS)
    crashes = deduplicate_reports(
        filter_since_year(collisions, first_year), *keys, *METRICS
    )
    holidays_by_date = holidays.groupBy("date").agg(
        F.sort_array(F.collect_set("holiday_name")).alias("holiday_names"),
        *[F.bool_or(is_set).alias(flag) for flag, is_set in impact_flags().items()],
    )
    return (
        crashes.groupBy(*keys)
        .agg(*_total_aggregates(METRICS))
        .join(holidays_by_date, "date", "left")
        .join(aggregate_weather_by_date(weather), "date", "left")
        .withColumns(
            {
                "holiday_names": F.coalesce("holiday_names", F.array()),
                **_fill_null_flags(flags),
            }
        )
        .selectExpr(
            *keys,
            "holiday_names",
            *flags,
            "max_temp",
            "min_temp",
            "total_accidents",
            *METRICS,
        )
    )
