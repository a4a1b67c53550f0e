"""Tables with one row per calendar day.

Their size depends on the date range rather than the number of crashes, so they are safe to
broadcast or to run window functions over.
"""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.config import FIRST_YEAR
from kerbline.functions.columns import row_count, sum_columns
from kerbline.functions.dates import date_literal, is_weekend
from kerbline.functions.labels import null_as_false, null_as_label, weather_condition
from kerbline.operators.crashes import filter_since_year
from kerbline.schemas import UNKNOWN_WEATHER, WEATHER_FLAGS
from kerbline.sources.scratch import materialize


@dataclass(frozen=True)
class DateSpan:
    """An inclusive date range from ``first`` to ``last``. The range is empty if ``last`` is None."""

    first: datetime.date | None
    last: datetime.date | None

    @classmethod
    def of(cls, df: DataFrame, date_col: str = "date") -> "DateSpan":
        """Return the span from the earliest to the latest date in ``df``."""
        return cls(*df.agg(F.min(date_col), F.max(date_col)).first())

    def each_day(self) -> Column:
        """Return a generator column that produces one row per day in the span."""
        return self._steps("1 DAY")

    def each_month(self) -> Column:
        """Return a generator column that steps through the span one month at a time."""
        return self._steps("1 MONTH")

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Return a date spine with one ``date`` row per day in the span."""
        return spark.range(1, numPartitions=1).select(self.each_day().alias("date"))

    def _steps(self, interval: str) -> Column:
        first = date_literal(self.first)
        last = date_literal(self.last)
        return F.explode(F.sequence(first, last, F.expr(f"INTERVAL {interval}")))


def fill_calendar(
    totals: DataFrame, key_col: str, date_col: str, dates: Column
) -> DataFrame:
    """Return a row for every key and each of the generated ``dates``, filling missing totals with 0."""
    date_spine = (
        totals.select(key_col).distinct().select(key_col, dates.alias(date_col))
    )
    return date_spine.join(totals, [key_col, date_col], "left").fillna(0)


def aggregate_weather_by_date(weather: DataFrame) -> DataFrame:
    """Aggregate silver weather to one row per date, with min/max readings, OR-ed flags and one condition."""
    return (
        weather.groupBy("date")
        .agg(
            F.max("temp_max_c").alias("max_temp"),
            F.min("temp_min_c").alias("min_temp"),
            F.max("precipitation_mm").alias("precipitation_mm"),
            *[F.bool_or(flag).alias(flag) for flag in WEATHER_FLAGS],
        )
        .withColumn("weather_condition", weather_condition())
    )


def with_day_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Add ``max_temp``, ``precipitation_mm`` and ``weather_condition`` by date, without join fan-out.

    A date without weather data is ``Unknown`` here, whereas the gold reports count it as clear.
    """
    lookup = aggregate_weather_by_date(weather).select(
        "date", "max_temp", "precipitation_mm", "weather_condition"
    )
    joined = df.join(F.broadcast(lookup), "date", "left")
    return joined.withColumn(
        "weather_condition", null_as_label("weather_condition", UNKNOWN_WEATHER)
    )


def with_day_type(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_weekend`` and ``is_holiday`` by date, without join fan-out."""
    lookup = holidays.select("date", F.lit(True).alias("on_calendar")).distinct()
    return (
        df.join(F.broadcast(lookup), "date", "left")
        .withColumns(
            {
                "is_weekend": is_weekend("date"),
                "is_holiday": null_as_false("on_calendar"),
            }
        )
        .drop("on_calendar")
    )


def aggregate_daily_totals(
    crashes: DataFrame, keys: Sequence[str], first_year: int, *aggregates: Column
) -> DataFrame:
    """Aggregate crashes since ``first_year`` by ``keys`` and date, materializing the result to avoid rescans."""
    return materialize(
        filter_since_year(crashes, first_year).groupBy(*keys, "date").agg(*aggregates)
    )


def build_date_dimension(
    span: DateSpan, holidays: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return one row per day in ``span``, with its day type and weather."""
    return with_day_weather(
        with_day_type(span.calendar(holidays.sparkSession), holidays), weather
    )


def build_daily_series(
    crashes: DataFrame,
    holidays: DataFrame,
    weather: DataFrame,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Return daily totals, day type and weather, without join fan-out.

    The series covers every day between the first and last crash dated in ``first_year`` or later.
    """
    metrics = ["crashes", "injured", "killed"]
    totals = aggregate_daily_totals(
        crashes, [], first_year, row_count("crashes"), *sum_columns("injured", "killed")
    )
    date_dim = build_date_dimension(DateSpan.of(totals), holidays, weather)
    return (
        date_dim.join(totals, "date", "left")
        .fillna(0, metrics)
        .select("date", *metrics, *date_dim.columns[1:])
    )
