"""Audits that detect reporting errors caused by the source data or the gold transformations."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.config import FIRST_YEAR
from kerbline.functions.columns import prevent_filter_pushdown, row_count, sum_columns
from kerbline.functions.numbers import parse_integer
from kerbline.functions.text import normalize_borough, is_full_zip
from kerbline.operators.crashes import deduplicate_reports, filter_since_year
from kerbline.operators.days import DateSpan
from kerbline.schemas import METRICS
from kerbline.sources.scratch import materialize


def find_inconsistent_casualties(crashes: DataFrame) -> DataFrame:
    """Return crashes whose injured or killed total differs from the sum over the three road user types.

    ``has_unreadable`` flags rows where a missing or unparseable count defaulted to 0, a possible cause.
    """

    def build_comparison(outcome: str) -> Column:
        metric_names = [name for name in METRICS if name.endswith(outcome)]
        persons, pedestrians, cyclists, motorists = (
            F.zeroifnull(name) for name in metric_names
        )
        return F.struct(
            F.lit(outcome).alias("outcome"),
            persons.alias("persons"),
            (pedestrians + cyclists + motorists).alias("road_users"),
            F.greatest(*map(F.isnull, metric_names)).alias("has_unreadable"),
        )

    mismatches = (
        crashes.withColumns(
            {name: parse_integer(name).cast("bigint") for name in METRICS}
        )
        .select(
            "collision_id",
            "date",
            F.inline(F.array(build_comparison("injured"), build_comparison("killed"))),
        )
        .filter(F.col("persons") != F.col("road_users"))
    )
    return deduplicate_reports(
        mismatches, "outcome", "date", "persons", "road_users", "has_unreadable"
    )


def _find_fanout_dates(
    holidays: DataFrame, weather: DataFrame, first_year: int
) -> DataFrame:
    """Return dates from ``first_year`` on with duplicate lookup keys, and their fan-out factor ``copies``."""
    is_holiday = F.col("is_holiday")
    lookup_dates = holidays.selectExpr("date", "true AS is_holiday").union(
        weather.selectExpr("date", "false")
    )
    return (
        filter_since_year(lookup_dates, first_year)
        .groupBy("date")
        .agg(
            F.count_if(is_holiday).alias("holiday_rows"),
            F.count_if(~is_holiday).alias("weather_rows"),
        )
        .withColumn(
            "copies",
            F.greatest("holiday_rows", F.lit(1)) * F.greatest("weather_rows", F.lit(1)),
        )
        .filter(F.col("copies") > 1)
    )


def audit_join_fanout(
    crashes: DataFrame,
    holidays: DataFrame,
    weather: DataFrame,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Return the dates where join fan-out duplicates crashes in gold, with the resulting overcount."""
    daily_counts = crashes.groupBy("date").agg(row_count("crashes"))
    crash_count = F.zeroifnull("crashes")
    fanout = F.col("copies")
    return (
        _find_fanout_dates(holidays, weather, first_year)
        .join(daily_counts, "date", "left")
        .select(
            "date",
            "holiday_rows",
            "weather_rows",
            crash_count.alias("crashes"),
            (crash_count * fanout).alias("gold_accidents"),
            (crash_count * (fanout - 1)).alias("overcount"),
        )
    )


def reconcile_layers(
    reports: DataFrame,
    holidays: DataFrame,
    weather: DataFrame,
    gold: DataFrame,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Reconcile row counts by year, covering null dates (the null year), the year cutoff and join fan-out.

    Expected counts are computed independently of gold, so it can be validated with the identity
    ``gold_accidents = silver_rows - cut_off_rows + added_by_joins``.
    """
    year, raw_rows = F.year("date"), F.col("raw_rows")
    expected = (
        reports.groupBy("date")
        .agg(row_count("raw_rows"), F.count_distinct("collision_id").alias("reports"))
        .join(_find_fanout_dates(holidays, weather, first_year), "date", "left")
        .groupBy(year.alias("year"))
        .agg(
            F.sum(raw_rows).alias("raw_rows"),
            F.sum(raw_rows - F.col("reports")).alias("repeated_rows"),
            F.sum(F.when(year.isNotNull(), raw_rows)).alias("silver_rows"),
            F.sum(F.when(year < first_year, raw_rows)).alias("cut_off_rows"),
            F.sum(raw_rows * (F.col("copies") - 1)).alias("added_by_joins"),
        )
    )
    actual = gold.groupBy(year.alias("year")).agg(
        row_count("gold_rows"), F.sum("total_accidents").alias("gold_accidents")
    )
    joined = expected.join(actual, "year", "full")
    return joined.fillna(0, [name for name in joined.columns if name != "year"])


def find_weather_gaps(
    crashes: DataFrame, weather: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Return reporting date ranges with no weather data, counting the crashes that default to clear weather."""
    daily_counts = materialize(
        filter_since_year(crashes, first_year).groupBy("date").agg(row_count("crashes"))
    )
    span = DateSpan(datetime.date(first_year, 1, 1), DateSpan.of(daily_counts).last)
    # The unpartitioned window has at most one row per day. Date minus row number is constant within a gap.
    gap_key = F.date_sub("date", F.row_number().over(Window.orderBy("date")))
    return (
        span.calendar(crashes.sparkSession)
        .join(weather, "date", "left_anti")
        .join(daily_counts, "date", "left")
        .withColumn("run", gap_key)
        .groupBy("run")
        .agg(
            F.min("date").alias("gap_start"),
            F.max("date").alias("gap_end"),
            F.count("*").cast("int").alias("days"),
            F.zeroifnull(F.sum("crashes")).alias("crashes"),
        )
        .drop("run")
    )


def find_zip_borough_conflicts(raw: DataFrame) -> DataFrame:
    """Return five-digit ZIP codes that map to multiple boroughs, ignoring case and padding in borough names."""
    crash_count = F.col("count")
    return (
        deduplicate_reports(raw.filter(is_full_zip("zip_code")), "zip_code", "borough")
        .groupBy("zip_code", "borough")
        .count()
        .withColumn("borough", prevent_filter_pushdown(normalize_borough("borough")))
        .filter("borough IS NOT NULL")
        .groupBy("zip_code", "borough")
        .agg(*sum_columns("count"))
        .groupBy("zip_code")
        .agg(
            row_count("boroughs"),
            F.min_by("borough", F.struct(-crash_count, "borough")).alias(
                "main_borough"
            ),
            F.sum(crash_count).alias("crashes"),
            (F.sum(crash_count) - F.max(crash_count)).alias("conflicting_crashes"),
        )
        .filter(F.col("boroughs") > 1)
    )
