"""Individual silver, gold and report transformations, each applied in isolation to a full table.

Use these to debug a published figure. Each shows the effect of one rule, usually with the raw value
next to the result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.config import DEFAULT_LAYOUT, FIRST_YEAR
from kerbline.dataset import Dataset
from kerbline.functions import dates, labels, numbers
from kerbline.functions.columns import row_count, sum_columns
from kerbline.functions.text import trim_whitespace
from kerbline.operators import gold, reports, silver
from kerbline.operators.crashes import filter_since_year
from kerbline.quality import checks
from kerbline.schemas import (
    COLLISION_FIELDS,
    FACTORS,
    INJURED,
    KILLED,
    METRICS,
    NO_HOLIDAY,
    UNKNOWN_BOROUGH,
    WEATHER_FLAGS,
    export_header,
)


def _select_raw_reports(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return Dataset(spark, data_dir).raw().select("collision_id", *columns)


def _select_crash_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).crashes().select("collision_id", "date")


def _select_station_readings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return (
        Dataset(spark, data_dir)
        .raw("station_weather")
        .select("station", "date", *columns)
    )


def _parse_and_apply_rule(
    readings: DataFrame, name: str, rule: Callable[[str], Column], source: str
) -> DataFrame:
    return readings.withColumn(name, numbers.parse_double(source)).withColumn(
        name, rule(name)
    )


def _join_crash_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.join_holidays(
        _select_crash_dates(spark, data_dir), Dataset(spark, data_dir).holidays()
    )


# Source validation


def require_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of the crash export, raising an error if it is empty."""
    raw_df = checks.require_rows(Dataset(spark, data_dir).raw(), "collisions_raw")
    return raw_df.agg(row_count("row_count"))


def count_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each raw crash column used by silver."""
    raw_df = Dataset(spark, data_dir).raw()
    return raw_df.agg(*checks.row_and_null_counts(raw_df, COLLISION_FIELDS))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union reports and amendments by column name, filling missing columns with nulls."""
    data = Dataset(spark, data_dir)
    published_df = data.raw().select("collision_id", "crash_date", "published_at")
    updates_df = data.raw("collision_updates").select(
        "update_id", "crash_date", "collision_id"
    )
    return published_df.unionByName(updates_df, allowMissingColumns=True)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct arrays of contributing factors per borough. Element order matters."""
    return (
        Dataset(spark, data_dir)
        .raw()
        .select("borough", F.array(*FACTORS).alias("factors"))
        .distinct()
    )


# Crash cleaning


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports with a non-null crash date."""
    return _select_raw_reports(spark, data_dir, "crash_date").filter(
        "crash_date IS NOT NULL"
    )


def rename_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the export headers, then select and rename columns using the default layout."""
    raw_df = Dataset(spark, data_dir).raw()
    return silver.select_by_header(
        raw_df.toDF(*map(export_header, raw_df.columns)), DEFAULT_LAYOUT.rename_map
    )


def parse_us_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw crash date alongside its parsed value."""
    return _select_raw_reports(spark, data_dir, "crash_date").withColumn(
        "date", dates.us_date("crash_date")
    )


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the year and month partition columns to each crash."""
    return _select_crash_dates(spark, data_dir).withColumns(
        dates.month_partition_columns()
    )


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag crashes that happened on a weekend."""
    return _select_crash_dates(spark, data_dir).withColumn(
        "is_weekend", dates.is_weekend("date")
    )


def fill_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw borough alongside a copy with nulls replaced by the unknown label."""
    filled_borough = labels.null_as_label("borough", UNKNOWN_BOROUGH)
    return _select_raw_reports(spark, data_dir, "borough").withColumn(
        "filled", filled_borough
    )


def fill_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the eight casualty counts as integers, defaulting missing or invalid values to 0."""
    count_exprs = {name: numbers.count_or_zero(name) for name in METRICS}
    return _select_raw_reports(spark, data_dir, *METRICS).withColumns(count_exprs)


# Weather cleaning


def filter_iso_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter station readings by the cutoff year, comparing dates as strings."""
    return silver.filter_raw_since_year(
        _select_station_readings(spark, data_dir), FIRST_YEAR
    )


def parse_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's raw date alongside its parsed value."""
    return _select_station_readings(spark, data_dir).withColumn(
        "day", dates.iso_date("date")
    )


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from the readings."""
    trim_exprs = {name: trim_whitespace(name) for name in silver.READINGS}
    return _select_station_readings(spark, data_dir, *silver.READINGS).withColumns(
        trim_exprs
    )


def cast_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all station readings with the main station's strict rule, which fails on unparseable values."""
    cleaned_df = silver.clean_weather(
        Dataset(spark, data_dir).raw("station_weather"), keep=["station"]
    )
    return cleaned_df.select(
        "station", "date", "temp_max_c", "temp_min_c", "precipitation_mm", "snow_mm"
    )


def cast_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw fog codes alongside their integer values, which are null if unparseable."""
    code_exprs = {
        f"{name}_code": numbers.parse_integer(name) for name in silver.FOG_CODES
    }
    return _select_station_readings(spark, data_dir, *silver.FOG_CODES).withColumns(
        code_exprs
    )


def scale_tenths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert precipitation from tenths of a millimetre to millimetres, keeping the raw value."""
    return _parse_and_apply_rule(
        _select_station_readings(spark, data_dir, "prcp"),
        "precipitation_mm",
        numbers.from_tenths,
        "prcp",
    )


def round_1dp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the maximum temperature to Celsius with one decimal place, keeping the raw value."""
    return _parse_and_apply_rule(
        _select_station_readings(spark, data_dir, "tmax"),
        "temp_max_c",
        numbers.celsius,
        "tmax",
    )


def positive_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rain and snow flags alongside their source readings."""
    return (
        _select_station_readings(spark, data_dir, "prcp", "snow")
        .transform(_parse_and_apply_rule, "has_rain", labels.is_positive, "prcp")
        .transform(_parse_and_apply_rule, "has_snow", labels.is_positive, "snow")
    )


def any_code_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fog flag alongside its two source codes."""
    is_foggy = labels.any_code_set(*silver.FOG_CODES)
    return _select_station_readings(spark, data_dir, *silver.FOG_CODES).withColumn(
        "is_foggy", is_foggy
    )


# Holiday and weather enrichment


def filter_min_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter crashes to the years included in gold."""
    return filter_since_year(_select_crash_dates(spark, data_dir), FIRST_YEAR)


def join_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each crash to every holiday row with the same date."""
    return _join_crash_holidays(spark, data_dir)


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each crash to every weather row with the same date."""
    return gold.join_weather(
        _select_crash_dates(spark, data_dir), Dataset(spark, data_dir).weather()
    )


def cast_string_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes by holiday tag array, as cast in the silver layer."""
    return (
        _join_crash_holidays(spark, data_dir).groupBy("types").agg(row_count("crashes"))
    )


def array_has_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crash's impact flags alongside their source holiday tags."""
    return _join_crash_holidays(spark, data_dir).withColumns(labels.impact_flags())


def fill_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join crashes to weather, defaulting the flags to false on days with no weather data."""
    return join_weather(spark, data_dir).withColumns(
        {flag: labels.null_as_false(flag) for flag in WEATHER_FLAGS}
    )


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join crashes to weather and copy the temperatures to their gold column names."""
    return join_weather(spark, data_dir).withColumns(gold.gold_temperature_columns())


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each station's temperatures, aliased to their gold column names."""
    aliased_columns = [
        expr.alias(name) for name, expr in gold.gold_temperature_columns().items()
    ]
    return (
        Dataset(spark, data_dir).stations().select("station", "date", *aliased_columns)
    )


# Aggregation


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes by day and area, before any join fan-out."""
    return gold.aggregate_area_totals(Dataset(spark, data_dir).collisions(), metrics=())


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crashes and casualties by day and area, before any join fan-out."""
    return gold.aggregate_area_totals(Dataset(spark, data_dir).collisions())


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crash counts by day and area in the gold table's sort order."""
    return gold.sort_by_date_and_area(group_count(spark, data_dir))


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold by enriching every crash before aggregating, to cross-check the optimized build."""
    data = Dataset(spark, data_dir)
    enriched_df = gold.enrich(data.collisions(), data.holidays(), data.weather())
    return gold.sort_by_date_and_area(gold.aggregate_enriched(enriched_df))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the gold table."""
    return Dataset(spark, data_dir).gold().agg(row_count("row_count"))


# Reporting


def case_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each gold row with its holiday type, day type and weather condition."""
    gold_df = Dataset(spark, data_dir).gold()
    return gold_df.select(
        "date",
        "borough",
        "zip_code",
        labels.holiday_label(F.col("holiday_name") != NO_HOLIDAY).alias("holiday_type"),
        labels.weekend_label().alias("day_type"),
        labels.weather_condition().alias("weather_condition"),
    )


def month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the start date of each crash's reporting month."""
    return _select_crash_dates(spark, data_dir).withColumn(
        "month_start", dates.month_start("date")
    )


def filter_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out gold rows with the unknown-borough or non-holiday sentinel value."""
    is_known = (F.col("borough") != UNKNOWN_BOROUGH) & (
        F.col("holiday_name") != NO_HOLIDAY
    )
    return Dataset(spark, data_dir).gold().filter(is_known)


def group_by_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum crashes by month and weather condition."""
    group_keys = {
        "month_start": dates.month_start("date"),
        "weather_condition": labels.weather_condition(),
    }
    return (
        Dataset(spark, data_dir)
        .gold()
        .withColumns(group_keys)
        .groupBy(*group_keys)
        .agg(*sum_columns("total_accidents"))
    )


def group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean crashes and injuries per gold row for each borough."""
    return (
        Dataset(spark, data_dir)
        .gold()
        .groupBy("borough")
        .agg(*reports.mean_aggregates())
    )


def ratio_of_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reports' severity rate for each ZIP code."""
    return (
        Dataset(spark, data_dir).gold().groupBy("zip_code").agg(reports.severity_rate())
    )


def sum_of_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum row-level casualties (injured plus killed) by ZIP code and derive the severity rate."""
    casualties = F.sum(F.col(INJURED) + F.col(KILLED))
    severity_rate = (casualties / F.sum("total_accidents")).alias("severity_rate")
    return (
        Dataset(spark, data_dir)
        .gold()
        .groupBy("zip_code")
        .agg(casualties.alias("casualties"), severity_rate)
    )


def unpivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the eight casualty totals for weekends and weekdays to one row per day type and metric."""
    by_day_type = (
        Dataset(spark, data_dir)
        .gold()
        .groupBy(labels.weekend_label().alias("day_type"))
    )
    return by_day_type.agg(*sum_columns(*METRICS)).unpivot(
        "day_type", list(METRICS), "Metric", "Count"
    )


def having_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all holidays that qualify for the holiday ranking."""
    return reports.holiday_means(Dataset(spark, data_dir).gold())


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort areas by their total crashes in gold, in descending order."""
    by_area = Dataset(spark, data_dir).gold().groupBy("borough", "zip_code")
    totals_df = by_area.agg(F.sum("total_accidents").alias("total_crashes"))
    return totals_df.orderBy(F.desc("total_crashes"), "borough", "zip_code")


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five areas by total crashes in gold."""
    return sort_by_measure(spark, data_dir).limit(5)
