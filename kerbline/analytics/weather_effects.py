"""Weather effects on crashes. ``days`` is the output of ``operators.days.build_daily_series``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.analytics.calendar_effects import daily_severity_rate
from kerbline.config import FIRST_YEAR
from kerbline.functions.columns import row_count, sum_columns
from kerbline.functions.labels import weather_condition
from kerbline.functions.numbers import exact_square
from kerbline.functions.text import category
from kerbline.operators.crashes import filter_since_year
from kerbline.operators.days import (
    DateSpan,
    build_date_dimension,
    aggregate_daily_totals,
    with_day_weather,
)
from kerbline.schemas import FACTORS, INJURED, KILLED
from kerbline.sources.scratch import materialize

HEAVY_RAIN_MM = 10

_CORRELATED_READINGS = {"rain": "precipitation_mm", "temp": "max_temp"}
_WEATHER_GROUPS = {"wet": ["Rain", "Snow"], "clear": ["Clear"]}


def temperature_rain_bands(days: DataFrame, band_width_c: int = 5) -> DataFrame:
    """Compute average daily crashes and severity by temperature band and rainfall band."""
    rain = F.col("precipitation_mm")
    rain_band = (
        F.when(rain <= 0, "dry")
        .when(rain < HEAVY_RAIN_MM, "light")
        .when(rain.isNotNull(), "heavy")
    )
    temp_band = (
        F.floor(F.col("max_temp") / band_width_c) * float(band_width_c)
    ).try_cast("int")
    return days.groupBy(
        temp_band.alias("temp_band_c"), rain_band.alias("rain_band")
    ).agg(
        row_count("days"),
        *sum_columns("crashes"),
        F.avg("crashes").alias("avg_crashes"),
        daily_severity_rate(),
    )


def _moments(reading: Column) -> Column:
    # Floating-point error can give a constant reading a tiny nonzero variance, so check min < max explicitly.
    variance = F.when(F.min(reading) < F.max(reading), F.var_pop(reading))
    return F.struct(
        F.count(reading).alias("days"),
        F.avg(reading).alias("mean"),
        variance.alias("variance"),
    )


def zip_sensitivity(
    crashes: DataFrame,
    holidays: DataFrame,
    weather: DataFrame,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Compute each ZIP code's wet-day to clear-day crash ratio and its correlation with rain and temperature.

    Days without crashes count as 0, but no rows are generated for them: they add nothing to a ZIP code's
    sums, and the day count and each reading's mean and variance are the same for all ZIP codes.
    """
    daily = aggregate_daily_totals(
        crashes, ["zip_code"], first_year, row_count("count")
    )
    days = build_date_dimension(DateSpan.of(daily), holidays, weather)
    weather_filters = {
        group: F.col("weather_condition").isin(labels)
        for group, labels in _WEATHER_GROUPS.items()
    }
    readings = {name: F.col(source) for name, source in _CORRELATED_READINGS.items()}
    global_stats = days.agg(
        *[
            F.count_if(predicate).alias(f"{group}_days")
            for group, predicate in weather_filters.items()
        ],
        *[_moments(value).alias(name) for name, value in readings.items()],
    ).first()

    crash_count = F.col("count")

    def mean_daily_crashes(group: str) -> Column:
        return F.try_divide(
            F.sum(F.when(weather_filters[group], crash_count).otherwise(0)),
            F.lit(global_stats[f"{group}_days"]),
        )

    def correlation(name: str) -> Column:
        value = readings[name]
        moments = global_stats[name]
        paired_count = F.when(value.isNotNull(), crash_count)
        # Use exact arithmetic so that a ZIP code with a constant daily count has exactly zero variance.
        scaled_variance = F.sum(
            exact_square(paired_count)
        ) * moments.days - exact_square(F.sum(paired_count))
        scaled_covariance = F.sum(crash_count * (value - moments.mean))
        return F.try_divide(
            scaled_covariance, F.sqrt(scaled_variance.cast("double") * moments.variance)
        )

    return (
        daily.filter("zip_code IS NOT NULL")
        .join(days, "date")
        .groupBy("zip_code")
        .agg(
            F.sum(crash_count).alias("crashes"),
            F.try_divide(mean_daily_crashes("wet"), mean_daily_crashes("clear")).alias(
                "wet_ratio"
            ),
            *[correlation(name).alias(f"{name}_correlation") for name in readings],
        )
    )


def factors_by_weather(
    crashes: DataFrame, weather: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Compute each primary factor's share of crashes per weather condition and its lift over its overall share."""
    daily_counts = (
        filter_since_year(crashes, first_year).groupBy("date", FACTORS[0]).count()
    )
    counts = materialize(
        with_day_weather(daily_counts, weather)
        .groupBy("weather_condition", category(FACTORS[0]).alias("factor"))
        .agg(F.sum("count").alias("crashes"))
    )
    # Factors are free text and may have high cardinality, but the five condition totals are safe to broadcast.
    condition_totals = counts.groupBy("weather_condition").agg(
        F.sum("crashes").alias("condition_crashes")
    )
    share = F.col("crashes") / F.col("condition_crashes")
    total_crashes = counts.agg(F.sum("crashes")).scalar()
    overall_share = F.sum("crashes").over(Window.partitionBy("factor")) / total_crashes
    return counts.join(F.broadcast(condition_totals), "weather_condition").select(
        "weather_condition",
        "factor",
        "crashes",
        share.alias("share"),
        (share / overall_share).alias("lift"),
    )


def borough_year_weather_cube(gold: DataFrame) -> DataFrame:
    """Build a cube of gold totals over borough, year and weather. Rolled-up dimensions are null.

    Rows are pre-aggregated across ZIP codes, so the cube expands only one row per borough and day.
    """
    metric_columns = {
        "total_accidents": "total_accidents",
        "injured": INJURED,
        "killed": KILLED,
    }
    return (
        gold.groupBy("borough", "date", weather_condition().alias("weather_condition"))
        .agg(*[F.sum(source).alias(name) for name, source in metric_columns.items()])
        .withColumn("year", F.year("date"))
        .cube("borough", "year", "weather_condition")
        .agg(*sum_columns(*metric_columns), F.count_distinct("date").alias("dates"))
    )
