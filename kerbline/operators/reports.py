"""The six standard reports on the gold table.

Means and counts are computed over gold rows (area-days with at least one crash) rather than
calendar days. See ``analytics.calendar_effects`` for per-day metrics.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import row_count, sum_columns
from kerbline.functions.dates import month_start
from kerbline.functions.labels import holiday_label, weather_condition, weekend_label
from kerbline.schemas import INJURED, KILLED, NO_HOLIDAY, UNKNOWN_BOROUGH

_MEANS = {"avg_accidents": "total_accidents", "avg_injuries": INJURED}


def mean_aggregates() -> list[Column]:
    """Return aggregate expressions for mean crashes and mean injuries over gold rows."""
    return [F.avg(source).alias(name) for name, source in _MEANS.items()]


def severity_rate() -> Column:
    """Return an aggregate expression for persons injured or killed per crash over gold rows."""
    return F.try_divide(F.sum(INJURED) + F.sum(KILLED), F.sum("total_accidents")).alias(
        "severity_rate"
    )


def holiday_vs_regular(gold: DataFrame) -> DataFrame:
    """Return mean crashes and injuries for holidays and non-holidays."""
    day_type = holiday_label(F.col("holiday_name") != NO_HOLIDAY).alias("day_type")
    return gold.groupBy(day_type).agg(*mean_aggregates())


def borough_severity(gold: DataFrame) -> DataFrame:
    """Return total crashes and casualties per crash for each known borough, by descending crash count."""
    return (
        gold.filter(F.col("borough") != UNKNOWN_BOROUGH)
        .groupBy("borough")
        .agg(F.sum("total_accidents").alias("total_crashes"), severity_rate())
        .orderBy(F.desc("total_crashes"), "borough")
    )


def monthly_trend(gold: DataFrame) -> DataFrame:
    """Return monthly crash and injury totals in chronological order, omitting months without crashes."""
    return (
        gold.groupBy(month_start("date").alias("month_start"))
        .agg(*sum_columns("total_accidents"), F.sum(INJURED).alias("total_injured"))
        .orderBy("month_start")
    )


def holiday_means(gold: DataFrame) -> DataFrame:
    """Return the mean crash count for each holiday that has more than one gold row."""
    return (
        gold.filter(F.col("holiday_name") != NO_HOLIDAY)
        .groupBy("holiday_name")
        .agg(F.avg("total_accidents").alias("avg_accidents"), row_count("gold_rows"))
        .filter(F.col("gold_rows") > 1)
        .drop("gold_rows")
    )


def top_holidays(gold: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` rows of :func:`holiday_means` by mean crashes, breaking ties by name."""
    return (
        holiday_means(gold)
        .orderBy(F.desc("avg_accidents"), "holiday_name")
        .limit(count)
    )


def weekend_vs_weekday(gold: DataFrame) -> DataFrame:
    """Return mean crashes, mean injuries and casualties per crash for weekends and weekdays."""
    return gold.groupBy(weekend_label().alias("day_type")).agg(
        *mean_aggregates(), severity_rate()
    )


def weekend_metrics_long(gold: DataFrame) -> DataFrame:
    """Unpivot the two means from :func:`weekend_vs_weekday` to long format for a grouped bar chart."""
    return weekend_vs_weekday(gold).unpivot("day_type", list(_MEANS), "Metric", "Count")


def weather_impact(gold: DataFrame) -> DataFrame:
    """Return mean crashes and injuries by weather, to one decimal. Days without weather data count as clear."""
    rounded_means = [
        F.round(F.avg(source), 1).alias(name) for name, source in _MEANS.items()
    ]
    return (
        gold.groupBy(weather_condition().alias("weather_condition"))
        .agg(*rounded_means, row_count("days_observed"))
        .orderBy(F.desc("avg_accidents"), "weather_condition")
    )


STANDARD_REPORTS = (
    holiday_vs_regular,
    borough_severity,
    monthly_trend,
    top_holidays,
    weekend_vs_weekday,
    weather_impact,
)
