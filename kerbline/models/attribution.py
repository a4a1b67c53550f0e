"""Estimate the excess crashes and casualties attributable to snow, rain and fog, by borough and year.

Each bad-weather day is compared with the clear days in its stratum: the same borough, month and day type
(working day or day off). This controls for season, trend and local traffic without modelling them. The
estimate is causal only if weather within a month is independent of other causes of crashes.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.config import FIRST_YEAR
from kerbline.functions.columns import row_count, sum_columns
from kerbline.functions.dates import month_partition_columns
from kerbline.functions.text import normalize_borough
from kerbline.operators.crashes import deduplicate_reports
from kerbline.operators.days import (
    DateSpan,
    build_date_dimension,
    fill_calendar,
    aggregate_daily_totals,
)
from kerbline.schemas import UNKNOWN_BOROUGH, UNKNOWN_WEATHER

_OUTCOMES = ("crashes", "casualties")
_STRATUM = ("borough", "year", "month", "is_day_off")


def _borough_days(
    crashes: DataFrame, holidays: DataFrame, weather: DataFrame, first_year: int
) -> DataFrame:
    """Return each borough's outcomes and stratum columns for every day with known weather."""
    borough = F.coalesce(normalize_borough("borough"), F.lit(UNKNOWN_BOROUGH)).alias(
        "borough"
    )
    reports = deduplicate_reports(crashes, borough, "date", "casualties")
    totals = aggregate_daily_totals(
        reports,
        ["borough"],
        first_year,
        row_count("crashes"),
        *sum_columns("casualties"),
    )
    span = DateSpan.of(totals)
    days = build_date_dimension(span, holidays, weather).filter(
        F.col("weather_condition") != UNKNOWN_WEATHER
    )
    return (
        fill_calendar(totals, "borough", "date", span.each_day())
        .join(days, "date")
        .withColumns(
            {
                "is_day_off": F.col("is_weekend") | F.col("is_holiday"),
                **month_partition_columns(),
            }
        )
    )


def _aggregate_by_stratum(borough_days: DataFrame) -> DataFrame:
    """Aggregate days and outcomes by stratum and condition, adding the borough's ``<outcome>_dispersion``.

    Dispersion is the pooled variance-to-mean ratio of days with the same stratum and condition. It is floored
    at 1, the value for independent (Poisson) crashes.
    """
    borough_window = Window.partitionBy("borough")
    stratum_stats = borough_days.groupBy(*_STRATUM, "weather_condition").agg(
        row_count("days"),
        *sum_columns(*_OUTCOMES),
        *[
            F.try_divide(F.var_samp(name), F.avg(name)).alias(f"{name}_dispersion")
            for name in _OUTCOMES
        ],
    )

    def pool_dispersion(outcome: str) -> Column:
        ratio = F.col(f"{outcome}_dispersion")
        dof = F.when(ratio.isNotNull(), F.col("days") - 1)
        weighted_mean = F.try_divide(
            F.sum(ratio * dof).over(borough_window), F.sum(dof).over(borough_window)
        )
        return F.greatest(weighted_mean, F.lit(1.0))

    return stratum_stats.withColumns(
        {f"{name}_dispersion": pool_dispersion(name) for name in _OUTCOMES}
    )


def _attribution_estimates(
    outcome: str, matched_days: Column, z: float
) -> list[Column]:
    observed = F.col(outcome)
    clear_total = F.col(f"clear.{outcome}")
    exposure = F.col("days") / F.col("clear.days")
    # Days with no clear day in their stratum are imputed with the mean excess of the matched days.
    scale_factor = F.try_divide(F.sum("days"), matched_days)
    excess = F.sum(observed - exposure * clear_total) * scale_factor
    variance = F.sum(
        (observed + exposure * exposure * clear_total) * F.col(f"{outcome}_dispersion")
    )
    margin = z * F.sqrt(F.greatest(variance, F.lit(1.0))) * scale_factor
    return [
        F.sum(observed).alias(outcome),
        excess.alias(f"attributable_{outcome}"),
        (excess - margin).alias(f"attributable_{outcome}_low"),
        (excess + margin).alias(f"attributable_{outcome}_high"),
    ]


def attributable_to_weather(
    crashes: DataFrame,
    holidays: DataFrame,
    weather: DataFrame,
    confidence: float = 0.95,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Return observed outcomes and their excess over clear weather by borough, year and bad-weather condition.

    Each estimate has a confidence interval from ``_low`` to ``_high``. ``matched_days`` counts the days that
    had clear days to compare with; if there are none, the estimates are null. Reports are deduplicated, and
    borough names are matched ignoring case and surrounding whitespace.
    """
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    is_clear = F.col("weather_condition") == "Clear"
    clear_baseline = F.max(F.when(is_clear, F.struct("days", *_OUTCOMES))).over(
        Window.partitionBy(*_STRATUM)
    )
    matched_days = F.sum(F.when(F.isnotnull("clear"), F.col("days")).otherwise(0))
    return (
        _aggregate_by_stratum(_borough_days(crashes, holidays, weather, first_year))
        .withColumn("clear", clear_baseline)
        .filter(~is_clear)
        .groupBy("borough", "year", "weather_condition")
        .agg(
            *sum_columns("days"),
            matched_days.alias("matched_days"),
            *[
                estimate
                for outcome in _OUTCOMES
                for estimate in _attribution_estimates(outcome, matched_days, z)
            ],
        )
    )
