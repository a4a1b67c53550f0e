"""Crash publication delays, which indicate how complete the most recent figures are."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.columns import prevent_filter_pushdown, row_count
from kerbline.functions.dates import hours_between, to_local_timestamp, month_start
from kerbline.operators.crashes import deduplicate_reports

_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def delay_triangle(crashes: DataFrame) -> DataFrame:
    """Compute cumulative published crashes by crash month and reporting lag in calendar months."""
    lag_months = (
        (F.year("published_at") - F.year("date")) * 12
        + F.month("published_at")
        - F.month("date")
    )
    month_window = Window.partitionBy("month_start")
    running_total = F.sum("crashes").over(month_window.orderBy("lag_months"))
    return (
        deduplicate_reports(
            crashes,
            month_start("date").alias("month_start"),
            lag_months.alias("lag_months"),
        )
        .groupBy("month_start", "lag_months")
        .agg(row_count("crashes"))
        .withColumns(
            {
                "known_crashes": running_total,
                "known_share": running_total / F.sum("crashes").over(month_window),
            }
        )
    )


def delay_quantiles(crashes: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate the p50, p90 and p99 delay from crash to publication in hours, by borough and year.

    Each quantile is an observed delay with a relative rank error of at most ``1 / accuracy``.
    """
    delay = hours_between(
        to_local_timestamp("date", "crash_time"), F.col("published_at")
    )
    crashes_with_delay = crashes.withColumn(
        "hours", prevent_filter_pushdown(delay)
    ).filter("hours IS NOT NULL")
    estimates = F.percentile_approx("hours", list(_QUANTILES.values()), accuracy)
    quantiles = [estimates[index].alias(name) for index, name in enumerate(_QUANTILES)]
    return (
        deduplicate_reports(
            crashes_with_delay, "borough", F.year("date").alias("year"), "hours"
        )
        .groupBy("borough", "year")
        .agg(row_count("crashes"), *quantiles)
    )
