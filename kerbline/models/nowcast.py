"""Monthly crash counts adjusted for reporting delay.

This is the chain-ladder method of claims reserving, applied by day. Development factors for each age are
estimated from older crash dates and applied to more recent ones.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.columns import row_count, sum_columns
from kerbline.functions.dates import date_literal, month_start
from kerbline.operators.crashes import deduplicate_reports
from kerbline.operators.days import DateSpan
from kerbline.sources.scratch import materialize


def _compute_development_factors(known_counts: DataFrame) -> DataFrame:
    """Return the cumulative (age-to-ultimate) development factor for each ``age`` in days."""
    # A report is observed from its publication lag up to the current age of its crash date.
    observation_starts = known_counts.selectExpr(
        "lag AS age", "crashes AS appeared", "0 AS watched_until"
    )
    observation_ends = known_counts.selectExpr("age", "0", "crashes")
    # The unpartitioned window is safe: it holds at most one row per calendar day.
    oldest_first = Window.orderBy(F.desc("age"))
    prior_count = F.sum(F.col("watched_until") - F.col("appeared")).over(oldest_first)
    remaining_log_growth = F.sum("log_step").over(
        oldest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        observation_starts.union(observation_ends)
        .groupBy("age")
        .agg(*sum_columns("appeared", "watched_until"))
        .withColumn("log_step", F.log1p(F.try_divide("appeared", prior_count)))
        .select("age", F.exp(F.zeroifnull(remaining_log_growth)).alias("growth"))
    )


def nowcast_months(crashes: DataFrame, as_of: datetime.date | None = None) -> DataFrame:
    """Return each month's crash count known on ``as_of`` and its expected final count.

    ``as_of`` defaults to the latest publication date, so every report is included. Pass an earlier date to
    backtest. A crash dated after its own publication counts as known, but is neither scaled up nor used to
    estimate the development factors.
    """
    published = F.col("published_at").cast("date").alias("published")
    reports = deduplicate_reports(crashes, "date", published)
    counts = materialize(reports.groupBy("date", "published").agg(row_count("crashes")))
    cutoff = date_literal(as_of or DateSpan.of(counts, "published").last)
    lag = F.datediff("published", "date")
    known_counts = counts.filter(F.col("published") <= cutoff).withColumns(
        {"lag": lag, "age": F.when(lag >= 0, F.datediff(cutoff, "date"))}
    )
    return (
        known_counts.join(
            _compute_development_factors(known_counts.filter("lag >= 0")), "age", "left"
        )
        .fillna(1.0, ["growth"])
        .groupBy(month_start("date").alias("month_start"))
        .agg(
            F.sum("crashes").alias("known_crashes"),
            F.sum(F.col("crashes") * F.col("growth")).alias("expected_crashes"),
        )
        .withColumn("known_share", F.col("known_crashes") / F.col("expected_crashes"))
    )
