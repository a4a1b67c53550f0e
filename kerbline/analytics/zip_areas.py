"""Trends and rankings by ZIP code.

Crashes are pre-aggregated by ZIP code and date, so each window partition has at most one row per
calendar day regardless of crash volume.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbline.functions.columns import row_count, sum_columns
from kerbline.functions.dates import date_literal
from kerbline.functions.numbers import exact_square
from kerbline.operators.crashes import deduplicate_reports
from kerbline.operators.days import DateSpan
from kerbline.schemas import UNKNOWN_BOROUGH
from kerbline.sources.scratch import materialize


def _day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    return (
        Window.partitionBy("zip_code")
        .orderBy("day_number")
        .rangeBetween(start_offset, end_offset)
    )


def rolling_totals(crashes: DataFrame) -> DataFrame:
    """Compute trailing 7- and 28-calendar-day totals for each ZIP code and date with a crash."""
    return (
        crashes.filter("zip_code IS NOT NULL")
        .groupBy("zip_code", "date")
        .agg(row_count("crashes"), *sum_columns("injured"))
        .withColumn("day_number", F.unix_date("date"))
        .select(
            "zip_code",
            "date",
            "crashes",
            F.sum("crashes").over(_day_range_window(-6, 0)).alias("crashes_7d"),
            F.sum("crashes").over(_day_range_window(-27, 0)).alias("crashes_28d"),
            F.sum("injured").over(_day_range_window(-27, 0)).alias("injured_28d"),
        )
    )


def top_zips(crashes: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top ZIP codes by casualties per known borough and year. Break ties by crashes, then ZIP."""
    rank_order = F.desc("casualties"), F.desc("crashes"), "zip_code"
    rank = F.row_number().over(
        Window.partitionBy("borough", "year").orderBy(*rank_order)
    )
    return (
        crashes.filter((F.col("borough") != UNKNOWN_BOROUGH) & F.isnotnull("zip_code"))
        .groupBy("borough", F.year("date").alias("year"), "zip_code")
        .agg(row_count("crashes"), *sum_columns("casualties"))
        .select(
            "borough", "year", rank.alias("rank"), "zip_code", "crashes", "casualties"
        )
        .filter(F.col("rank") <= top_n)
    )


def spike_days(
    crashes: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 4,
    min_crashes: int = 5,
) -> DataFrame:
    """Find days when a ZIP code's crash count is over ``z_threshold`` standard deviations above baseline.

    The baseline covers the preceding ``baseline_days``, including days with no crashes. Dates without a
    full baseline are skipped. The comparison uses integer arithmetic to avoid rounding errors.
    """
    daily_counts = materialize(
        deduplicate_reports(crashes.filter("zip_code IS NOT NULL"), "zip_code", "date")
        .groupBy("zip_code", "date")
        .agg(row_count("crashes"))
    )
    baseline_window = _day_range_window(-baseline_days, -1)
    crash_count = F.col("crashes")
    baseline_total = F.col("total")
    # The excess over the mean is scaled by baseline_days, and the variance by baseline_days squared.
    scaled_excess = crash_count * baseline_days - baseline_total
    scaled_variance = F.col("squares") * baseline_days - exact_square(baseline_total)
    return (
        daily_counts.withColumn(
            "day_number",
            F.datediff("date", date_literal(DateSpan.of(daily_counts).first)),
        )
        .withColumns(
            {
                "total": F.zeroifnull(F.sum(crash_count).over(baseline_window)),
                "squares": F.zeroifnull(
                    F.sum(exact_square(crash_count)).over(baseline_window)
                ),
            }
        )
        .filter((F.col("day_number") >= baseline_days) & (crash_count >= min_crashes))
        .filter(
            (scaled_excess > 0)
            & (exact_square(scaled_excess) > scaled_variance * z_threshold**2)
        )
        .select(
            "zip_code",
            "date",
            "crashes",
            (baseline_total / baseline_days).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
        )
    )


def fatality_free_streaks(crashes: DataFrame) -> DataFrame:
    """Compute each ZIP code's longest and current fatality-free streak over the dataset's date range."""
    # Per ZIP code: one row per date with a fatality, plus one with a null fatal_day for non-fatal crashes.
    fatal_day_groups = materialize(
        crashes.groupBy(
            "zip_code", F.when(F.col("killed") > 0, F.col("date")).alias("fatal_day")
        ).agg(F.min("date").alias("first"), F.max("date").alias("last"))
    )
    min_date, max_date = map(
        date_literal, fatal_day_groups.agg(F.min("first"), F.max("last")).first()
    )
    # A streak ends on a fatality date or, if ongoing, on the day after max_date.
    streak_ends = (
        fatal_day_groups.select(
            "zip_code",
            F.explode(F.array("fatal_day", F.date_add(max_date, 1))).alias("end"),
        )
        .dropna()
        .distinct()
    )
    previous_end = F.lag("end").over(Window.partitionBy("zip_code").orderBy("end"))
    days = F.col("days")
    return (
        streak_ends.withColumn(
            "start", F.coalesce(F.date_add(previous_end, 1), min_date)
        )
        .withColumn("days", F.datediff("end", "start"))
        .groupBy("zip_code")
        .agg(
            (F.count("*") - 1).alias("fatal_days"),
            F.max(days).alias("longest_days"),
            F.min_by(F.when(days > 0, F.col("start")), F.struct(-days, "start")).alias(
                "longest_start"
            ),
            F.max_by(days, "end").alias("current_days"),
        )
    )
