"""Detect level shifts (change points) in daily crash counts using binary segmentation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.columns import row_count, sum_columns
from kerbline.functions.dates import date_literal
from kerbline.operators.crashes import deduplicate_reports
from kerbline.operators.days import DateSpan, fill_calendar
from kerbline.sources.scratch import materialize


def _apply_best_split(series: DataFrame, min_days: int) -> DataFrame:
    """For each borough, apply the split that most reduces the squared error around segment means."""
    segment_window = Window.partitionBy("borough", "segment_start")
    days = F.count("*").over(segment_window)
    crashes = F.sum("crashes").over(segment_window)
    days_before = F.datediff("date", "segment_start").cast("bigint")
    days_after = days - days_before
    crashes_before = F.sum("crashes").over(segment_window.orderBy("date")) - F.col(
        "crashes"
    )
    # Use integer arithmetic until the last step, so a flat series has exactly zero gain and ties are preserved.
    contrast = (crashes_before * days - crashes * days_before).cast("double")
    is_valid_split = F.least(days_before, days_after) >= min_days
    gain = F.when(
        is_valid_split,
        contrast * contrast / ((days_before * days_after).cast("double") * days),
    )

    sort_key = F.when(F.col("gain") > 0, F.struct(-F.col("gain"), "date"))
    best_split = F.min_by(F.struct("segment_start", "date"), sort_key)
    in_new_segment = (F.col("segment_start") == F.col("cut.segment_start")) & (
        F.col("date") >= F.col("cut.date")
    )
    return (
        series.withColumn("gain", gain)
        .withColumn("cut", best_split.over(Window.partitionBy("borough")))
        .withColumn(
            "segment_start",
            F.when(in_new_segment, F.col("cut.date")).otherwise(F.col("segment_start")),
        )
        .drop("gain", "cut")
    )


def detect_level_shifts(
    crashes: DataFrame, max_splits: int = 3, min_days: int = 28, min_crashes: int = 100
) -> DataFrame:
    """Split each borough's daily series into segments with different mean levels.

    All boroughs are segmented in parallel, using window partitions with one row per calendar day. Boroughs
    with fewer than ``min_crashes`` are excluded.
    """
    daily = materialize(
        deduplicate_reports(crashes, "borough", "date")
        .groupBy("borough", "date")
        .agg(row_count("crashes"))
    )
    span = DateSpan.of(daily)
    eligible = (
        daily.groupBy("borough")
        .agg(F.sum("crashes").alias("total"))
        .filter(F.col("total") >= min_crashes)
    )
    series = fill_calendar(
        daily.join(eligible, "borough", "left_semi"), "borough", "date", span.each_day()
    )
    series = series.withColumn("segment_start", date_literal(span.first)).repartition(
        "borough"
    )
    for _ in range(max_splits):
        series = _apply_best_split(series, min_days)
    return series.groupBy("borough", "segment_start").agg(
        F.max("date").alias("segment_end"),
        *sum_columns("crashes"),
        F.avg("crashes").alias("mean_crashes")
    )
