"""Borough profiles. Crashes are pre-aggregated, so window partition sizes do not grow with crash volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.columns import row_count, sum_columns
from kerbline.functions.dates import hour_of_day, month_start
from kerbline.functions.geo import has_valid_coordinates
from kerbline.functions.numbers import count_or_zero
from kerbline.operators.crashes import deduplicate_reports
from kerbline.operators.days import DateSpan, fill_calendar
from kerbline.sources.scratch import materialize

# Maps each road user type to its spelling in the casualty count column names.
_ROAD_USERS = {
    "pedestrian": "pedestrians",
    "cyclist": "cyclist",
    "motorist": "motorist",
}


def road_user_casualties(crashes: DataFrame) -> DataFrame:
    """Compute injuries, deaths, casualty share and fatality rate by borough, year and road user type."""
    casualty_aggs = [
        F.struct(
            F.sum(count_or_zero(f"number_of_{stem}_injured")).alias("injured"),
            F.sum(count_or_zero(f"number_of_{stem}_killed")).alias("killed"),
        ).alias(road_user)
        for road_user, stem in _ROAD_USERS.items()
    ]
    casualties = F.col("injured") + F.col("killed")
    total_casualties = F.sum(casualties).over(Window.partitionBy("borough", "year"))
    return (
        crashes.groupBy("borough", F.year("date").alias("year"))
        .agg(*casualty_aggs)
        .unpivot(["borough", "year"], list(_ROAD_USERS), "road_user", "sums")
        .select("borough", "year", "road_user", "sums.*")
        .withColumn("casualty_share", F.try_divide(casualties, total_casualties))
        .withColumn("fatality_rate", F.try_divide("killed", casualties))
    )


def hour_weekday_profile(crashes: DataFrame) -> DataFrame:
    """Aggregate crashes and severity by borough, weekday (Monday is 1) and hour (null for invalid times)."""
    crash_count = F.col("crashes")
    return (
        crashes.withColumns(
            {"weekday": F.weekday("date") + 1, "hour": hour_of_day("crash_time")}
        )
        .groupBy("borough", "weekday", "hour")
        .agg(row_count("crashes"), *sum_columns("casualties"))
        .withColumn("severity_rate", F.col("casualties") / crash_count)
        .withColumn(
            "share",
            crash_count / F.sum(crash_count).over(Window.partitionBy("borough")),
        )
    )


def year_over_year(crashes: DataFrame) -> DataFrame:
    """Compute monthly crashes per borough, with year-over-year growth and year-to-date totals."""
    monthly = materialize(
        crashes.groupBy("borough", month_start("date").alias("month_start")).agg(
            row_count("crashes"), *sum_columns("killed")
        )
    )
    months = DateSpan.of(monthly, "month_start").each_month()
    prior_year = F.lag("crashes", 12).over(
        Window.partitionBy("borough").orderBy("month_start")
    )
    ytd_window = Window.partitionBy("borough", F.year("month_start")).orderBy(
        "month_start"
    )
    return fill_calendar(monthly, "borough", "month_start", months).select(
        "borough",
        "month_start",
        "crashes",
        prior_year.alias("prior_year_crashes"),
        F.try_divide("crashes", prior_year).alias("growth_ratio"),
        F.sum("crashes").over(ytd_window).alias("ytd_crashes"),
        F.sum("killed").over(ytd_window).alias("ytd_killed"),
    )


def estimate_distinct_locations(crashes: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Count geolocated crashes and estimate distinct locations per borough, by year and across all years.

    Yearly HyperLogLog sketches are merged into the total row, which has a null year. With ``lg_config_k=14``,
    a sketch uses at most 16 kB and has a standard error below one percent.
    """
    location_hash = F.xxhash64("latitude", "longitude").alias("site")
    return (
        deduplicate_reports(
            crashes.filter(has_valid_coordinates()),
            "borough",
            F.year("date").alias("year"),
            location_hash,
        )
        .groupBy("borough", "year")
        .agg(
            row_count("crashes"), F.hll_sketch_agg("site", lg_config_k).alias("sketch")
        )
        .groupingSets([["borough", "year"], ["borough"]], "borough", "year")
        .agg(
            *sum_columns("crashes"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sites"),
        )
    )
