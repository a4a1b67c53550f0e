"""Holiday and weekend effects on crashes. ``days`` is the output of ``operators.days.build_daily_series``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import row_count
from kerbline.functions.labels import holiday_label, weekend_label
from kerbline.operators.reports import severity_rate
from kerbline.schemas import NO_HOLIDAY


def daily_severity_rate() -> Column:
    """Return an aggregate over daily rows for persons injured or killed per crash; null if there are no crashes."""
    return F.try_divide(
        F.sum(F.col("injured") + F.col("killed")), F.sum("crashes")
    ).alias("severity_rate")


def day_type_averages(days: DataFrame) -> DataFrame:
    """Compute daily averages by holiday, weekend and weather label, counting each day once per dimension."""
    labels = {
        "holiday": holiday_label(F.col("is_holiday")),
        "weekend": weekend_label(),
        "weather": F.col("weather_condition"),
    }
    return (
        days.withColumns(labels)
        .unpivot(["crashes", "injured", "killed"], list(labels), "dimension", "label")
        .groupBy("dimension", "label")
        .agg(
            row_count("days"),
            F.avg("crashes").alias("avg_crashes"),
            F.avg("injured").alias("avg_injured"),
            daily_severity_rate(),
        )
    )


def impact_tiers(gold: DataFrame) -> DataFrame:
    """Compute crashes per date and severity by borough and tier, using each gold row's highest impact flag."""
    tier = (
        F.when(F.col("high_impact_holiday"), "High")
        .when(F.col("partial_impact_holiday"), "Partial")
        .when(F.col("low_impact_holiday"), "Low")
        .when(F.col("holiday_name") == NO_HOLIDAY, "Regular Day")
        .otherwise("Unclassified")
    )
    date_count = F.count_distinct("date")
    total_accidents = F.sum("total_accidents")
    return gold.groupBy("borough", tier.alias("tier")).agg(
        date_count.alias("dates"),
        total_accidents.alias("total_accidents"),
        (total_accidents / date_count).alias("accidents_per_date"),
        severity_rate(),
    )


def holiday_lift(
    days: DataFrame, holidays: DataFrame, control_weeks: int = 4
) -> DataFrame:
    """Compute crash lift over control days for each named holiday, the day before and the day after.

    Control days are non-holidays on the same weekday up to ``control_weeks`` before and after,
    which controls for both day-of-week effects and seasonality.
    """
    control_offsets = [
        7 * week for week in range(-control_weeks, control_weeks + 1) if week
    ]
    baselines = (
        days.filter(~F.col("is_holiday"))
        .withColumn("shift", F.explode(F.lit(control_offsets)))
        .groupBy(F.date_add("date", "shift").alias("date"))
        .agg(row_count("control_days"), F.avg("crashes").alias("baseline"))
    )
    return (
        holidays.select(F.col("date").alias("holiday_date"), "holiday_name")
        .dropna()
        .distinct()
        .withColumn("offset_days", F.explode(F.lit([-1, 0, 1])))
        .withColumn("date", F.date_add("holiday_date", "offset_days"))
        .join(days.select("date", "crashes"), "date")
        .join(baselines, "date", "left")
        .select(
            "holiday_date",
            "holiday_name",
            "offset_days",
            "crashes",
            F.zeroifnull("control_days").cast("int").alias("control_days"),
            "baseline",
            F.try_divide("crashes", "baseline").alias("lift"),
        )
    )
