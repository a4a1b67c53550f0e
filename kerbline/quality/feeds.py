"""Source feed monitoring: export schema drift, amendment types and temperature outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import row_count
from kerbline.schemas import COLLISION_FIELDS, export_header
from kerbline.sources.exports import with_header
from kerbline.sources.scratch import materialize

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def summarize_export_layouts(download_attempts: DataFrame) -> DataFrame:
    """Summarize complete exports by column set: download count, fetch times and missing required columns.

    Column order is ignored because exports are read by header name.
    """
    required_columns = F.lit(sorted(map(export_header, COLLISION_FIELDS)))
    return (
        with_header(download_attempts)
        .groupBy(
            F.sort_array(F.array_distinct(F.coalesce("header", F.array()))).alias(
                "columns"
            )
        )
        .agg(
            row_count("downloads"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .withColumn("missing_columns", F.array_except(required_columns, "columns"))
    )


def _classify_amendment() -> Column:
    def has_changed(name: str) -> Column:
        return ~F.equal_null(name, f"previous.{name}")

    return (
        F.when(F.col("is_deleted"), "withdrawn")
        .when(F.isnull("previous"), "first_version")
        .when(F.col("previous.is_deleted"), "revived")
        .when(has_changed("date"), "date_moved")
        .when(has_changed("borough"), "borough_moved")
        .when(has_changed("injured") | has_changed("killed"), "casualties_changed")
        .otherwise("no_reported_figure")
    )


def summarize_amendments(history: DataFrame) -> DataFrame:
    """Count amendments by month and kind, with the net change in injuries and deaths from the prior version.

    ``history`` comes from ``build_version_history``. An amendment that changes several fields is counted
    under the first matching kind.
    """
    previous_versions = history.filter("valid_to IS NOT NULL").select(
        "collision_id",
        (F.col("version_no") + 1).alias("version_no"),
        F.struct("is_deleted", "date", "borough", "injured", "killed").alias(
            "previous"
        ),
    )
    casualty_deltas = [
        F.sum(
            F.zeroifnull(name).cast("bigint") - F.zeroifnull(f"previous.{name}")
        ).alias(f"added_{name}")
        for name in ("injured", "killed")
    ]
    month = F.trunc(F.col("valid_from").cast("date"), "month")
    return (
        history.filter("update_id IS NOT NULL")
        .join(previous_versions, ["collision_id", "version_no"], "left")
        .groupBy(month.alias("month_start"), _classify_amendment().alias("kind"))
        .agg(row_count("amendments"), *casualty_deltas)
    )


def find_temperature_outliers(
    stations: DataFrame,
    z_threshold: float = 3,
    min_deviation_c: float = 2,
    min_stations: int = 5,
) -> DataFrame:
    """Return readings whose maximum temperature is an outlier relative to that day's median across stations.

    An outlier deviates by more than both ``min_deviation_c`` and ``z_threshold`` robust standard deviations,
    estimated from the day's interquartile range. Readings are in tenths of a degree, so exact quartiles need
    only a few hundred counters per day regardless of the number of stations.

    Outliers have ``verdict`` set to ``outlier``. Days with fewer than ``min_stations`` readings cannot be
    evaluated, so all their readings are returned as ``not_judged``.
    """
    readings = materialize(stations.select("station", "date", "temp_max_c").dropna())
    temp_tenths = F.rint(F.col("temp_max_c") * 10)
    quartiles = F.percentile(temp_tenths, [0.25, 0.5, 0.75]).alias("quartiles")
    daily_stats = readings.groupBy("date").agg(row_count("stations"), quartiles)
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    threshold = F.greatest(
        (q3 - q1) * (z_threshold / _IQR_PER_STDDEV), F.lit(min_deviation_c * 10)
    )
    is_outlier = F.abs(temp_tenths - median) > threshold
    verdict = F.when(F.col("stations") < min_stations, "not_judged").when(
        is_outlier, "outlier"
    )
    return (
        readings.join(daily_stats, "date")
        .withColumns({"network_median_c": median / 10, "verdict": verdict})
        .filter("verdict IS NOT NULL")
        .select(
            "station", "date", "temp_max_c", "network_median_c", "stations", "verdict"
        )
    )
