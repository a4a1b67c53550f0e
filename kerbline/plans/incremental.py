"""A gold table partitioned by month, with incremental refreshes that rebuild only the affected months.

Each affected month is fully recomputed from its crashes, so refreshes are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.dates import month_partition_columns
from kerbline.operators.crashes import deduplicate_reports
from kerbline.operators.gold import build_daily_stats
from kerbline.operators.versions import VERSION_ORDER, get_latest_versions
from kerbline.schemas import AREA_DAY_KEYS, METRICS, MONTH_KEYS, gold_schema
from kerbline.sources.filesystem import PathLike
from kerbline.sources.readers import read_table
from kerbline.sources.scratch import frees_scratch, materialize
from kerbline.sources.writers import (
    Month,
    month_partition_filter,
    collect_distinct_months,
    replace_months,
    replace_table,
)

_VERSION_COLUMNS = (*VERSION_ORDER, *AREA_DAY_KEYS, *METRICS, *MONTH_KEYS)


def write_monthly_gold(gold: DataFrame, table: PathLike) -> None:
    """Overwrite the whole table with ``gold``, partitioned by year and month."""
    replace_table(gold.withColumns(month_partition_columns()), table, MONTH_KEYS)


def read_monthly_gold(spark: SparkSession, table: PathLike) -> DataFrame:
    """Read the table, returning only the columns in the gold schema."""
    return read_table(spark, table, gold_schema())


def write_published_reports(published: DataFrame, table: PathLike) -> DataFrame:
    """Deduplicate published reports, write gold's input columns by month, and return the stored table."""
    return replace_table(
        deduplicate_reports(published, *_VERSION_COLUMNS), table, MONTH_KEYS
    )


def _overwrite_month_partitions(
    gold: DataFrame, table: PathLike, months: set[Month]
) -> None:
    if months:
        replace_months(gold.withColumns(month_partition_columns()), table, months)


@frees_scratch
def refresh_amended_months(
    published: DataFrame,
    amended: DataFrame,
    holidays: DataFrame,
    weather: DataFrame,
    table: PathLike,
) -> set[Month]:
    """Rebuild and return the months that contain any version of an amended report.

    ``published`` comes from :func:`write_published_reports`, and ``amended`` holds all subsequent amendments.
    Only the latest version of each report is counted. Outside the affected months, only ids are read, and
    only from files whose id range overlaps that of the amendments.
    """
    amended = materialize(amended.select("collision_id", *_VERSION_COLUMNS))
    amended_ids = amended.select("collision_id")
    id_range = amended_ids.agg(F.min("collision_id"), F.max("collision_id")).first()
    originals = published.filter(F.col("collision_id").between(*id_range)).join(
        amended_ids, "collision_id", "left_semi"
    )
    months = collect_distinct_months(originals.unionByName(amended))
    # An undated report belongs to no month, but still takes precedence over an older amendment.
    latest = get_latest_versions(
        originals.filter(month_partition_filter(months) | F.isnull("year")).unionByName(
            amended
        )
    )
    unchanged = published.filter(month_partition_filter(months)).join(
        amended_ids, "collision_id", "left_anti"
    )
    _overwrite_month_partitions(
        build_daily_stats(unchanged.unionByName(latest), holidays, weather),
        table,
        months,
    )
    return months


def diff_weather(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the silver weather rows whose occurrence counts differ between two loads."""
    signed = before.withColumn("sign", F.lit(-1)).unionByName(
        after.withColumn("sign", F.lit(1))
    )
    return (
        signed.groupBy(*before.columns)
        .agg(F.sum("sign").alias("added"))
        .filter(F.col("added") != 0)
    )


def refresh_weather_months(
    collisions: DataFrame,
    holidays: DataFrame,
    old_weather: DataFrame,
    new_weather: DataFrame,
    table: PathLike,
) -> set[Month]:
    """Rebuild and return the months in which weather records were added, updated or deleted."""
    months = collect_distinct_months(diff_weather(old_weather, new_weather))
    _overwrite_month_partitions(
        build_daily_stats(
            collisions.filter(month_partition_filter(months)), holidays, new_weather
        ),
        table,
        months,
    )
    return months
