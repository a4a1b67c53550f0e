"""Streaming aggregations that maintain tables of running totals.

The totals are held in Spark's state store. Each micro-batch emits the changed totals, which are then upserted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.columns import prevent_filter_pushdown, row_count, sum_columns
from kerbline.functions.dates import to_local_timestamp, us_date
from kerbline.operators.crashes import parse_dated_crashes
from kerbline.operators.gold import aggregate_area_totals, enrich_area_totals
from kerbline.operators.silver import clean_collisions
from kerbline.schemas import AREA_DAY_KEYS, gold_schema
from kerbline.sources.readers import read_if_present
from kerbline.sources.scratch import materialize
from kerbline.streaming.runtime import StreamJob
from kerbline.streaming.sinks import maintain_monthly_table, upsert_on

_FEED_HEALTH_SCHEMA = (
    "published_on date, row_count bigint, undated_rows bigint, unplaced_rows bigint, late_rows bigint, "
    "status string"
)
_BOROUGH_WINDOWS_SCHEMA = "borough string, window_start timestamp_ntz, window_end timestamp_ntz, crashes bigint, casualties bigint"


def start_gold(
    raw: DataFrame, holidays: DataFrame, weather: DataFrame, job: StreamJob
) -> StreamingQuery:
    """Maintain the gold table incrementally. A late report updates the rows for its crash date, however old.

    The silver lookup tables are snapshotted when the query starts. They are not part of the streaming state,
    which holds only the totals per day and area.
    """
    totals = aggregate_area_totals(clean_collisions(raw, on_invalid="drop"))
    enriched_totals = enrich_area_totals(
        totals, materialize(holidays), materialize(weather)
    )
    return maintain_monthly_table(
        enriched_totals, job, "date", upsert_on(AREA_DAY_KEYS)
    )


def read_gold(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Read the table maintained by :func:`start_gold`."""
    return read_if_present(spark, job.path(), gold_schema())


def start_feed_health(
    raw: DataFrame, job: StreamJob, late_after_days: int = 30
) -> StreamingQuery:
    """Count undated, missing-borough and late rows per publication date. Undated rows set the status to ``warn``."""
    undated_count = F.count_if(F.isnull("date"))
    health_metrics = (
        raw.withColumns(
            {
                "published_on": F.col("published_at").cast("date"),
                "date": us_date("crash_date"),
            }
        )
        .groupBy("published_on")
        .agg(
            row_count("row_count"),
            undated_count.alias("undated_rows"),
            F.count_if(F.isnull("borough")).alias("unplaced_rows"),
            F.count_if(F.datediff("published_on", "date") > late_after_days).alias(
                "late_rows"
            ),
            F.when(undated_count > 0, "warn").otherwise("ok").alias("status"),
        )
    )
    return maintain_monthly_table(
        health_metrics, job, "published_on", upsert_on(["published_on"])
    )


def read_feed_health(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Read the table maintained by :func:`start_feed_health`."""
    return read_if_present(spark, job.path(), _FEED_HEALTH_SCHEMA)


def start_borough_windows(
    raw: DataFrame,
    job: StreamJob,
    window_duration: str = "3 hours",
    slide_duration: str = "1 hour",
) -> StreamingQuery:
    """Count crashes and casualties per borough over sliding windows of crash time."""
    windows = (
        parse_dated_crashes(raw)
        .withColumn(
            "moment", prevent_filter_pushdown(to_local_timestamp("date", "crash_time"))
        )
        .groupBy("borough", F.window("moment", window_duration, slide_duration))
        .agg(row_count("crashes"), *sum_columns("casualties"))
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .drop("window")
    )
    return maintain_monthly_table(
        windows, job, "window_start", upsert_on(["borough", "window_start"])
    )


def read_borough_windows(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Read the table maintained by :func:`start_borough_windows`."""
    return read_if_present(spark, job.path(), _BOROUGH_WINDOWS_SCHEMA)
