"""Sessionization of crashes into bursts: consecutive crashes in one ZIP code that are at most an hour apart.

Spark's session windows need a watermark or must emit every session in every batch, and they send all rows of a
busy ZIP code to one task. Instead, this module stores bursts split at month boundaries. Each batch merges its
crashes into the bursts of the affected months, and the reader merges the few bursts near a boundary.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.columns import prevent_filter_pushdown, sum_columns
from kerbline.functions.dates import to_local_timestamp
from kerbline.operators.crashes import parse_dated_crashes
from kerbline.schemas import MONTH_KEYS
from kerbline.sources.readers import read_if_present
from kerbline.streaming.runtime import StreamJob, deduplicate_stream
from kerbline.streaming.sinks import maintain_monthly_table

MAX_GAP = datetime.timedelta(hours=1)

_BURSTS_SCHEMA = "zip_code string, burst_start timestamp_ntz, burst_end timestamp_ntz, crashes bigint, casualties bigint"


def _burst_aggregations() -> list[Column]:
    return [
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        *sum_columns("crashes", "casualties"),
    ]


def _merge_bursts(bursts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge bursts with the same ``keys`` that overlap or are at most ``MAX_GAP`` apart."""
    window_spec = Window.partitionBy(*keys).orderBy("burst_start")
    max_previous_end = F.max("burst_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.withColumn("is_break", F.col("burst_start") > max_previous_end + MAX_GAP)
        .withColumn("burst", F.count_if("is_break").over(window_spec))
        .groupBy(*keys, "burst")
        .agg(*_burst_aggregations())
        .drop("burst")
    )


def _update_bursts(stored: DataFrame, crashes: DataFrame) -> DataFrame:
    keys = ("zip_code", *MONTH_KEYS)
    # Crashes in the same clock hour always share a burst, so pre-aggregate to at most 744 rows per ZIP code and month.
    clock_hour = F.dayofmonth("burst_start") * 24 + F.hour("burst_start")
    hourly = (
        crashes.groupBy(*keys, clock_hour.alias("clock_hour"))
        .agg(*_burst_aggregations())
        .drop("clock_hour")
    )
    return _merge_bursts(stored.unionByName(hourly), keys)


def start_bursts(raw: DataFrame, job: StreamJob) -> StreamingQuery:
    """Maintain the bursts table. Reports are deduplicated, and a late report can extend a burst or merge two."""
    crashes = (
        parse_dated_crashes(raw.filter("zip_code IS NOT NULL"))
        .withColumn(
            "burst_start",
            prevent_filter_pushdown(to_local_timestamp("date", "crash_time")),
        )
        .filter("burst_start IS NOT NULL")
        .select("collision_id", "zip_code", "casualties", "burst_start")
    )
    single_crash_bursts = (
        deduplicate_stream(crashes)
        .drop("collision_id")
        .withColumns(
            {"burst_end": F.col("burst_start"), "crashes": F.lit(1).cast("bigint")}
        )
    )
    return maintain_monthly_table(
        single_crash_bursts, job, "burst_start", _update_bursts
    )


def read_bursts(spark: SparkSession, job: StreamJob, min_crashes: int = 3) -> DataFrame:
    """Read the bursts of at least ``min_crashes`` crashes that :func:`start_bursts` has detected so far."""
    stored = read_if_present(spark, job.path(), _BURSTS_SCHEMA)
    at_boundary = F.month(F.col("burst_start") - MAX_GAP) != F.month(
        F.col("burst_end") + MAX_GAP
    )
    bursts = stored.filter(~at_boundary).unionByName(
        _merge_bursts(stored.filter(at_boundary), ["zip_code"])
    )
    return bursts.filter(F.col("crashes") >= min_crashes)
