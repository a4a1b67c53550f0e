"""Streaming jobs, each run until all available input files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.dataset import Dataset
from kerbline.schemas import RAW_COLLISIONS, RAW_UPDATES
from kerbline.sources.scratch import create_scratch_folder
from kerbline.streaming import aggregates, amendments, bursts, ingest
from kerbline.streaming.runtime import StreamJob, read_parquet_stream


def _read_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, Dataset(spark, data_dir).path("collisions_raw"), RAW_COLLISIONS
    )


def _read_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, Dataset(spark, data_dir).path("collision_updates"), RAW_UPDATES
    )


def stream_silver_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming reports into silver and quarantine those without a valid date."""
    job = StreamJob(create_scratch_folder(spark))
    ingest.start_silver(_read_report_stream(spark, data_dir), job).awaitTermination()
    return ingest.read_silver(spark, job)


def stream_dedup_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming reports so that each is emitted exactly once."""
    job = StreamJob(create_scratch_folder(spark))
    ingest.start_unique_reports(
        _read_report_stream(spark, data_dir), job
    ).awaitTermination()
    return ingest.read_unique_reports(spark, job)


def stream_gold_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the gold table incrementally as reports arrive."""
    data = Dataset(spark, data_dir)
    job = StreamJob(create_scratch_folder(spark))
    aggregates.start_gold(
        _read_report_stream(spark, data_dir), data.holidays(), data.weather(), job
    ).awaitTermination()
    return aggregates.read_gold(spark, job)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports that lack a date, lack a location or arrive late, by publication date."""
    job = StreamJob(create_scratch_folder(spark))
    aggregates.start_feed_health(
        _read_report_stream(spark, data_dir), job
    ).awaitTermination()
    return aggregates.read_feed_health(spark, job)


def stream_borough_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes per borough in three-hour sliding windows with a one-hour slide."""
    job = StreamJob(create_scratch_folder(spark))
    aggregates.start_borough_windows(
        _read_report_stream(spark, data_dir), job
    ).awaitTermination()
    return aggregates.read_borough_windows(spark, job)


def stream_crash_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more crashes in one ZIP code, each within an hour of the previous one."""
    job = StreamJob(create_scratch_folder(spark))
    bursts.start_bursts(_read_report_stream(spark, data_dir), job).awaitTermination()
    return bursts.read_bursts(spark, job)


def stream_amended_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly borough totals as amendments arrive."""
    raw_df = Dataset(spark, data_dir).raw()
    job = StreamJob(create_scratch_folder(spark))
    amendments.start_amended_totals(
        raw_df, _read_update_stream(spark, data_dir), job
    ).awaitTermination()
    return amendments.read_amended_totals(spark, job)


def stream_severity_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on reports whose injury or death counts increase within 30 days of publication."""
    report_stream = _read_report_stream(spark, data_dir)
    job = StreamJob(create_scratch_folder(spark))
    amendments.start_severity_upgrades(
        report_stream, _read_update_stream(spark, data_dir), job
    ).awaitTermination()
    return amendments.read_severity_upgrades(spark, job)
