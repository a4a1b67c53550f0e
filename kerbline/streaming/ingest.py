"""Streaming ingestion jobs that clean crash reports into silver or deduplicate them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kerbline.operators.crashes import parse_raw_reports
from kerbline.operators.silver import clean_collisions
from kerbline.plans.quarantine import ACCEPTED
from kerbline.schemas import MONTH_KEYS, RAW_COLLISIONS, SILVER_COLLISIONS
from kerbline.sources.readers import read_if_present
from kerbline.streaming.runtime import StreamJob, deduplicate_stream
from kerbline.streaming.sinks import BatchLog

_UNIQUE_REPORTS_SCHEMA = (
    "collision_id bigint, published_at timestamp_ntz, date date, borough string, zip_code string, "
    "injured int, killed int"
)


def start_silver(raw: DataFrame, job: StreamJob) -> StreamingQuery:
    """Append rows with a valid date to silver, partitioned by year and month, and quarantine the rest.

    Silver and the quarantine are partitions of one output, so a single commit covers both and keeps them
    consistent. Duplicates are preserved. Reports arrive roughly in time order, so each task writes to few
    month partitions and no shuffle is needed.
    """
    with_raw_struct = raw.withColumn("raw", F.struct("*"))
    cleaned = clean_collisions(
        with_raw_struct, on_invalid="keep", keep=["collision_id", "raw"]
    )
    reason = F.when(F.isnull("crash_date"), "missing_date").otherwise("invalid_date")
    is_rejected = F.isnull("date")
    classified = cleaned.withColumns(
        {
            "outcome": F.when(is_rejected, reason).otherwise(ACCEPTED),
            "raw": F.when(is_rejected, F.col("raw")),
        }
    )
    writer = classified.writeStream.format("parquet").option("path", job.path())
    return job.start(raw.sparkSession, writer.partitionBy("outcome", *MONTH_KEYS))


def read_silver(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Read the rows accepted by :func:`start_silver`."""
    df = read_if_present(
        spark, job.path(), f"collision_id bigint, {SILVER_COLLISIONS}, outcome string"
    )
    return df.filter(F.col("outcome") == ACCEPTED).drop("outcome")


def read_quarantine(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Read the raw rows quarantined by :func:`start_silver`, each with its rejection ``reason``."""
    schema = f"raw struct<{RAW_COLLISIONS}>, outcome string, year int, month int"
    df = read_if_present(spark, job.path(), schema)
    return df.filter(F.col("outcome") != ACCEPTED).selectExpr(
        "raw.*", "outcome AS reason"
    )


def start_unique_reports(raw: DataFrame, job: StreamJob) -> StreamingQuery:
    """Append each report exactly once, including undated ones, however late its duplicates arrive."""
    reports = parse_raw_reports(raw).to(StructType.fromDDL(_UNIQUE_REPORTS_SCHEMA))
    sink = BatchLog(raw.sparkSession, job.path(), _UNIQUE_REPORTS_SCHEMA)
    writer = (
        deduplicate_stream(reports)
        .writeStream.outputMode("update")
        .foreachBatch(sink.write)
    )
    return job.start(raw.sparkSession, writer)


def read_unique_reports(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Read the deduplicated reports written by :func:`start_unique_reports`."""
    return read_if_present(spark, job.path(), _UNIQUE_REPORTS_SCHEMA)
