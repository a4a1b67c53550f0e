"""Streaming jobs that process amendments to crash reports.

Both jobs look up earlier versions in Parquet tables instead of keeping every report in Spark's state store.
A stateful operator would send all amendments for one report to a single task, whereas a batch join can be split.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.columns import sum_columns
from kerbline.functions.dates import month_start
from kerbline.operators.crashes import deduplicate_reports
from kerbline.operators.versions import (
    MONTHLY_FIGURES,
    VERSION_ORDER,
    to_amended_versions,
    get_latest_versions,
    to_published_versions,
)
from kerbline.plans import current
from kerbline.schemas import INJURED, KILLED
from kerbline.sources.readers import read_if_present
from kerbline.sources.scratch import frees_scratch, materialize, staged
from kerbline.streaming.runtime import StreamJob
from kerbline.streaming.sinks import BatchLog

UPGRADE_PERIOD = datetime.timedelta(days=30)

_TOTALS_SCHEMA = (
    "month_start date, borough string, crashes bigint, injured bigint, killed bigint"
)
_ALERTS_SCHEMA = (
    "update_id bigint, collision_id bigint, updated_at timestamp_ntz, "
    "added_injured bigint, added_killed bigint"
)

# Batch ID for the initial load of published reports, which precedes all amendment batches.
_INITIAL_BATCH_ID = -1


def _signed_contributions(versions: DataFrame, sign: int = 1) -> DataFrame:
    """Aggregate versions into deltas per month and borough. A negative ``sign`` produces retractions."""
    return (
        versions.filter("date IS NOT NULL")
        .groupBy(month_start("date").alias("month_start"), "borough")
        .agg(
            (sign * F.count("*")).alias("crashes"),
            (sign * F.sum(INJURED)).alias("injured"),
            (sign * F.sum(KILLED)).alias("killed"),
        )
    )


def start_amended_totals(
    raw: DataFrame, updates: DataFrame, job: StreamJob
) -> StreamingQuery:
    """Maintain crash, injury and fatality totals per month and borough from a stream of amendments.

    ``raw`` is the table of published reports and is only read on the first start. Each batch looks up its
    reports in the current-version table, scanning only their ID ranges. It adds newer versions to the
    previous batch's totals and retracts the versions they supersede, so stale or duplicate amendments
    have no effect. Totals are written before the versions are committed, which makes replays idempotent.
    """
    spark = updates.sparkSession
    reports_path = job.path("reports")
    totals_log = BatchLog(spark, job.path("balances"), _TOTALS_SCHEMA)

    @frees_scratch
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(get_latest_versions(batch_df), read_by=spark) as incoming:
            changes = materialize(current.filter_newer_versions(incoming, reports_path))
        if not totals_log.has(batch_id):
            deltas = _signed_contributions(changes).union(
                _signed_contributions(changes.select("held.*"), -1)
            )
            grouped = (
                totals_log.read_batch(batch_id - 1)
                .union(deltas)
                .groupBy("month_start", "borough")
            )
            totals_log.write(
                grouped.agg(*sum_columns(*MONTHLY_FIGURES)).filter("crashes > 0"),
                batch_id,
            )
        current.commit_versions(changes, reports_path)

    if not totals_log.has(_INITIAL_BATCH_ID):
        current.initialize_current_table(raw, reports_path)
        totals_log.write(
            _signed_contributions(current.read_current(spark, reports_path)),
            _INITIAL_BATCH_ID,
        )
    return job.start(
        spark, to_amended_versions(updates).writeStream.foreachBatch(process_batch)
    )


def read_amended_totals(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Read the latest totals committed by :func:`start_amended_totals`."""
    return BatchLog(spark, job.path("balances"), _TOTALS_SCHEMA).read_last()


def _find_severity_upgrades(
    versions: DataFrame, period: datetime.timedelta
) -> DataFrame:
    """Return the amendments that add injuries or deaths to the published report within ``period`` of publication."""
    distinct_versions = versions.drop("batch").distinct()
    reports = distinct_versions.filter("update_id IS NULL").alias("report")
    updates = distinct_versions.filter("update_id IS NOT NULL").alias("update")
    published_at = F.col("report.version_at")
    updated_at = F.col("update.version_at")

    def delta(col_name: str) -> Column:
        return F.col(f"update.{col_name}").cast("bigint") - F.col(f"report.{col_name}")

    return (
        updates.join(reports, "collision_id")
        .filter(updated_at.between(published_at, published_at + period))
        .filter(F.greatest(delta(INJURED), delta(KILLED)) > 0)
        .select(
            "update.update_id",
            "collision_id",
            updated_at.alias("updated_at"),
            delta(INJURED).alias("added_injured"),
            delta(KILLED).alias("added_killed"),
        )
    )


def start_severity_upgrades(
    raw: DataFrame,
    updates: DataFrame,
    job: StreamJob,
    period: datetime.timedelta = UPGRADE_PERIOD,
) -> StreamingQuery:
    """Emit one alert for each amendment that adds injuries or deaths within ``period`` of publication.

    Both inputs are streams, and either side of the join may arrive first. Each batch looks back only
    ``period`` before its oldest row, so older log files are skipped using their Parquet statistics.
    """
    spark = updates.sparkSession
    version_stream = (
        to_published_versions(raw)
        .unionByName(to_amended_versions(updates))
        .filter("NOT is_deleted")
        .select("collision_id", *VERSION_ORDER, INJURED, KILLED)
    )
    version_log = BatchLog(spark, job.path("versions"), version_stream.schema.toDDL())
    alert_log = BatchLog(spark, job.path(), _ALERTS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version_log.write(batch_df.distinct(), batch_id)
        all_versions = version_log.read()
        is_prior_batch = F.col("batch") < batch_id
        incoming = all_versions.filter(F.col("batch") == batch_id)
        min_version_at = incoming.agg(F.min("version_at").cast("string")).first()[0]
        cutoff = F.lit(min_version_at).cast("timestamp_ntz") - period
        recent = all_versions.filter(is_prior_batch & (F.col("version_at") >= cutoff))
        related = recent.join(
            deduplicate_reports(incoming), "collision_id", "left_semi"
        ).unionByName(incoming)
        prior_alerts = alert_log.read().filter(
            is_prior_batch & (F.col("updated_at") >= cutoff)
        )
        alert_log.write(
            _find_severity_upgrades(related, period).join(
                prior_alerts, "update_id", "left_anti"
            ),
            batch_id,
        )

    return job.start(spark, version_stream.writeStream.foreachBatch(process_batch))


def read_severity_upgrades(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Read the alerts emitted by :func:`start_severity_upgrades`."""
    return read_if_present(spark, job.path(), _ALERTS_SCHEMA)
