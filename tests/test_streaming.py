"""Tests that streaming results match batch results regardless of micro-batch boundaries or failures."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from kerbline.dataset import Dataset
from kerbline.schemas import RAW_COLLISIONS, RAW_UPDATES
from kerbline.sources import writers
from kerbline.streaming import aggregates, amendments, bursts, ingest, sinks
from kerbline.streaming.runtime import StreamJob, read_parquet_stream
from tests.awkward_tables import write_edge_case_tables
from tests.builders import crash, parse_timestamp, write_table
from tests.comparison import assert_rows

NUM_CHUNKS = 3


class FileStreamFeeder:
    """Write the edge-case tables to streaming source directories one chunk at a time."""

    def __init__(self, spark, folder):
        write_edge_case_tables(folder / "tables", seed=2)
        self.folder = folder
        self.data = Dataset(spark, folder / "tables")
        self.reports = self._stream("collisions_raw", RAW_COLLISIONS)
        self.updates = self._stream("collision_updates", RAW_UPDATES)

    def _stream(self, name, schema):
        (self.folder / name).mkdir()
        return read_parquet_stream(self.data.spark, self.folder / name, schema)

    def deliver(self, chunk_id):
        for name in ("collisions_raw", "collision_updates"):
            rows = pq.read_table(self.data.path(name))
            pq.write_table(
                rows.take(list(range(chunk_id, len(rows), NUM_CHUNKS))),
                self.folder / name / f"{chunk_id}.parquet",
            )


STREAMS = {
    "stream_dedup_collisions": (
        lambda feeder, job: ingest.start_unique_reports(feeder.reports, job),
        ingest.read_unique_reports,
    ),
    "stream_gold_daily_stats": (
        lambda feeder, job: aggregates.start_gold(
            feeder.reports, feeder.data.holidays(), feeder.data.weather(), job
        ),
        aggregates.read_gold,
    ),
    "stream_feed_health": (
        lambda feeder, job: aggregates.start_feed_health(feeder.reports, job),
        aggregates.read_feed_health,
    ),
    "stream_borough_windows": (
        lambda feeder, job: aggregates.start_borough_windows(feeder.reports, job),
        aggregates.read_borough_windows,
    ),
    "stream_crash_bursts": (
        lambda feeder, job: bursts.start_bursts(feeder.reports, job),
        bursts.read_bursts,
    ),
    "stream_amended_totals": (
        lambda feeder, job: amendments.start_amended_totals(
            feeder.data.raw(), feeder.updates, job
        ),
        amendments.read_amended_totals,
    ),
    "stream_severity_upgrades": (
        lambda feeder, job: amendments.start_severity_upgrades(
            feeder.reports, feeder.updates, job
        ),
        amendments.read_severity_upgrades,
    ),
}


def inject_failure_before_commit(patch):
    """Make a stream fail after a micro-batch is written but before it is committed to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def register_failing_handler(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise ConnectionError

        return original_foreach_batch(writer, write_then_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", register_failing_handler)


def test_late_reports_merge_bursts_across_months_despite_partition_loss(
    spark, tmp_path, monkeypatch
):
    def write_reports(*times):
        rows = [
            crash(
                int(parse_timestamp(time).timestamp()), parse_timestamp(time), injured=1
            )
            for time in times
        ]
        write_table(tmp_path / "feed" / f"{len(times)}.parquet", "collisions_raw", rows)

    def run_stream():
        bursts.start_bursts(
            read_parquet_stream(spark, tmp_path / "feed", RAW_COLLISIONS), job
        ).awaitTermination()

    def drop_january_partition_then_fail(df, path, *_):
        writers.replace_months(df.limit(0), path, [(2024, 1)])
        raise ConnectionError

    job = StreamJob(tmp_path / "job")
    write_reports(
        "2024-01-31 22:00", "2024-01-31 22:30", "2024-02-01 00:30", "2024-02-01 01:31"
    )
    run_stream()
    assert bursts.read_bursts(spark, job).isEmpty()

    write_reports("2024-01-31 23:30", "2024-01-31 22:00")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ConnectionError"
    ):
        patch.setattr(sinks, "write_parquet", drop_january_partition_then_fail)
        run_stream()
    run_stream()
    assert_rows(
        bursts.read_bursts(spark, job),
        [
            (
                "01001",
                parse_timestamp("2024-01-31 22:00"),
                parse_timestamp("2024-02-01 00:30"),
                4,
                4,
            )
        ],
    )


def test_job_with_trigger_interval_stays_active_and_uses_rocksdb_state_store(
    spark, tmp_path
):
    write_table(tmp_path / "feed/1.parquet", "collisions_raw", [crash(1)])
    job = StreamJob(tmp_path / "job", interval="1 second")
    query = aggregates.start_feed_health(
        read_parquet_stream(spark, tmp_path / "feed", RAW_COLLISIONS), job
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert "RocksDB" in (tmp_path / "job/table_progress/offsets/0").read_text()
        assert_rows(
            aggregates.read_feed_health(spark, job).select("row_count", "late_rows"),
            [(1, 1)],
        )
    finally:
        query.stop()
