"""Helpers for reading file streams and starting streaming jobs with their storage paths and trigger."""

import os
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbline.session import default_settings
from kerbline.sources import filesystem
from kerbline.sources.filesystem import PathLike

# State is never evicted, so use RocksDB to keep it off the executor heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    path: PathLike,
    schema: str,
    max_bytes_per_trigger: int = 64 << 30,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, about ``max_bytes_per_trigger`` per micro-batch.

    If ``path`` is a single file, only that file is streamed.
    """
    path = os.fspath(path)
    if filesystem.is_file(spark, path):
        # The file source only accepts directories and globs, so convert the file name to a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(path)
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would send every duplicate of a row to the same task. An aggregation combines duplicates
    before the shuffle, and a row is new as long as its earliest and latest batch timestamps are equal.
    """
    return (
        df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's configuration: the shared folder for its tables and checkpoint, and its trigger interval.

    With an ``interval`` such as ``"5 minutes"`` the job runs until it is stopped. Without one it processes
    the available files and terminates.
    """

    folder: PathLike
    interval: str | None = None

    def path(self, name: str = "table") -> str:
        """Return the path of one of the job's tables, by default its main output."""
        return filesystem.join(self.folder, name)

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the job's query, or resume it from its checkpoint."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with default_settings(spark, _ROCKSDB_STATE_STORE_CONF):
            return writer.trigger(**trigger).start(
                checkpointLocation=self.path("table_progress")
            )
