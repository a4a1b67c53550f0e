"""Idempotent sinks that make it safe to replay a micro-batch after a failure."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.dates import month_partition_columns
from kerbline.schemas import MONTH_KEYS
from kerbline.sources import filesystem
from kerbline.sources.readers import read_if_present, read_table, create_small_table
from kerbline.sources.scratch import staged
from kerbline.sources.writers import (
    month_partition_filter,
    collect_distinct_months,
    create_overwrite_writer,
    write_parquet,
)
from kerbline.streaming.runtime import StreamJob

# Takes the stored rows of the affected months and the micro-batch; returns the new contents of those months.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class BatchLog:
    """A table with one partition per micro-batch. A replayed batch overwrites its own partition.

    Reads use the application's session, which unlike a stream's has adaptive query execution enabled.
    """

    spark: SparkSession
    path: str
    schema: str

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of one batch."""
        write_parquet(rows, self._folder(batch_id))

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return filesystem.is_committed(self.spark, self._folder(batch_id))

    def read(self) -> DataFrame:
        """Read all rows written so far, including the ``batch`` partition column."""
        return read_if_present(self.spark, self.path, f"{self.schema}, batch bigint")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of one batch."""
        return read_table(self.spark, self._folder(batch_id), self.schema)

    def read_last(self) -> DataFrame:
        """Read the latest committed batch, or return an empty DataFrame if there is none."""
        batch_ids = [
            int(name.removeprefix("batch="))
            for name in filesystem.list_entry_names(self.spark, self.path)
        ]
        latest_id = next(filter(self.has, sorted(batch_ids, reverse=True)), None)
        return (
            create_small_table(self.spark, [], self.schema)
            if latest_id is None
            else self.read_batch(latest_id)
        )

    def _folder(self, batch_id: int) -> str:
        return filesystem.join(self.path, f"batch={batch_id}")


def upsert_on(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that upserts a batch into the stored rows, using null-safe equality on ``keys``."""

    def upsert(stored: DataFrame, batch_df: DataFrame) -> DataFrame:
        join_condition = [F.equal_null(f"stored.{key}", f"batch.{key}") for key in keys]
        return (
            stored.alias("stored")
            .join(batch_df.alias("batch"), join_condition, "left_anti")
            .unionByName(batch_df)
        )

    return upsert


@dataclass(frozen=True)
class _MonthlyTable:
    """A table partitioned by year and month into which micro-batches are merged.

    Merged partitions go to a write-ahead journal before they go to the table. If the job fails while partitions
    are being swapped, the replay republishes the journal instead of merging into a partially written table.
    """

    path: str
    journal: str
    revise: MergeFunction

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        if batch_id == 0:
            # The first batch has no stored rows to merge with, so a replay simply overwrites the table.
            write_parquet(self.revise(rows.limit(0), rows), self.path, MONTH_KEYS)
        elif months := collect_distinct_months(rows):
            entry_path = filesystem.join(self.journal, f"batch={batch_id}")
            if not (
                filesystem.is_committed(spark, self.journal)
                and filesystem.exists(spark, entry_path)
            ):
                stored = read_table(spark, self.path, rows.schema).filter(
                    month_partition_filter(months)
                )
                merged = self.revise(stored, rows).withColumn("batch", F.lit(batch_id))
                create_overwrite_writer(merged, self.journal, ["batch"]).parquet(
                    self.journal
                )
            write_parquet(
                read_table(spark, entry_path, rows.schema),
                self.path,
                MONTH_KEYS,
                "dynamic",
            )


def maintain_monthly_table(
    changes: DataFrame, job: StreamJob, date: str, merge_fn: MergeFunction
) -> StreamingQuery:
    """Merge an update-mode stream into the job's table, rewriting only the affected month partitions of ``date``."""
    spark = changes.sparkSession
    table = _MonthlyTable(job.path(), job.path("journal"), merge_fn)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(
            batch_df.withColumns(month_partition_columns(date)), read_by=spark
        ) as staged_df:
            table.apply(staged_df, batch_id)

    return job.start(
        spark, changes.writeStream.outputMode("update").foreachBatch(process_batch)
    )
