"""Compaction of the small files that frequent appends leave in a table partitioned by year and month.

Compacted files are written to a staging directory next to the table and their sizes are checked. The renames
that swap them in are then journaled and applied. If one fails, all are rolled back; if the application crashes
mid-commit, the next compaction rolls them back first. Concurrent writes to the table are not allowed.
"""

import json
import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.schemas import MONTH_KEYS
from kerbline.sources import filesystem
from kerbline.sources.editions import (
    Move,
    draft,
    move_all_or_roll_back,
    plan_archive_moves,
)
from kerbline.sources.filesystem import PathLike
from kerbline.sources.readers import create_small_table
from kerbline.sources.writers import Month, check_safe_to_overwrite

SMALL_FILE_BYTES = 64 << 20

# Target and maximum size of a compacted file, as multiples of the small-file threshold.
_TARGET_SIZE_FACTOR = 2.5
_MAX_SIZE_FACTOR = 3.8

_JOURNAL_FILE = "_compaction.json"


def summarize_file_sizes(
    spark: SparkSession, table: PathLike, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Return each month's file count and bytes, the same for small files only, and its largest file size."""
    files = spark.read.load(os.fspath(table), "binaryFile", recursiveFileLookup=True)
    keys = [
        F.regexp_extract("path", rf".*/{key}=(\d+)/", 1).try_cast("int").alias(key)
        for key in MONTH_KEYS
    ]
    small_file_size = F.when(F.col("length") < small_file_bytes, F.col("length"))
    return files.groupBy(*keys).agg(
        F.count("*").alias("files"),
        F.count(small_file_size).alias("small_files"),
        F.zeroifnull(F.sum(small_file_size)).alias("small_bytes"),
        F.sum("length").alias("bytes"),
        F.max("length").alias("largest"),
    )


def _write_with_file_counts(
    df: DataFrame, file_counts: dict[Month, int], path: str
) -> None:
    """Write each month partition as the given number of roughly equal-sized files."""
    file_plan, total_files = [], 0
    for (year, month), count in file_counts.items():
        file_plan.append((year, month, total_files, count))
        total_files += count
    file_plan = create_small_table(
        df.sparkSession, file_plan, "year int, month int, first_file int, files int"
    )
    partition_id = F.col("first_file") + F.pmod("origin", "files")
    repartitioned = df.join(F.broadcast(file_plan), list(MONTH_KEYS)).repartitionById(
        total_files, partition_id.cast("int")
    )
    repartitioned.select("row.*").write.partitionBy(*MONTH_KEYS).parquet(
        path, mode="overwrite"
    )


def _write_compacted_files(
    df: DataFrame, sizes: dict[Month, int], path: str, small_file_bytes: int
) -> None:
    """Write files within the size limits, retrying because better compression can invalidate the estimate."""
    target_bytes = _TARGET_SIZE_FACTOR * small_file_bytes
    attempted_counts = []
    while (
        file_counts := {
            month: math.ceil(size / target_bytes) for month, size in sizes.items()
        }
    ) not in attempted_counts:
        attempted_counts.append(file_counts)
        _write_with_file_counts(df, file_counts, path)
        file_stats = summarize_file_sizes(
            df.sparkSession, path, small_file_bytes
        ).collect()
        if all(
            row.small_files < 2 and row.largest < _MAX_SIZE_FACTOR * small_file_bytes
            for row in file_stats
        ):
            return
        sizes = {(row.year, row.month): row.bytes for row in file_stats}
    raise RuntimeError(
        f"The rows cannot be laid out in files of {small_file_bytes} to {4 * small_file_bytes} bytes"
    )


def _roll_back_interrupted_compaction(spark: SparkSession, table: PathLike) -> None:
    journal = filesystem.join(table, _JOURNAL_FILE)
    if filesystem.exists(spark, journal):
        moves = json.loads(filesystem.read_file(spark, journal))
        rollback_moves = [
            (target, source)
            for source, target in reversed(moves)
            if filesystem.exists(spark, target)
        ]
        move_all_or_roll_back(
            spark, rollback_moves + plan_archive_moves(spark, table, [_JOURNAL_FILE])
        )


def _commit_compaction(
    spark: SparkSession, table: str, staging_path: str, moves: list[Move]
) -> None:
    """Add a journal of the moves to the table, apply them, then archive the journal."""
    journal = filesystem.join(staging_path, _JOURNAL_FILE)
    filesystem.write_new_file(spark, journal, json.dumps(moves).encode())
    move_all_or_roll_back(
        spark,
        [
            (journal, filesystem.join(table, _JOURNAL_FILE)),
            *moves,
            *plan_archive_moves(spark, table, [_JOURNAL_FILE]),
        ],
    )


def compact_months(
    spark: SparkSession, table: PathLike, small_file_bytes: int = SMALL_FILE_BYTES
) -> set[Month]:
    """Compact files smaller than ``small_file_bytes`` in each month that has several, and return those months.

    At most one small file remains per month, and no new file exceeds four times the threshold. Large
    files and other months are neither read nor modified. Tables managed by a streaming file sink are
    rejected, because their readers rely on the file list in the sink's metadata log.
    """
    table = filesystem.qualify_path(spark, table)
    _roll_back_interrupted_compaction(spark, table)
    check_safe_to_overwrite(spark, table, MONTH_KEYS)
    months_to_compact = (
        summarize_file_sizes(spark, table, small_file_bytes)
        .filter("small_files > 1")
        .dropna()
        .collect()
    )
    sizes = {(row.year, row.month): row.small_bytes for row in months_to_compact}
    if not sizes:
        return set()

    partition_dirs = [f"year={year}/month={month}" for year, month in sizes]
    small_files = [
        f"{partition_dir}/{name}"
        for partition_dir in partition_dirs
        for name, size in filesystem.get_entry_sizes(
            spark, filesystem.join(table, partition_dir)
        ).items()
        if name.startswith("part-") and size < small_file_bytes
    ]
    df = spark.read.option("basePath", table).parquet(
        *[filesystem.join(table, name) for name in small_files]
    )
    origin_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias(
        "origin"
    )
    with draft(spark, table) as staging_path:
        _write_compacted_files(
            df.select(F.struct("*").alias("row"), *MONTH_KEYS, origin_hash),
            sizes,
            staging_path,
            small_file_bytes,
        )
        new_files = [
            name
            for name in filesystem.list_files_recursively(spark, staging_path)
            if "/part-" in name
        ]
        commit_moves = [
            (filesystem.join(staging_path, name), filesystem.join(table, name))
            for name in new_files
        ]
        _commit_compaction(
            spark,
            table,
            staging_path,
            plan_archive_moves(spark, table, small_files) + commit_moves,
        )
    return set(sizes)
