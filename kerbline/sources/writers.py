"""Writers that overwrite a table or selected month partitions without losing existing rows on bad input.

A folder is only overwritten if all of its contents, checked recursively, are Spark output for such a table.
"""

import os
import re
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.columns import row_count
from kerbline.schemas import MONTH_KEYS
from kerbline.session import default_settings
from kerbline.sources import filesystem
from kerbline.sources.editions import (
    move_all_or_roll_back,
    new_edition,
    plan_archive_moves,
)
from kerbline.sources.filesystem import PathLike
from kerbline.sources.readers import read_table

Month = tuple[int, int]

# Name patterns for Spark's data files, marker files and uncommitted output.
_UUID_PATTERN = r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
_SPARK_FILE_PATTERN = rf"(part-\d+-{_UUID_PATTERN}[-.]c\d+(\.\w+)+|_SUCCESS)"
_SPARK_ENTRY_PATTERN = re.compile(
    rf"{_SPARK_FILE_PATTERN}|\.{_SPARK_FILE_PATTERN}\.crc|(_temporary|\.spark-staging-{_UUID_PATTERN})/.*"
)

# Partitioned writes have per-file overhead, so even small datasets benefit from using all cores.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}

# Multi-line CSV is not splittable, so a single task has to read each file in full.
CSV_ROWS_PER_FILE = 100_000


def check_safe_to_overwrite(
    spark: SparkSession, path: PathLike, partition_by: Sequence[str] = ()
) -> None:
    """Raise ``FileExistsError`` if ``path`` contains files other than Spark output with this partitioning."""
    for name in filesystem.list_files_recursively(spark, path):
        entry_name = name
        for key in partition_by:
            entry_name = re.sub(rf"^{re.escape(key)}=[^/]*/", "", entry_name)
        if not _SPARK_ENTRY_PATTERN.fullmatch(entry_name):
            raise FileExistsError(
                f"Will not replace {path}: {name!r} is not part of the table"
            )


def create_overwrite_writer(
    frame: DataFrame,
    path: PathLike,
    partition_by: Sequence[str] = (),
    partition_mode: str = "static",
) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` is unused or contains only Spark output."""
    check_safe_to_overwrite(frame.sparkSession, path, partition_by)
    writer = frame.write.mode("overwrite").option(
        "partitionOverwriteMode", partition_mode
    )
    return writer.partitionBy(*partition_by)


def write_parquet(
    frame: DataFrame,
    path: PathLike,
    partition_by: Sequence[str] = (),
    partition_mode: str = "static",
    written: Observation | None = None,
) -> None:
    """Overwrite a Parquet table, or in ``dynamic`` mode only the partitions present in ``frame``.

    The ``written`` observation records ``row_count``, which avoids reading the table back to count it.
    """
    if partition_by:
        # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
        frame = frame.hint("rebalance", *partition_by)
    if written:
        # Observe after the shuffle: only the final stage avoids double-counting retried tasks.
        frame = frame.observe(written, row_count("row_count"))
    with default_settings(
        frame.sparkSession, _PARALLEL_WRITE_SETTINGS if partition_by else {}
    ):
        create_overwrite_writer(frame, path, partition_by, partition_mode).parquet(
            os.fspath(path)
        )


def write_csv(frame: DataFrame, path: PathLike) -> None:
    """Overwrite a CSV folder, with headers, standard quoting, whitespace preserved and a row limit per file."""
    create_overwrite_writer(frame, path).option(
        "maxRecordsPerFile", CSV_ROWS_PER_FILE
    ).csv(
        os.fspath(path),
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def replace_json_lines(
    records: DataFrame, path: PathLike, validate: Callable[[], None] | None = None
) -> None:
    """Replace a JSON Lines folder with ``records``, a single string column with one JSON object per row.

    ``validate`` runs after the write and before the swap. If it raises, the existing folder stays in place.
    """
    check_safe_to_overwrite(records.sparkSession, path)
    with new_edition(records.sparkSession, path) as staging_path:
        records.write.text(staging_path)
        if validate:
            validate()


def replace_table(
    frame: DataFrame,
    path: PathLike,
    partition_by: Sequence[str] = (),
    written: Observation | None = None,
) -> DataFrame:
    """Replace an entire Parquet table, including stale partitions, and return the stored result.

    The data is written once, to a staging folder. The existing table stays readable until the two are swapped.
    """
    check_safe_to_overwrite(frame.sparkSession, path, partition_by)
    with new_edition(frame.sparkSession, path) as staging_path:
        write_parquet(frame, staging_path, partition_by, written=written)
    return read_table(frame.sparkSession, path, frame.schema)


def collect_distinct_months(frame: DataFrame) -> set[Month]:
    """Return the distinct (year, month) pairs. Their low cardinality makes them safe to collect."""
    return {
        tuple(row) for row in frame.select(*MONTH_KEYS).dropna().distinct().collect()
    }


def month_partition_filter(months: Collection[Month]) -> Column:
    """Build a filter on the partition columns only, so partition pruning skips all other months."""
    return (F.col("year") * 100 + F.col("month")).isin(
        sorted(year * 100 + month for year, month in months)
    )


def replace_months(frame: DataFrame, path: PathLike, months: Collection[Month]) -> None:
    """Overwrite the given month partitions with ``frame``, leaving the table's other files unchanged.

    Spark commits the partitions only after every task has succeeded. Any of the given months that already
    existed but received no new rows is then archived.
    """
    spark = frame.sparkSession
    target_partitions = {f"year={year}/month={month}" for year, month in months}
    old_files = set(filesystem.list_files_recursively(spark, path))
    write_parquet(frame, path, MONTH_KEYS, "dynamic")
    unchanged = {
        name.rpartition("/")[0]
        for name in old_files & set(filesystem.list_files_recursively(spark, path))
    }
    move_all_or_roll_back(
        spark, plan_archive_moves(spark, path, sorted(unchanged & target_partitions))
    )
