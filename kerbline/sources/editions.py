"""Replace tables by staging and renaming, so each version is written once and is only visible when complete.

A table ``name`` has a sibling directory ``_name.editions``, where new versions (editions) are staged and
replaced versions are archived. The library never deletes an archived version: it allows rollback after
a bad run, and expiry is left to the owner's retention policy.
"""

import datetime
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from kerbline.sources import filesystem
from kerbline.sources.filesystem import PathLike

Move = tuple[PathLike, PathLike]


def new_timestamped_path(spark: SparkSession, table: PathLike, prefix: str) -> str:
    """Return a unique path in the table's editions directory, named with ``prefix`` and a UTC timestamp."""
    parent, _, name = filesystem.qualify_path(spark, table).rpartition("/")
    now = datetime.datetime.now(datetime.UTC)
    return filesystem.join(
        parent, f"_{name}.editions", f"{prefix}-{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    )


def move_all_or_roll_back(spark: SparkSession, moves: Sequence[Move]) -> None:
    """Apply the renames in order, rolling back the completed ones if any fails."""
    completed_moves = []
    try:
        for source, target in moves:
            filesystem.rename(spark, source, target)
            completed_moves.append((source, target))
    except BaseException:
        for source, target in reversed(completed_moves):
            filesystem.rename(spark, target, source)
        raise


@contextmanager
def draft(spark: SparkSession, table: PathLike) -> Iterator[str]:
    """Yield a new staging path for a table, and delete anything left there on exit."""
    staging_path = new_timestamped_path(spark, table, "draft")
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, staging_path)
    editions_dir = staging_path.rpartition("/")[0]
    is_new_editions_dir = not filesystem.exists(spark, editions_dir)
    try:
        yield staging_path
    finally:
        fs.delete(hadoop_path, True)
        if is_new_editions_dir and not filesystem.list_entry_names(spark, editions_dir):
            fs.delete(hadoop_path.getParent(), False)


@contextmanager
def new_edition(spark: SparkSession, table: PathLike) -> Iterator[str]:
    """Yield a staging path that replaces ``table`` on success. On failure, the table is unchanged."""
    with draft(spark, table) as staging_path:
        yield staging_path
        archive_moves = (
            [(table, new_timestamped_path(spark, table, "retired"))]
            if filesystem.exists(spark, table)
            else []
        )
        move_all_or_roll_back(spark, [*archive_moves, (staging_path, table)])


def plan_archive_moves(
    spark: SparkSession, table: PathLike, entries: Sequence[str]
) -> list[Move]:
    """Return the moves that archive ``entries``, which are file or directory paths relative to the table."""
    archive_dir = new_timestamped_path(spark, table, "retired")
    return [
        (filesystem.join(table, entry), filesystem.join(archive_dir, entry))
        for entry in entries
    ]
