"""A merge-on-read table with the current version of every crash report, updated by merging amendments.

The table consists of a full export in ``merge=0`` and one small partition per merge holding that merge's
versions. A merge reads only the affected id ranges, writes only the changes, and commits atomically with
a single rename. Deleted reports are kept as tombstones so that an older, late-arriving amendment cannot
restore them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.versions import (
    to_amended_versions,
    get_latest_versions,
    to_published_versions,
    version_rank,
)
from kerbline.schemas import REPORT_VERSIONS
from kerbline.sources import filesystem
from kerbline.sources.editions import draft, move_all_or_roll_back, plan_archive_moves
from kerbline.sources.filesystem import PathLike
from kerbline.sources.readers import read_table
from kerbline.sources.scratch import frees_scratch, materialize
from kerbline.sources.writers import replace_table, write_parquet

# Ids are assigned sequentially and amendments mostly affect recent reports, so adjacent ids share a
# partition. The id ranges wrap around to keep the partition count bounded.
ID_RANGE_BITS = 20
_ID_RANGES = 1024

# Above this limit, merge partitions are compacted into one to keep the listing cost bounded.
MAX_MERGE_FOLDERS = 32


def _with_id_range(versions: DataFrame) -> DataFrame:
    id_range = F.pmod(F.shiftright("collision_id", ID_RANGE_BITS), F.lit(_ID_RANGES))
    return versions.withColumn("id_range", id_range.cast("int"))


def _read_stored_versions(spark: SparkSession, table: PathLike) -> DataFrame:
    return read_table(spark, table, f"{REPORT_VERSIONS}, merge bigint, id_range int")


def initialize_current_table(raw: DataFrame, table: PathLike) -> None:
    """Initialize the table from a full crash export, replacing any existing data."""
    versions = _with_id_range(to_published_versions(raw).distinct()).withColumn(
        "merge", F.lit(0)
    )
    replace_table(versions, table, ["merge", "id_range"])


def lookup_stored_versions(incoming: DataFrame, table: PathLike) -> DataFrame:
    """Return the latest stored version of each report in ``incoming``. Other id ranges are pruned."""
    id_ranges = [
        row.id_range
        for row in _with_id_range(incoming).select("id_range").distinct().collect()
    ]
    candidates = _read_stored_versions(incoming.sparkSession, table).filter(
        F.col("id_range").isin(id_ranges)
    )
    return get_latest_versions(
        candidates.drop("merge", "id_range").join(incoming, "collision_id", "left_semi")
    )


def filter_newer_versions(incoming: DataFrame, table: PathLike) -> DataFrame:
    """Keep incoming versions that have no stored version or are newer than it.

    Expects one version per report. The stored version, if any, is returned in the ``held`` column.
    """
    stored = lookup_stored_versions(incoming, table).select(
        "collision_id", F.struct("*", version_rank().alias("rank")).alias("held")
    )
    is_newer = F.isnull("held") | (version_rank() > F.col("held.rank"))
    return incoming.join(stored, "collision_id", "left").filter(is_newer)


def commit_versions(changes: DataFrame, table: PathLike) -> None:
    """Commit the materialized result of :func:`filter_newer_versions` as a single merge."""
    if changes.isEmpty():
        return
    spark = changes.sparkSession
    versions = changes.drop("held")
    names = filesystem.list_entry_names(spark, table)
    merge_ids = {
        int(name.removeprefix("merge=")) for name in names if name.startswith("merge=")
    } - {0}
    partitions_to_compact = [
        f"merge={merge_id}"
        for merge_id in merge_ids
        if len(merge_ids) >= MAX_MERGE_FOLDERS
    ]
    if partitions_to_compact:
        merged = (
            _read_stored_versions(spark, table)
            .filter("merge > 0")
            .drop("merge", "id_range")
        )
        versions = get_latest_versions(merged.unionByName(versions))
    with draft(spark, table) as staging_path:
        write_parquet(_with_id_range(versions), staging_path, ["id_range"])
        commit_move = staging_path, filesystem.join(
            table, f"merge={max(merge_ids, default=0) + 1}"
        )
        move_all_or_roll_back(
            spark,
            [commit_move, *plan_archive_moves(spark, table, partitions_to_compact)],
        )


@frees_scratch
def merge_updates(updates: DataFrame, table: PathLike) -> None:
    """Apply the amendments that are newer than the stored versions.

    Batches may arrive out of order or be replayed. A failed merge leaves the table unchanged.
    """
    incoming = materialize(get_latest_versions(to_amended_versions(updates)))
    commit_versions(materialize(filter_newer_versions(incoming, table)), table)


def read_current(spark: SparkSession, table: PathLike) -> DataFrame:
    """Read the current version of each report, excluding deleted reports."""
    stored = _read_stored_versions(spark, table).drop("id_range")
    merged = stored.filter("merge > 0")
    unchanged = stored.filter("merge = 0").join(
        merged.select("collision_id"), "collision_id", "left_anti"
    )
    return (
        unchanged.unionByName(get_latest_versions(merged))
        .filter("NOT is_deleted")
        .drop("is_deleted", "merge")
    )
