"""Snapshot-based change data capture for a source that publishes only full exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.silver import select_by_header
from kerbline.schemas import COLLISION_FIELDS
from kerbline.sources.filesystem import PathLike
from kerbline.sources.writers import replace_table


def _pack_report_fields(export: DataFrame, side: str) -> DataFrame:
    df = select_by_header(export, {}, keep=("collision_id", *COLLISION_FIELDS))
    return df.select("collision_id", F.struct(*COLLISION_FIELDS).alias(side))


def diff_exports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``added``, ``changed`` and ``removed`` reports as full-row upserts and deletes.

    Raw values are compared exactly, and ``changed_columns`` lists the columns that differ. Both exports
    share a single shuffle, and partial aggregation deduplicates rows before it.
    """
    aggregates = [
        F.any_value(side, ignoreNulls=True).alias(side) for side in ("old", "new")
    ]
    combined = _pack_report_fields(old, "old").unionByName(
        _pack_report_fields(new, "new"), allowMissingColumns=True
    )
    change = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    changed_columns = [
        F.when(
            (change == "changed") & ~F.equal_null(f"old.{name}", f"new.{name}"), name
        )
        for name in sorted(COLLISION_FIELDS)
    ]
    return (
        combined.groupBy("collision_id")
        .agg(*aggregates)
        .filter(~F.equal_null("old", "new"))
        .select(
            "collision_id",
            change.alias("change"),
            F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
            F.when(F.isnull("new"), "delete").otherwise("upsert").alias("change_type"),
            "new.*",
        )
    )


def write_export_changes(old: DataFrame, new: DataFrame, target: PathLike) -> DataFrame:
    """Overwrite ``target`` with the result of :func:`diff_exports` and return the stored table."""
    return replace_table(diff_exports(old, new), target)
