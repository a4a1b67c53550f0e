"""Crash report versioning: the published version and subsequent amendments.

Versions are ordered by ``version_at`` and then ``update_id``. The published version has a null
``update_id``, which sorts first, so an amendment with the same timestamp takes precedence.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.dates import month_start
from kerbline.operators.ordering import with_running_totals
from kerbline.operators.silver import clean_collisions
from kerbline.schemas import INJURED, KILLED
from kerbline.sources.scratch import materialize

VERSION_ORDER = ("version_at", "update_id")
VERSION_COLUMNS = ("collision_id", "update_id", "version_at", "is_deleted")
MONTHLY_FIGURES = ("crashes", "injured", "killed")


def version_rank() -> Column:
    """Return a sort key that orders a report's versions from oldest to newest."""
    return F.struct(*VERSION_ORDER)


def to_published_versions(raw: DataFrame) -> DataFrame:
    """Convert raw crash rows to versions with the silver columns. Invalid dates become null."""
    version_columns = {
        "update_id": F.lit(None).cast("bigint"),
        "version_at": F.col("published_at"),
        "is_deleted": F.lit(False),
    }
    return clean_collisions(
        raw.withColumns(version_columns), on_invalid="keep", keep=VERSION_COLUMNS
    )


def to_amended_versions(updates: DataFrame) -> DataFrame:
    """Convert amendments to versions with the silver columns. Deletes always get a null date."""
    is_deleted = F.col("change_type") == "delete"
    version_columns = {
        "version_at": F.col("updated_at"),
        "is_deleted": is_deleted,
        "crash_date": F.when(~is_deleted, F.col("crash_date")),
    }
    return clean_collisions(
        updates.withColumns(version_columns), on_invalid="keep", keep=VERSION_COLUMNS
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each report, including deletes.

    Partial aggregation reduces heavily amended reports within each task before the shuffle.
    """
    payload = F.struct(*[name for name in versions.columns if name != "collision_id"])
    latest = versions.groupBy("collision_id").agg(
        F.max_by(payload, version_rank()).alias("latest")
    )
    return latest.select("collision_id", "latest.*")


def compute_monthly_change(versions: DataFrame, was_known: Column) -> DataFrame:
    """Aggregate crashes, injured and killed by month and borough, before and after applying new versions.

    The ``_before`` columns use each report's latest version matching ``was_known``, and the ``_after``
    columns use its latest version overall. Deleted and undated reports are excluded from the totals.
    """
    payload = F.struct(
        month_start("date").alias("month_start"), "borough", INJURED, KILLED
    )
    before_and_after = versions.groupBy("collision_id").agg(
        F.max_by(payload, F.when(was_known, version_rank())).alias("before"),
        F.max_by(payload, version_rank()).alias("after"),
    )
    metrics = dict(zip(MONTHLY_FIGURES, (F.lit(1), F.col(INJURED), F.col(KILLED))))
    sums = [
        F.sum(F.when(F.col("side") == side, value).otherwise(0)).alias(f"{name}_{side}")
        for name, value in metrics.items()
        for side in ("before", "after")
    ]
    return (
        before_and_after.unpivot([], ["before", "after"], "side", "figures")
        .select("side", "figures.*")
        .filter("month_start IS NOT NULL")
        .groupBy("month_start", "borough")
        .agg(*sums)
    )


def find_restated_months(published: DataFrame, amended: DataFrame) -> DataFrame:
    """Return the months and boroughs whose published totals are changed by the amendments."""
    change = compute_monthly_change(
        published.unionByName(amended), was_known=F.isnull("update_id")
    )
    before, after = (
        F.array(*[f"{name}_{side}" for name in MONTHLY_FIGURES])
        for side in ("before", "after")
    )
    return change.filter(before != after)


def _build_history_by_window(versions: DataFrame) -> DataFrame:
    window = Window.partitionBy("collision_id").orderBy(*VERSION_ORDER)
    return versions.withColumns(
        {
            "version_no": F.row_number().over(window),
            "valid_to": F.lead("version_at").over(window),
        }
    )


def _build_history_by_slices(versions: DataFrame) -> DataFrame:
    running_count = {"version_no": F.lit(1)}
    numbered = materialize(
        with_running_totals(versions, ["collision_id"], VERSION_ORDER, running_count)
    )
    next_versions = numbered.select(
        "collision_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("version_at").alias("valid_to"),
    )
    return numbered.join(next_versions, ["collision_id", "version_no"], "left")


def build_version_history(
    published: DataFrame, amended: DataFrame, window_rows: int = 500_000
) -> DataFrame:
    """Build an SCD Type 2 history in which each version is numbered and valid until the next one.

    To avoid skew, reports with more than ``window_rows`` amendments are numbered across multiple tasks
    instead of in a single window partition. The result is the same either way.
    """
    is_active = ~F.col("is_deleted")
    versions = (
        published.unionByName(amended)
        .select(
            *VERSION_COLUMNS,
            "date",
            F.when(is_active, F.col("borough")).alias("borough"),
            F.when(is_active, F.col(INJURED)).alias("injured"),
            F.when(is_active, F.col(KILLED)).alias("killed"),
        )
        .distinct()
    )
    hot_keys = materialize(
        amended.groupBy("collision_id").count().filter(F.col("count") > window_rows)
    )
    if hot_keys.isEmpty():
        history = _build_history_by_window(versions)
    else:
        history = _build_history_by_window(
            versions.join(hot_keys, "collision_id", "left_anti")
        ).unionByName(
            _build_history_by_slices(
                versions.join(hot_keys, "collision_id", "left_semi")
            )
        )
    return history.select(
        "collision_id",
        F.col("version_no").cast("int"),
        "update_id",
        F.col("version_at").alias("valid_from"),
        *("valid_to", "is_deleted", "date", "borough", "injured", "killed"),
    )
