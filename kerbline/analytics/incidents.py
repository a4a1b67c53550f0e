"""Detection of secondary crashes and duplicate reports by spatiotemporal proximity."""

from pyspark.sql import DataFrame

from kerbline.functions.columns import prevent_filter_pushdown
from kerbline.functions.dates import epoch_minute
from kerbline.functions.geo import AXES, has_valid_coordinates
from kerbline.functions.text import category
from kerbline.operators.crashes import deduplicate_reports
from kerbline.operators.proximity import earlier_neighbours, linked_groups
from kerbline.schemas import VEHICLE_TYPES


def _get_valid_crash_events(crashes: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated crashes with valid coordinates and a valid time."""
    minute = prevent_filter_pushdown(epoch_minute("date", "crash_time"))
    valid_crashes = (
        crashes.filter(has_valid_coordinates())
        .withColumn("minute", minute)
        .filter("minute IS NOT NULL")
    )
    return deduplicate_reports(
        valid_crashes, *AXES, "minute", *columns
    ).withColumnRenamed("collision_id", "event_id")


def secondary_crashes(
    crashes: DataFrame, radius_m: float = 200, max_minutes: int = 60
) -> DataFrame:
    """Find crashes that closely follow nearby crashes, linking each to the most recent as its likely primary."""
    return earlier_neighbours(
        _get_valid_crash_events(crashes), radius_m, max_minutes
    ).selectExpr(
        "event_id AS collision_id",
        "latest_id AS primary_id",
        "int(minutes_after) AS minutes_after",
        "distance_m",
        "neighbours AS candidates",
    )


def duplicate_groups(
    crashes: DataFrame, radius_m: float = 25, max_minutes: int = 10
) -> DataFrame:
    """Group likely duplicate reports, labelling each with its group's smallest id and size.

    Two reports are linked if they are within ``radius_m`` and ``max_minutes`` of each other and have the
    same first vehicle type. Groups are the connected components of those links.
    """
    vehicle = prevent_filter_pushdown(category(VEHICLE_TYPES[0]))
    events = _get_valid_crash_events(
        crashes.withColumn("vehicle", vehicle).filter("vehicle IS NOT NULL"), "vehicle"
    )
    groups = linked_groups(events, radius_m, max_minutes, keys=["vehicle"])
    return groups.withColumnRenamed("event_id", "collision_id")
