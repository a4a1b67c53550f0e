"""Imputation of missing values from records that are nearby in space or time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.geo import has_valid_coordinates, grid_cell_columns
from kerbline.functions.text import is_full_zip
from kerbline.operators.crashes import deduplicate_reports
from kerbline.operators.salting import lookup
from kerbline.schemas import UNKNOWN_BOROUGH
from kerbline.sources.scratch import materialize


def backfill_areas(raw: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Return crashes missing a borough or ZIP code, imputed from the most frequent area in their grid cell.

    Existing values are preserved. ``donors`` is the number of crashes in the cell with complete location
    data and the selected area, or 0 if none were available.
    """
    cell_keys = ["cell_row", "cell_column"]
    columns = ("zip_code", "borough", *grid_cell_columns(cells_per_degree))
    donors = raw.filter(
        has_valid_coordinates() & F.isnotnull("borough") & is_full_zip("zip_code")
    )
    sort_key = F.struct(-F.col("count"), "zip_code", "borough")
    most_frequent_area = F.min_by(F.struct("zip_code", "borough", "count"), sort_key)
    area_by_cell = materialize(
        deduplicate_reports(donors, *columns)
        .groupBy(*cell_keys, "zip_code", "borough")
        .count()
        .groupBy(*cell_keys)
        .agg(most_frequent_area.alias("area"))
    )
    incomplete = materialize(
        deduplicate_reports(
            raw.filter(F.isnull("borough") | F.isnull("zip_code")), *columns
        )
    )
    # Crashes without coordinates bypass the join to avoid skew on the null join key.
    return (
        lookup(incomplete.filter("cell_row IS NOT NULL"), area_by_cell, cell_keys)
        .unionByName(incomplete.filter("cell_row IS NULL"), allowMissingColumns=True)
        .select(
            "collision_id",
            F.coalesce("borough", "area.borough", F.lit(UNKNOWN_BOROUGH)).alias(
                "borough"
            ),
            F.coalesce("zip_code", "area.zip_code").alias("zip_code"),
            F.zeroifnull("area.count").alias("donors"),
        )
    )


def fill_temperature_gaps(stations: DataFrame, max_fill_days: int = 3) -> DataFrame:
    """Build a continuous daily series per station, forward-filling ``temp_max_c`` for up to ``max_fill_days``.

    A station has at most one row per day, so window partition size is bounded by the number of days.
    """
    station_window = Window.partitionBy("station").orderBy("date")
    reading = F.when(
        F.isnotnull("temp_max_c"),
        F.struct("temp_max_c", F.col("date").alias("measured_on")),
    )
    latest_reading = F.last(reading, ignorenulls=True).over(station_window)
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("date").over(station_window), 1), "date"
    )
    is_fresh = F.datediff("date", "latest.measured_on") <= max_fill_days
    return (
        stations.withColumns({"latest": latest_reading, "until": fill_end_date})
        .select(
            "station", F.explode(F.sequence("date", "until")).alias("date"), "latest"
        )
        .withColumn("latest", F.when(is_fresh, F.col("latest")))
        .select("station", "date", "latest.*")
    )
