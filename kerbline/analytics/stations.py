"""Analyses that use the full weather station network instead of only the main station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.config import FIRST_YEAR
from kerbline.functions.columns import row_count
from kerbline.functions.geo import AXES, has_valid_coordinates
from kerbline.functions.labels import weather_condition
from kerbline.operators.crashes import filter_since_year
from kerbline.operators.days import aggregate_weather_by_date
from kerbline.operators.nearest import with_nearest
from kerbline.schemas import UNKNOWN_WEATHER


def nearest_station_weather(
    crashes: DataFrame,
    stations: DataFrame,
    radius_km: float = 5,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Return one row per crash with weather from the nearest station within ``radius_km`` that reported that day."""
    has_coordinates = has_valid_coordinates()
    coordinates = [F.when(has_coordinates, F.col(axis)).alias(axis) for axis in AXES]
    points = filter_since_year(crashes, first_year).select(
        "collision_id", "date", *coordinates
    )
    observation = F.struct(
        "station",
        "temp_max_c",
        "precipitation_mm",
        weather_condition().alias("condition"),
    )
    targets = stations.filter(has_coordinates).select(
        "date", *AXES, observation.alias("target")
    )
    return with_nearest(points, targets, ["date"], radius_km * 1000).select(
        "collision_id",
        "date",
        "target.station",
        (F.col("distance_m") / 1000).alias("distance_km"),
        "target.temp_max_c",
        "target.precipitation_mm",
        F.coalesce("target.condition", F.lit(UNKNOWN_WEATHER)).alias(
            "weather_condition"
        ),
    )


def compare_with_main_station(
    stations: DataFrame, main_weather: DataFrame
) -> DataFrame:
    """Compare each station with the main station by condition agreement and mean absolute max temperature gap."""
    main_daily = aggregate_weather_by_date(main_weather).select(
        "date", "max_temp", F.col("weather_condition").alias("main")
    )
    return (
        stations.join(F.broadcast(main_daily), "date", "left")
        .groupBy("station")
        .agg(
            row_count("days"),
            F.count("main").alias("shared_days"),
            F.avg((weather_condition() == F.col("main")).cast("int")).alias(
                "agreement"
            ),
            F.avg(F.abs(F.col("temp_max_c") - F.col("max_temp"))).alias("temp_gap_c"),
        )
    )
