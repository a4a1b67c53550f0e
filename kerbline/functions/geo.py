"""Distances and spatial grids. Expressions read ``latitude`` and ``longitude`` unless noted otherwise."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AXES = ("latitude", "longitude")
EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


def has_valid_coordinates() -> Column:
    """Check whether a row's coordinates are in range and not the (0, 0) placeholder."""
    return F.expr(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude != 0 OR longitude != 0)"
    )


def haversine_distance_m(other_lat_col: str, other_lon_col: str) -> Column:
    """Compute the haversine (great-circle) distance in metres from a row's coordinates to another point."""
    lat_term = f"sin(radians({other_lat_col} - latitude) / 2)"
    lon_term = f"sin(radians({other_lon_col} - longitude) / 2)"
    haversine = f"pow({lat_term}, 2) + cos(radians(latitude)) * cos(radians({other_lat_col})) * pow({lon_term}, 2)"
    return F.expr(f"2 * {EARTH_RADIUS_M} * asin(sqrt({haversine}))")


def grid_cell_columns(cells_per_degree: int) -> list[Column]:
    """Return ``cell_row`` and ``cell_column`` in a regular degree grid; null for invalid coordinates."""
    is_valid = has_valid_coordinates()
    return [
        F.when(is_valid, F.floor(F.col(axis) * cells_per_degree).cast("int")).alias(
            name
        )
        for axis, name in zip(AXES, ("cell_row", "cell_column"))
    ]


def explode_neighbour_cells(cells: DataFrame) -> DataFrame:
    """Explode each row into nine, with ``cell_row`` and ``cell_column`` covering its 3x3 neighbourhood."""
    for axis in ("cell_row", "cell_column"):
        cells = cells.withColumn(
            axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1))
        )
    return cells


@dataclass(frozen=True)
class SearchGrid:
    """Spatial grid that turns a search within ``radius_m`` into an equi-join on ``cell``.

    One side is keyed by its containing cell and the other by every cell its search radius overlaps, so
    each nearby pair matches exactly once. Latitude bands are split into sectors of roughly equal ground
    width, which keeps the fan-out small even at the poles and across the antimeridian.
    """

    radius_m: float
    cell_m: float

    def with_home_cell(self, points: DataFrame) -> DataFrame:
        """Add the ID of the cell containing each point; null if the coordinates are null."""
        return (
            points.withColumn("band", self._band(F.col("latitude")))
            .withColumn("sectors", self._sectors())
            .withColumn("sector", self._sector(F.col("longitude")))
            .transform(self._numbered)
        )

    def with_reached_cells(self, points: DataFrame) -> DataFrame:
        """Explode each point into one row per cell that may overlap its search radius."""
        latitude = F.col("latitude")
        longitude = F.col("longitude")
        half_width = F.col("half_width")
        radius_deg = self._reach_degrees
        circle_half_width = F.when(F.abs(latitude) + radius_deg >= 90, 180.0).otherwise(
            F.degrees(
                F.asin(math.sin(math.radians(radius_deg)) / F.cos(F.radians(latitude)))
            )
        )
        first_sector = self._sector(longitude - half_width)
        last_sector = F.least(
            self._sector(longitude + half_width), first_sector + F.col("sectors") - 1
        )
        bands = F.sequence(
            self._band(latitude - radius_deg), self._band(latitude + radius_deg)
        )
        return (
            points.withColumn("half_width", circle_half_width)
            .withColumn("band", F.explode(bands))
            .withColumn("sectors", self._sectors())
            .withColumn("sector", F.explode(F.sequence(first_sector, last_sector)))
            .drop("half_width")
            .transform(self._numbered)
        )

    def is_level_with(self, other_lat_col: str) -> Column:
        """Check whether another latitude is within the radius. Prunes most pairs without trigonometry."""
        return F.abs(F.col(other_lat_col) - F.col("latitude")) <= self._reach_degrees

    @property
    def _reach_degrees(self) -> float:
        # Add a margin so that rounding does not drop pairs at exactly the radius.
        return self.radius_m * 1.001 / METRES_PER_DEGREE

    @property
    def _cell_degrees(self) -> float:
        return self.cell_m / METRES_PER_DEGREE

    def _band(self, latitude: Column) -> Column:
        return F.floor(latitude / self._cell_degrees)

    def _sectors(self) -> Column:
        # Approximate the cosine with a parabola: accurate enough, and deterministic across platforms.
        scaled_lat = (F.col("band") + 0.5) * (self._cell_degrees / 90)
        return F.greatest(
            F.floor((1 - scaled_lat * scaled_lat) * (360 / self._cell_degrees)),
            F.lit(1),
        )

    @staticmethod
    def _sector(longitude: Column) -> Column:
        return F.floor((longitude + 180) / 360 * F.col("sectors"))

    @staticmethod
    def _numbered(points: DataFrame) -> DataFrame:
        cell_id = F.expr("shiftleft(band, 32) + pmod(sector, sectors)")
        return points.withColumn("cell", cell_id).drop("band", "sectors", "sector")
