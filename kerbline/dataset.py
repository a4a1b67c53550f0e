"""Access to a directory of raw Parquet tables and the cleaned views shared by the queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbline.config import ExportSource, HolidaySource, RefreshConfig
from kerbline.operators import crashes, days, gold, silver, versions
from kerbline.schemas import RAW_TABLES
from kerbline.sources import filesystem
from kerbline.sources.filesystem import PathLike


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables at ``<folder>/<name>.parquet``, each a single file or a directory.

    The cleaned views are intended for analysis: they drop rows with an invalid date or measurement,
    whereas the jobs that write silver fail on such rows.
    """

    spark: SparkSession
    folder: PathLike

    def path(self, table_name: str) -> str:
        """Return the path of a raw table."""
        return filesystem.join(self.folder, f"{table_name}.parquet")

    def raw(self, table_name: str = "collisions_raw") -> DataFrame:
        """Read a raw table with its declared schema, avoiding a schema inference job."""
        return self.spark.read.schema(RAW_TABLES[table_name]).parquet(
            self.path(table_name)
        )

    def as_stored(self, table_name: str = "collisions_raw") -> DataFrame:
        """Read a raw table with its stored schema, for jobs that must detect missing columns."""
        return self.spark.read.parquet(self.path(table_name))

    def refresh_config(self, output_dir: PathLike) -> RefreshConfig:
        """Build a full refresh config for these tables, with all three layers under ``output_dir``."""
        return RefreshConfig(
            bronze=filesystem.join(output_dir, "bronze"),
            silver=filesystem.join(output_dir, "silver"),
            gold=filesystem.join(output_dir, "gold"),
            collisions=ExportSource(self.path("collisions_raw"), "parquet"),
            holidays=HolidaySource(self.path("holiday_responses"), "parquet"),
            weather=ExportSource(self.path("weather_raw"), "parquet"),
        )

    def reports(self) -> DataFrame:
        """Return all crash reports with parsed dates and casualty counts, including undated reports."""
        return crashes.parse_raw_reports(self.raw())

    def crashes(self) -> DataFrame:
        """Return the crash reports that have a valid date."""
        return crashes.parse_dated_crashes(self.raw())

    def collisions(self) -> DataFrame:
        """Return silver collisions with ``collision_id`` as the first column."""
        return silver.clean_collisions(
            self.raw(), on_invalid="drop", keep=["collision_id"]
        )

    def holidays(self) -> DataFrame:
        """Return silver holidays."""
        return silver.clean_holidays(self.raw("holidays_raw"), on_invalid="drop")

    def weather(self) -> DataFrame:
        """Return silver weather for the main station."""
        return silver.clean_weather(self.raw("weather_raw"), on_invalid="drop")

    def stations(self) -> DataFrame:
        """Return silver weather for the station network."""
        return silver.clean_station_weather(self.raw("station_weather"))

    def gold(self) -> DataFrame:
        """Build the gold table, unsorted."""
        return gold.build_daily_stats(
            self.collisions(), self.holidays(), self.weather()
        )

    def days(self) -> DataFrame:
        """Return one row per calendar day, with its totals, day type and weather."""
        return days.build_daily_series(self.crashes(), self.holidays(), self.weather())

    def published(self) -> DataFrame:
        """Return the published version of each crash report, including duplicate deliveries."""
        return versions.to_published_versions(self.raw())

    def amended(self) -> DataFrame:
        """Return the amended report versions, including duplicate deliveries."""
        return versions.to_amended_versions(self.raw("collision_updates"))
