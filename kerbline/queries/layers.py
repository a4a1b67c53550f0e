"""Queries that ingest, clean and publish data across the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.config import CollisionLayout, ExportSource, HolidaySource
from kerbline.dataset import Dataset
from kerbline.operators import gold
from kerbline.plans import layers
from kerbline.plans.analysis import summarize_layers_by_year
from kerbline.plans.quarantine import load_exports
from kerbline.plans.refresh import rebuild_gold, rebuild_silver, run_refresh
from kerbline.schemas import MONTH_KEYS, gold_schema
from kerbline.sources import exports, landing
from kerbline.sources.holiday_feed import ingest_holidays
from kerbline.sources.readers import read_csv_export
from kerbline.sources.scratch import create_scratch_folder, new_scratch_path
from kerbline.sources.writers import write_parquet

_WEATHER_TEXT_COLUMNS = (
    "station",
    "date",
    "name",
    "prcp",
    "prcp_attributes",
    "snow",
    "tmax",
    "tmin",
    "wt01",
    "wt02",
)

_STREET_LAYOUT = CollisionLayout(
    rename_map={
        "COLLISION ID": "collision_id",
        "CRASH DATE": "crash_date",
        "BOROUGH": "borough",
        "ON STREET NAME": "street",
        "NUMBER OF PERSONS INJURED": "injured",
        "NUMBER OF PERSONS KILLED": "killed",
        "NUMBER OF CYCLIST INJURED": "cyclists_injured",
    },
    metrics=["injured", "killed", "injured"],
)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, validate and clean the three sources, then publish gold and return the stored table."""
    return run_refresh(
        spark, Dataset(spark, data_dir).refresh_config(create_scratch_folder(spark))
    )


def rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh, rebuild silver and gold from their stored upstream layers, and summarize both."""
    config = Dataset(spark, data_dir).refresh_config(create_scratch_folder(spark))
    run_refresh(spark, config)
    rebuild_silver(spark, config)
    rebuild_gold(spark, config)
    return summarize_layers_by_year(spark, config)


def land_collision_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each export file once and report the outcomes of its download attempts."""
    attempts = Dataset(spark, data_dir).raw("collision_exports")
    return landing.landing_report(
        attempts, landing.land_exports(attempts, new_scratch_path(spark, "exports"))
    )


def land_weather_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the weather file as CSV and read it back as raw strings."""
    source = ExportSource(Dataset(spark, data_dir).path("weather_raw"), "parquet")
    landed = landing.land_once(
        spark, source, new_scratch_path(spark, "weather_raw.csv"), header=str.upper
    )
    return landed.select(*map(str.upper, _WEATHER_TEXT_COLUMNS)).toDF(
        *_WEATHER_TEXT_COLUMNS
    )


def ingest_holiday_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest holiday records into bronze for every year with a valid response."""
    source = HolidaySource(
        Dataset(spark, data_dir).path("holiday_responses"), "parquet"
    )
    return ingest_holidays(spark, source, new_scratch_path(spark, "holidays_raw.json"))


def read_collision_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read export files with different schemas into a single typed DataFrame."""
    return exports.read_exports(Dataset(spark, data_dir).raw("collision_exports"))


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export file's columns and types to detect schema drift before loading."""
    return exports.infer_column_types(Dataset(spark, data_dir).raw("collision_exports"))


def quarantine_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into silver, quarantine invalid records, and count outcomes per file."""
    attempts = Dataset(spark, data_dir).raw("collision_exports")
    return load_exports(
        attempts,
        new_scratch_path(spark, "collisions"),
        new_scratch_path(spark, "quarantine"),
    )


def silver_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the crash export and write it partitioned by year and month."""
    raw = Dataset(spark, data_dir).as_stored()
    return layers.build_silver_collisions(
        spark, raw, new_scratch_path(spark, "collisions")
    )


def silver_collisions_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver crashes with a narrower, config-driven schema that includes IDs and streets."""
    raw = Dataset(spark, data_dir).as_stored()
    return layers.build_silver_collisions(
        spark, raw, new_scratch_path(spark, "collisions"), _STREET_LAYOUT
    )


def silver_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the holiday records and write them partitioned by year."""
    raw = Dataset(spark, data_dir).as_stored("holidays_raw")
    return layers.build_silver_holidays(spark, raw, new_scratch_path(spark, "holidays"))


def silver_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the main station's weather data and write it partitioned by year and month."""
    raw = Dataset(spark, data_dir).as_stored("weather_raw")
    return layers.build_silver_weather(spark, raw, new_scratch_path(spark, "weather"))


def silver_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the station network's weather data and write it partitioned by year and month."""
    raw = Dataset(spark, data_dir).as_stored("station_weather")
    return layers.build_silver_stations(spark, raw, new_scratch_path(spark, "stations"))


def enrich_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reported crash with its holiday, impact flags and weather."""
    data = Dataset(spark, data_dir)
    return gold.enrich(
        data.collisions().drop("collision_id"), data.holidays(), data.weather()
    )


def gold_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crashes and casualties by day, area, holiday and weather, sorted by date and area."""
    return gold.sort_by_date_and_area(Dataset(spark, data_dir).gold())


def gold_counted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crashes and casualties by day and area, ignoring duplicate rows in any input."""
    data = Dataset(spark, data_dir)
    return gold.build_deduplicated_daily_stats(
        data.collisions(), data.holidays(), data.weather()
    )


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver tables, publish gold from their paths, and read back the CSV export."""
    data = Dataset(spark, data_dir)
    silver_paths = {
        name: new_scratch_path(spark, name)
        for name in ("collisions", "holidays", "weather")
    }
    write_parquet(
        data.collisions().drop("collision_id"), silver_paths["collisions"], MONTH_KEYS
    )
    write_parquet(data.holidays(), silver_paths["holidays"], ["year"])
    write_parquet(data.weather(), silver_paths["weather"], MONTH_KEYS)
    files = layers.publish_gold(
        spark, **silver_paths, folder=new_scratch_path(spark, "gold")
    )
    return read_csv_export(spark, files.csv, gold_schema())
