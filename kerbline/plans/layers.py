"""Jobs that each build and write one table. Every input is a DataFrame or a path.

A job that fails on bad data leaves its previous output unchanged. An observation passed as ``written``
records the ``row_count`` of the output table.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from kerbline import schemas
from kerbline.config import DEFAULT_LAYOUT, FIRST_YEAR, CollisionLayout
from kerbline.operators import gold, silver
from kerbline.schemas import METRICS, MONTH_KEYS
from kerbline.sources import filesystem
from kerbline.sources.editions import new_edition
from kerbline.sources.filesystem import PathLike
from kerbline.sources.readers import (
    TableOrPath,
    as_table,
    read_as_stored,
    read_csv_text,
    read_csv_typed,
    read_json_records,
)
from kerbline.sources.writers import (
    replace_table,
    check_safe_to_overwrite,
    write_csv,
    write_parquet,
)


class GoldFiles(NamedTuple):
    """Paths to the Parquet and CSV copies of the gold table."""

    parquet: str
    csv: str

    @classmethod
    def under(cls, folder: PathLike) -> "GoldFiles":
        """Return the gold output paths under ``folder``."""
        return cls(
            filesystem.join(folder, "daily_stats.parquet"),
            filesystem.join(folder, "daily_stats.csv"),
        )


def build_silver_collisions(
    spark: SparkSession,
    source: TableOrPath,
    target: PathLike,
    layout: CollisionLayout = DEFAULT_LAYOUT,
    written: Observation | None = None,
) -> DataFrame:
    """Clean a raw crash table or CSV export, write it partitioned by year and month, and return the stored table."""
    raw = as_table(source, partial(read_csv_text, spark), "collisions")
    return replace_table(
        silver.clean_collisions(raw, layout), target, MONTH_KEYS, written
    )


def build_silver_holidays(
    spark: SparkSession,
    source: TableOrPath,
    target: PathLike,
    written: Observation | None = None,
) -> DataFrame:
    """Clean a holiday table, JSON array or JSON Lines, write it partitioned by year, and return the stored table."""
    raw = as_table(
        source,
        partial(read_json_records, spark, schema=schemas.HOLIDAY_RECORD),
        "holidays",
    )
    return replace_table(silver.clean_holidays(raw), target, ["year"], written)


def build_silver_weather(
    spark: SparkSession,
    source: TableOrPath,
    target: PathLike,
    first_year: int = FIRST_YEAR,
    written: Observation | None = None,
) -> DataFrame:
    """Clean a weather table or CSV file, write it partitioned by year and month, and return the stored table."""
    raw = as_table(source, partial(read_csv_text, spark), "weather")
    return replace_table(
        silver.clean_weather(raw, first_year), target, MONTH_KEYS, written
    )


def build_silver_stations(
    spark: SparkSession,
    source: TableOrPath,
    target: PathLike,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Clean a station table or CSV file, write it partitioned by year and month, and return the stored table."""
    reader = partial(
        read_csv_typed, spark, types={"LATITUDE": "double", "LONGITUDE": "double"}
    )
    raw = as_table(source, reader, "stations")
    return replace_table(
        silver.clean_station_weather(raw, first_year), target, MONTH_KEYS
    )


def publish_gold(
    spark: SparkSession,
    collisions: TableOrPath,
    holidays: TableOrPath,
    weather: TableOrPath,
    folder: PathLike,
    metrics: Sequence[str] = METRICS,
    first_year: int = FIRST_YEAR,
    written: Observation | None = None,
) -> GoldFiles:
    """Build gold from silver DataFrames or paths, and publish it sorted by date as Parquet and CSV.

    Gold is computed and sorted once. Both copies are staged and then published with a single rename, so
    they always come from the same run. Raises ``FileExistsError`` if ``folder`` contains anything else.
    """

    def load_silver_table(source: TableOrPath, schema: str, name: str) -> DataFrame:
        return as_table(
            source, partial(read_as_stored, spark, schema_if_empty=schema), name
        )

    stats = gold.build_daily_stats(
        load_silver_table(collisions, schemas.gold_input_schema(metrics), "collisions"),
        load_silver_table(holidays, schemas.SILVER_HOLIDAYS, "holidays"),
        load_silver_table(weather, schemas.SILVER_WEATHER, "weather"),
        metrics,
        first_year,
    )
    files = GoldFiles.under(folder)
    for name in filesystem.list_entry_names(spark, folder):
        if filesystem.join(folder, name) not in files:
            raise FileExistsError(
                f"Will not replace {folder}: {name!r} is not part of gold"
            )
        check_safe_to_overwrite(spark, filesystem.join(folder, name))
    # Caching preserves the partition order, which re-reading the Parquet copy would not.
    sorted_stats = gold.sort_by_date_and_area(stats).persist()
    try:
        with new_edition(spark, folder) as staging_path:
            write_parquet(
                sorted_stats, GoldFiles.under(staging_path).parquet, written=written
            )
            write_csv(sorted_stats, GoldFiles.under(staging_path).csv)
    finally:
        sorted_stats.unpersist()
    return files
