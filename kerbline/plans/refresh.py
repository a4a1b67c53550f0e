"""Full refresh pipeline: load three raw sources through bronze and silver, then publish the gold table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from kerbline.config import RefreshConfig
from kerbline.plans import layers
from kerbline.plans.run_log import RunLog
from kerbline.quality.checks import Tally, check_source
from kerbline.schemas import gold_schema
from kerbline.sources.filesystem import PathLike, join
from kerbline.sources.holiday_feed import ingest_holidays
from kerbline.sources.landing import land_once
from kerbline.sources.readers import TableOrPath, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """A source feed: its name, its path within the bronze layer, and its required date column."""

    name: str
    bronze_name: str
    date_column: str


COLLISIONS = Feed("collisions", "collisions_raw.csv", "CRASH DATE")
HOLIDAYS = Feed("holidays", "holidays_raw.json", "date")
WEATHER = Feed("weather", "weather_raw.csv", "DATE")
FEEDS = (COLLISIONS, HOLIDAYS, WEATHER)

STEPS = (
    *[f"{layer}_{feed.name}" for layer in ("bronze", "silver") for feed in FEEDS],
    "gold",
)


def _log_step(step: str) -> None:
    log.info("Finished %s", step)


def _ingest_bronze(
    spark: SparkSession,
    config: RefreshConfig,
    feed: Feed,
    warn: Callable[[str], None],
    tally: Tally,
) -> DataFrame:
    target_path = join(config.bronze, feed.bronze_name)
    if feed is HOLIDAYS:
        return ingest_holidays(spark, config.holidays, target_path, warn)
    if feed is WEATHER:
        return land_once(spark, config.weather, target_path, str.upper, warn, tally)
    return land_once(spark, config.collisions, target_path, warn=warn, tally=tally)


def _build_silver(
    spark: SparkSession,
    config: RefreshConfig,
    feed: Feed,
    raw: TableOrPath,
    written: Observation | None = None,
) -> DataFrame:
    target_path = join(config.silver, feed.name)
    if feed is HOLIDAYS:
        return layers.build_silver_holidays(spark, raw, target_path, written)
    if feed is WEATHER:
        return layers.build_silver_weather(
            spark, raw, target_path, config.first_year, written
        )
    return layers.build_silver_collisions(
        spark, raw, target_path, config.layout, written
    )


def _publish_gold(
    spark: SparkSession,
    config: RefreshConfig,
    *silver: TableOrPath,
    written: Observation | None = None,
) -> DataFrame:
    files = layers.publish_gold(
        spark, *silver, config.gold, config.layout.metrics, config.first_year, written
    )
    return read_table(spark, files.parquet, gold_schema(config.layout.metrics))


def run_refresh(
    spark: SparkSession,
    config: RefreshConfig,
    after_step: Callable[[str], None] = _log_step,
) -> DataFrame:
    """Ingest and validate the sources, rebuild silver and gold, and return the stored gold table.

    All sources are validated, and their warnings logged, before any is cleaned. The first error is raised and
    leaves downstream outputs unchanged. To resume, call this again: landed exports are reused and
    everything else is overwritten. ``after_step`` is called with the name of each completed step in ``STEPS``
    and can abort the run by raising. If ``config.run_log`` is set, the run is logged on success or failure.
    """
    tables = {}
    with RunLog(spark, config.run_log, STEPS, after_step) as run:
        for feed in FEEDS:
            with run.step(f"bronze_{feed.name}") as step:
                tally = Tally([feed.date_column])
                tables[feed] = _ingest_bronze(spark, config, feed, step.warn, tally)
                (check_result,) = check_source(
                    tables[feed], feed.name, [feed.date_column], step.warn, tally
                )
                step.row_count, step.null_dates = (
                    check_result.row_count,
                    check_result.null_count,
                )
        for feed in FEEDS:
            with run.step(f"silver_{feed.name}") as step:
                tables[feed] = _build_silver(
                    spark, config, feed, tables[feed], step.written
                )
        with run.step("gold") as step:
            gold = _publish_gold(spark, config, *tables.values(), written=step.written)
    return gold


def rebuild_silver(spark: SparkSession, config: RefreshConfig) -> None:
    """Overwrite the silver tables from stored bronze data, e.g. after the cleaning rules change."""
    for feed in FEEDS:
        _build_silver(spark, config, feed, join(config.bronze, feed.bronze_name))


def rebuild_gold(spark: SparkSession, config: RefreshConfig) -> DataFrame:
    """Publish gold from the stored silver tables and return the stored result."""
    return _publish_gold(spark, config, *silver_paths(config.silver).values())


def silver_paths(silver_dir: PathLike) -> dict[str, str]:
    """Return the path of each silver table, keyed by feed name."""
    return {feed.name: join(silver_dir, feed.name) for feed in FEEDS}
