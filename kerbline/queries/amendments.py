"""Queries that apply amended, new and withdrawn crash reports to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.dataset import Dataset
from kerbline.operators import versions
from kerbline.operators.gold import build_daily_stats
from kerbline.plans import current, incremental
from kerbline.quality import feeds
from kerbline.sources.scratch import new_scratch_path
from kerbline.sources.writers import replace_table


def merge_collision_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published reports, merge the amendments into them, and return the current table."""
    data = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark, "current")
    current.initialize_current_table(data.raw(), table_path)
    current.merge_updates(data.raw("collision_updates"), table_path)
    return current.read_current(spark, table_path)


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold from the published reports, then rebuild only the months affected by amendments."""
    data = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark, "gold")
    published = incremental.write_published_reports(
        data.published(), new_scratch_path(spark, "published")
    )
    holidays = data.holidays()
    weather = data.weather()
    incremental.write_monthly_gold(
        build_daily_stats(published, holidays, weather), table_path
    )
    incremental.refresh_amended_months(
        published, data.amended(), holidays, weather, table_path
    )
    return incremental.read_monthly_gold(spark, table_path)


def collision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each report with its validity period (SCD Type 2)."""
    data = Dataset(spark, data_dir)
    history = versions.build_version_history(data.published(), data.amended())
    return replace_table(history, new_scratch_path(spark, "history"))


def amendment_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize amendments by month and kind, with the net change in casualties."""
    return feeds.summarize_amendments(collision_history(spark, data_dir))


def monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the before and after values of monthly borough totals changed by amendments."""
    data = Dataset(spark, data_dir)
    return versions.find_restated_months(data.published(), data.amended())
