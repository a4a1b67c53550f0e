"""The standard reports on the gold table."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.dataset import Dataset
from kerbline.operators import reports
from kerbline.plans.analysis import GOLD_VIEW, register_gold_view, count_report_rows
from kerbline.sources.scratch import new_scratch_path
from kerbline.sources.writers import write_parquet


def _store_and_register_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_scratch_path(spark, "daily_stats.parquet")
    write_parquet(Dataset(spark, data_dir).gold(), path)
    return register_gold_view(spark, path)


def holiday_vs_regular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean crashes and injuries per gold row between holidays and regular days."""
    return reports.holiday_vs_regular(Dataset(spark, data_dir).gold())


def borough_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boroughs by crash count and report their casualties per crash."""
    return reports.borough_severity(Dataset(spark, data_dir).gold())


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crashes and injuries by month."""
    return reports.monthly_trend(Dataset(spark, data_dir).gold())


def top_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five holidays by mean crashes per gold row."""
    return reports.top_holidays(Dataset(spark, data_dir).gold())


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean crashes, mean injuries and severity between weekends and weekdays."""
    return reports.weekend_vs_weekday(Dataset(spark, data_dir).gold())


def weekend_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the weekend comparison to one row per day type and metric, for charting."""
    return reports.weekend_metrics_long(Dataset(spark, data_dir).gold())


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean crashes and injuries per gold row across snow, rain, fog and clear weather."""
    return reports.weather_impact(Dataset(spark, data_dir).gold())


def gold_view_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold table, register it as a SQL view, and count the rows in the view and each report."""
    return count_report_rows(_store_and_register_gold(spark, data_dir))


def sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the stored gold table with Spark SQL for yearly totals by borough."""
    _store_and_register_gold(spark, data_dir)
    return spark.sql(f"""
        SELECT borough, year(date) AS year, count(*) AS gold_rows, sum(total_accidents) AS total_accidents
        FROM {GOLD_VIEW}
        GROUP BY ALL
        """)
