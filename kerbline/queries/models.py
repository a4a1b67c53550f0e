"""Statistical models of crash counts and severity."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.dataset import Dataset
from kerbline.models import severity
from kerbline.models.attribution import attributable_to_weather
from kerbline.models.crash_rate import rate_ratios
from kerbline.models.forecast import forecast_boroughs
from kerbline.models.hour_clusters import cluster_zips_by_hour
from kerbline.models.injury_risk import score_injury_risk
from kerbline.models.level_shifts import detect_level_shifts
from kerbline.models.nowcast import nowcast_months
from kerbline.models.site_placement import place_sites

# First year of the holdout set. Predictive models are trained on earlier years.
HOLDOUT_START_YEAR = 2025


def crash_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of weekends, holidays, weather and trend on the daily crash rate."""
    return rate_ratios(Dataset(spark, data_dir).days())


def weather_attributable_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate crashes and casualties attributable to bad weather by borough and year, with intervals."""
    data = Dataset(spark, data_dir)
    return attributable_to_weather(data.crashes(), data.holidays(), data.weather())


def borough_crash_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual daily crash counts per borough for the holdout period."""
    data = Dataset(spark, data_dir)
    return forecast_boroughs(
        data.crashes(), data.holidays(), data.weather(), HOLDOUT_START_YEAR
    )


def monthly_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's reported crash count as of the latest crash date, and its estimated final total."""
    return nowcast_months(Dataset(spark, data_dir).crashes())


def injury_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the casualty probability of each holdout crash using a model trained on earlier years."""
    data = Dataset(spark, data_dir)
    return score_injury_risk(
        data.crashes(), data.holidays(), data.weather(), HOLDOUT_START_YEAR
    )


def borough_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments between level shifts (change points) in each borough's daily crash count."""
    return detect_level_shifts(Dataset(spark, data_dir).crashes())


def zip_hour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ZIP areas into three groups by their hourly crash distribution."""
    return cluster_zips_by_hour(Dataset(spark, data_dir).raw())


def borough_severity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's casualties per crash with a 95% bootstrap confidence interval."""
    return severity.severity_intervals(Dataset(spark, data_dir).crashes())


def zip_casualty_rate_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-crash casualty probability by ZIP area, shrinking small samples toward the overall rate."""
    return severity.smoothed_casualty_rates(Dataset(spark, data_dir).crashes())


def place_safety_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 100 sites, each covering the most casualties not already covered."""
    return place_sites(Dataset(spark, data_dir).reports())
