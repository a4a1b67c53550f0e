"""Descriptive analyses by time, weather, location and cause."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics import (
    boroughs,
    calendar_effects,
    corridors,
    delays,
    factors,
    hotspots,
    incidents,
    stations,
    street_names,
    streets,
    vehicles,
    weather_effects,
    zip_areas,
)
from kerbline.dataset import Dataset


def daily_city_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per calendar day with its deduplicated totals, day type and weather."""
    return Dataset(spark, data_dir).days()


def day_type_daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holidays, weekends and weather conditions using averages per calendar day."""
    return calendar_effects.day_type_averages(Dataset(spark, data_dir).days())


def holiday_impact_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize crashes and severity by borough on high, partial and low impact holidays."""
    return calendar_effects.impact_tiers(Dataset(spark, data_dir).gold())


def holiday_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each holiday and its adjacent days with the same weekday in the surrounding weeks."""
    data = Dataset(spark, data_dir)
    return calendar_effects.holiday_lift(data.days(), data.holidays())


def temperature_rain_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily crashes and severity by temperature and rainfall band."""
    return weather_effects.temperature_rain_bands(Dataset(spark, data_dir).days())


def zip_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each ZIP area's daily crash count to rain and temperature."""
    data = Dataset(spark, data_dir)
    return weather_effects.zip_sensitivity(
        data.crashes(), data.holidays(), data.weather()
    )


def factor_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contributing factors that are over-represented in each weather condition."""
    data = Dataset(spark, data_dir)
    return weather_effects.factors_by_weather(data.crashes(), data.weather())


def borough_year_weather_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold totals with all subtotals over borough, year and weather."""
    return weather_effects.borough_year_weather_cube(Dataset(spark, data_dir).gold())


def nearest_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each crash with weather from the nearest station that reported that day."""
    data = Dataset(spark, data_dir)
    return stations.nearest_station_weather(data.crashes(), data.stations())


def station_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the main weather station and each station in the network."""
    data = Dataset(spark, data_dir)
    return stations.compare_with_main_station(data.stations(), data.weather())


def road_user_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pedestrian, cyclist and motorist casualties by borough and year."""
    return boroughs.road_user_casualties(Dataset(spark, data_dir).crashes())


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize crashes and severity by borough, weekday and hour."""
    return boroughs.hour_weekday_profile(Dataset(spark, data_dir).crashes())


def borough_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly year-over-year comparisons and year-to-date totals for each borough."""
    return boroughs.year_over_year(Dataset(spark, data_dir).crashes())


def approx_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct crash locations by borough and year."""
    return boroughs.estimate_distinct_locations(Dataset(spark, data_dir).crashes())


def zip_rolling_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 7-day and 28-day totals for each ZIP area."""
    return zip_areas.rolling_totals(Dataset(spark, data_dir).crashes())


def top_zips_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three ZIP areas by casualties for each borough and year."""
    return zip_areas.top_zips(Dataset(spark, data_dir).crashes())


def zip_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a ZIP area's crash count spiked relative to the previous four weeks."""
    return zip_areas.spike_days(Dataset(spark, data_dir).crashes())


def fatality_free_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ZIP area's longest and current streak of days without a fatality."""
    return zip_areas.fatality_free_streaks(Dataset(spark, data_dir).crashes())


def reporting_delay_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness of each month's crash count by reporting lag in months."""
    return delays.delay_triangle(Dataset(spark, data_dir).crashes())


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of crash-to-publication delay by borough and year."""
    return delays.delay_quantiles(Dataset(spark, data_dir).crashes())


def factor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of contributing factors that co-occur in a crash, with their lift."""
    return factors.factor_pairs(Dataset(spark, data_dir).raw())


def vehicle_type_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare casualty odds with and without each vehicle type, stratified by crash cause and size."""
    return vehicles.vehicle_type_odds(Dataset(spark, data_dir).reports())


def dangerous_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 intersections by casualties."""
    return streets.dangerous_intersections(Dataset(spark, data_dir).crashes())


def approx_frequent_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streets that account for at least 0.5% of all crashes."""
    return streets.frequent_streets(Dataset(spark, data_dir).raw())


def resolve_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each street name variant to a canonical name."""
    return street_names.resolve_street_names(Dataset(spark, data_dir).raw())


def resolved_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 intersections by casualties after resolving abbreviations and typos."""
    data = Dataset(spark, data_dir)
    return streets.dangerous_intersections(
        data.crashes(), street_names.resolve_street_names(data.raw())
    )


def high_injury_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the street segments with the highest casualty density."""
    data = Dataset(spark, data_dir)
    return corridors.high_injury_corridors(
        data.reports(), street_names.resolve_street_names(data.raw())
    )


def crash_hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent grid cells with high crash counts into hotspot zones."""
    return hotspots.hotspot_zones(Dataset(spark, data_dir).reports())


def secondary_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crashes within an hour and 200 metres of an earlier one, each with its likely primary crash."""
    return incidents.secondary_crashes(Dataset(spark, data_dir).crashes())


def duplicate_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reports with different IDs that likely describe the same crash."""
    return incidents.duplicate_groups(Dataset(spark, data_dir).crashes())
