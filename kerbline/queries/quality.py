"""Data quality checks, audits and repairs for the raw data."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.dataset import Dataset
from kerbline.operators.silver import clean_weather
from kerbline.quality import audits, feeds, repairs
from kerbline.quality.checks import FINDINGS, check_source
from kerbline.quality.profile import profile_columns
from kerbline.schemas import COLLISION_FIELDS
from kerbline.sources.holiday_feed import audit_responses
from kerbline.sources.readers import create_small_table


def _build_findings_table(
    data: Dataset, critical_columns: dict[str, list[str]]
) -> DataFrame:
    findings = []
    for table_name, columns in critical_columns.items():
        findings += check_source(data.as_stored(table_name), table_name, columns)
    return create_small_table(data.spark, findings, FINDINGS)


def validate_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the three bronze sources, failing on an empty source and warning about null dates."""
    critical_columns = {
        "collisions_raw": ["crash_date"],
        "holidays_raw": ["date"],
        "weather_raw": ["date"],
    }
    return _build_findings_table(Dataset(spark, data_dir), critical_columns)


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit nulls in the date and location columns of reports, amendments and station readings."""
    crash_columns = ["crash_date", "borough", "zip_code", "latitude"]
    critical_columns = {
        "collisions_raw": crash_columns,
        "collision_updates": crash_columns,
        "station_weather": ["date", "latitude"],
    }
    return _build_findings_table(Dataset(spark, data_dir), critical_columns)


def collision_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, blanks, cardinality and mode of each raw column used by silver."""
    return profile_columns(Dataset(spark, data_dir).raw(), COLLISION_FIELDS)


def casualty_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crashes whose casualty totals differ from the sum of their counts by road user type."""
    return audits.find_inconsistent_casualties(Dataset(spark, data_dir).crashes())


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates where multiple holiday or weather rows cause join fan-out and inflate gold."""
    data = Dataset(spark, data_dir)
    return audits.audit_join_fanout(data.crashes(), data.holidays(), data.weather())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile yearly row counts from the raw layer through to gold."""
    data = Dataset(spark, data_dir)
    return audits.reconcile_layers(
        data.reports(), data.holidays(), data.weather(), data.gold()
    )


def holiday_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which countries and years of the holiday feed are usable."""
    return audit_responses(Dataset(spark, data_dir).raw("holiday_responses"))


def export_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the column layouts of the export files and flag those that silver cannot load."""
    return feeds.summarize_export_layouts(
        Dataset(spark, data_dir).raw("collision_exports")
    )


def station_temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature readings that are outliers relative to the other stations."""
    return feeds.find_temperature_outliers(Dataset(spark, data_dir).stations())


def weather_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no weather rows and count the crashes in each."""
    data = Dataset(spark, data_dir)
    return audits.find_weather_gaps(
        data.crashes(), clean_weather(data.raw("weather_raw"), on_invalid="keep")
    )


def zip_borough_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ZIP codes that are reported under more than one borough."""
    return audits.find_zip_borough_conflicts(Dataset(spark, data_dir).raw())


def backfill_missing_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing boroughs and ZIP codes from nearby crashes."""
    return repairs.backfill_areas(Dataset(spark, data_dir).raw())


def fill_station_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each station's daily maximum temperature across short outages."""
    return repairs.fill_temperature_gaps(Dataset(spark, data_dir).stations())
