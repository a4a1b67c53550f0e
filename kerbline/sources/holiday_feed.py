"""Ingestion of the holiday feed, which returns one JSON array per country and year."""

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbline.config import HolidaySource
from kerbline.functions.json_text import is_array_of_objects
from kerbline.schemas import HOLIDAY_RECORD, RAW_RESPONSES
from kerbline.sources import filesystem
from kerbline.sources.filesystem import PathLike
from kerbline.sources.readers import read_json_lines
from kerbline.sources.writers import replace_json_lines

log = logging.getLogger(__name__)

# Maps feed field names to table column names where they differ.
_COLUMN_RENAMES = {
    "localName": "local_name",
    "countryCode": "country_code",
    "fixed": "is_fixed",
    "global": "is_global",
    "launchYear": "launch_year",
}


def read_responses(spark: SparkSession, source: HolidaySource) -> DataFrame:
    """Read a source's raw responses. A response body saved as a file is treated as HTTP 200."""
    if source.format == "parquet":
        return spark.read.schema(RAW_RESPONSES).parquet(source.path)
    paths = {
        filesystem.join(source.path, str(year), source.country) for year in source.years
    }
    existing_paths = sorted(path for path in paths if filesystem.exists(spark, path))
    year = F.element_at(F.split("_metadata.file_path", "/"), -2)
    return spark.read.text(existing_paths, wholetext=True).select(
        F.concat(year, F.lit(f"/{source.country}")).alias("request_path"),
        F.lit(source.country).alias("country_code"),
        year.cast("int").alias("feed_year"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome`` and its ``records`` as JSON strings (empty unless the outcome is ``ok``)."""
    status, body = F.col("http_status"), F.col("body")
    outcome = (
        F.when(status.isNull(), "no_response")
        .when(status >= 400, "http_error")
        .when(~is_array_of_objects(body), "bad_json")
        .when(F.json_array_length(body) == 0, "empty")
        .otherwise("ok")
    )
    records = F.from_json(
        F.when(F.col("outcome") == "ok", body).otherwise("[]"), "array<string>"
    )
    return responses.withColumn("outcome", outcome).withColumn("records", records)


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return the outcome, record count and distinct date count of each response."""
    dates = F.transform(
        "records", lambda record: F.from_json(record, "date string")["date"]
    )
    return classify_responses(responses).select(
        "request_path",
        "country_code",
        "feed_year",
        "outcome",
        F.size("records").cast("bigint").alias("records"),
        F.size(F.array_distinct(F.array_compact(dates)))
        .cast("bigint")
        .alias("holiday_dates"),
    )


def _check_years(
    source: HolidaySource,
    outcomes: Iterable[tuple[int, str]],
    warn: Callable[[str], None],
) -> None:
    # If a year has several outcomes, keep the last alphabetically, which is "ok" when present.
    outcome_by_year = dict(sorted(outcomes))
    for year in source.years:
        outcome = outcome_by_year.get(year, "no_response")
        if outcome != "ok":
            warn(f"No holidays for {source.country} in {year}: {outcome}")
    if "ok" not in outcome_by_year.values():
        raise RuntimeError(
            f"No holiday records for {source.country} in any of {list(source.years)}"
        )


def ingest_holidays(
    spark: SparkSession,
    source: HolidaySource,
    target: PathLike,
    warn: Callable[[str], None] = log.warning,
) -> DataFrame:
    """Write the records of each year with a valid response to bronze as JSON Lines, and return them.

    Stored records retain all fields, including unknown ones. Years without a valid response are skipped with a
    warning. If no records remain, raises ``RuntimeError`` and leaves the existing data in place.
    """
    is_requested = (F.col("country_code") == source.country) & F.col("feed_year").isin(
        list(source.years)
    )
    responses = classify_responses(read_responses(spark, source).filter(is_requested))
    observation = Observation()
    outcomes = F.collect_set(F.struct("feed_year", "outcome")).alias("answers")
    records = responses.observe(observation, outcomes).select(F.explode("records"))
    replace_json_lines(
        records, target, lambda: _check_years(source, observation.get["answers"], warn)
    )
    return read_json_lines(spark, target, HOLIDAY_RECORD).withColumnsRenamed(
        _COLUMN_RENAMES
    )
