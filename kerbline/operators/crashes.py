"""Parsing, deduplication and filtering of crash reports for the analyses.

Silver keeps only the columns that gold needs. The analyses also use ids, coordinates, streets and
vehicles, so they apply the same cleaning rules to the raw table and keep all of its columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import ColumnOrName, prevent_filter_pushdown
from kerbline.functions.dates import us_date
from kerbline.functions.labels import null_as_label
from kerbline.functions.numbers import count_or_zero
from kerbline.schemas import INJURED, KILLED, UNKNOWN_BOROUGH


def _add_typed_columns(raw: DataFrame, date: Column) -> DataFrame:
    cleaned_columns = {
        "borough": null_as_label("borough", UNKNOWN_BOROUGH),
        "injured": count_or_zero(INJURED),
        "killed": count_or_zero(KILLED),
    }
    casualties = F.expr("bigint(injured) + killed")
    return (
        raw.withColumn("date", date)
        .withColumns(cleaned_columns)
        .withColumn("casualties", casualties)
    )


def parse_raw_reports(raw: DataFrame) -> DataFrame:
    """Fill null boroughs and add ``date``, ``injured``, ``killed`` and ``casualties``, keeping all rows.

    ``date`` is null where the crash date is missing or invalid.
    """
    return _add_typed_columns(raw, us_date("crash_date"))


def parse_dated_crashes(raw: DataFrame) -> DataFrame:
    """Return the rows of :func:`parse_raw_reports` that have a valid date."""
    return _add_typed_columns(
        raw, prevent_filter_pushdown(us_date("crash_date"))
    ).filter("date IS NOT NULL")


def deduplicate_reports(reports: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``collision_id`` and the given columns, deduplicated to one row per report.

    Rows with the same id are exact duplicates, so a distinct over the narrow projection is enough. It
    runs as a hash aggregate, which partially deduplicates before the shuffle.
    """
    return reports.select("collision_id", *columns).distinct()


def filter_since_year(df: DataFrame, year: int) -> DataFrame:
    """Keep rows dated in ``year`` or later, pruning earlier partitions of a stored table."""
    filtered = df.filter(f"date >= DATE '{year:04d}-01-01'")
    return filtered.filter(f"year >= {year:d}") if "year" in df.columns else filtered
