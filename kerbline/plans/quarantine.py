"""Load crash exports into silver, quarantining invalid records instead of failing the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import row_count
from kerbline.functions.dates import us_date
from kerbline.functions.numbers import parse_integer
from kerbline.operators.silver import clean_collisions
from kerbline.schemas import COLLISION_FIELDS, METRICS, MONTH_KEYS
from kerbline.sources.exports import parse_export_records
from kerbline.sources.filesystem import PathLike
from kerbline.sources.scratch import frees_scratch, materialize
from kerbline.sources.writers import replace_table

ACCEPTED = "accepted"


def _classify_record() -> Column:
    invalid_count_flags = [
        F.isnotnull(name) & (F.coalesce(parse_integer(name), F.lit(-1)) < 0)
        for name in METRICS
    ]
    return (
        F.when(~F.col("has_all_fields"), "missing_column")
        .when(~F.col("is_well_formed"), "malformed_line")
        .when(F.isnull("crash_date"), "missing_date")
        .when(us_date("crash_date").isNull(), "invalid_date")
        .when(F.greatest(*invalid_count_flags), "invalid_count")
        .otherwise(ACCEPTED)
    )


def validate_export_records(attempts: DataFrame) -> DataFrame:
    """Parse the data lines of all complete exports once and materialize them with a validation ``outcome``."""
    return materialize(
        parse_export_records(attempts, COLLISION_FIELDS)
        .withColumn("outcome", _classify_record())
        .withColumn("line", F.when(F.col("outcome") != ACCEPTED, F.col("line")))
    )


def get_accepted_crashes(records: DataFrame) -> DataFrame:
    """Return the records accepted by :func:`validate_export_records` as silver crashes."""
    return clean_collisions(records.filter(F.col("outcome") == ACCEPTED))


def get_rejected_lines(records: DataFrame) -> DataFrame:
    """Return the lines rejected by :func:`validate_export_records`, with their location, reason and raw text."""
    rejected = records.filter(F.col("outcome") != ACCEPTED)
    return rejected.selectExpr("fetch_id", "line_no", "outcome AS reason", "line")


@frees_scratch
def load_exports(
    attempts: DataFrame, silver: PathLike, quarantine: PathLike
) -> DataFrame:
    """Overwrite ``silver`` with the valid records of all complete exports and ``quarantine`` with the rest.

    Each quarantined line keeps its raw text, source location and first matching rejection reason. Returns
    the record count and first line number per file and outcome. The files are parsed once, before either
    output is modified.
    """
    records = validate_export_records(attempts)
    replace_table(get_accepted_crashes(records), silver, MONTH_KEYS)
    replace_table(get_rejected_lines(records), quarantine)
    return records.groupBy("fetch_id", "outcome").agg(
        row_count("records"), F.min("line_no").alias("first_line")
    )
