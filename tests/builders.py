"""Builders for small raw test tables. All places, holidays and crashes in the tests are fictional."""

import datetime
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.operators.crashes import parse_dated_crashes
from kerbline.operators.silver import clean_collisions, clean_holidays, clean_weather
from kerbline.schemas import INJURED, KILLED, METRICS, RAW_TABLES

JOB_FAILURE = (PySparkException, Py4JJavaError)

PUBLISHED_AT = datetime.datetime(2024, 6, 1, 12)

Rows = Iterable[Mapping | Sequence]


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def parse_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def days_from(start_date: str, count: int) -> list[datetime.date]:
    return [day(start_date) + datetime.timedelta(offset) for offset in range(count)]


def _report_fields(
    when: object, injured: object, killed: object, overrides: Mapping
) -> dict:
    """Build the shared report fields. ``when`` is a date, a datetime (also sets the time) or a raw date string."""
    return {
        "crash_date": f"{when:%m/%d/%Y}" if isinstance(when, datetime.date) else when,
        "crash_time": (
            f"{when:%H:%M}" if isinstance(when, datetime.datetime) else "12:00"
        ),
        "borough": "NORTH",
        "zip_code": "01001",
        **dict.fromkeys(METRICS, "0"),
        INJURED: None if injured is None else str(injured),
        KILLED: None if killed is None else str(killed),
        **overrides,
    }


def crash(
    collision_id: int,
    when: object = "01/01/2024",
    injured: object = 0,
    killed: object = 0,
    **fields,
):
    return {
        "collision_id": collision_id,
        "published_at": PUBLISHED_AT,
        **_report_fields(when, injured, killed, fields),
    }


def update(
    update_id: int,
    collision_id: int,
    hours: float,
    when="01/01/2024",
    injured=0,
    killed=0,
    **fields,
):
    """Build a collision update timestamped ``hours`` after ``PUBLISHED_AT``."""
    return {
        "update_id": update_id,
        "collision_id": collision_id,
        "change_type": "upsert",
        "updated_at": PUBLISHED_AT + datetime.timedelta(hours=hours),
        **_report_fields(when, injured, killed, fields),
    }


def holiday(
    date: str | None, name: str | None = "Lantern Day", types=("Public",), **fields
):
    return {
        "date": date,
        "name": name,
        "types": None if types is None else list(types),
        **fields,
    }


def weather_reading(date: object, **fields):
    defaults = {
        "station": "MAIN",
        "tmax": "100",
        "tmin": "50",
        "prcp": "0",
        "snow": "0",
    }
    return {"date": date and str(date), **defaults, **fields}


def download(
    fetch_id: int,
    content: str | None,
    file_name: str = "a.csv",
    hour: int = 0,
    completed=True,
):
    return (
        fetch_id,
        file_name,
        PUBLISHED_AT + datetime.timedelta(hours=hour),
        completed,
        content,
    )


def _to_arrow_table(schema: str, rows: Rows) -> pa.Table:
    spark_schema = StructType.fromDDL(RAW_TABLES.get(schema, schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def table(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from dicts or tuples. ``schema`` is a DDL string or the name of a raw table."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), RAW_TABLES.get(schema, schema)
    )


def write_table(path: Path, schema: str, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def raw_crashes(spark: SparkSession, rows: Rows) -> DataFrame:
    return table(spark, "collisions_raw", rows)


def typed_crashes(spark: SparkSession, rows: Rows) -> DataFrame:
    return parse_dated_crashes(raw_crashes(spark, rows))


def silver_crashes(spark: SparkSession, rows: Rows) -> DataFrame:
    return clean_collisions(raw_crashes(spark, rows), keep=["collision_id"])


def silver_holidays(spark: SparkSession, rows: Rows = ()) -> DataFrame:
    return clean_holidays(table(spark, "holidays_raw", rows))


def silver_weather(spark: SparkSession, rows: Rows = ()) -> DataFrame:
    return clean_weather(table(spark, "weather_raw", rows))


def list_data_files(directory: Path) -> set[str]:
    """Return the relative paths of the data files under a directory."""
    return {str(path.relative_to(directory)) for path in directory.rglob("part-*")}


def list_partitions(directory: Path) -> set[str]:
    """Return the relative paths of the partition directories that contain data files."""
    return {str(Path(name).parent) for name in list_data_files(directory)}
