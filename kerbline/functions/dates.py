"""Date and time expressions. All values are local and independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.columns import quoted

_US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_CLOCK_TIME = r"^(?:[01]?[0-9]|2[0-3]):[0-5][0-9]\z"


def us_date(column: str) -> Column:
    """Parse a date in M/d/yyyy format; null if invalid."""
    column = quoted(column)
    return F.expr(
        f"if({column} RLIKE r'{_US_DATE}', try_to_date({column}, 'M/d/yyyy'), NULL)"
    )


def iso_date(column: str) -> Column:
    """Parse a date in yyyy-MM-dd format; null if invalid."""
    column = f"string({quoted(column)})"
    return F.expr(
        f"if({column} RLIKE r'{_ISO_DATE}', try_cast({column} AS date), NULL)"
    )


def _minute_of_day_sql(time_col: str) -> str:
    time_col = quoted(time_col)
    minutes = f"try_cast(substring_index({time_col}, ':', 1) AS int) * 60 + try_cast(right({time_col}, 2) AS int)"
    return f"if({time_col} RLIKE r'{_CLOCK_TIME}', {minutes}, NULL)"


def hour_of_day(time_col: str) -> Column:
    """Extract the hour from a time string between 0:00 and 23:59; null if invalid."""
    return F.expr(f"int({_minute_of_day_sql(time_col)} DIV 60)")


def epoch_minute(date_col: str, time_col: str) -> Column:
    """Convert a date and a time string to minutes since 1970-01-01; null if the time is invalid."""
    return F.expr(
        f"unix_date({quoted(date_col)}) * 1440L + {_minute_of_day_sql(time_col)}"
    )


def to_local_timestamp(date_col: str, time_col: str) -> Column:
    """Combine a date and a time string into a ``timestamp_ntz``; null if the time is invalid."""
    return F.expr(
        f"CAST({quoted(date_col)} AS timestamp_ntz) + make_dt_interval(0, 0, {_minute_of_day_sql(time_col)})"
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``, both ``timestamp_ntz`` columns."""
    return (end - start).cast("decimal(18,6)").cast("double") / 3600


def is_weekend(date_col: str) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return F.expr(f"weekday({quoted(date_col)}) >= 5")


def month_start(date_col: str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.expr(f"trunc({quoted(date_col)}, 'month')")


def month_partition_columns(date_col: str = "date") -> dict[str, Column]:
    """Derive the ``year`` and ``month`` partition columns from a date."""
    return {part: F.expr(f"{part}({quoted(date_col)})") for part in ("year", "month")}


def date_literal(day: datetime.date | None) -> Column:
    """Return a date literal, or a date-typed null for ``None``."""
    return F.expr(f"DATE '{day.isoformat()}'" if day else "date(NULL)")


def year_start(year: int) -> Column:
    """Return January 1 of ``year`` as a date literal."""
    return date_literal(datetime.date(year, 1, 1))
