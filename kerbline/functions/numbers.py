"""Numeric parsing of string columns.

Spark's casts accept values that are not valid numbers in a feed (``NaN``, ``1d``, control characters),
so strings are validated against a regex first. Results are independent of the session's ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.columns import quoted
from kerbline.functions.text import SPACE

INTEGER_PATTERN = rf"^{SPACE}*+([+-]?[0-9]++){SPACE}*+\z"
DECIMAL_PATTERN = (
    rf"^{SPACE}*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?){SPACE}*+\z"
)


def _extract_match_sql(col_name: str, pattern: str) -> str:
    # Return null instead of an empty string: a failed cast costs about 100x as much as a successful one.
    return f"nullif(regexp_extract(string({quoted(col_name)}), r'{pattern}', 1), '')"


def _parse_integer_sql(col_name: str, data_type: str) -> str:
    text = f"string({quoted(col_name)})"
    # Fast path: nearly all counts are a single digit and can skip the regex.
    is_digit = f"octet_length({text}) = 1 AND contains('0123456789', {text})"
    return f"try_cast(if({is_digit}, {text}, {_extract_match_sql(col_name, INTEGER_PATTERN)}) AS {data_type})"


def parse_integer(col_name: str, data_type: str = "int") -> Column:
    """Parse an integer with optional sign and surrounding whitespace; null if invalid or out of range."""
    return F.expr(_parse_integer_sql(col_name, data_type))


def count_or_zero(col_name: str) -> Column:
    """Parse a casualty count, defaulting to 0 if it is missing or unparseable."""
    return F.expr(f"coalesce({_parse_integer_sql(col_name, 'int')}, 0)")


def parse_double(col_name: str) -> Column:
    """Parse a decimal string as a double, allowing surrounding whitespace; null if invalid or non-finite."""
    parsed = f"try_cast({_extract_match_sql(col_name, DECIMAL_PATTERN)} AS double)"
    # x % inf is x for finite values and NaN on overflow, so the string only needs to be parsed once.
    return F.expr(f"nanvl({parsed} % double('inf'), NULL)")


def from_tenths(reading: str) -> Column:
    """Convert a reading from tenths of a unit to units."""
    return F.expr(f"{quoted(reading)} / 10")


def celsius(reading: str) -> Column:
    """Convert tenths of a degree to degrees Celsius, rounded to one decimal place."""
    return F.expr(f"round({quoted(reading)} / 10, 1)")


def exact_square(count: Column) -> Column:
    """Square a count using decimal arithmetic to avoid overflow and precision loss."""
    decimal_count = count.cast("decimal(15,0)")
    return decimal_count * decimal_count
