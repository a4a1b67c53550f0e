"""Flags and labels shared across tables and reports. Flags are never null."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.columns import quoted
from kerbline.functions.numbers import parse_integer
from kerbline.schemas import IMPACT_TAGS


def null_as_label(col_name: str, label: str) -> Column:
    """Replace nulls with ``label``. Blank strings are left unchanged."""
    return F.expr(f"coalesce({quoted(col_name)}, {label!r})")


def null_as_false(flag_col: str) -> Column:
    """Replace nulls in a boolean column with false."""
    return F.expr(f"coalesce({quoted(flag_col)}, false)")


def is_positive(reading: str) -> Column:
    """Check whether a reading is non-null and greater than zero."""
    return F.expr(f"coalesce({quoted(reading)} > 0, false)")


def any_code_set(*code_cols: str) -> Column:
    """Check whether any weather-type code equals 1. Unparseable codes are treated as unset."""
    return reduce(
        or_, [parse_integer(code_col).eqNullSafe(1) for code_col in code_cols]
    )


def has_any_tag(tags_col: str, target_tags: Iterable[str]) -> Column:
    """Check whether an array column contains an exact match for any of ``target_tags``."""
    return F.expr(
        f"coalesce(arrays_overlap({quoted(tags_col)}, array({', '.join(map(repr, target_tags))})), false)"
    )


def impact_flags(types: str = "types") -> dict[str, Column]:
    """Return the three holiday impact flags. A holiday can set several of them, or none."""
    return {flag: has_any_tag(types, tags) for flag, tags in IMPACT_TAGS.items()}


def weather_condition() -> Column:
    """Derive a label from a row's weather flags, in order of precedence: snow, rain, fog, clear."""
    return (
        F.when(F.col("has_snow"), "Snow")
        .when(F.col("has_rain"), "Rain")
        .when(F.col("is_foggy"), "Fog")
        .otherwise("Clear")
    )


def holiday_label(is_holiday: Column) -> Column:
    """Label a row as ``Holiday`` or ``Regular Day``."""
    return F.when(is_holiday, "Holiday").otherwise("Regular Day")


def weekend_label() -> Column:
    """Label a row as ``Weekend`` or ``Weekday`` based on its ``is_weekend`` column."""
    return F.when(F.col("is_weekend"), "Weekend").otherwise("Weekday")
