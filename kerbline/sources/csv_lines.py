"""Detect malformed CSV lines before parsing, to prevent silent data loss.

Spark's CSV reader never reports quoting errors. An unclosed quote consumes the rest of its line in
single-line mode, and the rest of the file in multiline mode.
"""

import os
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.ordering import with_running_totals
from kerbline.sources.filesystem import PathLike
from kerbline.sources.scratch import frees_scratch

# A cell is either fully quoted or does not start with a quote, so 12" is a valid unquoted value.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^",][^,]*+)?+'

# Multiline record boundaries can only be found by counting quotes, so unquoted cells must not contain any.
_STRICT_CELL_PATTERN = rf'(?>"{_QUOTED_TEXT_PATTERN}"|[^",]*+)'
_RECORD_PREFIX_PATTERN = rf'^(?:{_STRICT_CELL_PATTERN},)*+(?:{_STRICT_CELL_PATTERN}|"{_QUOTED_TEXT_PATTERN})\z'


class MalformedCsvError(ValueError):
    """Raised when a CSV source cannot be read without losing or corrupting rows."""


def _read_lines_with_position(spark: SparkSession, path: PathLike) -> DataFrame:
    return spark.read.text(os.fspath(path)).selectExpr(
        "value",
        "_metadata.file_path AS file",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
    )


def _malformed_reason(header: str) -> Column:
    delimiter_count = len(re.findall(f"{_CELL_PATTERN},", header + ",")) - 1
    line = F.col("value")
    is_valid = line.rlike(
        rf"^{_CELL_PATTERN}(?:,{_CELL_PATTERN}){{{delimiter_count}}}+\z"
    ) | (F.trim(line) == "")
    reason = F.when(
        line.rlike(rf"^{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"), "wrong_cell_count"
    ).otherwise("broken_quoting")
    return F.when(~is_valid, reason)


@dataclass(frozen=True)
class LineCheckResult:
    """The ``header`` line shared by a set of CSV files and their malformed line count (``damaged``)."""

    header: str
    damaged: int

    def reason(self) -> Column:
        """Classify ``value`` as ``broken_quoting`` or ``wrong_cell_count``, or null if it is valid or blank."""
        return _malformed_reason(self.header)

    def columns(self) -> list[str]:
        """Return the unquoted column names from the header."""
        cells = re.findall(f"({_CELL_PATTERN}),", self.header + ",")
        return [
            cell[1:-1].replace('""', '"') if cell.startswith('"') else cell
            for cell in cells
        ]

    def is_record(self) -> Column:
        """Check whether a well-formed line in ``value`` is a data row (neither blank nor the header)."""
        line = F.col("value")
        return line.rlike(r"[^\x00-\x20]") & (line != self.header)

    def is_empty(self, column: str) -> Column:
        """Check whether a well-formed line in ``value`` has an empty cell, quoted or not, for ``column``."""
        return F.col("value").rlike(
            rf'^(?:{_CELL_PATTERN},){{{self.columns().index(column)}}}+(?:"")?(?:,|\z)'
        )


def check_lines(spark: SparkSession, path: PathLike) -> LineCheckResult:
    """Validate CSV files with one record per line in a single splittable scan. All headers must match."""
    lines_df = _read_lines_with_position(spark, path).filter("trim(value) != ''")
    first_row = lines_df.select("value").first()
    if first_row is None:
        raise MalformedCsvError(f"{path} has no rows and no header")
    file_stats_df = lines_df.groupBy("file").agg(
        F.min_by("value", "place").alias("header"),
        F.count(_malformed_reason(first_row.value)).alias("damaged"),
    )
    layouts = file_stats_df.groupBy("header").agg(F.sum("damaged")).take(2)
    if len(layouts) > 1:
        raise MalformedCsvError(
            f"The files of {path} have different headers: {[row[0] for row in layouts]}"
        )
    if not re.fullmatch(f"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*", first_row.value):
        raise MalformedCsvError(f"The header of {path} has broken quoting")
    return LineCheckResult(*layouts[0])


@frees_scratch
def require_sound_quoting(spark: SparkSession, path: PathLike) -> None:
    """Raise ``MalformedCsvError`` unless the quoting in multiline CSV files follows RFC 4180.

    A malformed record cannot be quarantined here, because there is no way to tell where it should end.
    """
    line = F.col("value")
    quote_stats_df = (
        _read_lines_with_position(spark, path)
        .filter(line.contains('"'))
        .select(
            "file",
            "place",
            (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))).alias(
                "quotes"
            ),
            line.rlike(_RECORD_PREFIX_PATTERN).alias("can_start"),
            F.concat(F.lit('"'), line)
            .rlike(_RECORD_PREFIX_PATTERN)
            .alias("can_continue"),
        )
    )
    first_malformed = (
        with_running_totals(
            quote_stats_df, ["file"], ["place"], {"so_far": F.col("quotes")}
        )
        .withColumn(
            "fits", F.expr("if((so_far - quotes) % 2 = 0, can_start, can_continue)")
        )
        .groupBy("file")
        .agg(F.expr("bool_and(fits) AND sum(quotes) % 2 = 0 AS is_sound"))
        .filter("NOT is_sound")
        .first()
    )
    if first_malformed:
        raise MalformedCsvError(f"{first_malformed.file} has broken quoting")
