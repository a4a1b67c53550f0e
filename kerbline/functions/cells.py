"""Field-level parsing of CSV lines stored in a DataFrame column.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. Each stored
export has its own header, and its malformed lines must be detected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.columns import quoted
from kerbline.functions.numbers import DECIMAL_PATTERN, parse_double, parse_integer

# Quotes are valid only in consecutive quoted segments that span a whole cell; "a""b" is two segments.
_VALID_CSV_LINE_PATTERN = r'^[^"]*+(?:(?<![^,])(?:"[^"]*+")++(?![^,])[^"]*+)*+\z'

# Column types from narrowest to widest; each can hold the values of those before it.
CELL_TYPES = ("bigint", "double", "string")


def split_cells(line_col: str) -> Column:
    """Split a CSV line into cells to decode with :func:`cell_text`; null if its quoting is malformed.

    Quoted commas are masked as line feeds, which never occur within a line, so a plain split is safe.
    """

    def mask_quoted_commas(segment: Column, index: Column) -> Column:
        return F.when(index % 2 == 0, segment).otherwise(
            F.replace(segment, F.lit(","), F.lit("\n"))
        )

    masked = F.array_join(F.transform(F.split(line_col, '"'), mask_quoted_commas), '"')
    return F.when(F.col(line_col).rlike(_VALID_CSV_LINE_PATTERN), F.split(masked, ","))


def cell_text(cell: Column) -> Column:
    """Decode a cell from :func:`split_cells`: strip outer quotes, unescape quotes and restore commas."""
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        cell.startswith('"'), F.replace(unquoted, F.lit("\n"), F.lit(","))
    ).otherwise(cell)


def narrowest_type(col_name: str) -> Column:
    """Infer a cell's narrowest type as an index into ``CELL_TYPES``; null if the cell is empty."""
    cell = F.col(quoted(col_name))
    numeric_type_index = F.when(
        parse_integer(col_name, "bigint").isNotNull(), 0
    ).otherwise(1)
    return F.when(
        cell != "", F.when(cell.rlike(DECIMAL_PATTERN), numeric_type_index).otherwise(2)
    )


def try_cast_cell(col_name: str, data_type: str) -> Column:
    """Cast a cell's text to ``data_type``; null if the cast fails."""
    if data_type in ("int", "bigint"):
        return parse_integer(col_name, data_type)
    if data_type == "double":
        return parse_double(col_name)
    return F.col(quoted(col_name)).try_cast(data_type)
