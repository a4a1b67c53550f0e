"""Helpers for naming columns and for controlling where they are evaluated."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.expr(f"sum({name}) AS {name}") for name in map(quoted, col_names)]


def row_count(name: str) -> Column:
    """Return a ``count(*)`` aggregate aliased to ``name``."""
    return F.expr(f"count(*) AS {quoted(name)}")


def prevent_filter_pushdown(column: Column) -> Column:
    """Wrap an expression in a generator to block filter pushdown. Use it as a top-level column.

    Spark inlines a column's expression into every downstream filter on it, so an expensive parse runs
    two or three times per row. A filter on a generator's output is never pushed below the generator.
    """
    return F.explode(F.array(column))
