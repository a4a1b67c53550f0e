"""Query registry and loader for the independent SQL used to cross-check query results."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kerbline.queries import (
    amendments,
    analytics,
    layers,
    models,
    quality,
    reports,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

SQL_FOLDER = Path(__file__).parent / "sql"

_QUERY_MODULES = (
    layers,
    reports,
    quality,
    amendments,
    analytics,
    models,
    streams,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name and ordered by module."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_cross_check_sql(name: str, sql_dir: Path = SQL_FOLDER) -> str | None:
    """Return a query's DuckDB cross-check statement over the raw table views, or ``None`` if it has none.

    The statement is read from ``<sql_dir>/<name>.sql``. Dependencies listed on ``-- uses:`` lines are
    prepended as common table expressions.
    """
    if not (sql_dir / f"{name}.sql").exists():
        return None
    ctes = {}

    def add_cte(cte_name: str, source_dir: Path) -> None:
        sql = (source_dir / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency, SQL_FOLDER)
        ctes.setdefault(cte_name, sql)

    add_cte(name, sql_dir)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
