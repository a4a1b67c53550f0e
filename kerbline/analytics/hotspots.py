"""Grid-based crash hotspot detection, independent of administrative boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import row_count, sum_columns
from kerbline.functions.geo import has_valid_coordinates, grid_cell_columns
from kerbline.operators.components import with_regions
from kerbline.operators.crashes import deduplicate_reports
from kerbline.sources.scratch import materialize


def hotspot_zones(
    reports: DataFrame, cells_per_degree: int = 500, threshold_multiplier: int = 2
) -> DataFrame:
    """Cluster connected dense grid cells into zones, each identified by its south-westernmost cell.

    A cell is dense if its crash count is at least ``threshold_multiplier`` times the mean of non-empty cells.
    """
    cells = materialize(
        deduplicate_reports(
            reports.filter(has_valid_coordinates()),
            *grid_cell_columns(cells_per_degree),
            "casualties",
        )
        .groupBy("cell_row", "cell_column")
        .agg(row_count("crashes"), *sum_columns("casualties"))
    )
    threshold = cells.agg(F.avg("crashes") * threshold_multiplier).scalar()
    min_cell = F.min(F.struct("cell_row", "cell_column"))
    return (
        with_regions(cells.filter(F.col("crashes") >= threshold))
        .groupBy("region")
        .agg(
            min_cell["cell_row"].alias("zone_row"),
            min_cell["cell_column"].alias("zone_column"),
            row_count("cells"),
            *sum_columns("crashes", "casualties"),
        )
        .drop("region")
    )
