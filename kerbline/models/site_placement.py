"""Placement of a limited number of safety sites to maximise casualty coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import sum_columns
from kerbline.functions.geo import (
    has_valid_coordinates,
    grid_cell_columns,
    explode_neighbour_cells,
)
from kerbline.operators.crashes import deduplicate_reports
from kerbline.sources.readers import create_small_table
from kerbline.sources.scratch import frees_scratch, materialize

SITES_SCHEMA = "pick_no int, site_row int, site_column int, added_casualties bigint, covered_share double"

# A site's coverage overlaps that of at most this many candidates, including itself.
_MAX_OVERLAPPING_SITES = 25


def _build_candidate_sites(cells: DataFrame) -> DataFrame:
    """Return each cell that has a crash, with the cells it ``covers`` (up to nine) and their total ``casualties``."""
    is_centre_cell = F.expr(
        "covered.cell_row = cell_row AND covered.cell_column = cell_column"
    )
    return (
        explode_neighbour_cells(cells.withColumn("covered", F.struct("*")))
        .groupBy("cell_row", "cell_column")
        .agg(
            F.collect_list("covered").alias("covers"),
            *sum_columns("casualties"),
            F.bool_or(is_centre_cell).alias("used"),
        )
        .filter("used")
    )


@frees_scratch
def place_sites(
    reports: DataFrame, budget: int = 100, cells_per_degree: int = 500
) -> DataFrame:
    """Greedily select up to ``budget`` grid cells by the uncovered casualties in their 3 x 3 neighbourhoods.

    Greedy selection achieves at least 63% of the optimal coverage. Ties are broken by lowest row, then column.
    Spark ranks all candidates and only the top ``25 * budget`` are collected. This does not change the result:
    each selection lowers the marginal gain of at most 25 candidates, so one of those collected is always
    unaffected and outranks every candidate that was left out.
    """
    casualty_count = sum(
        F.greatest(name, F.lit(0)).cast("bigint") for name in ("injured", "killed")
    )
    cells = materialize(
        deduplicate_reports(
            reports.filter(has_valid_coordinates()),
            *grid_cell_columns(cells_per_degree),
            casualty_count.alias("casualties"),
        )
        .groupBy("cell_row", "cell_column")
        .agg(*sum_columns("casualties"))
    )
    total_casualties = cells.agg(F.sum("casualties")).first()[0]
    ranked_sites = _build_candidate_sites(cells).orderBy(
        F.desc("casualties"), "cell_row", "cell_column"
    )
    uncovered = {
        site[:2]: set(site.covers)
        for site in sorted(ranked_sites.take(_MAX_OVERLAPPING_SITES * budget))
    }

    def marginal_gain(site: tuple[int, int]) -> int:
        return sum(casualties for _, _, casualties in uncovered[site])

    selected, covered_casualties = [], 0
    while (
        uncovered
        and len(selected) < budget
        and (gain := marginal_gain(site := max(uncovered, key=marginal_gain)))
    ):
        covered_casualties += gain
        selected.append(
            (len(selected) + 1, *site, gain, covered_casualties / total_casualties)
        )
        uncovered = {
            candidate: remaining - uncovered[site]
            for candidate, remaining in uncovered.items()
        }
    return create_small_table(reports.sparkSession, selected, SITES_SCHEMA)
