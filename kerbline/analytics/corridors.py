"""High-injury network: the corridors that account for the most casualties over the least road length.

No road network dataset is required. Roads are inferred from crash coordinates and street names, each crash
is projected onto its road, and a sliding window finds the segments with the highest casualty density.
"""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from kerbline.functions.columns import sum_columns
from kerbline.functions.geo import (
    AXES,
    METRES_PER_DEGREE,
    has_valid_coordinates,
    grid_cell_columns,
)
from kerbline.functions.streets import extract_street_from_address
from kerbline.functions.text import trim_whitespace
from kerbline.operators.components import with_regions
from kerbline.operators.crashes import deduplicate_reports
from kerbline.operators.ordering import with_running_totals
from kerbline.sources.scratch import frees_scratch, materialize

# Crash coordinates are snapped to grid points about 10 metres apart.
_POINTS_PER_DEGREE = 10_000

# Points with the same street name belong to one road if their grid cells (about 2 km) are connected.
_ROAD_CELLS_PER_DEGREE = 50

_CRASH_METRICS = ("crashes", "injured", "killed")


def _length_m(block_m: int) -> Column:
    return ((F.max("block") - F.min("block") + 1) * block_m).alias("length_m")


def _casualties() -> Column:
    return F.col("injured") + F.col("killed")


def _aggregate_by_point(reports: DataFrame, street_names: DataFrame) -> DataFrame:
    """Sum crash metrics by street and grid point. Each crash is assigned to one street to avoid double counting."""
    street_columns = ("on_street_name", "address_street", "cross_street_name")
    snapped_crashes = deduplicate_reports(
        reports.filter(has_valid_coordinates()).withColumn(
            "address_street", extract_street_from_address("off_street_name")
        ),
        F.coalesce(
            *[
                F.when(trim_whitespace(name) != "", F.col(name))
                for name in street_columns
            ]
        ).alias("street_name"),
        *[
            (F.rint(F.col(axis) * _POINTS_PER_DEGREE) / _POINTS_PER_DEGREE).alias(axis)
            for axis in AXES
        ],
        *[F.greatest(name, F.lit(0)).alias(name) for name in ("injured", "killed")],
    )
    return (
        snapped_crashes.withColumn("crashes", F.lit(1))
        .groupBy("street_name", *AXES)
        .agg(*sum_columns(*_CRASH_METRICS))
        .join(
            street_names.select(
                "street_name", F.col("canonical_street").alias("street")
            ),
            "street_name",
        )
        .select(
            "street", *AXES, *grid_cell_columns(_ROAD_CELLS_PER_DEGREE), *_CRASH_METRICS
        )
    )


def _assign_road_ids(points: DataFrame) -> DataFrame:
    """Add a ``road`` id that separates distant streets with the same name and isolates outlier coordinates."""
    join_keys = ["street", "cell_row", "cell_column"]
    roads = materialize(with_regions(points.select(*join_keys).distinct(), ["street"]))
    return (
        points.join(roads, join_keys)
        .withColumnRenamed("region", "road")
        .drop("cell_row", "cell_column")
    )


def _aggregate_by_block(points: DataFrame, block_m: int) -> DataFrame:
    """Sum crash metrics by road and block, numbering blocks along the principal axis of the road's points."""
    longitude_scale = F.cos(F.radians(F.avg("latitude")))
    east_variance = F.var_pop("longitude") * longitude_scale * longitude_scale
    covariance = F.covar_pop("longitude", "latitude") * longitude_scale
    axis_angle = F.atan2(2 * covariance, east_variance - F.var_pop("latitude")) / 2
    # Round so that floating-point summation order across tasks cannot move a point into another block.
    road_axes = points.groupBy("road").agg(
        F.min("latitude").alias("origin_latitude"),
        F.min("longitude").alias("origin_longitude"),
        F.round(F.sin(axis_angle), 6).alias("northward"),
        F.round(F.cos(axis_angle) * longitude_scale, 6).alias("eastward"),
    )
    north = (F.col("latitude") - F.col("origin_latitude")) * F.col("northward")
    east = (F.col("longitude") - F.col("origin_longitude")) * F.col("eastward")
    return (
        points.join(road_axes, "road")
        .groupBy(
            "road",
            "street",
            F.floor((north + east) * (METRES_PER_DEGREE / block_m)).alias("block"),
        )
        .agg(
            *sum_columns(*_CRASH_METRICS),
            *[F.round(F.avg(axis), 6).alias(axis) for axis in AXES],
        )
    )


def _score_blocks(blocks: DataFrame, window_blocks: int) -> DataFrame:
    """Add ``score``: the maximum casualty count over all windows of ``window_blocks`` that contain the block."""
    road_window = Window.partitionBy("road").orderBy("block")
    forward_sum = F.sum(_casualties()).over(
        road_window.rangeBetween(0, window_blocks - 1)
    )
    score = F.max("ahead").over(road_window.rangeBetween(1 - window_blocks, 0))
    return (
        blocks.withColumn("ahead", forward_sum).withColumn("score", score).drop("ahead")
    )


def _total_and_cutoff(blocks: DataFrame, target_share: float) -> Row:
    """Return total casualties and the highest score such that blocks at or above it cover ``target_share``."""
    # The unpartitioned window is small: one row per distinct score, and only about sqrt(n) scores for n casualties.
    score_window = Window.orderBy(F.desc("score"))
    unbounded_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    casualties = F.sum("casualties")
    return (
        blocks.groupBy("score")
        .agg(F.sum(_casualties()).alias("casualties"))
        .withColumns(
            {
                "held": casualties.over(score_window),
                "total": casualties.over(unbounded_window),
            }
        )
        .filter(F.col("held") >= F.col("total") * target_share)
        .agg(F.max("total"), F.max("score"))
        .first()
    )


def _merge_blocks_into_corridors(
    blocks: DataFrame, window_blocks: int, block_m: int
) -> DataFrame:
    """Merge consecutive blocks that are less than ``window_blocks`` apart into corridors."""
    road_window = Window.partitionBy("road").orderBy("block")
    is_break = F.col("block") - F.lag("block").over(road_window) >= window_blocks
    return (
        blocks.withColumn("is_break", is_break)
        .withColumn("stretch", F.count_if("is_break").over(road_window))
        .groupBy("road", "street", "stretch")
        .agg(
            *[F.min_by(axis, "block").alias(f"from_{axis}") for axis in AXES],
            *[F.max_by(axis, "block").alias(f"to_{axis}") for axis in AXES],
            _length_m(block_m),
            *sum_columns(*_CRASH_METRICS),
        )
        .drop("road", "stretch")
    )


@frees_scratch
def high_injury_corridors(
    reports: DataFrame,
    street_names: DataFrame,
    target_share: float = 0.6,
    block_m: int = 100,
    window_blocks: int = 5,
) -> DataFrame:
    """Return the highest-density corridors that together account for at least ``target_share`` of casualties.

    ``street_names`` is the output of ``resolve_street_names``. Corridors are ranked by casualties per kilometre,
    using a minimum length of one window so that a single intersection does not dominate the ranking.
    ``casualty_share`` and ``length_share`` are cumulative in rank order. Their denominators are all casualties
    with coordinates and a street name, and the total length of road with observed crashes, respectively.

    Roads are measured along a straight axis, which underestimates the length of sharply curved roads.
    """
    points = _assign_road_ids(materialize(_aggregate_by_point(reports, street_names)))
    blocks = materialize(
        _score_blocks(_aggregate_by_block(points, block_m), window_blocks)
    )
    network_length_m = (
        blocks.groupBy("road").agg(_length_m(block_m)).agg(F.sum("length_m")).first()[0]
    )
    casualty_blocks = blocks.filter(_casualties() > 0)
    total_casualties, cutoff = _total_and_cutoff(casualty_blocks, target_share)

    length_km = F.col("length_m") / 1000
    corridors = _merge_blocks_into_corridors(
        casualty_blocks.filter(F.col("score") >= cutoff), window_blocks, block_m
    ).withColumns(
        {"length_km": length_km, "casualties_per_km": _casualties() / length_km}
    )
    adjusted_density = _casualties() / F.greatest(
        "length_m", F.lit(window_blocks * block_m)
    )
    sort_order = [
        adjusted_density.desc(),
        F.desc("killed"),
        "street",
        "from_latitude",
        "from_longitude",
    ]
    running_totals = {
        "rank": F.lit(1),
        "casualties_so_far": _casualties(),
        "metres_so_far": F.col("length_m"),
    }
    return (
        with_running_totals(corridors, [], sort_order, running_totals)
        .select(
            "rank",
            *corridors.drop("length_m").columns,
            (F.col("casualties_so_far") / total_casualties).alias("casualty_share"),
            (F.col("metres_so_far") / network_length_m).alias("length_share"),
        )
        .orderBy("rank")
    )
