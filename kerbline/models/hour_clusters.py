"""Cluster ZIP codes by their hourly crash distribution.

This is k-means with farthest-first initialization. Spark's ``KMeans`` initializes from a sample that depends
on how the input is partitioned and may leave a cluster empty; an enforcement plan needs the same full
set of clusters on every run. Only the centroids are collected to the driver.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import prevent_filter_pushdown
from kerbline.functions.dates import hour_of_day
from kerbline.functions.text import is_full_zip
from kerbline.operators.crashes import deduplicate_reports
from kerbline.sources.scratch import materialize

Centroid = Sequence[float]


def _build_hourly_profiles(raw: DataFrame, min_crashes: int) -> DataFrame:
    reports = raw.filter(is_full_zip("zip_code")).withColumn(
        "hour", prevent_filter_pushdown(hour_of_day("crash_time"))
    )
    crash_count, hour = F.count("*"), F.col("hour")
    shares = F.array(*[F.count_if(hour == h) / crash_count for h in range(24)])
    return (
        deduplicate_reports(reports.filter("hour IS NOT NULL"), "zip_code", "hour")
        .groupBy("zip_code")
        .agg(crash_count.alias("crashes"), shares.alias("profile"))
        .filter(F.col("crashes") >= min_crashes)
    )


def _centroid_distances(centroids: Sequence[Centroid]) -> Column:
    """Return an array of the Euclidean distances from a row's profile to each centroid."""

    def euclidean_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile", centroid, lambda share, mean: (share - mean) ** 2
        )
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    return F.transform(
        F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>"),
        euclidean_distance,
    )


def _add_farthest_centroids(
    profiles: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Add the profile farthest from all centroids until there are ``num_clusters`` or no distinct ones remain."""
    while len(centroids) < num_clusters:
        with_distance = profiles.withColumn(
            "distance", F.array_min(_centroid_distances(centroids))
        )
        farthest = with_distance.orderBy(F.desc("distance"), "zip_code").first()
        if farthest is None or (centroids and farthest.distance < 1e-12):
            break
        centroids = [*centroids, farthest.profile]
    return centroids


def _assign_clusters(profiles: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add the index of each profile's ``nearest`` centroid."""
    nearest = F.array_position("distances", F.array_min("distances")).cast("int") - 1
    return profiles.withColumn("distances", _centroid_distances(centroids)).withColumn(
        "nearest", nearest
    )


def _compute_centroids(assignments: DataFrame) -> dict[int, Centroid]:
    """Return the mean profile of each cluster, ordered by the cluster's smallest ZIP code."""
    # Use decimals so the result does not depend on summation order.
    mean = F.avg(F.col("share").cast("decimal(18,15)")).cast("double")
    rows = (
        assignments.select(
            "nearest", "zip_code", F.posexplode("profile").alias("hour", "share")
        )
        .groupBy("nearest", "hour")
        .agg(
            F.min(F.col("zip_code").cast("int")).alias("first_zip"), mean.alias("mean")
        )
        .collect()
    )
    means = {}
    for row in sorted(rows, key=lambda row: (row.first_zip, row.hour)):
        means.setdefault(row.nearest, []).append(row.mean)
    return means


def cluster_zips_by_hour(
    raw: DataFrame,
    num_clusters: int = 3,
    min_crashes: int = 50,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Return each five-digit ZIP code's ``cluster`` and its ``distance`` to the centroid.

    A ZIP code needs at least ``min_crashes`` crashes with a valid time. Its profile is the share of those
    crashes in each of the 24 hours. Iteration stops when no centroid moves by more than ``tolerance``, so
    no other centroid is closer to a ZIP code than its own by more than twice that.
    Clusters are numbered from 1 in the order of their smallest ZIP codes.
    """
    profiles = materialize(_build_hourly_profiles(raw, min_crashes))
    centroids, max_shift = [], math.inf
    while max_shift > tolerance:
        centroids = _add_farthest_centroids(profiles, centroids, num_clusters)
        assignments = _assign_clusters(profiles, centroids)
        means = _compute_centroids(assignments)
        shifts = [
            math.dist(centroid, means[index]) if index in means else math.inf
            for index, centroid in enumerate(centroids)
        ]
        centroids, max_shift = list(means.values()), max(shifts, default=0)

    cluster = F.array_position(
        F.lit(list(means)).cast("array<int>"), F.col("nearest")
    ).cast("int")
    distance = F.element_at(_centroid_distances(centroids), cluster)
    return assignments.select(
        "zip_code", "crashes", cluster.alias("cluster"), distance.alias("distance")
    )
