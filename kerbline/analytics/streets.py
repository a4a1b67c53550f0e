"""Rankings of streets and intersections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.columns import prevent_filter_pushdown, sum_columns
from kerbline.functions.text import normalize_street
from kerbline.operators.crashes import deduplicate_reports
from kerbline.sources.scratch import materialize

_INTERSECTION_COLUMNS = ("on_street_name", "cross_street_name")


def _totals() -> list[Column]:
    return [
        *sum_columns("crashes", "casualties"),
        F.max("last_crash").alias("last_crash"),
    ]


def _with_canonical_names(
    intersections: DataFrame, street_names: DataFrame
) -> DataFrame:
    lookup = street_names.select("street_name", "canonical_street")
    for name in _INTERSECTION_COLUMNS:
        resolved = intersections.join(lookup.toDF(name, "canonical"), name)
        intersections = resolved.drop(name).withColumnRenamed("canonical", name)
    return intersections


def dangerous_intersections(
    crashes: DataFrame, street_names: DataFrame | None = None, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` intersections by casualties, ignoring the order of the two street names.

    Names are normalized for case and whitespace, or mapped to canonical streets if ``street_names`` (from
    ``resolve_street_names``) is given. Crashes are pre-aggregated by raw name before either step.
    """
    raw_totals = (
        deduplicate_reports(
            crashes.dropna(subset=_INTERSECTION_COLUMNS),
            *_INTERSECTION_COLUMNS,
            "casualties",
            "date"
        )
        .withColumns({"crashes": F.lit(1), "last_crash": F.col("date")})
        .groupBy(*_INTERSECTION_COLUMNS)
        .agg(*_totals())
    )
    if street_names is None:
        normalized = raw_totals.withColumns(
            {
                name: prevent_filter_pushdown(normalize_street(name))
                for name in _INTERSECTION_COLUMNS
            }
        )
    else:
        normalized = _with_canonical_names(raw_totals, street_names)

    sort_order = [F.desc("casualties"), F.desc("crashes"), "street_a", "street_b"]
    top_intersections = (
        normalized.groupBy(
            F.least(*_INTERSECTION_COLUMNS).alias("street_a"),
            F.greatest(*_INTERSECTION_COLUMNS).alias("street_b"),
        )
        .agg(*_totals())
        .filter("street_a != street_b")
        .orderBy(*sort_order)
        .limit(top_n)
    )
    return top_intersections.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("rank"), "*"
    )


def frequent_streets(raw: DataFrame, support_denominator: int = 200) -> DataFrame:
    """Return streets that appear in at least ``1 / support_denominator`` of the rows with a street name.

    Counts are exact. Map-side aggregation by spelling shuffles about as little data as a sketch would,
    and avoids merging all partial results in a single task.
    """
    streets = materialize(
        raw.groupBy("on_street_name")
        .count()
        .groupBy(normalize_street("on_street_name").alias("street"))
        .agg(F.sum("count").alias("crashes"))
    ).filter("street IS NOT NULL")
    with_total = streets.withColumn(
        "total_crashes", streets.agg(F.sum("crashes")).scalar()
    )
    return with_total.filter(
        F.col("crashes") * support_denominator >= F.col("total_crashes")
    )
