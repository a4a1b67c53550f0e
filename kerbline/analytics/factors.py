"""Co-occurrence analysis of contributing factors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.text import category
from kerbline.operators.crashes import deduplicate_reports
from kerbline.schemas import FACTORS
from kerbline.sources.scratch import materialize


def factor_pairs(reports: DataFrame, min_crashes: int = 5) -> DataFrame:
    """Return factor pairs that co-occur in at least ``min_crashes`` crashes, with their lift.

    Crashes are pre-aggregated by factor combination. A crash lists at most five factors, so each
    itemset explodes into at most ten pairs.
    """
    factors = F.sort_array(
        F.array_distinct(F.array_compact(F.array(*map(category, FACTORS))))
    )
    itemsets = materialize(
        deduplicate_reports(reports, *FACTORS)
        .groupBy(*FACTORS)
        .count()
        .select(factors.alias("factors"), "count")
    )
    crashes_with_factor = (
        itemsets.filter(F.size("factors") > 0).agg(F.sum("count")).scalar()
    )
    exploded_factors = itemsets.select(
        "*", F.posexplode("factors").alias("index", "factor_a")
    )
    factor_counts = exploded_factors.groupBy("factor_a").agg(
        F.sum("count").alias("crashes_a")
    )
    remaining_factors = F.slice("factors", F.col("index") + 2, len(FACTORS))
    lift = (
        F.col("crashes") / F.col("crashes_a") * crashes_with_factor / F.col("crashes_b")
    )
    return (
        exploded_factors.withColumn("factor_b", F.explode(remaining_factors))
        .groupBy("factor_a", "factor_b")
        .agg(F.sum("count").alias("crashes"))
        .filter(F.col("crashes") >= min_crashes)
        .join(factor_counts, "factor_a")
        .join(factor_counts.toDF("factor_b", "crashes_b"), "factor_b")
        .select(
            "factor_a",
            "factor_b",
            "crashes",
            "crashes_a",
            "crashes_b",
            lift.alias("lift"),
        )
    )
