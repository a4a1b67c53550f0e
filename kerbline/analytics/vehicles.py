"""Casualty odds ratios by vehicle type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import row_count, sum_columns
from kerbline.functions.text import category
from kerbline.operators.crashes import deduplicate_reports
from kerbline.operators.salting import lookup
from kerbline.schemas import FACTORS, VEHICLE_TYPES
from kerbline.sources.scratch import frees_scratch, materialize


@frees_scratch
def vehicle_type_odds(reports: DataFrame) -> DataFrame:
    """Compute the adjusted casualty odds ratio for crashes with versus without each vehicle type.

    Crashes are stratified by primary contributing factor and vehicle count. Strata are pooled with the
    Mantel-Haenszel estimator to control for confounding by crash type. A stratum without the vehicle type
    contributes nothing to either sum, so each type is joined only to the strata in which it occurs.
    """
    vehicles = F.array_compact(F.array(*map(category, VEHICLE_TYPES)))
    stratum = F.struct(
        F.size("vehicles").alias("vehicles"), category(FACTORS[0]).alias("factor")
    )
    # A null vehicle type marks the stratum total, so one pass computes both per-type and per-stratum counts.
    counts = materialize(
        deduplicate_reports(
            reports,
            FACTORS[0],
            vehicles.alias("vehicles"),
            (F.col("casualties") > 0).alias("hurts"),
        )
        .withColumn(
            "vehicle_type",
            F.explode(F.array_append(F.array_distinct("vehicles"), None)),
        )
        .groupBy("vehicle_type", stratum.alias("stratum"))
        .agg(row_count("crashes"), F.count_if("hurts").alias("casualty_crashes"))
    )
    strata = counts.filter("vehicle_type IS NULL").selectExpr(
        "stratum", "crashes AS total", "casualty_crashes AS total_hurting"
    )
    exposed_cases = F.col("casualty_crashes")
    exposed_noncases = F.col("crashes") - F.col("casualty_crashes")
    unexposed_cases = F.col("total_hurting") - exposed_cases
    unexposed_noncases = F.col("total") - F.col("total_hurting") - exposed_noncases
    odds_ratio = F.try_divide(
        F.sum(exposed_cases / F.col("total") * unexposed_noncases),
        F.sum(exposed_noncases / F.col("total") * unexposed_cases),
    )
    return (
        lookup(counts.filter("vehicle_type IS NOT NULL"), strata, ["stratum"], "inner")
        .groupBy("vehicle_type")
        .agg(
            *sum_columns("crashes", "casualty_crashes"), odds_ratio.alias("odds_ratio")
        )
    )
