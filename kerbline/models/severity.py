"""Crash severity estimates that account for sampling noise in small groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.columns import row_count, sum_columns
from kerbline.operators.crashes import deduplicate_reports
from kerbline.schemas import UNKNOWN_BOROUGH
from kerbline.sources.scratch import materialize


def poisson_quantiles(mean: Column, count: int) -> Column:
    """Return an array of ``count`` evenly spaced quantiles of the Poisson distribution with the given mean.

    The CDF is summed term by term for any mean, over a range that covers all but 1e-10 of the probability mass.
    """
    half_width = 7 * F.sqrt(mean) + 7
    support = F.sequence(
        F.greatest(F.floor(mean - half_width), F.lit(0)), F.ceil(mean + half_width)
    )

    def build_state(mass: Column, cumulative: Column, quantiles: Column) -> Column:
        return F.struct(
            mass.alias("mass"),
            cumulative.alias("cumulative"),
            quantiles.alias("quantiles"),
        )

    def accumulate_cdf(initial_mass: Column, num_quantiles: int) -> Column:
        def update_state(acc: Column, value: Column) -> Column:
            cumulative = acc["cumulative"] + acc["mass"]
            quantiles = acc["quantiles"]
            num_new = F.floor(cumulative * num_quantiles + 0.5).cast("int") - F.size(
                quantiles
            )
            extended = F.when(
                num_new > 0,
                F.concat(quantiles, F.array_repeat(value.cast("double"), num_new)),
            )
            return build_state(
                acc["mass"] * mean / (value + 1),
                cumulative,
                extended.otherwise(quantiles),
            )

        return F.aggregate(
            support,
            build_state(initial_mass, F.lit(0.0), F.array().cast("array<double>")),
            update_state,
        )

    # Masses are relative to the first, so one pass computes the normalising constant and a second the quantiles.
    return accumulate_cdf(1 / accumulate_cdf(F.lit(1.0), 0)["cumulative"], count)[
        "quantiles"
    ]


def severity_intervals(
    crashes: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 1_000,
    min_crashes: int = 100,
) -> DataFrame:
    """Return casualties per crash for each known borough, with a bootstrap confidence interval.

    A Poisson bootstrap samples each crash Poisson(1) times, so n crashes with the same casualty count have
    a combined weight of Poisson(n). Resampling therefore needs only the casualty histogram, regardless of
    the number of crashes. Each bin's weights are its evenly spaced quantiles in hash order, which is
    deterministic and has lower variance than random sampling.
    """
    bin_keys = ("borough", "casualties")
    histogram = (
        deduplicate_reports(
            crashes.filter(F.col("borough") != UNKNOWN_BOROUGH), *bin_keys
        )
        .groupBy(*bin_keys)
        .agg(row_count("crashes"))
    )
    hash_order_window = Window.partitionBy(*bin_keys).orderBy(
        F.xxhash64(*bin_keys, "quantile"), "quantile"
    )

    def mean_casualties(weight_col: str) -> Column:
        return F.try_divide(
            F.sum(F.col(weight_col) * F.col("casualties")), F.sum(weight_col)
        )

    tail_probability = (1 - confidence) / 2
    return (
        histogram.withColumn(
            "borough_crashes", F.sum("crashes").over(Window.partitionBy("borough"))
        )
        .filter(F.col("borough_crashes") >= min_crashes)
        .select(
            "*",
            F.posexplode(poisson_quantiles(F.col("crashes"), num_resamples)).alias(
                "quantile", "drawn"
            ),
        )
        .withColumn("resample", F.row_number().over(hash_order_window))
        .groupBy("borough", "resample")
        .agg(
            *sum_columns("crashes"),
            mean_casualties("crashes").alias("severity_rate"),
            mean_casualties("drawn").alias("resampled_rate"),
        )
        .groupBy("borough", "crashes", "severity_rate")
        .agg(
            F.percentile("resampled_rate", tail_probability).alias("ci_low"),
            F.percentile("resampled_rate", 1 - tail_probability).alias("ci_high"),
        )
    )


def smoothed_casualty_rates(crashes: DataFrame) -> DataFrame:
    """Return each ZIP code's share of crashes with casualties, both raw and shrunk toward the overall rate.

    This is an empirical Bayes estimate. The between-area variance is the observed variance in excess of
    the sampling variance, and areas with more crashes are shrunk less.
    """
    is_harmful = (F.col("casualties") > 0).alias("is_harmful")
    zip_counts = materialize(
        deduplicate_reports(
            crashes.filter("zip_code IS NOT NULL"), "zip_code", is_harmful
        )
        .groupBy("zip_code")
        .agg(row_count("crashes"), F.count_if("is_harmful").alias("harmful"))
    )
    crash_count = F.col("crashes")
    raw_rate = F.col("harmful") / crash_count
    overall_rate = (
        zip_counts.agg(F.sum("harmful") / F.sum(crash_count)).first()[0] or 0.0
    )
    within_variance = overall_rate * (1 - overall_rate)
    excess_variance = F.sum(
        crash_count * (raw_rate - overall_rate) ** 2 - within_variance
    ) / F.sum(crash_count)
    between_variance = max(zip_counts.agg(excess_variance).first()[0] or 0.0, 0.0)
    weight = (
        between_variance / (between_variance + within_variance / crash_count)
        if between_variance
        else 0.0
    )
    smoothed_rate = overall_rate + weight * (raw_rate - overall_rate)
    return zip_counts.select(
        "zip_code",
        "crashes",
        raw_rate.alias("raw_rate"),
        smoothed_rate.alias("smoothed_rate"),
    )
