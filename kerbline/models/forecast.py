"""Daily crash forecasts for each borough.

A forecast is the borough's recent level times a factor for the day. The factor comes from one Poisson
regression on the whole region, so calendar and weather effects do not have to be estimated from a small
borough's sparse data.
"""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.config import FIRST_YEAR
from kerbline.functions.columns import row_count
from kerbline.functions.dates import year_start
from kerbline.operators.days import (
    DateSpan,
    build_date_dimension,
    aggregate_daily_totals,
)
from kerbline.sources.scratch import materialize

# A small L2 penalty keeps the coefficients finite when a category of day has no crashes.
_RIDGE = 1e-3


def _day_features() -> Column:
    season_angle = F.dayofyear("date") * (2 * math.pi / 365.25)
    weekday = F.weekday("date")
    condition = F.col("weather_condition")
    features = [
        *[weekday == day for day in range(1, 7)],
        *[condition == label for label in ("Snow", "Rain", "Fog", "Unknown")],
        F.col("is_holiday"),
        F.sin(season_angle),
        F.cos(season_angle),
    ]
    return array_to_vector(F.array(*[feature.cast("double") for feature in features]))


def _fit_day_factors(days: DataFrame, cutoff: Column) -> DataFrame:
    """Predict each date's ``factor`` with a model trained on the days before ``cutoff``."""
    features = days.select(
        "date",
        "crashes",
        F.year("date").alias("year"),
        _day_features().alias("features"),
    )
    history = features.filter(F.col("date") < cutoff)
    # Offset by each year's log mean so that level shifts are not mistaken for day effects.
    yearly_levels = (
        history.groupBy("year").agg(F.log(F.avg("crashes")).alias("log_level")).dropna()
    )
    training = materialize(history.join(yearly_levels, "year"))
    if training.isEmpty():
        return days.select("date", F.lit(1.0).alias("factor"))
    model = GeneralizedLinearRegression(
        family="poisson",
        labelCol="crashes",
        offsetCol="log_level",
        predictionCol="factor",
        regParam=_RIDGE,
        tol=1e-4,
    ).fit(training)
    return model.transform(features.withColumn("log_level", F.lit(0.0))).select(
        "date", "factor"
    )


def forecast_boroughs(
    crashes: DataFrame,
    holidays: DataFrame,
    weather: DataFrame,
    from_year: int,
    first_year: int = FIRST_YEAR,
    min_crashes: int = 100,
    lookback_days: int = 365,
) -> DataFrame:
    """Return ``predicted`` and ``actual`` crashes per borough and day, from ``from_year`` to the last crash.

    Predictions use each day's calendar and weather features, but only crashes before ``from_year``. The level
    is estimated over the last ``lookback_days`` of that training period. Boroughs with fewer than
    ``min_crashes`` training crashes are excluded.
    """
    cutoff = year_start(from_year)
    is_training = F.col("date") < cutoff
    is_recent = is_training & (F.col("date") >= F.date_sub(cutoff, lookback_days))
    daily = aggregate_daily_totals(
        crashes, ["borough"], first_year, row_count("actual")
    )
    region_totals = daily.groupBy("date").agg(F.sum("actual").alias("crashes"))
    days = build_date_dimension(DateSpan.of(daily), holidays, weather).join(
        region_totals, "date", "left"
    )
    factors = materialize(_fit_day_factors(days.fillna(0, "crashes"), cutoff))

    def sum_crashes_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("actual")).otherwise(0))

    recent_factor_sum = factors.filter(is_recent).agg(F.sum("factor")).scalar()
    predicted = F.col("recent_crashes") / recent_factor_sum * F.col("factor")
    return (
        daily.groupBy("borough")
        .agg(
            sum_crashes_if(is_training).alias("past_crashes"),
            sum_crashes_if(is_recent).alias("recent_crashes"),
        )
        .filter(F.col("past_crashes") >= min_crashes)
        .withColumn("date", DateSpan.of(factors.filter(~is_training)).each_day())
        .join(factors, "date")
        .join(daily, ["borough", "date"], "left")
        .select(
            "borough",
            "date",
            F.zeroifnull("actual").alias("actual"),
            predicted.alias("predicted"),
        )
    )
