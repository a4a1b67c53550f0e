"""A Poisson regression that separates the effects of day type, weather and trend on daily crashes."""

import math
from collections.abc import Sequence
from itertools import compress

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.config import FIRST_YEAR
from kerbline.functions.dates import year_start
from kerbline.sources.readers import create_small_table
from kerbline.sources.scratch import materialize

INTERCEPT = "intercept"

# Newton's method usually converges in under ten iterations. Reaching this limit raises an error.
_STEP_LIMIT = 1000


def _terms(first_year: int) -> dict[str, Column]:
    condition = F.col("weather_condition")
    return {
        "weekend": F.col("is_weekend"),
        "holiday": F.col("is_holiday"),
        "snow": condition == "Snow",
        "rain": condition == "Rain",
        "fog": condition == "Fog",
        "temp_10c": F.col("max_temp") / 10,
        "years": F.datediff("date", year_start(first_year)) / 365.25,
    }


def _are_linearly_independent(covariance: np.ndarray) -> bool:
    """Return whether no term is a linear combination of the others and the intercept."""
    stddev = np.sqrt(np.diag(covariance))
    return np.linalg.matrix_rank(
        covariance / np.outer(stddev, stddev), tol=1e-10
    ) == len(covariance)


def _is_in_cone(target: np.ndarray, rays: np.ndarray) -> bool:
    """Return whether ``target`` is a non-negative combination of ``rays``, using Lawson-Hanson NNLS."""
    weights = np.zeros(len(rays))
    tolerance = 1e-7 * (1 + np.linalg.norm(target))
    while (neg_gradient := rays @ (target - weights @ rays)).max() > tolerance:
        active = weights > 0
        active[neg_gradient.argmax()] = True
        while (solution := np.linalg.lstsq(rays[active].T, target)[0]).min() <= 0:
            current = weights[active]
            weights[active] = (
                current
                + (solution - current)
                * (current / (current - solution))[solution <= 0].min()
            )
            active &= weights > 1e-12
        weights[~active], weights[active] = 0, solution
    return np.linalg.norm(target - weights @ rays) <= 100 * tolerance


def _has_finite_fit(design: DataFrame, terms: Sequence[str]) -> bool:
    """Return whether a finite maximum-likelihood estimate exists.

    None exists under separation: some direction in coefficient space leaves the rate of every day with crashes
    unchanged, and lowers that of zero-crash days without raising any. It must lie in the null space of the days
    with crashes, which is usually trivial. Otherwise, no such direction exists if and only if a strictly positive
    combination of the zero-crash rows, projected onto that null space, is zero (Stiemke's lemma).
    """
    columns = [F.lit(1.0), *map(F.col, terms)]
    gram_matrix = F.array(*[F.array(*[F.avg(a * b) for b in columns]) for a in columns])
    eigenvalues, eigenvectors = np.linalg.eigh(
        design.filter("crashes > 0").agg(gram_matrix).first()[0]
    )
    null_space = eigenvectors[:, eigenvalues < 1e-13 * eigenvalues.max()]
    if not null_space.size:
        return True
    # Safe to collect: at most one row per calendar day.
    projections = (
        np.array(design.filter("crashes = 0").select(*columns).collect()) @ null_space
    )
    return _is_in_cone(-projections.sum(axis=0), projections)


def _fit(design: DataFrame, terms: Sequence[str]) -> dict[str, float]:
    """Return the maximum-likelihood coefficients, or an empty dict if no finite estimate exists."""
    if not _has_finite_fit(design, terms):
        return {}
    features = VectorAssembler(inputCols=list(terms), outputCol="features").transform(
        design
    )
    estimator = GeneralizedLinearRegression(
        family="poisson", labelCol="crashes", maxIter=_STEP_LIMIT, tol=1e-8
    )
    model = estimator.fit(features)
    if model.summary.numIterations >= _STEP_LIMIT:
        raise RuntimeError(
            f"The rate model has a finite fit but did not converge in {_STEP_LIMIT} steps"
        )
    return {INTERCEPT: model.intercept, **dict(zip(terms, model.coefficients))}


def rate_ratios(days: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Estimate each term's multiplicative effect on the daily crash rate, holding the other terms constant.

    Days without a temperature are excluded. A constant term gets a null ratio. If the data has no unique,
    finite fit, every ratio is null.
    """
    terms = _terms(first_year)
    design = materialize(
        days.filter("max_temp IS NOT NULL").select(
            "crashes",
            *[value.cast("double").alias(name) for name, value in terms.items()],
        )
    )
    covariance_expr = F.array(
        *[F.array(*[F.covar_pop(a, b) for b in terms]) for a in terms]
    )
    is_varying = F.array(*[F.min(name) < F.max(name) for name in terms])
    day_count, mean_crashes, covariance, varying_mask = design.agg(
        F.count("*"), F.avg("crashes"), covariance_expr, is_varying
    ).first()

    coefficients = {}
    if mean_crashes and not any(varying_mask):
        coefficients = {INTERCEPT: math.log(mean_crashes)}
    elif mean_crashes and _are_linearly_independent(
        np.array(covariance)[np.ix_(varying_mask, varying_mask)]
    ):
        coefficients = _fit(design, list(compress(terms, varying_mask)))

    ratios = {name: float(np.exp(value)) for name, value in coefficients.items()}
    rows = [(name, ratios.get(name), day_count) for name in (INTERCEPT, *terms)]
    return create_small_table(
        days.sparkSession, rows, "term string, rate_ratio double, days bigint"
    )
