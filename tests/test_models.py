"""Validate models and estimators against brute-force results, simulated effects and held-out data."""

import datetime
import math
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kerbline.analytics.boroughs import estimate_distinct_locations
from kerbline.analytics.delays import delay_quantiles
from kerbline.dataset import Dataset
from kerbline.models.attribution import attributable_to_weather
from kerbline.models.crash_rate import rate_ratios
from kerbline.models.forecast import forecast_boroughs
from kerbline.models.hour_clusters import cluster_zips_by_hour
from kerbline.models.injury_risk import score_injury_risk
from kerbline.models.level_shifts import detect_level_shifts
from kerbline.models.nowcast import nowcast_months
from kerbline.models.severity import poisson_quantiles, severity_intervals
from kerbline.models.site_placement import place_sites
from kerbline.operators.crashes import deduplicate_reports, parse_raw_reports
from kerbline.queries import models
from kerbline.schemas import FACTORS, VEHICLE_TYPES
from tests.builders import (
    crash,
    day,
    days_from,
    parse_timestamp,
    raw_crashes,
    weather_reading,
    silver_holidays,
    silver_weather,
    table,
    typed_crashes,
)
from tests.comparison import assert_rows

DAYS_SCHEMA = (
    "date date, crashes bigint, is_weekend boolean, is_holiday boolean, "
    "max_temp double, weather_condition string"
)
TERMS = ["intercept", "weekend", "holiday", "snow", "rain", "fog", "temp_10c", "years"]


def crashes_from_counts(counts, **fields):
    """Build crash rows from a mapping of (borough, date) to crash count."""
    keys = [key for key, count in counts.items() for _ in range(count)]
    return [
        crash(i, date, borough=borough, **fields)
        for i, (borough, date) in enumerate(keys)
    ]


def random_days(conditions=("Clear", "Snow", "Rain", "Fog")):
    rng = np.random.default_rng(1)
    dates = days_from("2020-01-01", 300)
    days = pd.DataFrame(
        {
            "date": dates,
            "is_weekend": [date.weekday() >= 5 for date in dates],
            "is_holiday": rng.random(300) < 0.1,
            "max_temp": rng.uniform(-5, 30, 300),
            "weather_condition": rng.choice(conditions, 300),
        }
    )
    return days.assign(
        crashes=rng.poisson(np.where(days.weather_condition == "Rain", 3.0, 1.5))
    )


def fit_rate_ratios(spark, days):
    return {
        row.term: row.rate_ratio
        for row in rate_ratios(
            table(spark, DAYS_SCHEMA, days.to_dict("records"))
        ).collect()
    }


def test_rate_model_solves_likelihood_equations(spark):
    days = random_days()
    ratios = fit_rate_ratios(spark, days)
    design_matrix = np.column_stack(
        [
            np.ones(300),
            days.is_weekend,
            days.is_holiday,
            *[days.weather_condition == label for label in ("Snow", "Rain", "Fog")],
            days.max_temp / 10,
            np.arange(300) / 365.25,
        ]
    )
    residuals = days.crashes - np.exp(
        design_matrix @ np.log([ratios[term] for term in TERMS])
    )
    assert design_matrix.T @ residuals == pytest.approx(np.zeros(8), abs=1e-7)


def test_rate_model_drops_constant_terms(spark):
    ratios = fit_rate_ratios(
        spark, random_days(["Clear", "Rain"]).assign(max_temp=12.3)
    )
    assert [term for term in TERMS if ratios[term] is None] == [
        "snow",
        "fog",
        "temp_10c",
    ]
    assert fit_rate_ratios(spark, random_days().head(1).assign(crashes=4))[
        "intercept"
    ] == pytest.approx(4)


@pytest.mark.parametrize(
    "spoil",
    [
        lambda days: days.assign(is_holiday=days.is_weekend),
        lambda days: days[days.weather_condition != "Clear"],
        lambda days: days.assign(
            crashes=days.crashes * (days.weather_condition != "Snow")
        ),
        lambda days: days.assign(crashes=days.crashes * days.is_weekend),
        lambda days: days.assign(crashes=0),
    ],
    ids=[
        "equal terms",
        "no baseline weather",
        "none in snow",
        "none on weekdays",
        "none at all",
    ],
)
def test_rate_ratios_are_null_without_unique_finite_fit(spark, spoil):
    assert fit_rate_ratios(spark, spoil(random_days())) == dict.fromkeys(TERMS)


def test_rate_model_can_find_finite_fit_when_nonzero_days_are_rank_deficient(spark):
    days = (
        random_days(["Clear"])
        .assign(is_weekend=False, is_holiday=False, max_temp=5.0, crashes=0)
        .head(299)
    )
    middle_day_fit, first_day_fit = (
        fit_rate_ratios(spark, days.assign(crashes=299 * (days.index == i)))
        for i in (149, 0)
    )
    assert (middle_day_fit["intercept"], middle_day_fit["years"]) == pytest.approx(
        (1, 1)
    )
    assert first_day_fit == dict.fromkeys(TERMS)


def test_models_raise_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr("kerbline.models.crash_rate._STEP_LIMIT", 2)
    monkeypatch.setattr("kerbline.models.injury_risk._ITERATION_LIMIT", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_rate_ratios(spark, random_days())
    crashes_df = typed_crashes(
        spark, [crash(i, injured=i % 2, borough="AB"[i % 2]) for i in range(50)]
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        score_injury_risk(
            crashes_df, silver_holidays(spark), silver_weather(spark), 2025
        )


def area_under_curve(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_injury_model_outperforms_primary_factor_baseline_on_holdout(
    spark, sample_root
):
    data_dir = str(sample_root / "sf0.01")
    crashes_df = Dataset(spark, data_dir).crashes()
    labeled = deduplicate_reports(
        crashes_df, F.year("date").alias("year"), FACTORS[0], "casualties"
    ).toPandas()
    training = labeled[labeled.year.between(2020, 2024)].assign(
        hurt=lambda pdf: pdf.casualties > 0
    )
    scored = models.injury_risk_classifier(spark, data_dir).toPandas().merge(labeled)
    baseline = (
        scored[FACTORS[0]]
        .map(training.groupby(FACTORS[0]).hurt.mean())
        .fillna(training.hurt.mean())
    )

    assert len(scored) == (labeled.year >= 2025).sum()
    labels = scored.has_casualty
    assert (
        area_under_curve(scored.risk, labels)
        > area_under_curve(baseline, labels) + 0.03
    )
    assert scored.risk.mean() == pytest.approx(scored.has_casualty.mean(), abs=0.03)


def test_risk_scores_have_no_target_leakage(spark):
    def predict_risks(training_rows, injured):
        holdout_rows = [
            crash(
                -i,
                "01/01/2025",
                injured,
                crash_time=None,
                zip_code=None,
                **{VEHICLE_TYPES[0]: vehicle},
            )
            for i, vehicle in enumerate([" BIKE", "Van", "Airship", None], 1)
        ]
        crashes_df = typed_crashes(spark, training_rows + holdout_rows * 2)
        scored_df = score_injury_risk(
            crashes_df, silver_holidays(spark), silver_weather(spark), 2025
        )
        return [row.risk for row in scored_df.orderBy(F.desc("collision_id")).collect()]

    training_rows = [
        crash(i, injured=i % 2, **{VEHICLE_TYPES[0]: ["Van", "Bike"][i % 2]})
        for i in range(200)
    ]
    bike, van, unseen, missing = predict_risks(training_rows, injured=0)
    assert 0 < van < unseen < bike < 1 and van < missing < bike
    assert predict_risks(training_rows, injured=5) == pytest.approx(
        [bike, van, unseen, missing], abs=1e-9
    )
    assert predict_risks([], injured=5) == [0.5] * 4


@pytest.mark.parametrize(("size", "bound"), [("sf0.001", 1.05), ("sf0.1", 0.85)])
def test_forecast_error_is_within_bound_of_prior_year_mean_baseline(
    spark, sample_root, size, bound
):
    data_dir = str(sample_root / size)
    prior_year_df = (
        Dataset(spark, data_dir)
        .crashes()
        .where(F.col("date").between("2024-01-02", "2024-12-31"))
    )
    forecast = models.borough_crash_forecast(spark, data_dir).toPandas()
    baseline = (
        forecast.borough.map(dict(prior_year_df.groupBy("borough").count().collect()))
        / 365
    )
    assert (forecast.predicted >= 0).all()
    assert math.dist(forecast.predicted, forecast.actual) < bound * math.dist(
        baseline, forecast.actual
    )


def test_forecast_learns_weekly_seasonality_without_holdout_leakage(spark):
    def run_forecast(holdout_count):
        counts = {
            ("NORTH", date): 6 if date.weekday() == 4 else 2
            for date in days_from("2024-10-01", 92)
        }
        counts |= {
            ("TINY", day("2024-12-01")): 1,
            ("NORTH", day("2025-01-03")): holdout_count,
        }
        crashes_df = typed_crashes(spark, crashes_from_counts(counts))
        return forecast_boroughs(
            crashes_df, silver_holidays(spark), silver_weather(spark), 2025
        )

    rows = run_forecast(1).orderBy("date").collect()
    assert [(row.borough, row.actual) for row in rows] == [
        ("NORTH", 0),
        ("NORTH", 0),
        ("NORTH", 1),
    ]
    assert [row.predicted for row in rows] == pytest.approx([2, 2, 6], rel=0.05)
    assert_rows(
        run_forecast(50).select("date", "predicted"),
        [(row.date, row.predicted) for row in rows],
    )


def test_nowcast_approximates_final_published_count(spark, sample_root):
    crashes_df = Dataset(spark, sample_root / "sf0.1").crashes()
    june = day("2025-06-01")
    final_count = (
        crashes_df.where(F.trunc("date", "month") == june)
        .select("collision_id")
        .distinct()
        .count()
    )
    nowcast = (
        nowcast_months(crashes_df, as_of=day("2025-06-30"))
        .orderBy(F.desc("month_start"))
        .first()
    )
    assert nowcast.month_start == june
    assert (
        abs(nowcast.expected_crashes - final_count)
        < (final_count - nowcast.known_crashes) / 3
    )


def test_nowcast_uses_all_reports_and_handles_mistyped_year(spark):
    # Counts double at a three-day reporting lag, which February's crashes have not reached by the last report.
    reports = [
        ("1/10/2024", "01-10"),
        ("1/10/2024", "01-13"),
        ("2/10/2024", "02-10"),
        ("2/10/2062", "02-12"),
    ]
    rows = [
        crash(i, date, published_at=parse_timestamp(f"2024-{published}"))
        for i, (date, published) in enumerate(reports)
    ]
    assert_rows(
        nowcast_months(typed_crashes(spark, rows)),
        [
            (day("2024-01-01"), 2, 2.0, 1.0),
            (day("2024-02-01"), 1, 2.0, 0.5),
            (day("2062-02-01"), 1, 1.0, 1.0),
        ],
    )


@pytest.mark.parametrize(
    ("width", "budget"), [(60, 12), (7, 100)], ids=["short list", "runs out"]
)
def test_site_placement_matches_greedy_search_over_all_cells(spark, width, budget):
    rng = random.Random(8)
    injuries_by_cell = {
        (rng.randrange(width), rng.randrange(-width, 0)): rng.randrange(-1, 4)
        for _ in range(1500)
    }
    rows = [
        crash(
            i, None, injured, latitude=(row + 0.5) / 500, longitude=(column + 0.5) / 500
        )
        for i, ((row, column), injured) in enumerate(injuries_by_cell.items())
    ]
    uncovered = {
        cell: injured for cell, injured in injuries_by_cell.items() if injured > 0
    }
    neighborhoods = {
        (r, c): [(r + i, c + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        for r, c in sorted(injuries_by_cell)
    }
    total, expected = sum(uncovered.values()), []
    while uncovered and len(expected) < budget:
        site = max(
            neighborhoods,
            key=lambda cell: sum(
                uncovered.get(neighbor, 0) for neighbor in neighborhoods[cell]
            ),
        )
        marginal_gain = sum(
            uncovered.pop(neighbor, 0) for neighbor in neighborhoods[site]
        )
        expected.append(
            (
                len(expected) + 1,
                *site,
                marginal_gain,
                1 - sum(uncovered.values()) / total,
            )
        )
    reports_df = parse_raw_reports(
        raw_crashes(spark, [*rows, *rows[:9], crash(-1, injured=99)])
    )
    assert_rows(place_sites(reports_df, budget), expected)


def brute_force_segments(counts, min_days):
    def squared_error(start, end):
        values = counts[start:end]
        return sum(value * value for value in values) - Fraction(
            sum(values) ** 2, len(values)
        )

    bounds = [0, len(counts)]
    for _ in range(3):
        candidates = [
            (
                squared_error(start, split)
                + squared_error(split, end)
                - squared_error(start, end),
                split,
            )
            for start, end in zip(bounds, bounds[1:])
            for split in range(start + min_days, end - min_days + 1)
        ]
        if candidates and min(candidates)[0] < 0:
            bounds = sorted([*bounds, min(candidates)[1]])
    return list(zip(bounds, bounds[1:]))


def test_level_shifts_match_exhaustive_search(spark):
    rng = random.Random(2)
    dates = days_from("2019-11-01", 150)
    series = {
        "STEPS": [rng.randrange(2 + 3 * (offset // 40 % 2)) for offset in range(150)],
        "NOISE": [rng.randrange(3) for _ in dates],
        "FLAT": [1] * 150,
        "TIED": [0] * 50 + [3] * 50 + [0] * 50,
        "EDGE": [20] * 5 + [0] * 145,
    }
    counts = {
        (borough, date): count
        for borough, values in series.items()
        for date, count in zip(dates, values)
    }
    rows = crashes_from_counts(counts | {("SMALL", dates[9]): 99})
    expected = [
        (
            borough,
            dates[start],
            dates[end - 1],
            sum(values[start:end]),
            sum(values[start:end]) / (end - start),
        )
        for borough, values in series.items()
        for start, end in brute_force_segments(values, 28)
    ]
    assert_rows(
        detect_level_shifts(typed_crashes(spark, rows + rows[::3] + [crash(-1, None)])),
        expected,
    )


def crashes_from_hours(hours_by_zip):
    zip_hours = [
        (zip_code, hour) for zip_code, hours in hours_by_zip.items() for hour in hours
    ]
    return [
        crash(i, None, zip_code=zip_code, crash_time=f"{hour}:30")
        for i, (zip_code, hour) in enumerate(zip_hours)
    ]


def test_hour_clusters_are_a_stable_k_means_solution(spark):
    rng = random.Random(3)
    hours_by_zip = {
        f"{i:05}": [int(rng.gauss(6 + i % 4 * 3, 4)) % 24 for _ in range(60)]
        for i in range(40)
    }
    raw_df = raw_crashes(
        spark,
        crashes_from_hours(hours_by_zip | {"123": [1] * 60, "99999": [1] * 49 + [24]}),
    )
    rows = sorted(cluster_zips_by_hour(raw_df).collect())

    assert [row.zip_code for row in rows] == list(hours_by_zip)
    assert list(dict.fromkeys(row.cluster for row in rows)) == [1, 2, 3]
    profiles = np.array(
        [np.bincount(hours, minlength=24) / 60 for hours in hours_by_zip.values()]
    )
    clusters = np.array([row.cluster for row in rows])
    centroids = [profiles[clusters == cluster].mean(axis=0) for cluster in (1, 2, 3)]
    distances = np.array(
        [np.linalg.norm(profiles - centroid, axis=1) for centroid in centroids]
    )
    assert list(distances.argmin(axis=0) + 1) == list(clusters)
    assert [row.distance for row in rows] == pytest.approx(distances.min(axis=0))
    assert (
        sorted(cluster_zips_by_hour(raw_df.union(raw_df).repartition(7)).collect())
        == rows
    )


def test_hour_cluster_count_does_not_exceed_distinct_profiles(spark):
    raw_df = raw_crashes(
        spark,
        crashes_from_hours(
            {"00001": [1, 2, 3] * 20, "00002": [5] * 50, "00003": [1, 2, 3] * 30}
        ),
    )
    assert_rows(
        cluster_zips_by_hour(raw_df),
        [("00001", 60, 1, 0.0), ("00002", 50, 2, 0.0), ("00003", 90, 1, 0.0)],
    )


@pytest.mark.parametrize("mean", [1, 7, 30, 31, 10**9])
def test_poisson_quantiles_have_expected_mean_and_variance(spark, mean):
    values = np.array(
        spark.range(1).select(poisson_quantiles(F.lit(mean), 1000)).first()[0]
    )
    assert len(values) == 1000
    assert (values.mean(), values.var()) == pytest.approx((mean, mean), rel=0.02)


def test_severity_intervals_match_standard_bootstrap(spark):
    rng = np.random.default_rng(4)
    samples = {
        "MILD": rng.poisson(0.4, 1500),
        "OUTLIER": np.array([0] * 110 + [1] * 9 + [40]),
        "SAFE": np.zeros(100, int),
    }
    all_samples = samples | {"SMALL": np.ones(99, int), None: np.ones(200, int)}
    pairs = [
        (borough, value) for borough, values in all_samples.items() for value in values
    ]
    rows = [
        crash(i, injured=value, borough=borough)
        for i, (borough, value) in enumerate(pairs)
    ]
    actual = sorted(severity_intervals(typed_crashes(spark, rows)).collect())

    assert [row.borough for row in actual] == list(samples)
    for row, values in zip(actual, samples.values()):
        expected_ci = np.quantile(
            rng.choice(values, (5000, len(values))).mean(axis=1), [0.025, 0.975]
        )
        assert (row.crashes, row.severity_rate) == pytest.approx(
            (len(values), values.mean())
        )
        assert [row.ci_low, row.ci_high] == pytest.approx(
            expected_ci, abs=0.3 * values.std() / math.sqrt(len(values))
        )
    assert (
        sorted(severity_intervals(typed_crashes(spark, rows[::-1] * 2)).collect())
        == actual
    )


def test_attribution_recovers_simulated_effect_and_controls_for_seasonality(spark):
    rng = np.random.default_rng(5)
    counts, weather, true_rain_effect = {}, [], 0
    for date in days_from("2023-01-01", 365):
        is_winter = date.month in (1, 2, 12)
        is_rainy = rng.random() < 0.3
        is_foggy = rng.random() < (0.5 if is_winter else 0.02)
        excess_crashes = rng.poisson(5) if is_rainy else 0
        counts[rng.choice(["NORTH", "north "]), date] = (
            rng.poisson(20 if is_winter else 8) + excess_crashes
        )
        weather.append(
            weather_reading(date, prcp=str(int(is_rainy)), wt01=str(int(is_foggy)))
        )
        true_rain_effect += excess_crashes
    crashes_df = typed_crashes(spark, crashes_from_counts(counts, injured=2) * 2)
    estimates_df = attributable_to_weather(
        crashes_df, silver_holidays(spark), silver_weather(spark, weather)
    )
    fog, rain = sorted(estimates_df.collect())

    assert (
        0
        < rain.attributable_crashes_low
        < true_rain_effect
        < rain.attributable_crashes_high
    )
    assert rain.attributable_crashes == pytest.approx(true_rain_effect, rel=0.2)
    assert rain.attributable_casualties == pytest.approx(2 * rain.attributable_crashes)
    assert fog.attributable_crashes_low < 0 < fog.attributable_crashes_high


def test_attribution_is_null_without_clear_days(spark):
    crashes_df = typed_crashes(spark, [crash(1)])
    snow_df = silver_weather(spark, [weather_reading("2024-01-01", snow="3")])
    assert_rows(
        attributable_to_weather(crashes_df, silver_holidays(spark), snow_df),
        [("NORTH", 2024, "Snow", 1, 0, 1, *[None] * 3, 0, *[None] * 3)],
    )


def test_distinct_location_estimates_are_accurate_per_year_and_overall(spark):
    rng = random.Random(6)
    latitudes_by_year = defaultdict(list)
    rows = [
        crash(-1, latitude=0.0, longitude=0.0),
        crash(-2, latitude=95.0, longitude=1.0),
    ]
    for i in range(12_000):
        year = rng.choice([2019, 2024])
        latitude = 41 + rng.randrange(8000) / 1e5
        rows.append(
            crash(
                i, f"1/1/{year}", latitude=latitude, longitude=rng.choice([0.0, -0.0])
            )
        )
        latitudes_by_year[year].append(latitude)
        latitudes_by_year[None].append(latitude)
    actual = {
        row.year: row
        for row in estimate_distinct_locations(
            typed_crashes(spark, rows + rows[:500])
        ).collect()
    }
    assert actual.keys() == latitudes_by_year.keys()
    for year, latitudes in latitudes_by_year.items():
        assert actual[year].crashes == len(latitudes)
        assert actual[year].sites == pytest.approx(len(set(latitudes)), rel=0.03)


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(7)
    crashed_at = parse_timestamp("2024-03-09 22:15")
    delay_seconds = sorted(rng.sample(range(-5_000, 3_000_000), 15_000))
    rows = [
        crash(
            i, crashed_at, published_at=crashed_at + datetime.timedelta(seconds=delay)
        )
        for i, delay in enumerate(delay_seconds)
    ]
    rows += [*rows[:3000], crash(-1, crash_time="noon")]
    (actual,) = delay_quantiles(typed_crashes(spark, rows)).collect()
    assert actual.crashes == len(delay_seconds)
    for quantile, hours in (
        (0.5, actual.p50_hours),
        (0.9, actual.p90_hours),
        (0.99, actual.p99_hours),
    ):
        assert delay_seconds.index(round(hours * 3600)) + 1 == pytest.approx(
            quantile * len(delay_seconds), abs=15
        )
