"""Tests of fitted models against reference solutions and on held-out years."""

import math
from collections import defaultdict
from datetime import date
from statistics import NormalDist, fmean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, lit, make_date, sequence, when

from cropsky.models import patterns
from cropsky.models.next_day import forecast_frost, forecast_regional_tmax
from cropsky.models.outlook import stress_outlook
from cropsky.models.precip_index import gamma_cdf
from cropsky.models.training import ConvergenceError
from cropsky.models.yields import predict_yields
from cropsky.models.zones import assign_zones
from cropsky.plans import models
from cropsky.plans.climate import region_value_quantiles
from cropsky.plans.climate_sql import PLOT_SEASON_WEATHER
from cropsky.plans.common import (
    read_observed_facts,
    read_plot_season_weather,
    read_seasons,
)
from cropsky.plans.common_sql import REGION_KEY, build_trailing_sum_sql
from cropsky.schemas import INPUT_SCHEMAS, VARIABLES
from cropsky.sources.stored import read_published
from tests.brute_force import select
from tests.comparing import assert_rows, assert_same_table, root_mean_square, run_sql
from tests.rows import day, create_df, create_readings_df


def group_by_key(rows, num_key_fields):
    """Group rows by their leading fields, mapping each key to a list of the remaining fields."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[:num_key_fields]].append(row[num_key_fields:])
    return groups


def integrate_gamma_cdf(shape, x):
    """Compute the gamma CDF by numerically integrating the density in log space."""
    centre = math.log(shape)
    width = 30 / shape + 10 / math.sqrt(shape)
    log_x = np.linspace(centre - width, centre + min(width, 6), 40_001)
    density = np.exp(shape * log_x - np.exp(log_x) - math.lgamma(shape))
    cdf = (np.cumsum(density) - density / 2) * (log_x[1] - log_x[0])
    return np.interp(x, np.exp(log_x), cdf)


def test_yield_model_beats_crop_mean_baseline_without_target_leakage(
    spark, sample_dir, tmp_path
):
    reports_sql = f"""SELECT DISTINCT * FROM yield_reports JOIN ({PLOT_SEASON_WEATHER}) USING (report_id)
        WHERE heat_days + frost_days + precip_total IS NOT NULL"""
    reports_pdf = run_sql(reports_sql, sample_dir).to_pandas()
    result_df = models.yield_stress_model(spark, sample_dir, work_dir=str(tmp_path))
    result_pdf = result_df.toPandas()
    assert sorted(result_pdf.report_id) == sorted(
        reports_pdf.query("harvest_year == 2024").report_id
    )
    assert (result_pdf.predicted >= 0).all()

    labelled_pdf = result_pdf.dropna()
    crop_means = (
        reports_pdf.query("harvest_year < 2024").groupby("crop").yield_t_ha.mean()
    )
    model_rmse = root_mean_square(labelled_pdf.predicted - labelled_pdf.yield_t_ha)
    baseline_rmse = root_mean_square(
        labelled_pdf.crop.map(crop_means) - labelled_pdf.yield_t_ha
    )
    assert model_rmse < 0.9 * baseline_rmse
    metrics = read_published(spark, f"{tmp_path}/yield_model/errors").first()
    assert (metrics.model_rmse, metrics.baseline_rmse) == pytest.approx(
        (model_rmse, baseline_rmse)
    )

    masked_yield = when(col("harvest_year") < 2024, col("yield_t_ha")).otherwise(99.0)
    plots_df = read_plot_season_weather(spark, sample_dir).withColumn(
        "yield_t_ha", masked_yield
    )
    masked_result_df = predict_yields(plots_df, 2024, str(tmp_path))
    assert_same_table(
        masked_result_df.drop("yield_t_ha"), result_df.drop("yield_t_ha").toArrow()
    )


def test_tmax_forecast_beats_persistence_baseline(spark, sample_dir):
    result_df = models.tmax_next_day_forecast(spark, sample_dir)
    day_pairs_sql = f"""SELECT {REGION_KEY}, a.date, b.value, a.value FROM indicators a JOIN indicators b
        USING ({REGION_KEY}, type)
        WHERE type = 'TMAX' AND a.date = b.date + 1 AND year(a.date) = 2024"""
    assert_rows(result_df.drop("predicted"), select(day_pairs_sql, sample_dir))
    result_pdf = result_df.toPandas()
    baseline_rmse = root_mean_square(result_pdf.previous - result_pdf.actual)
    assert (
        root_mean_square(result_pdf.predicted - result_pdf.actual)
        < 0.98 * baseline_rmse
    )


def test_frost_model_beats_persistence_baseline(spark, sample_dir):
    result_df = models.frost_risk_model(spark, sample_dir)
    day_pairs_sql = """SELECT lat, lon, a.date, a.value < 0, b.value < 0 FROM measured a JOIN measured b
        USING (variable, lat, lon) WHERE variable = 'tmin' AND a.date = b.date + 1"""
    nights = select(f"{day_pairs_sql} AND year(a.date) = 2024", sample_dir)
    assert_rows(result_df.drop("probability"), [night[:4] for night in nights])
    result_pdf = result_df.toPandas()
    assert result_pdf.probability.between(0, 1).all()
    baseline_brier_score = fmean(
        frost != previous_frost for *_, frost, previous_frost in nights
    )
    assert (
        (result_pdf.probability - result_pdf.frost) ** 2
    ).mean() < 0.85 * baseline_brier_score


def test_next_day_forecasts_have_no_lookahead_leakage(spark, tmp_path):
    values = np.random.default_rng(3).normal(0, 5, 200)

    def run_forecasts(offset):
        rows = [
            ("tmin", day(day_number), 0, 0, value + offset * (day_number >= 20))
            for day_number, value in enumerate(values, start=-150)
        ]
        daily_df = create_readings_df(spark, rows).withColumns(
            dict.fromkeys(REGION_KEY.split(", "), lit("a"))
        )
        tmax_df = forecast_regional_tmax(daily_df, 2024, str(tmp_path))
        joined_df = tmax_df.join(forecast_frost(daily_df, 2024, str(tmp_path)), "date")
        return joined_df.where(col("date") <= day(20)).select(
            "date", "predicted", "probability"
        )

    assert_same_table(run_forecasts(offset=30), run_forecasts(offset=0).toArrow())


def test_models_fall_back_without_training_data(spark, awkward_dir):
    tmax_pdf = models.tmax_next_day_forecast(spark, awkward_dir, year=2022).toPandas()
    yields_pdf = models.yield_stress_model(spark, awkward_dir, year=2022).toPandas()
    assert len(tmax_pdf) and (tmax_pdf.predicted == tmax_pdf.previous).all()
    assert len(yields_pdf) and (yields_pdf.predicted == 0).all()


def test_climate_zones_converge_to_compact_clusters(spark, data_dir, tmp_path):
    result_df = models.climate_zones(spark, data_dir, work_dir=str(tmp_path))
    means_sql = ", ".join(
        f"avg(value) FILTER (variable = '{name}')" for name in VARIABLES
    )
    complete_cells_clause = "GROUP BY ALL HAVING count(DISTINCT variable) = 3"
    expected = select(
        f"SELECT lat, lon, {means_sql} FROM measured {complete_cells_clause}", data_dir
    )
    assert_rows(result_df.drop("zone"), expected)

    result_pdf = result_df.toPandas()
    features = (
        result_pdf.filter(like="mean_")
        .apply(lambda x: (x - x.mean()) / x.std())
        .to_numpy()
    )

    def compute_squared_distances(zones):
        centroids = pd.DataFrame(features).groupby(zones).mean().to_numpy()
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed):
        initial_centroids = np.random.default_rng(seed).choice(
            features, 5, replace=False
        )
        distances = ((features[:, None] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(15):
            distances = compute_squared_distances(distances.argmin(axis=1))
        return distances.min(axis=1).sum()

    distances = compute_squared_distances(result_pdf.zone.to_numpy())
    assert set(result_pdf.zone) == set(range(5))
    assert (distances.argmin(axis=1) == result_pdf.zone).mean() >= 0.95
    assert distances.min(axis=1).sum() <= 1.5 * min(map(compute_kmeans_cost, range(50)))
    assert read_published(spark, f"{tmp_path}/zone_centres").count() == 5


@pytest.mark.parametrize("profiles", [1, 5])
def test_assigns_one_zone_per_profile_when_profiles_are_few(spark, profiles):
    rows = [
        (
            name,
            day(1),
            cell,
            0,
            10 ** min(cell, profiles - 1) if name == "tmax" else 0.1,
        )
        for cell in range(40)
        for name in VARIABLES
    ]
    zones_df = (
        assign_zones(create_readings_df(spark, rows), 5).select("zone").distinct()
    )
    assert_rows(zones_df, zip(range(profiles)))


def test_seasonal_cycle_matches_least_squares_fit(spark, data_dir):
    readings_sql = "SELECT variable, lat, lon, date, value FROM measured WHERE variable <> 'precip'"
    expected = []
    for key, series in group_by_key(select(readings_sql, data_dir), 3).items():
        dates, values = zip(*series)
        angle = (
            np.array([(obs_date - date(2022, 1, 1)).days for obs_date in dates])
            * math.tau
            / 365.25
        )
        design_matrix = np.column_stack(
            [np.ones(len(dates)), np.cos(angle), np.sin(angle)]
        )
        coefficients = np.linalg.lstsq(design_matrix, values)[0]
        if len(dates) >= 365:
            rmse = root_mean_square(design_matrix @ coefficients - values)
            expected.append(
                (*key, len(dates), *coefficients, math.hypot(*coefficients[1:]), rmse)
            )
    assert_rows(models.seasonal_cycle_fit(spark, data_dir), expected)


def test_raises_when_fit_does_not_converge(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(patterns, "MAX_PASSES", 1)
    monkeypatch.setattr("cropsky.models.zones.SETTLED_SHARE", 1.5)
    monkeypatch.setattr("cropsky.models.zones.MAX_FURTHER_STEPS", 2)
    for job in (models.temperature_patterns, models.climate_zones):
        with pytest.raises(ConvergenceError):
            job(spark, awkward_dir)


@pytest.mark.parametrize("spare", [patterns.SPARE_DIRECTIONS, 5])
def test_patterns_match_leading_singular_vectors(spark, data_dir, monkeypatch, spare):
    monkeypatch.setattr(patterns, "SPARE_DIRECTIONS", spare)
    anomalies_sql = """SELECT date, lat, lon,
        value - avg(value) OVER (PARTITION BY lat, lon, month(date))
        FROM measured WHERE variable = 'tmax'"""
    anomalies_pdf = pd.DataFrame(
        select(anomalies_sql, data_dir), columns=["date", "lat", "lon", "anomaly"]
    )
    result_pdf = models.temperature_patterns(spark, data_dir).toPandas()
    loadings = result_pdf.pivot(
        index=["lat", "lon"], columns="mode", values="loading"
    ).to_numpy()
    matrix = np.nan_to_num(
        anomalies_pdf.pivot(index=["lat", "lon"], columns="date", values="anomaly")
    )
    variance_shares = result_pdf.groupby("mode").variance_share.max().to_numpy()
    eigenvalues = np.linalg.svd(matrix, compute_uv=False) ** 2
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(3), atol=1e-9)
    np.testing.assert_allclose(
        variance_shares, ((matrix.T @ loadings) ** 2).sum(axis=0) / eigenvalues.sum()
    )
    np.testing.assert_allclose(
        variance_shares, eigenvalues[:3] / eigenvalues.sum(), rtol=1e-3
    )
    assert (loadings.sum(axis=0) >= 0).all()


@pytest.mark.parametrize(("swing", "modes"), [(0, 0), (1, 1)])
def test_mode_count_is_limited_by_anomaly_matrix_rank(spark, swing, modes):
    rows = [
        ("tmax", day(n), lat, 0, 20 + swing * n * lat)
        for n in range(1, 9)
        for lat in (3, 4)
    ]
    result_df = patterns.compute_leading_modes(create_readings_df(spark, rows), 3)
    assert_rows(result_df, [(1, 3, 0, 0.6, 1), (1, 4, 0, 0.8, 1)] * modes)


@pytest.mark.parametrize("shape", [0.2, 1, 7.5, 400, 5e5])
def test_gamma_cdf_matches_numerical_integration(shape):
    x = np.maximum(
        shape + math.sqrt(shape) * np.array([-1e3, -3, -0.4, 0, 0.5, 3, 9, 1e6]), 0
    )
    actual = gamma_cdf(np.full(x.size, shape, float), x)
    np.testing.assert_allclose(actual, integrate_gamma_cdf(shape, x), atol=1e-6)


def test_standardized_precip_index_matches_reference(spark, data_dir):
    totals_sql = f"""SELECT {REGION_KEY}, month(date), date, {build_trailing_sum_sql(40, REGION_KEY)} AS total
        FROM indicators WHERE type = 'PRCP' QUALIFY total IS NOT NULL"""
    expected = []
    for key, series in group_by_key(select(totals_sql, data_dir), 3).items():
        amounts = np.array([total for _, total in series])
        positive = amounts[amounts > 0]
        log_mean_ratio = (
            math.log(positive.mean()) - np.log(positive).mean()
            if positive.size >= 30
            else 0
        )
        indices = [None] * len(series)
        if log_mean_ratio >= 1e-6:
            shape = (1 + math.sqrt(1 + 4 * log_mean_ratio / 3)) / (4 * log_mean_ratio)
            wet_fraction = positive.size / amounts.size
            cdf = (
                1
                - wet_fraction
                + wet_fraction
                * integrate_gamma_cdf(shape, amounts * shape / positive.mean())
            )
            indices = np.clip(
                list(map(NormalDist().inv_cdf, cdf.clip(1e-9, 1 - 1e-9))), -3, 3
            )
        expected += [(*key[:2], *row, index) for row, index in zip(series, indices)]
    assert_rows(
        models.standardized_precip_index(spark, data_dir), expected, tolerance=1e-4
    )


def test_approximate_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    readings_sql = f"SELECT {REGION_KEY}, variable, year(date), value FROM measured JOIN mask USING (lat, lon)"
    groups = group_by_key(select(readings_sql, data_dir), 4)
    result_rows = region_value_quantiles(spark, data_dir).collect()
    assert sorted(row[:5] for row in result_rows) == sorted(
        (*key, len(groups[key])) for key in groups
    )
    for row in result_rows:
        values = np.ravel(groups[row[:4]])
        for quantile, estimate in zip((0.05, 0.5, 0.95, 0.99), row[5:], strict=True):
            assert estimate in values
            assert (values < estimate).mean() - 0.005 <= quantile
            assert (values <= estimate).mean() + 0.005 >= quantile


def test_outlook_prediction_interval_covers_most_seasons(spark, sample_dir):
    pdf = models.season_stress_outlook(spark, sample_dir).toPandas()
    max_exposure = pdf.exposure_to_date + pdf.days_left
    bounds = np.column_stack(
        [pdf.exposure_to_date, pdf.low, pdf.expected, pdf.high, max_exposure]
    )
    assert (np.diff(bounds) >= 0).all()
    assert pdf.realised.between(pdf.low - 1e-9, pdf.high + 1e-9).mean() > 0.7
    baseline_rmse = root_mean_square(2 * pdf.exposure_to_date - pdf.realised)
    assert root_mean_square(pdf.expected - pdf.realised) < baseline_rmse


def test_outlook_recovers_known_interval_width(spark):
    # Each region's share is (regional mean + yearly noise) ** 2, with a noise std dev of 0.1.
    rng = np.random.default_rng(5)
    sqrt_shares = rng.uniform(0.35, 0.65, (150, 1)) + rng.normal(0, 0.1, (150, 8))
    rows = [
        (str(region), 2017 + n, sqrt_share**2)
        for (region, n), sqrt_share in np.ndenumerate(sqrt_shares)
    ]
    dates = sequence(*(make_date("year", lit(month), lit(31)) for month in (3, 8)))
    constant_columns = dict.fromkeys(
        ["type", "location", "sub_sub_location", "crop"], lit("a")
    )
    facts_df = create_df(
        spark, rows, "sub_location string, year int, value double"
    ).withColumns(constant_columns)
    seasons_df = create_df(spark, [("a", 4, 8)], INPUT_SCHEMAS["crop_seasons"])
    outlook_pdf = stress_outlook(
        facts_df.withColumn("date", explode(dates)), seasons_df, 2024
    ).toPandas()
    expected_width = (
        4 * 0.5 * 0.1 * NormalDist().inv_cdf(0.9) * outlook_pdf.days_left.mean()
    )
    assert (outlook_pdf.high - outlook_pdf.low).mean() == pytest.approx(
        expected_width, rel=0.15
    )
    is_covered = outlook_pdf.realised.between(outlook_pdf.low, outlook_pdf.high)
    assert is_covered.mean() == pytest.approx(0.8, abs=0.08)


def test_outlook_ignores_data_after_midseason(spark, awkward_dir):
    facts_df = read_observed_facts(spark, awkward_dir, ["HI35"]).where("crop = 'oats'")
    seasons_df = read_seasons(spark, awkward_dir)
    midseason = date(2024, 6, 16)
    full_df = stress_outlook(facts_df, seasons_df, 2024).drop("realised")
    truncated_df = stress_outlook(
        facts_df.where(col("date") <= midseason), seasons_df, 2024
    ).drop("realised")
    assert [row.as_of for row in full_df.collect()] == [midseason]
    assert_same_table(truncated_df, full_df.toArrow())
