"""Tests for nearest-neighbour search and correlation, including block sizes that split every group."""

from collections import defaultdict

import numpy as np
import pytest

from cropsky.operators import correlation, nearest
from cropsky.operators.nearest import find_nearest_neighbours, plan_probes
from cropsky.plans.common_sql import REGION_KEY
from cropsky.plans.models import analog_year_search
from cropsky.plans.reports import region_correlation
from cropsky.plans.reports_sql import REGION_CORRELATION
from tests.brute_force import select
from tests.comparing import assert_same_table, run_sql
from tests.rows import create_df


def assert_nearest_neighbours(actual, queries, candidates):
    """Assert that ``actual`` lists each query's three nearest candidates as ``query, rank, match, distance``."""
    matches = defaultdict(dict)
    for query, rank, match, distance in sorted(actual):
        assert distance == pytest.approx(
            np.linalg.norm(queries[query] - candidates[match])
        )
        matches[query][match] = distance
        assert rank == len(matches[query])
    for query, vector in queries.items():
        distances = sorted(
            np.linalg.norm(vector - candidate) for candidate in candidates.values()
        )
        assert list(matches[query].values()) == pytest.approx(distances[:3])


@pytest.mark.parametrize("size", [0, 2, 600])
def test_exact_search_matches_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(nearest, "VECTORS_PER_BLOCK", 16)
    rng = np.random.default_rng(4)

    def make_vectors(count):
        return dict(
            enumerate(rng.normal(size=(count, 5)) * (rng.random((count, 1)) > 1 / 3))
        )

    def to_df(vectors_by_id):
        return create_df(spark, vectors_by_id.items(), "id int, vector array<double>")

    queries = make_vectors(150)
    candidates = make_vectors(size)
    result_df = find_nearest_neighbours(
        to_df(queries), to_df(candidates), 3, allowance=1, share=1
    )
    assert_nearest_neighbours(
        result_df.select("id", "rank", "match", "distance").collect(),
        queries,
        candidates,
    )


def test_approximate_search_meets_error_bound_with_sublinear_comparisons(spark):
    rng = np.random.default_rng(5)
    month_angles = np.arange(12) * np.pi / 6

    def make_profiles(count):
        """Generate annual temperature and precipitation profiles with random noise."""
        mean_temp, amplitude, mean_precip = rng.uniform(
            [0, -14, 0.5], [32, 14, 5], (count, 3)
        ).T[..., None]
        temps = (
            mean_temp
            + amplitude * np.cos(month_angles)
            + rng.normal(0, 1.5, (count, 12))
        )
        return np.hstack([temps, mean_precip * rng.gamma(6, 1 / 6, (count, 12))])

    def to_df(vectors):
        return create_df(spark, enumerate(vectors), "id int, vector array<double>")

    def get_comparison_ratio(num_candidates):
        probes_df, inverted_lists_df = plan_probes(
            to_df(queries), to_df(candidates[:num_candidates]), 3, 1.1, 0.985
        )
        return probes_df.join(inverted_lists_df, "list").count() / (
            len(queries) * num_candidates
        )

    queries = make_profiles(1_500)
    candidates = make_profiles(40_000)
    result_pdf = (
        find_nearest_neighbours(to_df(queries), to_df(candidates), 3)
        .sort("id", "rank")
        .toPandas()
    )
    squared_norms = (candidates**2).sum(axis=1)
    squared_distances = [
        np.sort(squared_norms - 2 * candidates @ query)[:3] + query @ query
        for query in queries
    ]
    assert (
        result_pdf.distance <= 1.1 * np.sqrt(np.ravel(squared_distances))
    ).mean() >= 0.95
    assert get_comparison_ratio(40_000) < min(0.04, get_comparison_ratio(5_000) / 2)


def test_analog_year_search_returns_nearest_historical_profiles(spark, data_dir):
    monthly_means_sql = f"""SELECT {REGION_KEY}, year(date) AS year, type, month(date) AS month, avg(value) AS mean
        FROM indicators WHERE type IN ('TMAX', 'PRCP') GROUP BY ALL"""
    complete_profiles_sql = f"""SELECT {REGION_KEY}, year, list(mean ORDER BY type, month) FROM ({monthly_means_sql})
        GROUP BY ALL HAVING count(*) = 24"""
    profiles = select(complete_profiles_sql, data_dir)
    queries = {row[:2]: np.array(row[3]) for row in profiles if row[2] == 2024}
    candidates = {row[:3]: np.array(row[3]) for row in profiles if row[2] < 2024}
    rows = analog_year_search(spark, data_dir).collect()
    assert queries
    actual = [(row[:2], row.rank, row[3:6], row.distance) for row in rows]
    assert_nearest_neighbours(actual, queries, candidates)


def test_region_correlation_is_independent_of_block_size(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(correlation, "REGIONS_PER_BLOCK", 2)
    expected = run_sql(REGION_CORRELATION, sample_dir)
    assert_same_table(region_correlation(spark, sample_dir), expected)
