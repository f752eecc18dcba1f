"""Tests for physical plan structure, which determines how the jobs scale to large data."""

import re

import pytest
from cropsky.plans import climate, history, reports


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        climate.cell_annual_extremes,
        history.history_gap_ranges,
        reports.season_to_date_precip,
        reports.stress_spells,
        reports.indicator_anomalies,
    ],
)
def test_time_series_jobs_do_not_shuffle_after_explode(spark, tiny_dir, plan_of, job):
    plan = plan_of(job(spark, tiny_dir))
    post_explode_plan = plan.partition("Generate")[0]
    assert "Window" in post_explode_plan
    assert "Exchange" not in post_explode_plan


def test_ranking_applies_window_group_limit_before_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(reports.worst_stress_days(spark, tiny_dir))
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan)
