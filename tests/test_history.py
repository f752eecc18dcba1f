from datetime import date, datetime

import pytest
from pyspark.sql.functions import isnull

from cropsky.operators import joins
from cropsky.operators.history import find_superseded_rows, retained_rows
from cropsky.operators.joins import find_hot_keys
from cropsky.plans import climate_sql, history_sql
from cropsky.plans.climate import plot_season_weather
from cropsky.plans.common import read_history
from cropsky.plans.history import fact_revision_log, forecast_skill, superseded_rows
from cropsky.schemas import FACT_KEY, HISTORY_SCHEMA
from tests.comparing import assert_rows, assert_same_table, run_sql
from tests.rows import create_df


def test_retention_keeps_highest_id_and_all_forecasts(spark):
    loads = [
        (10, 8, 6),
        (10, 10, 0),
        (10, 12, 6),
        (10, 11, 6),
        (20, 21, 6),
        (20, 19, 6),
    ]
    rows = [
        (
            row_id,
            datetime(2024, 3, run_day, hour),
            date(2024, 3, fact_day),
            *"abcde",
            row_id,
        )
        for row_id, (fact_day, run_day, hour) in enumerate(loads, start=1)
    ]
    history_df = create_df(spark, rows, HISTORY_SCHEMA)
    assert_rows(retained_rows(history_df), [rows[0], rows[3], rows[5]])
    assert_rows(retained_rows(retained_rows(history_df)), [rows[0], rows[3], rows[5]])
    assert_rows(
        find_superseded_rows(history_df).select("id", "superseded_by"),
        [(2, 4), (3, 4), (5, 6)],
    )


def test_detects_hot_keys_only_above_row_threshold(spark, awkward_dir, monkeypatch):
    history_df = read_history(spark, awkward_dir)
    assert find_hot_keys(history_df, FACT_KEY) is None
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    hot_key_df = history_df.filter(find_hot_keys(history_df, FACT_KEY))
    assert hot_key_df.filter(isnull("date") & isnull("crop")).count() == 3000
    assert hot_key_df.count() < 3010


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (fact_revision_log, history_sql.FACT_REVISION_LOG),
        (superseded_rows, history_sql.SUPERSEDED_ROWS),
        (forecast_skill, history_sql.FORECAST_SKILL),
        (plot_season_weather, climate_sql.PLOT_SEASON_WEATHER),
    ],
    ids=lambda param: getattr(param, "__name__", "sql"),
)
def test_splitting_hot_keys_preserves_results(
    spark, awkward_dir, monkeypatch, job, statement
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 0)
    monkeypatch.setattr(joins, "KEY_BUCKETS", 64)
    monkeypatch.setattr(joins, "HOT_KEY_FACTOR", 1)
    monkeypatch.setattr(joins, "PIECES_PER_TASK", 25)
    assert_same_table(job(spark, awkward_dir), run_sql(statement, awkward_dir))
