"""Tests for jobs that modify the fact table, including restarts after interrupted writes."""

from dataclasses import replace
from datetime import date, datetime

import pyarrow as pa
import pytest
from cropsky.plans.loads import history_retention, incremental_load
from cropsky.plans.loads_sql import HISTORY_RETENTION, TABLE_AFTER_INCREMENTAL_LOAD
from cropsky.plans.quality_sql import DATE_GAP_CHECK
from cropsky.settings import RunSettings
from cropsky.sources.stored import read_published
from tests.awkward import LONG_NAME, write_table
from tests.brute_force import select
from tests.comparing import (
    assert_rows,
    assert_table_ignoring_new_ids,
)
from tests.rows import stopping_at_write


def test_target_years_default_to_previous_calendar_year():
    assert RunSettings().target_years == [date.today().year - 1]
    assert RunSettings(years=[2024, 2022, 2024]).target_years == [2022, 2024]


def test_incremental_load_is_idempotent_after_interruption(spark, data_dir, tmp_path):
    with stopping_at_write("clean"):
        incremental_load(spark, data_dir, str(tmp_path))
    result_df = incremental_load(spark, data_dir, str(tmp_path))
    assert_table_ignoring_new_ids(
        spark, result_df, TABLE_AFTER_INCREMENTAL_LOAD, data_dir
    )


def test_incremental_load_upserts_facts_and_empty_batch_is_noop(spark, tmp_path):
    def load(*facts):
        write_table(tmp_path, "run_facts", facts)
        return incremental_load(spark, str(tmp_path), f"{tmp_path}/work").drop("id")

    def make_fact(value, state="Kansas"):
        return (
            datetime(2025, 1, 1),
            date(2024, 1, 1),
            "TMAX",
            "US",
            state,
            "",
            "HRW",
            value,
        )

    write_table(tmp_path, "weather_history", [])
    assert_rows(load(make_fact(1), make_fact(1, LONG_NAME)), [make_fact(1)])
    (quarantine_path,) = tmp_path.glob("work/overlong_facts/*")
    assert_rows(
        read_published(spark, str(quarantine_path)).drop("reason"),
        [make_fact(1, LONG_NAME)],
    )
    assert_rows(load(make_fact(None)), [make_fact(None)])
    assert_rows(load(), [make_fact(None)])
