"""Tests for rerunning jobs against existing output tables, and how much data they rewrite."""

import uuid
from dataclasses import replace
from datetime import date, datetime

import pytest
from cropsky.plans import loads, steps
from cropsky.plans.common_sql import FACT_COLUMNS as COLUMN_LIST
from cropsky.plans.loads_sql import FACTS_CSV_EXPORT, HISTORY_RETENTION
from cropsky.sources.sql_tables import create_schema
from cropsky.sources.stored import SPATIAL_BUCKETS_SETTING, read_published
from tests.awkward import LONG_NAME, write_table
from tests.comparing import assert_rows, assert_same_table, run_sql
from tests.rows import day, rings, session_setting
from tests.worked import fact, history, write_tables

FILES_SCHEMA = "file_id long, file_name string, content binary"


@pytest.fixture
def many_places(spark):
    with session_setting(spark, SPATIAL_BUCKETS_SETTING, 64):
        yield


def test_repeated_export_leaves_no_duplicates_for_plain_csv_reader(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        exported_df = loads.facts_csv_export(spark, awkward_dir, str(tmp_path))
    csv_df = spark.read.csv(
        f"{tmp_path}/export", sep="|", header=True, multiLine=True, escape='"'
    )
    assert (
        csv_df.count()
        == exported_df.count()
        == run_sql(FACTS_CSV_EXPORT, awkward_dir).num_rows
    )


def test_weather_table_rebuild_is_idempotent(spark, awkward_dir, tmp_path):
    schemas_before = spark.catalog.listDatabases()
    row_counts = [
        loads.weather_table_rebuild(spark, awkward_dir).count() for _ in range(2)
    ]
    assert row_counts == [spark.table("weather").count()] * 2
    assert spark.catalog.listDatabases() == schemas_before
    schema_name = f"farm_{uuid.uuid4().hex}"
    create_schema(spark, schema_name, str(tmp_path))
    loads.weather_table_rebuild(spark, awkward_dir, schema=schema_name)
    assert spark.table(f"{schema_name}.weather").count() == row_counts[0]


def test_reloading_good_batch_overwrites_bad_batch_without_duplicating_forecasts(
    spark, tmp_path
):
    def load(rows):
        write_table(tmp_path, "run_facts", rows)
        return loads.incremental_load(spark, str(tmp_path), f"{tmp_path}/work")

    forecast = fact(date(2025, 7, 1), "TMAX", 1)
    good_rows = [fact(day(1), "TMAX", 1), forecast]
    bad_rows = [
        fact(day(1), "TMAX", 2),
        fact(forecast[1], "TMAX", 2, datetime(2025, 8, 1)),
    ]
    unrelated_rows = [fact(day(40), "TMIN", 3)]
    write_tables(tmp_path, {})
    for batch in (good_rows, bad_rows + unrelated_rows, good_rows):
        load(batch)
    result_df = load(good_rows)
    assert_rows(result_df.drop("id"), good_rows + unrelated_rows)
    assert result_df.select("id").distinct().count() == 3


@pytest.mark.parametrize(
    ("job", "offered", "reports"),
    [
        (
            steps.csv_sink,
            f"SELECT {COLUMN_LIST} FROM ({HISTORY_RETENTION})",
            ["unexportable_rows"],
        ),
        (steps.table_recreate, FACTS_CSV_EXPORT, ["overlong_rows"]),
        (
            steps.table_append,
            f"{FACTS_CSV_EXPORT} UNION ALL SELECT {COLUMN_LIST} FROM weather_history",
            ["overlong_rows", "overlong_stored_rows"],
        ),
    ],
    ids=["csv_sink", "table_recreate", "table_append"],
)
def test_every_row_is_written_or_quarantined(spark, tmp_path, job, offered, reports):
    input_rows = [
        *(fact(day(900), "TMAX", value) for value in (1, 1, 2)),
        fact(None, "TMAX", 3, None),
        fact(day(1), "TMAX", 4, state=None),
        fact(day(1), "TMAX", 5, state=LONG_NAME),
        fact(day(2), "TMAX", 6, datetime(2025, 1, 1, microsecond=1)),
    ]
    write_tables(tmp_path, history(*input_rows) | {"run_facts": input_rows})
    result_df = job(spark, str(tmp_path), str(tmp_path))
    for report_name in reports:
        quarantined_df = read_published(spark, f"{tmp_path}/{report_name}").drop(
            "reason"
        )
        assert not quarantined_df.isEmpty()
        result_df = result_df.unionByName(quarantined_df.select(result_df.columns))
    assert_same_table(result_df, run_sql(offered, str(tmp_path)))


def count_rows_in_new_files(spark, previous_files, current_df):
    return spark.read.parquet(
        *set(current_df.inputFiles()) - set(previous_files)
    ).count()
