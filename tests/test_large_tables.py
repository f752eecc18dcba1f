"""Tests that shuffle volume and partition sizes stay bounded on large tables."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from cropsky.operators import grids, pieces
from cropsky.operators.climatology import annual_extremes, daily_normals
from cropsky.operators.exposure import compute_hot_dry_shares
from cropsky.operators.history import (
    get_latest_rows,
    find_superseded_rows,
    retained_rows,
    summarize_runs,
)
from cropsky.operators.indicators import zero_fill_calendar
from cropsky.operators.masks import Mask
from cropsky.plans.loads import (
    history_retention,
    incremental_load,
    sql_table_append_clean,
)
from cropsky.plans.steps import csv_sink
from cropsky.schemas import EXPORT_KEY, FACT_SCHEMA, HISTORY_SCHEMA
from cropsky.sources.sql_tables import (
    COLUMN_DEFINITION,
    CatalogTable,
    ExistingFactTable,
)
from cropsky.streaming.facts import CurrentFactsTable, RetainedHistoryTable
from tests.comparing import assert_rows
from tests.rows import day, create_df, create_readings_df, rings

ROWS, FACTS, CELLS = 40_000, 20_000, 400
BYTES_PER_ROW = 4


@pytest.fixture
def history(spark, tmp_path):
    """Write and return a history table with two loads of 500 series, each 40 days long."""
    spark.range(0, ROWS, 1, 1).selectExpr(
        "id",
        "timestamp_ntz'2025-01-15 06:00:00' AS ts",
        "date_add(date'2024-01-01', int(id % 40)) AS date",
        "'TMAX' AS type",
        "'Land' AS location",
        f"concat('Region ', id % {FACTS} div 40) AS sub_location",
        "'' AS sub_sub_location",
        "'Corn' AS crop",
        "double(id % 7) AS value",
    ).write.parquet(f"{tmp_path}/weather_history.parquet")
    return spark.read.parquet(f"{tmp_path}/weather_history.parquet")


def grid(spark, variable):
    """Return 100 days of readings for a 20x20 grid of cells."""
    return spark.range(0, ROWS, 1, 1).selectExpr(
        f"'{variable}' AS variable",
        f"date_add(date'2024-01-01', int(id div {CELLS})) AS date",
        "id % 20 / 4 AS lat",
        f"id % {CELLS} div 20 / 4 AS lon",
        "double(id % 7) AS value",
    )


@pytest.fixture(scope="module")
def mask(spark):
    """Return a mask with a single region covering the entire grid."""
    return Mask.of_rings(rings(spark, {"All": [[-1, -1], [-1, 6], [6, 6], [6, -1]]}))


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the partition size limits so that the test tables span ten partitions."""
    monkeypatch.setattr(pieces, "ROWS_PER_PIECE", ROWS // 10)
    monkeypatch.setattr(grids, "CELL_DAYS_PER_TASK", ROWS // 10)


@contextmanager
def shuffling_under(spark, limit=ROWS * BYTES_PER_ROW):
    """Assert that the enclosed jobs write more than zero but fewer than `limit` shuffle bytes."""

    def get_shuffle_write_bytes():
        spark_context = spark._jsc.sc()
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    yield
    assert 0 < get_shuffle_write_bytes() - bytes_before < limit


def get_planned_partition_count(df, capsys):
    """Return the partition count of the plan's explicit repartition by neighbourhood, if any."""
    df.explain()
    match = re.search(
        r"neighbourhood#\w+, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out
    )
    return match and int(match[1])


def test_partitioned_sort_matches_global_order_by(spark, monkeypatch):
    monkeypatch.setattr(pieces, "ROWS_PER_PIECE", 10)
    labels = ["é", "a", None, "", "Z", "\U0001f33d", "Ａ"]
    dates = [day(2), None, day(1)]
    rows = [
        (datetime(2025, 1, 1), date, *[label] * 5, 1)
        for label in labels
        for date in dates
    ]
    facts_df = create_df(spark, rows * 2, FACT_SCHEMA)
    expected = facts_df.orderBy(*EXPORT_KEY).collect()
    assert pieces.sort_by_key(facts_df, EXPORT_KEY).collect() == expected


def test_latest_rows_groups_null_keys_and_never_matches_null_ids(spark):
    keys = [(None,) * 7, (None, day(1), *"abcde")]
    rows = [
        (2, *keys[0], None),
        (1, *keys[0], 1),
        (None, *keys[0], 3),
        (None, *keys[1], 4),
    ]
    assert_rows(
        get_latest_rows(create_df(spark, rows, HISTORY_SCHEMA)),
        [rows[0], (None, *keys[1], None)],
    )


def test_csv_export_deduplicates_history_only_once(
    spark, history, tmp_path, monkeypatch
):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    monkeypatch.setattr(
        "cropsky.plans.steps.retained_rows",
        lambda df: retained_rows(df).mapInArrow(count_rows, HISTORY_SCHEMA),
    )
    with shuffling_under(spark):
        assert csv_sink(spark, str(tmp_path)).count() == FACTS
    assert row_counter.value == FACTS


def test_sql_table_deduplication_limits_shuffle_and_preserves_extra_columns(
    spark, history, tmp_path
):
    table = CatalogTable(spark, name="large_weather")
    table.create(
        f"{tmp_path}/sql", f"id BIGINT, {COLUMN_DEFINITION}, position DECIMAL(9, 2)"
    )
    table.append(history.withColumn("position", lit(1)))
    with shuffling_under(spark):
        ExistingFactTable(table, str(tmp_path)).load(history.filter("id < 10"))
    assert_rows(table.read().agg(count("*"), count("position")), [(FACTS, FACTS - 10)])


def test_daily_normals_partitions_scale_with_grid_size(spark, small_tasks):
    normals_df = daily_normals(grid(spark, "tmax"))
    assert normals_df.rdd.getNumPartitions() == 10
    assert normals_df.count() == CELLS * (99 + 14)


def test_adding_history_batch_stays_under_shuffle_limit(spark, history, tmp_path):
    table = RetainedHistoryTable(spark, str(tmp_path))
    forecast_row = (-1, datetime(2023, 1, 1), day(1), None, *"bcde", float("nan"))
    with shuffling_under(spark):
        table.add_batch(
            history.union(create_df(spark, [forecast_row] * 2, HISTORY_SCHEMA)), 0
        )
    assert table.read().count() == FACTS + 1


def test_annual_extremes_partitions_scale_with_grid_size(spark, small_tasks):
    extremes_df = annual_extremes(grid(spark, "tmax"))
    assert extremes_df.rdd.getNumPartitions() == 10
    assert extremes_df.filter("max_tmax = 6").count() == CELLS


def test_latest_rows_partitions_are_balanced(history, small_tasks):
    latest_df = get_latest_rows(history)
    partition_sizes = dict(latest_df.groupBy(spark_partition_id()).count().collect())
    assert len(partition_sizes) == 10 and max(partition_sizes.values()) < FACTS / 5
    assert_rows(latest_df.agg(F.min("id"), count("*")), [(FACTS, FACTS)])


def test_find_superseded_rows_stays_under_shuffle_limit(spark, history):
    with shuffling_under(spark):
        superseded = find_superseded_rows(history).collect()
    actual = sorted((row.id, row.superseded_by, row.new_value) for row in superseded)
    assert actual == [
        (row_id, row_id + FACTS, (row_id + FACTS) % 7) for row_id in range(FACTS)
    ]


def test_retained_rows_stays_under_shuffle_limit(spark, history):
    with shuffling_under(spark):
        retained = retained_rows(history).select("id").collect()
    assert sorted(row.id for row in retained) == list(range(FACTS, ROWS))


def test_current_facts_initial_load_stays_under_shuffle_limit(spark, history, tmp_path):
    table = CurrentFactsTable(spark, str(tmp_path))
    with shuffling_under(spark):
        table.start_from(history)
    assert table.read().count() == FACTS


def test_incremental_load_stays_under_shuffle_limit(spark, history, tmp_path):
    history.filter("id < 10").drop("id").write.parquet(f"{tmp_path}/run_facts.parquet")
    with shuffling_under(spark):
        assert (
            incremental_load(spark, str(tmp_path)).filter(f"id >= {ROWS}").count() == 10
        )


def test_summarize_runs_stays_under_shuffle_limit(spark, history):
    with shuffling_under(spark):
        (run_summary,) = summarize_runs(history).collect()
    assert run_summary[1:] == (ROWS, FACTS, 0, 0, FACTS, day(1), day(40), 0, ROWS - 1)


def test_history_retention_stays_under_shuffle_limit(spark, history, tmp_path):
    with shuffling_under(spark):
        assert history_retention(spark, str(tmp_path)).count() == FACTS


def test_hot_dry_shares_partitions_scale_with_grid_size(
    spark, mask, small_tasks, capsys
):
    assert (
        get_planned_partition_count(
            compute_hot_dry_shares(grid(spark, "precip"), mask), capsys
        )
        == 10
    )


def test_zero_fill_calendar_partitions_scale_with_series_count(history, small_tasks):
    counts_df = history.selectExpr(
        "id div 40 AS series", "date_add(date, int(id % 40)) AS date"
    )
    filled_df = zero_fill_calendar(
        counts_df.withColumn("cells", lit(1)), ["series"], "cells"
    )
    assert filled_df.rdd.getNumPartitions() == 10
    assert_rows(filled_df.agg(count("*"), F.sum("cells")), [(ROWS // 40 * 79, ROWS)])


def test_ingested_lines_get_ordered_ids_across_partitions(
    spark, history, tmp_path, small_tasks
):
    def build_csv(values):
        lines = (
            f"2023-01-01 00:00:00|2024-01-01|TMAX|Land|New||Corn|{n}\n" for n in values
        )
        return "header\n" + "".join(lines)

    files = [
        (2, "a.csv", build_csv(range(FACTS, ROWS))),
        (1, "b.csv", build_csv(range(FACTS))),
    ]
    files_df = spark.createDataFrame(
        files, "file_id long, file_name string, content string"
    )
    files_df.write.parquet(f"{tmp_path}/export_files.parquet")
    appended_df = sql_table_append_clean(spark, str(tmp_path)).filter(f"id >= {ROWS}")
    ids, values = zip(*sorted(appended_df.select("id", "value").collect()), strict=True)
    assert values == tuple(range(ROWS))
    # Each partition assigns one contiguous range of IDs.
    assert len(set(ids) - {row_id + 1 for row_id in ids}) == 10


def test_large_grid_is_repartitioned_before_aggregation(spark, monkeypatch, capsys):
    rows = [
        ("tmax", day(1), 0, 0, -5),
        ("tmax", day(2), 9, None, None),
        ("tmax", None, 0, 0, 50),
    ]
    edge_case_df = create_readings_df(
        spark, [*rows, ("precip", day(3), 9, None, 0.5)] * 2
    )
    readings_df = grid(spark, "tmax").unionByName(edge_case_df)

    def build_results():
        return annual_extremes(readings_df), grids.deduplicate_readings(
            readings_df, gather=True
        )

    expected = [Counter(result_df.collect()) for result_df in build_results()]
    monkeypatch.setattr(grids, "CELL_DAYS_PER_TASK", ROWS // 10)
    for result_df, expected_rows in zip(build_results(), expected, strict=True):
        result_df.explain()
        _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
        assert "Aggregate" not in pre_shuffle_plan
        assert Counter(result_df.collect()) == expected_rows


def test_hot_dry_aggregation_partitions_scale_with_grid_size(spark, mask, small_tasks):
    precip_df = grid(spark, "precip").withColumn("value", expr("double(lat >= 1)"))
    tmax_df = grid(spark, "tmax").withColumn("value", 36 - col("lon"))
    shares_df = compute_hot_dry_shares(precip_df.union(tmax_df), mask)
    assert shares_df.rdd.getNumPartitions() == 20
    num_points = 27 * 27
    expected = [
        (80 / num_points, 0.0, 0.0, 39),
        (80 / num_points, 80 / num_points, 16 / num_points, 61),
    ]
    assert_rows(
        shares_df.groupBy("hot_share", "dry_share", "hot_dry_share").count(), expected
    )
