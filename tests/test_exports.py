import csv
from collections import Counter
from datetime import date, datetime

import pytest
from hypothesis import strategies as st
from cropsky.plans.loads import facts_csv_export, facts_csv_load
from cropsky.plans.loads_sql import FACTS_CSV_LOAD
from cropsky.plans.steps import csv_scan, sort_cell_series, sort_export
from cropsky.sources.quarantine import REJECTED_LINES_SCHEMA, Quarantine
from tests.awkward import HEADER, write_table
from tests.comparing import assert_rows, assert_same_table, run_sql
from tests.rows import session_setting, stopping_at_write

RUN = datetime(2025, 1, 15, 6)
DAY = date(2024, 1, 1)
LABEL_STRATEGY = st.text('|"\\\r\n\t\0 #,a\ufeff\u2028', max_size=5) | st.text(
    max_size=5
)
LINE_PREFIX = "2025-01-15 06:00:00|2024-01-01|PRCP|US|Kansas||HRW|"


def test_sort_steps_return_ordered_rows(spark, awkward_dir):
    fact_keys = [row[:7] for row in sort_export(spark, awkward_dir).collect()]
    cell_keys = [
        (row.lat, row.lon, row.date)
        for row in sort_cell_series(spark, awkward_dir).collect()
    ]
    assert fact_keys == sorted(fact_keys)
    assert cell_keys == sorted(cell_keys)


def test_preserves_line_numbers_across_file_splits(spark, awkward_dir):
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 100):
        valid_df = csv_scan(spark, awkward_dir).filter("reason IS NULL")
        expected = run_sql(FACTS_CSV_LOAD, awkward_dir)
        assert_same_table(valid_df.select(expected.column_names), expected)


def test_quarantines_malformed_lines_with_line_number_and_reason(spark, tmp_path):
    # Intentionally malformed lines, keyed by the expected rejection reason.
    malformed = {
        "bad_quoting": LINE_PREFIX.replace("US", '"US'),
        "wrong_field_count": LINE_PREFIX + "1|2",
        "bad_ts": HEADER,
        "bad_date": LINE_PREFIX.replace("01-01", "02-30"),
        "overlong_text": LINE_PREFIX.replace("US", "U" * 51),
        "bad_value": LINE_PREFIX + "Infinity",
    }
    content = "\n".join([HEADER, "", *malformed.values()])
    write_table(tmp_path, "export_files", [(7, "a.csv", content)])
    assert facts_csv_load(spark, str(tmp_path), str(tmp_path)).isEmpty()
    assert_rows(
        Quarantine(spark, f"{tmp_path}/rejected_lines", REJECTED_LINES_SCHEMA).read(),
        [
            (7, "a.csv", line_number, malformed[reason], reason)
            for line_number, reason in enumerate(malformed, 3)
        ],
    )


def test_load_and_quarantine_are_idempotent_after_failed_writes(
    spark, awkward_dir, tmp_path
):
    for write_label in ("load1", "rows"):
        with stopping_at_write(write_label):
            facts_csv_load(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        loaded_df = facts_csv_load(spark, awkward_dir, str(tmp_path))
        assert_same_table(loaded_df, run_sql(FACTS_CSV_LOAD, awkward_dir))
    rejected_df = Quarantine(
        spark, f"{tmp_path}/rejected_lines", REJECTED_LINES_SCHEMA
    ).read()
    assert set(Counter(rejected_df.collect()).values()) == {1}
