from datetime import datetime

import pytest
from cropsky.streaming.heat_waves import HeatWaveAlertTable
from tests.awkward import HEADER, npz, write_table
from tests.comparing import assert_rows
from tests.rows import day, create_readings_df, rings
from tests.worked import cell, fact, history


def make_input_batches():
    """Return an initial and a follow-up batch per table, covering new, late and duplicate rows."""
    facts = [
        fact(day(1), "TMAX", 1),
        fact(day(900), "TMAX", 1),
        fact(day(1), "TMAX", 2),
    ]
    history_rows = history(*facts)["weather_history"]
    grid_batches = cell(day(1), [36, 37]), cell(day(2), [37, 38]) + cell(
        day(1), [-4], lat=0.25
    )
    csv_prefix = f"{HEADER}\n2025-01-15 06:00:00|2024-01-01|PRCP|US|Kansas||HRW|"
    file_metadata = ("tmax.2024.npz", datetime(2025, 1, 1))
    return {
        **{f"grid_{name}": grid_batches for name in ("tmax", "tmin", "precip")},
        "weather_history": (history_rows[:2], history_rows[2:]),
        "export_files": [
            [(number, "a.csv", f"{csv_prefix}{number}")] for number in (1, 2)
        ],
        "grid_files": [
            [(number, *file_metadata, npz("tmax", day(1), [number]))]
            for number in (1, 2)
        ],
    }


def test_late_arriving_hot_day_merges_two_streaks_into_one_alert(spark, tmp_path):
    def make_tmax_df(*day_numbers):
        return create_readings_df(
            spark, [("tmax", day(n), -1, -1, 35 + n) for n in day_numbers]
        )

    alerts = HeatWaveAlertTable(spark, str(tmp_path))
    alerts.add_batch(make_tmax_df(0, 1, 2, 3, 5, 6), 0)
    assert_rows(alerts.read(), [(-1, -1, day(1), day(3), 3, 38)])
    for batch_id, batch_df in enumerate(
        [make_tmax_df(4, 2), make_tmax_df(4), make_tmax_df()], start=1
    ):
        alerts.add_batch(batch_df, batch_id)
        assert_rows(alerts.read(), [(-1, -1, day(1), day(6), 6, 41)])
