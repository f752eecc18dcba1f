"""Test cases for jobs that read the fact table. Each function is named after its job."""

from datetime import datetime, timedelta
from math import sqrt

from tests.rows import day
from tests.worked import (
    ABSENT,
    KANSAS_HRW_ENTRY,
    JobTestCase,
    cell,
    fact,
    facts,
    history,
    parse_date,
)


def season_stress_summary():
    tables = history(
        fact(parse_date("2023-10-01"), "TMAX", 20),
        fact(parse_date("2023-12-31"), "HI33", 1),
        fact(parse_date("2024-02-29"), "TMAX", 10),
        fact(parse_date("2024-02-29"), "PRCP", 3),
        fact(parse_date("2024-02-29"), "PRCP", 3, crop="rye"),
        fact(parse_date("2024-03-31"), "FRI0", 0.5),
        fact(parse_date("2024-04-01"), "TMAX", 99),
        fact(parse_date("2024-10-01"), "HI35", 0.25),
    )
    season_2024 = (*KANSAS_HRW_ENTRY, 2024, 3, 15, None, 3, None, 0.5, None, None)
    return JobTestCase(
        tables,
        [
            season_2024,
            (*KANSAS_HRW_ENTRY, 2025, 1, None, None, None, 0.25, None, None, None),
        ],
    )


def season_to_date_precip():
    precip = {"2022-10-01": 1, "2023-03-01": 2, "2024-02-29": 4, "2024-03-01": 8}
    # 29 February has the same day-of-season number as 1 March of the previous year.
    totals = [(2023, 1, 1, 1, None), (2023, 152, 2, 3, None), (2024, 152, 1, 4, 3)]
    totals.append((2024, 153, 2, 12, None))
    tables = history(
        *(fact(parse_date(dt), "PRCP", value) for dt, value in precip.items())
    )
    return JobTestCase(
        tables,
        [
            (*KANSAS_HRW_ENTRY, parse_date(dt), *total)
            for dt, total in zip(precip, totals)
        ],
    )


def stress_spells():
    tables = history(*facts(day(-1), "HI35", [0.25, 0.5, 0.5, 0.24, 1, 1, ABSENT, 1]))
    return JobTestCase(
        tables, [(*KANSAS_HRW_ENTRY, "HI35", day(-1), day(1), 3, 0.5, day(0), 1.25)]
    )


def indicator_anomalies():
    baseline = {
        "2022-02-01": 1,
        "2023-02-28": 3,
        "2023-03-01": 7,
        "2023-04-01": 2,
        "2023-04-02": 2,
    }
    anomalies = {
        "2024-02-29": (5, 2, 2, 3, 3 / sqrt(2)),
        "2024-03-01": (8, 1, 7, 1, None),
        "2024-04-01": (3, 2, 2, 1, None),
        "2024-05-01": (4, 0, None, None, None),
    }
    values = baseline | {dt: row[0] for dt, row in anomalies.items()}
    tables = history(
        *(fact(parse_date(dt), "TMAX", value) for dt, value in values.items())
    )
    return JobTestCase(
        tables,
        [
            (parse_date(dt), "TMAX", *KANSAS_HRW_ENTRY, *row)
            for dt, row in anomalies.items()
        ],
    )


def year_over_year_change():
    values = {
        "2022-01-31": 1,
        "2023-02-01": 2,
        "2024-01-01": 5,
        "2024-02-28": 4,
        "2024-02-29": 6,
    }
    months = {
        "2022-01-01": (1, 1, None, None, None),
        "2023-02-01": (1, 2, None, None, None),
        "2024-01-01": (1, 5, None, None, None),
        "2024-02-01": (2, 5, 1, 2, 3),
    }
    tables = history(
        *(fact(parse_date(dt), "TMIN", value) for dt, value in values.items())
    )
    return JobTestCase(
        tables,
        [
            (*KANSAS_HRW_ENTRY, "TMIN", parse_date(month), *row)
            for month, row in months.items()
        ],
    )


def dashboard_rollup():
    tables = history(
        fact(day(1), "PRCP", 1),
        fact(day(1), "PRCP", 3, label="west"),
        fact(day(31), "PRCP", 8, state="Iowa"),
        fact(day(2), "PRCP", 12, country="CA", state="Iowa"),
    )
    expected = [
        ("region", "US", "Kansas", 2, 2, 1, 3),
        ("region", "US", "Iowa", 1, 8, 8, 8),
        ("region", "CA", "Iowa", 1, 12, 12, 12),
        ("country", "US", None, 3, 4, 1, 8),
        ("country", "CA", None, 1, 12, 12, 12),
        ("world", None, None, 4, 6, 1, 12),
    ]
    return JobTestCase(
        tables, [(level, "PRCP", "HRW", day(1), *rest) for level, *rest in expected]
    )


def daily_wide_table():
    # Per day: tmax, prcp, previous day's tmax, 7-day rolling mean of tmax, 30-day rolling sum of prcp.
    features = {
        1: (10, 1, None, 10, 1),
        7: (20, None, None, 15, 1),
        8: (40, None, 20, 30, 1),
        30: (None, 2, None, None, 3),
        31: (None, 4, None, None, 6),
    }
    fact_rows = [
        fact(day(n), *pair)
        for n, row in features.items()
        for pair in zip(("TMAX", "PRCP"), row)
    ]
    expected = [
        (day(n), row[0], None, row[1], *[None] * 6, *row[2:])
        for n, row in features.items()
    ]
    return JobTestCase(
        history(*fact_rows), [(*KANSAS_HRW_ENTRY, *row) for row in expected]
    )


def worst_stress_days():
    tables = history(
        *facts(day(0), "PL40", [0, *[0.5] * 11, 1]),
        fact(day(1), "PL40", 0.5, state="Iowa"),
    )
    worst_days = [
        ("Kansas", 12, 1),
        ("Iowa", 1, 0.5),
        *(("Kansas", n, 0.5) for n in range(1, 9)),
    ]
    expected = [
        (rank, state, "", day(n), value)
        for rank, (state, n, value) in enumerate(worst_days, 1)
    ]
    return JobTestCase(tables, [("US", "HRW", "PL40", 2024, *row) for row in expected])


def region_correlation():
    values = {
        "Kansas": [0, 1] * 30,
        "Iowa": [9, 6] * 30,
        "Ohio": [4] * 60,
        "Utah": range(59),
    }
    fact_rows = [
        row
        for state in values
        for row in facts(day(1), "TMAX", values[state], state=state)
    ]
    pairs = [
        ("Iowa", "Kansas", 60, -1),
        ("Iowa", "Ohio", 60, None),
        ("Kansas", "Ohio", 60, None),
    ]
    return JobTestCase(history(*fact_rows), [("TMAX", "US", *pair) for pair in pairs])


def history_as_of():
    as_of_ts = datetime(2024, 7, 5)
    forecast = fact(parse_date("2024-07-06"), "TMAX", 1, as_of_ts)
    late_arrival = fact(parse_date("2024-07-01"), "TMAX", None, datetime(2024, 7, 1))
    tables = history(
        forecast,
        fact(parse_date("2024-07-06"), "TMAX", 2, as_of_ts + timedelta(seconds=1)),
        fact(parse_date("2024-07-01"), "TMAX", 3, as_of_ts),
        late_arrival,
        fact(parse_date("2024-07-01"), "TMAX", 5, None),
    )
    return JobTestCase(tables, [(1, *forecast, True), (4, *late_arrival, False)])


def fact_revision_log():
    value_row = fact(day(1), "TMAX", 1, crop=None)
    null_row = fact(day(1), "TMAX", None, crop=None)
    versions = [
        (1, *value_row, 1, None, 2, 3),
        (3, *null_row, 2, 1, 2, 5),
        (5, *value_row, 3, None, 1, None),
    ]
    return JobTestCase(
        history(value_row, value_row, null_row, null_row, value_row), versions
    )


def load_run_audit():
    run_ts = datetime(2024, 1, 1)
    tables = history(
        fact(day(1), "TMAX", 1, run_ts),
        fact(day(1), "TMAX", None, run_ts),
        fact(day(2), "TMAX", 3, run_ts),
        fact(day(2), "TMAX", 4, None),
        fact(None, "TMAX", 5, None),
    )
    timestamped_run = (run_ts, 3, 2, 1, 1, 1, day(1), day(2), 1, 3)
    return JobTestCase(
        tables, [timestamped_run, (None, 2, 2, 2, 0, 0, day(2), day(2), 4, 5)]
    )


def history_gap_ranges():
    tables = history(
        *facts(parse_date("2024-02-27"), "TMAX", [1, None, ABSENT, 1, 1]),
        *facts(parse_date("2024-02-27"), "tmax", [1, ABSENT, 1]),
        fact(parse_date("2024-02-29"), "TMAX", 1, datetime(2024, 2, 28)),
    )
    return JobTestCase(
        tables,
        [
            (
                *KANSAS_HRW_ENTRY,
                "TMAX",
                parse_date("2024-02-28"),
                parse_date("2024-02-29"),
                2,
            )
        ],
    )


def history_reconcile():
    tables = history(*facts(day(0), "TMIN", [9, 5 + 5e-7, 7, ABSENT, 1]))
    expected = [
        (*KANSAS_HRW_ENTRY, "TMIN", 1, 1, 1, 1, 2),
        (*KANSAS_HRW_ENTRY, "FRI0", 0, 0, 0, 3, None),
    ]
    return JobTestCase(tables | {"grid_tmin": cell(day(1), [5, 5, 5])}, expected)


def forecast_skill():
    evening_ts = datetime(2024, 1, 1, 23)
    next_morning_ts = datetime(2024, 1, 2, 6)
    tables = history(
        fact(day(3), "TMAX", 99, evening_ts),
        fact(day(3), "TMAX", 13, evening_ts),
        *facts(day(4), "TMAX", [6, 6], ts=next_morning_ts),
        *facts(day(3), "TMAX", [10, 10]),
    )
    return JobTestCase(tables, [("US", "TMAX", 2, 2, -0.5, 3.5, sqrt(12.5))])


def forecast_bias_correction():
    def make_day_ahead_forecast(day_number, indicator, value):
        return fact(
            day(day_number),
            indicator,
            value,
            datetime(2023, 12, 30, 6) + timedelta(day_number),
        )

    fact_rows = [
        make_day_ahead_forecast(1, "TMAX", 10),
        make_day_ahead_forecast(1, "TMIN", 10),
    ]
    for indicator, num_pairs in {"TMAX": 30, "TMIN": 29}.items():
        fact_rows += [
            make_day_ahead_forecast(-n, indicator, n) for n in range(num_pairs)
        ]
        fact_rows += [fact(day(-n), indicator, 2 * n + 1) for n in range(num_pairs)]
    return JobTestCase(
        history(*fact_rows), [(1, "TMAX", 1, 10, 21), (2, "TMIN", 1, 10, 10)]
    )
