"""Small synthetic inputs covering each job's edge cases, with hand-computed expected results."""

from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from tests.awkward import TABLE_COLUMN_TYPES, write_table
from tests.rows import UNIT_SQUARE

KANSAS = ("US", "Kansas")
KANSAS_HRW_ENTRY = (*KANSAS, "", "HRW")
LATE_RUN_TIME = datetime(2025, 6, 1)
NAN = float("nan")
# Sentinel for a day with no row in a list of daily values.
ABSENT = object()

# One region with nine grid points and a season that spans the year boundary. Other tables default to empty.
DEFAULT_TABLES = {
    "region_polygons": [(1, *KANSAS, UNIT_SQUARE)],
    "crop_regions": [("US", "HRW", [("Kansas", "")])],
    "crop_seasons": [("HRW", 10, 3)],
}


class JobTestCase(NamedTuple):
    """Input tables that override the defaults, and the job's expected output rows."""

    tables: dict[str, list[tuple]]
    expected: list[tuple]
    tolerance: float = 1e-9


def write_tables(folder, tables, table_names=TABLE_COLUMN_TYPES):
    """Write the input tables, falling back to the defaults for any not in ``tables``."""
    for name in table_names:
        write_table(folder, name, (DEFAULT_TABLES | tables).get(name, []))


def parse_date(text: str) -> date:
    """Parse an ISO 8601 date string."""
    return date.fromisoformat(text)


def fact(
    day,
    indicator,
    value,
    ts=LATE_RUN_TIME,
    country="US",
    state="Kansas",
    label="",
    crop="HRW",
):
    """Build a fact table row without the id column."""
    return ts, day, indicator, country, state, label, crop, value


def facts(start_date, indicator, values, **overrides):
    """Build fact rows for consecutive days."""
    return [
        fact(day, indicator, value, **overrides)
        for day, value in _assign_dates(start_date, values)
    ]


def history(*rows):
    """Build the ``weather_history`` input table, assigning sequential ids starting at 1."""
    return {
        "weather_history": [(row_id, *row) for row_id, row in enumerate(rows, start=1)]
    }


def cell(start_date, values, lat=0.5, lon=0.5):
    """Build grid rows for one cell on consecutive days."""
    dated_values = _assign_dates(start_date, values)
    return [
        (lat, lon, datetime.combine(day, time()), value) for day, value in dated_values
    ]


def make_region_tables(**rings):
    """Build the polygon and crop tables for US regions that all grow HRW."""
    return {
        "region_polygons": [
            (polygon_id, "US", *item) for polygon_id, item in enumerate(rings.items())
        ],
        "crop_regions": [("US", "HRW", [(name, "") for name in rings])],
    }


def _assign_dates(start_date, values):
    dated_values = (
        (start_date + timedelta(offset), value) for offset, value in enumerate(values)
    )
    return [(day, value) for day, value in dated_values if value is not ABSENT]
