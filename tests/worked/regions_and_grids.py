"""Test cases for jobs that read region boundaries and grids. Each function is named after its job."""

from itertools import product
from math import cos, radians

from tests.awkward import box
from tests.rows import UNIT_SQUARE, day
from tests.worked import (
    ABSENT,
    KANSAS_HRW_ENTRY,
    KANSAS,
    NAN,
    JobTestCase,
    cell,
    parse_date,
    make_region_tables,
)

# Iowa has 15 grid points, 3 of which overlap with Kansas.
OVERLAPPING_REGIONS = {"Kansas": UNIT_SQUARE, "Iowa": box(0, 0.5, 1, 2)}


def crop_catalog_build():
    statuses = {
        ("Kansas", "x" * 50): "ok",
        ("Kansas", "x" * 51): "bad_label",
        ("Kansas", None): "bad_label",
        ("kansas", ""): "no_polygon",
        ("Ohio", ""): "bad_ring",
    }
    rings = [("Kansas", UNIT_SQUARE), ("Ohio", UNIT_SQUARE[:2]), ("Ohio", UNIT_SQUARE)]
    regions_by_crop = {
        "HRW": [*statuses, *statuses, None],
        "rye": [("Ohio", "")],
        "corn": None,
    }
    tables = {
        "region_polygons": [
            (polygon_id, "US", *ring) for polygon_id, ring in enumerate(rings)
        ],
        "crop_regions": [("US", *item) for item in regions_by_crop.items()],
    }
    expected = [
        ("US", *labels, "HRW", 10, 3, status) for labels, status in statuses.items()
    ]
    return JobTestCase(
        tables, [*expected, ("US", "Ohio", "", "rye", None, None, "unknown_crop")]
    )


def region_coverage():
    tables = make_region_tables(
        Kansas=box(-0.6, -0.6, 0.5, 0.6), Sliver=box(5.1, 5.1, 5.2, 5.2)
    ) | {
        "grid_tmax": cell(day(1), [1, 2], 0, 359.75),
        "grid_tmin": cell(day(1), [NAN, None], 0.25, 0.25),
        "grid_precip": cell(day(1), [1], 0.1, 0.1),
    }
    sliver_row = ("US", "Sliver", 5.1, 5.2, 5.1, 5.2, 1, 0, 0, None)
    return JobTestCase(
        tables, [(*KANSAS, -0.6, 0.5, -0.6, 0.6, 25, 20, 1, 0.05), sliver_row]
    )


def region_overlaps():
    expected = [(*KANSAS, "US", "Iowa", 3, 3 / 9), ("US", "Iowa", *KANSAS, 3, 3 / 15)]
    return JobTestCase(
        make_region_tables(**OVERLAPPING_REGIONS, Touching=box(1, 0, 2, 1)), expected
    )


def crop_belts():
    tables = make_region_tables(
        B=UNIT_SQUARE, C=box(0, 1, 1, 2), A=box(1, 2, 2, 3), D=box(1, 3.25, 2, 4.25)
    )
    connected_rows = [("HRW", "US", name, "US", "A", 3, 27) for name in "ABC"]
    return JobTestCase(tables, [*connected_rows, ("HRW", "US", "D", "US", "D", 1, 9)])


def national_crop_index():
    tables = make_region_tables(**OVERLAPPING_REGIONS)
    tables["crop_regions"].append(("US", "HRW", [("Kansas", "west")]))
    tables["grid_tmin"] = cell(day(1), [-3], lon=0.75) + cell(day(1), [None], lon=1.5)
    values = {"TMIN": -1.5, "FRI0": 1 / 21}
    return JobTestCase(
        tables, [("US", "HRW", day(1), *item, 21) for item in values.items()]
    )


def date_gap_check():
    tables = {
        "grid_tmax": cell(day(59), [NAN, ABSENT, 1]),
        "grid_tmin": cell(day(0), [1, None]),
    }
    series_keys = product(("tmax", "tmin", "precip"), (2022, 2023, 2024))
    expected_by_key = dict.fromkeys(series_keys, (None, None, 0, 0, "no_cells")) | {
        ("tmax", 2024): (
            parse_date("2024-02-28"),
            parse_date("2024-03-01"),
            2,
            1,
            "gaps",
        ),
        ("tmin", 2023): (day(0), day(0), 1, 0, "ok"),
        ("tmin", 2024): (day(1), day(1), 1, 0, "ok"),
    }
    return JobTestCase(
        tables, [(*KANSAS, *key, *row) for key, row in expected_by_key.items()]
    )


def grid_quality_profile():
    february = parse_date("2024-02-01")
    precip_rows = (
        cell(february, [-1, None, NAN])
        + cell(february, [-1])
        + cell(february, [2], lat=0.1)
    )
    return JobTestCase(
        {"grid_precip": precip_rows},
        [("precip", february, 5, 1, 2, 1, 54, 1, 1, 1, -1, 2)],
    )


def temperature_consistency_check():
    tables = {
        "grid_tmax": cell(day(1), [5, NAN, 5, 5, None], lon=180),
        "grid_tmin": cell(day(1), [6, 1, ABSENT, 5, NAN], lon=180),
    }
    violations = [
        (5, 6, "inverted"),
        (None, 1, "tmax_lacking"),
        (5, None, "tmin_lacking"),
    ]
    return JobTestCase(
        tables, [(0.5, -180, day(n), *row) for n, row in enumerate(violations, start=1)]
    )


def spatial_outlier_check():
    # Cell (0, 0) deviates by more than 10 on day 1 and exactly 10 on day 2; on day 3 it has only two valid neighbours.
    values_by_cell = {
        (0, 0): [20.5, 20, 50],
        (0, 359.75): [9, 10, 10],
        (0.25, 0): [10, 10, 10],
        (0.25, 359.75): [14, 10, NAN],
    }
    tmax_rows = [
        row
        for coords, values in values_by_cell.items()
        for row in cell(day(1), values, *coords)
    ]
    return JobTestCase({"grid_tmax": tmax_rows}, [("tmax", day(1), 0, 0, 20.5, 3, 10)])


def growing_degree_days():
    off_season_rows = cell(parse_date("2024-04-01"), [20])
    tables = {
        "grid_tmax": cell(day(0), [40, 20, NAN, 5]) + off_season_rows,
        "grid_tmin": cell(day(0), [0, 14, 15, 0]) + off_season_rows,
    }
    gdd_by_day = {0: (10, 10), 1: (7, 17), 3: (0, 17)}
    return JobTestCase(
        tables,
        [(*KANSAS_HRW_ENTRY, day(n), 2024, *row) for n, row in gdd_by_day.items()],
    )


def heating_cooling_degree_days():
    # A cell at 60 degrees latitude has half the area weight of one at the equator.
    tables = make_region_tables(Kansas=box(-1, 0, 61, 1)) | {
        "grid_tmax": cell(day(1), [14, 14], lat=0) + cell(day(1), [30], lat=60),
        "grid_tmin": cell(day(1), [10, NAN], lat=0) + cell(day(1), [18], lat=60),
    }
    return JobTestCase(tables, [(*KANSAS, day(1), 1, 4, 2)])


def compound_hot_dry_share():
    tables = {
        "grid_precip": cell(day(1), [1] * 40 + [None]),
        "grid_tmax": cell(day(40), [36, 36]) + cell(day(40), [35, 36], lat=0.25),
    }
    shares = [(0, 0, 0)] * 39 + [(1 / 9, 0, 0), (2 / 9, 1 / 9, 1 / 9)]
    return JobTestCase(
        tables, [(*KANSAS, day(n), *row) for n, row in enumerate(shares, start=1)]
    )


def percentile_heat_share():
    full_baseline = cell(parse_date("2023-01-01"), range(1, 21)) + cell(
        day(1), [18, 18.5]
    )
    short_baseline = cell(parse_date("2023-01-01"), range(19), lat=0.25) + cell(
        day(1), [50] * 3, lat=0.25
    )
    expected = [(*KANSAS, day(1), 1, 0, 0), (*KANSAS, day(2), 1, 1, 1)]
    return JobTestCase({"grid_tmax": full_baseline + short_baseline}, expected)


def monthly_coarse_grid():
    precip_rows = cell(day(1), [-1, 4, NAN], 0, 255.75) + cell(
        day(31), [8], 0.5, 255.125
    )
    weighted_mean = (4 + 8 * cos(radians(0.5))) / (2 + cos(radians(0.5)))
    return JobTestCase(
        {"grid_precip": precip_rows},
        [("precip", day(1), 0, -105, 2, 3, weighted_mean, 0, 8)],
    )


def cell_annual_extremes():
    tables = {
        "grid_precip": cell(day(-1), [0, 0, 0, 0.5, 1, -1, NAN, 0, 0, 1]),
        "grid_tmax": cell(day(1), [30, 30]),
    }
    prior_year_row = (0.5, 0.5, 2023, None, None, None, None, 0, day(-1), 2)
    return JobTestCase(
        tables, [prior_year_row, (0.5, 0.5, 2024, 30, day(1), None, None, 1, day(3), 2)]
    )


def frost_free_period():
    tmin_by_date = {
        "2023-06-30": -1,
        "2023-10-01": -1,
        "2024-01-01": 0,
        "2024-03-01": -1,
    }
    southern_rows = [
        row
        for dt, value in tmin_by_date.items()
        for row in cell(parse_date(dt), [value], lat=-0.25)
    ]
    expected = [
        (0, 0.5, 2024, 2, parse_date("2024-06-30"), parse_date("2024-07-01"), 0),
        (-0.25, 0.5, 2023, 1, None, parse_date("2023-06-30"), None),
        (-0.25, 0.5, 2024, 3, parse_date("2023-10-01"), parse_date("2024-03-01"), 151),
    ]
    return JobTestCase(
        {"grid_tmin": southern_rows + cell(parse_date("2024-06-30"), [-1, -1], lat=0)},
        expected,
    )


def cell_daily_normals():
    tmax_rows = cell(day(0), [2, 4]) + cell(parse_date("2024-02-29"), [99, 7])
    normals_by_day = {358: (1, 2), 8: (1, 4)} | dict.fromkeys(range(53, 68), (1, 7))
    normals_by_day |= dict.fromkeys([*range(359, 366), *range(1, 8)], (2, 3))
    return JobTestCase(
        {"grid_tmax": tmax_rows},
        [("tmax", 0.5, 0.5, n, *row) for n, row in normals_by_day.items()],
    )


def plot_season_weather():
    report = (1, "HRW", 2024, -0.125, 179.875, 3)
    tables = {
        "yield_reports": [
            report,
            report,
            (2, "hrw", *report[2:]),
            (3, "HRW", 2024, None, None, 3),
        ],
        "grid_tmax": cell(parse_date("2023-09-30"), [40, 36, 35], 0, 180),
        "grid_precip": cell(parse_date("2024-03-30"), [-1, 2, 50], 0, 180),
    }
    return JobTestCase(
        tables, [(1, 0, -180, 1, None, 2), (2, 0, -180, *[None] * 3), (3, *[None] * 5)]
    )


def stressed_area_estimate():
    tmax_rows = cell(day(31), [36, 36, 36], lon=0.75) + cell(
        day(31), [35, 36], lon=0.25
    )
    expected = [("US", "HI35", 2024, *period) for period in [(1, 1), (2, 2), (None, 2)]]
    return JobTestCase(
        make_region_tables(**OVERLAPPING_REGIONS) | {"grid_tmax": tmax_rows}, expected
    )


def flood_return_levels():
    # 309 days yield 300 rolling sums. The second cell is one day short in its second year.
    precip_rows = cell(parse_date("2022-01-01"), [1] * 309) + cell(
        parse_date("2023-01-01"), [3] * 309
    )
    precip_rows += cell(parse_date("2022-01-01"), [1] * 309, lat=0) + cell(
        parse_date("2023-01-01"), [3] * 308, lat=0
    )
    # Gumbel frequency factors for 10- and 50-year return periods, times the standard deviation of 10 and 30.
    return_levels = (20 + factor * 14.1421 for factor in (1.30455, 2.59228))
    return JobTestCase(
        {"grid_precip": precip_rows},
        [(0.5, 0.5, 2, 20, *return_levels)],
        tolerance=1e-3,
    )


def soil_moisture_deficit():
    # Lyon in July: evapotranspiration is 5.0 mm/day according to FAO Irrigation and Drainage Paper 56.
    weather = {
        "grid_tmax": [26.6] * 3,
        "grid_tmin": [14.8] * 3,
        "grid_precip": [0, 2, 50],
    }
    tables = {
        name: cell(day(196), values, lat=45.75) for name, values in weather.items()
    }
    expected = [
        (*KANSAS, day(n), 1, 5, deficit, 0)
        for n, deficit in enumerate([5, 8, 0], start=196)
    ]
    return JobTestCase(
        tables | make_region_tables(Kansas=box(45, 0, 46, 1)), expected, tolerance=0.1
    )


def field_work_days():
    # Days 3 to 7: too wet (15 mm in three days), workable, too wet (5 mm in one day), workable, frozen.
    tables = {
        "grid_precip": cell(day(1), [9, 2, 4, 4, 5, 0, 0]),
        "grid_tmax": cell(day(1), [5] * 6 + [0]),
    }
    return JobTestCase(tables, [(*KANSAS, day(1), 5, 2)])


def heat_threshold_curve():
    curve = {25: (2, 2 / 3)} | dict.fromkeys(range(26, 46), (1, 1 / 3))
    expected = [(*KANSAS, 2024, threshold, *row) for threshold, row in curve.items()]
    return JobTestCase({"grid_tmax": cell(day(1), [25, 25.5, 46, NAN])}, expected)


def region_yield_panel():
    inside_reports = [(1, "HRW", 2024, 0.3, 0.3, 2), (2, "HRW", 2024, 2e-9, 0.6, 5)]
    outside_reports = [(3, "HRW", 2024, 5e-10, 0.3, 9), (4, "HRW", 2024, 0.5, 2, 9)]
    invalid_reports = [(5, "HRW", 2024, 0.3, 0.3, None), (6, "rye", 2024, 0.3, 0.3, 9)]
    tables = make_region_tables(**OVERLAPPING_REGIONS) | {
        "yield_reports": inside_reports * 2 + outside_reports + invalid_reports,
        "grid_tmax": cell(parse_date("2023-09-30"), [40, 36, 35], lon=0.25),
        "grid_precip": cell(parse_date("2024-03-30"), [-1, 2, 50], lon=0.25),
    }
    kansas_row = (*KANSAS, "HRW", 2024, 2, 3.5, 1 / 9, None, 2, 0, 0)
    return JobTestCase(
        tables, [kansas_row, ("US", "Iowa", "HRW", 2024, 1, 5, *[None] * 5)]
    )
