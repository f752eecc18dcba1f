"""Small edge-case input tables. All locations, readings and corrupt files are synthetic.

The cells straddle the equator, the prime meridian and the antimeridian, and many values fall
exactly on a threshold.
"""

import io
import json
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
DOUBLE = pa.float64()
LONG = pa.int64()
INT = pa.int32()
FACT_COLUMN_TYPES = {
    "ts": pa.timestamp("us"),
    "date": pa.date32(),
    **dict.fromkeys(
        ["type", "location", "sub_location", "sub_sub_location", "crop"], TEXT
    ),
    "value": DOUBLE,
}
GRID_COORDINATE_TYPES = {
    "lat": pa.float32(),
    "lon": pa.float32(),
    "time": pa.timestamp("us"),
}
TABLE_COLUMN_TYPES = {
    **{
        f"grid_{name}": {**GRID_COORDINATE_TYPES, name: pa.float32()}
        for name in ("tmax", "tmin", "precip")
    },
    "grid_files": {
        "file_id": LONG,
        "file_name": TEXT,
        "fetched_at": pa.timestamp("us"),
        "content": pa.binary(),
    },
    "region_polygons": {
        "record_id": LONG,
        "location": TEXT,
        "sub_location": TEXT,
        "coordinates": pa.list_(pa.list_(DOUBLE)),
    },
    "region_files": {"file_id": LONG, "file_name": TEXT, "content": TEXT},
    "crop_regions": {
        "location": TEXT,
        "crop": TEXT,
        "regions": pa.list_(
            pa.struct({"sub_location": TEXT, "sub_sub_location": TEXT})
        ),
    },
    "crop_seasons": {"crop": TEXT, "start_month": INT, "end_month": INT},
    "weather_history": {"id": LONG, **FACT_COLUMN_TYPES},
    "run_facts": FACT_COLUMN_TYPES,
    "export_files": {"file_id": LONG, "file_name": TEXT, "content": TEXT},
    "yield_reports": {
        "report_id": LONG,
        "crop": TEXT,
        "harvest_year": INT,
        **dict.fromkeys(["lat", "lon", "yield_t_ha"], DOUBLE),
    },
}

HEADER = "ts|date|type|location|sub_location|sub_sub_location|crop|value"
SPECIAL_CHARS_NAME = 'Añu|"霧" '
LONG_NAME = "x" * 51
DAYS = [datetime(2022, 1, 1) + timedelta(days) for days in range(1096)]
CELLS = [
    *product((-0.25, 0.0, 0.25), (359.75, 0.0, 0.25)),
    *product((-40.0, -40.25), (179.5, 179.75, 180.0, 180.25)),
    (0.125, 0.125),
    (0.375, 0.125),
    (0.25, 180.25),
]
CATALOG_ENTRIES = [
    ("Velmora", "Middle", "", "rye"),
    ("Velmora", "Middle", "Hills", "rye"),
    ("Velmora", SPECIAL_CHARS_NAME, "", "oats"),
    ("Velmora", "middle", "", "hay"),
    ("Ørn", "Middle", "", "cress"),
]


def box(south, west, north, east):
    """Return the polygon ring of a bounding box."""
    return [[south, west], [south, east], [north, east], [north, west]]


def write_table(folder: Path, name: str, rows, part: int | None = None) -> None:
    """Write tuples as an input table, or as one part file of that table if ``part`` is given."""
    records = [dict(zip(TABLE_COLUMN_TYPES[name], row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, pa.schema(TABLE_COLUMN_TYPES[name]))
    path = folder / f"{name}.parquet" / ("" if part is None else f"part-{part}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def npz(variable, first_day, values, lat=(0.25,), lon=(0.25,), **overrides) -> bytes:
    """Build a grid file of consecutive days. ``overrides`` replace arrays; ``None`` drops one."""
    values = np.asarray(values, np.float32).reshape(-1, len(lat), len(lon))
    arrays = {
        "lat": np.float32(lat),
        "lon": np.float32(lon),
        "time": 24.0 * ((first_day - date(1900, 1, 1)).days + np.arange(len(values))),
        "missing_value": np.float32([-9999]),
        variable: values,
        **overrides,
    }
    archive = io.BytesIO()
    included_arrays = {
        name: array for name, array in arrays.items() if array is not None
    }
    np.savez_compressed(archive, **included_arrays)
    return archive.getvalue()


def write_edge_case_tables(folder: Path) -> None:
    """Write all input tables."""
    rng = np.random.default_rng(7)
    tables = {
        "grid_tmax": _make_grid_rows(
            rng, [-1, 0, 20.5, 33, 35, 35.25, 36, 38, 40, 41.5]
        ),
        "grid_tmin": _make_grid_rows(rng, [-12, -0.25, -0.0, 0, 5, 20, 21, 35]),
        "grid_precip": _make_grid_rows(
            rng, [-1, 0, 0, 0.75, 1, 1, 2, 3.5], wet_spells=True
        ),
        "grid_files": _make_grid_files(rng),
        "region_polygons": _make_polygons(),
        "region_files": _make_region_files(),
        "crop_regions": _make_catalog(),
        "crop_seasons": [("rye", 9, 6), ("oats", 4, 8), ("hay", 2, 1), ("cress", 2, 2)],
        "weather_history": _make_history(rng),
        "run_facts": _make_run_facts(rng),
        "export_files": _make_export_files(),
        "yield_reports": _make_yield_reports(rng),
    }
    for name, rows in tables.items():
        write_table(folder, name, [rows[index] for index in rng.permutation(len(rows))])


def _random_choice(rng, choices):
    return choices[rng.integers(len(choices))]


def _make_grid_rows(rng, values, wet_spells=False):
    rows = []
    for (cell_index, cell), day in product(enumerate(CELLS), DAYS):
        is_missing = rng.random() < 0.004 or (day.month, day.day) == (6, 10)
        if is_missing or (cell_index == 1 and day.year < 2024):
            continue
        value = _random_choice(rng, values) * (
            11 if wet_spells and day.month == 9 else 1
        )
        if cell_index == 2 or rng.random() < 0.01:
            value = _random_choice(rng, [None, float("nan")])
        rows += [(*cell, day, value)] * _random_choice(rng, [1] * 30 + [3])
    return rows + rows[:1] * 5000


def _make_grid_files(rng):
    def make_tile(variable, first_day, num_days, **overrides):
        values = rng.choice([-9999, np.nan, -3, 0, 30, 36, 120], num_days * 6)
        return npz(
            variable, first_day, values, (0.5, 0.25, 0.0), (0.25, 359.75), **overrides
        )

    new_year = date(2024, 1, 1)
    june = date(2024, 6, 1)
    files = [
        ("a/tmax.2024.npz", make_tile("tmax", june, 20)),
        ("../b +%20/tmax.2024.npz", make_tile("tmax", june, 12)),
        ("tmin.2024.npz", make_tile("tmin", new_year, 366)),
        ("霧" * 60 + "/precip.2023.npz", make_tile("precip", date(2023, 12, 20), 12)),
        ("_a/precip.2024.npz", make_tile("precip", june, 15)),
        ("a/precip.2025.npz", make_tile("precip", date(2025, 1, 1), 2)),
        ("a/tmax.2024.npz", make_tile("tmax", june, 0)),
        ("a/tmax.2024.npz", None),
        ("a/tmax.2024.npz", b""),
        ("a/tmax.2024.npz", b"<html>busy</html>"),
        ("a/tmax.2024.npz", make_tile("tmax", june, 20)[:-30]),
        ("a/tmax.2024.npz", make_tile("tmin", june, 20)),
        ("a/tmax.2024.npz", make_tile("tmax", june, 20, missing_value=None)),
        (
            "a/tmax.2024.npz",
            make_tile("tmax", june, 20, missing_value=np.float32([1, 2])),
        ),
        (
            "a/tmax.2024.npz",
            make_tile("tmax", june, 20, tmax=np.zeros((20, 2, 3), np.float32)),
        ),
        ("a/tmax.2024.npz", make_tile("tmax", date(2024, 12, 30), 3)),
        ("a/snow.2024.npz", make_tile("snow", june, 2)),
        ("a/xtmax.2024.npz", make_tile("tmax", june, 2)),
        ("a/tmax.2024.npz.bak", make_tile("tmax", june, 2)),
    ]
    return [
        (3 * index, name, DAYS[-1], content)
        for index, (name, content) in enumerate(files)
    ]


def _make_polygons():
    polygons = [
        ("Velmora", "Middle", box(-0.5, -0.5, 0.75, 0.5)),
        (
            "Velmora",
            SPECIAL_CHARS_NAME,
            [[-0.5, -0.5], [0.5, 0.5], [0.5, 0.5], [-0.5, 0.5], [-0.5, -0.5]],
        ),
        ("Velmora", "middle", [[-0.4, -0.4], [0.4, 0.4], [-0.4, 0.4], [0.4, -0.4]]),
        ("Ørn", "Middle", box(-40.5, 179.25, -39.75, 180)),
        ("Ørn", "Beyond", box(-40.5, -180, -39.75, -179.3)),
        ("Ørn", "Twin", box(-40.4, -179.9, -39.8, -179.4)),
        ("Ørn", "Linked", box(0.9, 0.6, 1.1, 0.9)),
        ("Ørn", "Apart", box(1.6, 0.6, 1.9, 0.9)),
        ("Ørn", "Sliver", box(5.05, 5.05, 5.1, 9)),
        ("Ørn", "Line", [[0, 0], [1, 1]]),
        ("Ørn", "Line", box(-1, -1, 1, 1)),
        ("Ørn", "None", None),
        ("Ørn", "Empty", []),
        ("Ørn", "Short", [[0, 0], [1], [1, 1], [1, 0]]),
        ("Ørn", "Long", [[0, 0], [0, 1, 7], [1, 1], [1, 0]]),
        ("Ørn", "Holed", [[0, 0], None, [0, 1], [1, 1]]),
        ("Ørn", "Blank", [[0, 0], [0, None], [0, 1], [1, 1]]),
        ("Ørn", "Off", box(89, 0, 91, 1)),
        (None, "Middle", box(-1, -1, 1, 1)),
        ("Velmora", "Middle", box(-9, -9, 9, 9)),
    ]
    return [(record_id, *polygon) for record_id, polygon in enumerate(polygons)]


def _make_region_files():
    def make_record(name, ring, country="Velmora", **extra_fields):
        return {
            "location": country,
            "sub_location": name,
            "coordinates": ring,
            **extra_fields,
        }

    invalid_rings = [
        None,
        "[[1,2]]",
        [1, 2],
        [["1", "2"]],
        [[True, 1]],
        [[[1, 2]]],
        {},
        [None],
        [[]],
    ]
    valid_json = json.dumps(
        [
            make_record("Middle", box(0, 0, 1, 1), country="Ørn"),
            make_record(7, box(0, 0, 1, 1)),
            make_record("Middle", box(-0.25, -0.5, 1, 0.5), notes={"location": [1]}),
            make_record("Middle", box(0, 0, 9, 9)),
            make_record(SPECIAL_CHARS_NAME, [[-0.5, -0.5], [0.5, 0.5], [-0.5, 0.5]]),
            make_record(
                "Mixed",
                [[1, 2.5], [1e-7, 12345678.123456789], None, [], [None, 3], [1]],
            ),
            *(
                make_record(f"Shape {index}", ring)
                for index, ring in enumerate(invalid_rings)
            ),
            {"location": "Velmora", "sub_location": ""},
            {},
        ],
        indent=1,
    )
    base_json = json.dumps([make_record("Other", box(0, 0, 1, 1))])
    malformed_contents = [
        None,
        "",
        "null",
        base_json[:-1],
        base_json[1:-1],
        base_json + base_json,
        base_json + "," + base_json,
        base_json + " x",
        base_json + "]}",
        base_json[:-1] + ",]",
        base_json[:-1] + ",null]",
        base_json[:-1] + ",5]",
        base_json[:-1] + ',""]',
        base_json[:-1] + ",[]]",
        base_json.replace('"', "'"),
        base_json.replace("1", "NaN"),
        base_json.replace("1", "01"),
        f"[{base_json}]",
    ]
    files = [
        ("crop_regions_Velmora.json", base_json),
        ("crop_regions_Velmora.json", valid_json),
        *(("crop_regions_Velmora.json", content) for content in malformed_contents),
        ("old/crop_regions_Velmora.json", base_json),
        (
            "crop_regions_Ørn.json",
            json.dumps([make_record("New", box(2, 2, 3, 3), "Ørn")]),
        ),
        (
            "crop_regions_Void.json",
            json.dumps([make_record("Gone", box(2, 2, 3, 3), "Void")]),
        ),
        ("crop_regions_Void.json", " [ ]\n"),
        ("crop_regions_Lost.json", "{"),
    ]
    return [(file_id, *file) for file_id, file in enumerate(files)]


def _make_catalog():
    edge_case_regions = [(polygon[2], "") for polygon in _make_polygons()[4:-2]]
    return [
        *(
            (country, crop, [(state, subregion)] * 2)
            for country, state, subregion, crop in CATALOG_ENTRIES
        ),
        (
            "Velmora",
            "rye",
            [(SPECIAL_CHARS_NAME, ""), None, (None, None), ("Middle", LONG_NAME)],
        ),
        ("Ørn", "rye", [("Middle", ""), ("Unmapped", ""), *edge_case_regions]),
        ("Ørn", "Rye", [("Middle", "")]),
        ("Ørn", "oats", None),
        ("Ørn", "hay", []),
    ]


def _inject_null(rng, row):
    """Return the row, with one random field set to null with probability 1/60."""
    null_index = rng.integers(len(row) * 60)
    return tuple(
        None if index == null_index else field for index, field in enumerate(row)
    )


def _make_history(rng):
    rows = []
    for run_day in [*range(40, len(DAYS), 30), 400, 1095]:
        ts = DAYS[run_day] + timedelta(hours=_random_choice(rng, [0, 6]))
        for offset, entry in product(range(-40, 5), CATALOG_ENTRIES):
            day = (DAYS[run_day] + timedelta(offset)).date()
            for code in (
                "TMAX",
                "PRCP",
                "HI35",
                "FRI0",
                _random_choice(rng, ["TMIN", "PL40", "tmax"]),
            ):
                is_constant = entry[3] == "hay" and code == "PRCP"
                value = (
                    0.1
                    if is_constant
                    else _random_choice(rng, [0.0, 0.2, 0.25, 0.5, 0.5, 1.0])
                )
                rows.append(_inject_null(rng, (ts, day, code, *entry, value)))
    rows += [(None,) * 7 + (_random_choice(rng, [None, 1.0]),) for _ in range(3000)]
    return [(5 * index - 100, *row) for index, row in enumerate(rows)]


def _make_run_facts(rng):
    # The first timestamp falls in the hour skipped by the US daylight saving time transition.
    run_times = [
        datetime(2024, 3, 10, 2, 30, 0, 999999),
        datetime(2024, 12, 30, 0, 0, 0, 5),
    ]
    labels = [
        " a ",
        "\\",
        '\\"',
        '""',
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "null",
        "𝒳" * 50,
        LONG_NAME,
    ]
    entries = [*CATALOG_ENTRIES, *(("Ørn", label, label, "rye") for label in labels)]
    values = [None, float("nan"), 0.1, 1e-7, -2.5e20]
    return [
        _inject_null(rng, (ts, day.date(), "TMAX", *entry, _random_choice(rng, values)))
        for ts, day, entry in product(run_times * 2, DAYS[-4:], entries)
    ]


def _make_export_files():
    def make_line(
        ts="2025-01-02 03:04:05", day="2024-12-30", state="Middle", value="1.5"
    ):
        return f"{ts}|{day}|TMAX|Velmora|{state}||rye|{value}"

    values = ["", '""', '"2"', "-.5", "+1.", "6E-2"]
    values += ["1e999", "inf", "NaN", "0,5", " 1", "1d", "0x1"]
    states = [
        '"a|b"',
        '"a""b"',
        'a"b',
        '"a',
        '"a"b',
        " a ",
        "a\rb",
        "𝒳" * 50,
        LONG_NAME,
        "a|b",
    ]
    timestamps = [
        "",
        "2024-03-10 02:30:00",
        "2025-01-02 24:00:00",
        "2025-01-02 03:04:60",
        "2025-01-02",
    ]
    lines = [
        *(make_line(value=value) for value in values),
        *(make_line(state=state) for state in states),
        *(make_line(ts=ts) for ts in timestamps),
        *(make_line(day=day) for day in ["2023-02-29", "2024-02-29", "2024-2-3", ""]),
        "",
        HEADER,
        make_line()[:-4],
        make_line(value="9"),
    ]
    contents = [
        "\n".join([HEADER, *lines]) + "\n",
        "\r\n".join([make_line(), *lines[::-1]]),
        f"\n{make_line(day='2024-12-29')}\r\n{make_line()}\r",
        HEADER,
        "",
        None,
    ]
    file_names = ["facts.csv", "plain after all.csv.gz", ".a:b._COPYING_"]
    return [
        (10 - index, file_names[index % 3], content)
        for index, content in enumerate(contents)
    ]


def _make_yield_reports(rng):
    plots = [
        (0.125, -0.125),
        (-0.125, 0.1),
        (-0.375, -0.2),
        (-40.1, 179.9),
        (-40, 180),
        (9, 9),
    ]
    reports = [
        (report_id, *_inject_null(rng, (crop, year, *plot, 5 * rng.random())))
        for report_id, (crop, year, plot) in enumerate(
            product(["rye", "oats", "hay", "cress", "Rye"], range(2021, 2026), plots)
        )
    ]
    incomplete = [(-1, None, None, None, None, None), (-2, "rye", 2024, 0, None, 1)]
    return reports + reports[:9] + incomplete
