"""Plain Python reference implementations for logic that cannot be expressed in SQL."""

import io
import json
import math
import re
import zipfile
from datetime import datetime, timedelta
from itertools import count, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from cropsky.plans.common_sql import WITH_INPUTS
from cropsky.schemas import VARIABLES
from tests.awkward import TABLE_COLUMN_TYPES
from tests.comparing import run_sql, to_tuples

NEIGHBOUR_OFFSETS = ((0.25, 0), (-0.25, 0), (0, 0.25), (0, -0.25))


def select(query, data_dir, **tables):
    """Run a query with the shared CTEs in scope and return its rows as tuples."""
    return to_tuples(run_sql(f"{WITH_INPUTS} {query}", data_dir, **tables))


def read_delivered_files(data_dir, table_name):
    """Return ``file_id, file_name, content`` tuples from a file table, ordered by ``file_id``."""
    files = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return to_tuples(
        files.select(["file_id", "file_name", "content"]).sort_by("file_id")
    )


def decode_grid_rows(data_dir):
    """Yield ``variable, date, lat, lon, value, file_id`` from valid grid files, oldest first."""
    for file_id, file_name, content in read_delivered_files(data_dir, "grid_files"):
        match = re.fullmatch(r"(?:.*/)?(tmax|tmin|precip)\.(\d{4})\.npz", file_name)
        if not (match and content and zipfile.is_zipfile(io.BytesIO(content))):
            continue
        arrays = dict(np.load(io.BytesIO(content)))
        if not {"time", "lat", "lon", "missing_value", match[1]} <= arrays.keys():
            continue
        days = [
            (datetime(1900, 1, 1) + timedelta(hours=hours)).date()
            for hours in arrays["time"]
        ]
        axes = (days, arrays["lat"].tolist(), arrays["lon"].tolist())
        cube = arrays[match[1]]
        missing_value = arrays["missing_value"]
        if cube.shape != tuple(map(len, axes)) or missing_value.size != 1:
            continue
        if any(day.year != int(match[2]) for day in days):
            continue
        for (day, lat, lon), value in zip(product(*axes), cube.ravel().tolist()):
            value = (
                None if math.isnan(value) or value == missing_value.item() else value
            )
            yield match[1], day, lat, lon - 360 * (lon >= 180), value, file_id


def get_latest_cell_days(data_dir):
    """Map each cell-day to the ``value, file_id`` from the latest file that covers it."""
    return {row[:4]: row[4:] for row in decode_grid_rows(data_dir)}


def merge_grid_values(data_dir):
    """Return raw grid values keyed by cell-day, before and after upserting all reissued files."""
    stored = {row[:4]: row[4] for row in select("SELECT * FROM cell_days", data_dir)}
    return stored, stored | {
        key: value for key, (value, _) in get_latest_cell_days(data_dir).items()
    }


def to_raw_grids(values):
    """Convert values keyed by cell-day into the three raw grid tables."""
    return {
        f"grid_{name}": pa.Table.from_pylist(
            [
                {
                    "lat": lat,
                    "lon": lon % 360,
                    "time": datetime(*day.timetuple()[:3]),
                    name: value,
                }
                for (variable, day, lat, lon), value in values.items()
                if variable == name
            ],
            pa.schema(TABLE_COLUMN_TYPES[f"grid_{name}"]),
        )
        for name in VARIABLES
    }


def read_valid_region_files(data_dir):
    """Yield ``file_id, country, records`` for each valid boundary file, oldest first."""
    for file_id, file_name, content in read_delivered_files(data_dir, "region_files"):
        match = re.fullmatch(r"crop_regions_(.+)\.json", file_name)
        try:
            records = json.loads(content or "", parse_constant=int)
        except ValueError:
            continue
        if (
            match
            and isinstance(records, list)
            and all(isinstance(item, dict) for item in records)
        ):
            yield file_id, match[1], [_coerce_record(record) for record in records]


def _coerce_record(record):
    def is_vertex(item):
        allowed_types = (int, float, type(None))
        return item is None or (
            type(item) is list and all(type(x) in allowed_types for x in item)
        )

    labels = (record.get(name) for name in ("location", "sub_location"))
    ring = record.get("coordinates")
    is_ring = isinstance(ring, list) and all(map(is_vertex, ring))
    return *(label if isinstance(label, str) else None for label in labels), (
        ring if is_ring else []
    )


def get_latest_boundaries(data_dir):
    """Return polygon table rows: the first record per region in each country's latest file."""
    latest_by_country = {file[1]: file for file in read_valid_region_files(data_dir)}
    first_by_region = {}
    for file_id, country, records in latest_by_country.values():
        for index, (location, name, ring) in enumerate(records):
            if location == country and name is not None:
                first_by_region.setdefault(
                    (location, name), (location, name, ring, index, file_id)
                )
    return list(first_by_region.values())


def find_connected_components(nodes, get_neighbours):
    """Yield each connected component as a sorted list of nodes."""
    unvisited = set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = unvisited.intersection(get_neighbours(node))
            unvisited -= neighbours
            component += neighbours
        yield sorted(component)


def touching(cell_day, across_days=False):
    """Yield the ``date, lat, lon`` of each neighbour of a cell-day."""
    day, lat, lon = cell_day
    yield from ((day, lat + dlat, lon + dlon) for dlat, dlon in NEIGHBOUR_OFFSETS)
    if across_days:
        yield from ((day + timedelta(offset), lat, lon) for offset in (-1, 1))


def fill_missing_cells(cell_days):
    """Yield each missing cell-day with its imputed value and fill step, or nulls if unreachable."""
    values = {row[:4]: row[4] for row in cell_days}
    missing_keys = {key for key, value in values.items() if value is None}
    for step in count(1):
        imputed = {}
        for variable, *cell_day in missing_keys:
            neighbour_values = (
                values.get((variable, *neighbour)) for neighbour in touching(cell_day)
            )
            if known_values := [
                value for value in neighbour_values if value is not None
            ]:
                imputed[variable, *cell_day] = sum(known_values) / len(known_values)
        if not imputed:
            break
        yield from ((*key, value, step) for key, value in imputed.items())
        values.update(imputed)
        missing_keys -= imputed.keys()
    yield from ((*key, None, None) for key in missing_keys)
