"""Outlier detection and missing value imputation based on neighbouring grid cells."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from cropsky.operators.grids import drop_missing, union_all
from cropsky.operators.tiles import CORNER_OFFSETS, SIDE_OFFSETS, Tile, map_tiles
from cropsky.schemas import GRID_SCHEMA
from cropsky.workspace import materialize

FILL_STEPS_PER_PASS = 12


def find_spatial_outliers(
    readings: DataFrame, max_deviation: float = 10.0, min_neighbours: int = 3
) -> DataFrame:
    """Return the readings more than ``max_deviation`` from the median of their 8 neighbours."""

    def find_tile_outliers(tile: Tile) -> pa.Table:
        cells, days = np.nonzero(tile.has_row & tile.is_own[:, None])
        neighbour_values = np.sort(
            tile.values[
                tile.neighbours(SIDE_OFFSETS + CORNER_OFFSETS)[cells], days[:, None]
            ]
        )
        neighbour_counts = np.count_nonzero(~np.isnan(neighbour_values), axis=1)
        median_indices = np.column_stack(
            [(neighbour_counts - 1) // 2, neighbour_counts // 2]
        )
        median = np.take_along_axis(neighbour_values, median_indices, axis=1).mean(
            axis=1
        )
        values = tile.values[cells, days]
        is_outlier = (neighbour_counts >= min_neighbours) & (
            np.abs(values - median) > max_deviation
        )
        return tile.cell_days(
            cells[is_outlier],
            days[is_outlier],
            value=pa.array(values[is_outlier]),
            neighbours=pa.array(neighbour_counts[is_outlier], pa.int32()),
            neighbour_median=pa.array(median[is_outlier]),
        )

    schema = f"{GRID_SCHEMA}, neighbours int, neighbour_median double"
    return map_tiles(drop_missing(readings), find_tile_outliers, schema, rim=1)


def impute_from_neighbours(readings: DataFrame) -> DataFrame:
    """Return an imputed ``value`` and ``fill_round`` for each missing value; null if unreachable.

    Gaps are filled from their edges inward: at each step, a missing cell takes the mean of the
    adjacent cells that have a value. Values propagate one cell per step, so a tile with a halo of
    n cells can run n steps independently. Only the cells that are still missing or were filled in
    the last step are carried into the next pass.
    """
    completed = []
    pending = readings
    for steps_done in count(0, FILL_STEPS_PER_PASS):
        imputed = materialize(_run_imputation_pass(pending, steps_done))
        filled_in_last_step = col("fill_round") == steps_done + FILL_STEPS_PER_PASS
        if imputed.filter(filled_in_last_step).isEmpty():
            return union_all([*completed, imputed])
        completed.append(imputed.filter(isnotnull("fill_round")))
        pending = imputed.filter(filled_in_last_step | isnull("fill_round")).drop(
            "fill_round"
        )


def _run_imputation_pass(readings: DataFrame, steps_done: int) -> DataFrame:
    steps = range(steps_done + 1, steps_done + FILL_STEPS_PER_PASS + 1)

    def impute_tile(tile: Tile) -> pa.Table:
        cells, days = np.nonzero(tile.has_row & np.isnan(tile.values[:-1]))
        neighbour_indices = tile.neighbours(SIDE_OFFSETS)[cells]
        fill_round = np.zeros(cells.size, np.int32)
        for step in steps:
            neighbour_values = tile.values[neighbour_indices, days[:, None]]
            is_fillable = (fill_round == 0) & ~np.isnan(neighbour_values).all(axis=1)
            if not is_fillable.any():
                break
            tile.values[cells[is_fillable], days[is_fillable]] = np.nanmean(
                neighbour_values[is_fillable], axis=1
            )
            fill_round[is_fillable] = step
        imputed = tile.cell_days(
            cells,
            days,
            value=pa.array(tile.values[cells, days], mask=fill_round == 0),
            fill_round=pa.array(fill_round, mask=fill_round == 0),
        )
        return imputed.filter(tile.is_own[cells])

    return map_tiles(
        readings, impute_tile, f"{GRID_SCHEMA}, fill_round int", rim=len(steps)
    )
