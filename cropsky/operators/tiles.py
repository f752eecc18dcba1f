"""Partition readings into bounded spatiotemporal tiles for neighbourhood operations.

Neighbours are exactly a quarter degree apart and never wrap across the antimeridian. Only cells
with the same offset from the quarter-degree grid can be neighbours, so each offset is tiled
separately, which bounds the tile size at any input resolution. Only a tile's border cells are
replicated, as the halo (``rim``) of adjacent tiles, whereas a self-join per neighbour would shuffle
every row many times.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, lit, sequence

from cropsky.functions.coordinates import POINTS_PER_DEGREE, grid_offset
from cropsky.operators.grids import pack_cell_blocks
from cropsky.schemas import CELL_KEY
from cropsky.workspace import register_pickle_by_value

TILE_SIDE = 128
OFFSET_COLUMNS = ["lat_offset", "lon_offset"]

# (row, column) offsets to neighbouring cells.
SIDE_OFFSETS = ((-1, 0), (0, -1), (0, 1), (1, 0))
CORNER_OFFSETS = ((-1, -1), (-1, 1), (1, -1), (1, 1))


class Tile:
    """A square of cells for one variable and one block of days, plus a halo of surrounding cells.

    Attributes:
        cells: One row per cell, with its grid ``row``, ``column`` and offsets.
        is_own: Boolean per cell, false for halo cells. Each cell is owned by exactly one tile.
        has_row: Boolean (cell, day) array, true where a reading exists, even if its value is
            missing.
        values: (cell, day) array with NaN for missing values. It is padded with a final row of NaN,
            so the sentinel index -1 returns NaN.
    """

    def __init__(self, blocks: pa.Table):
        # Sort deterministically, owned cells first, so that task retries give identical results.
        sort_keys = [
            ("is_own", "descending"),
            ("row", "ascending"),
            ("column", "ascending"),
        ]
        self.cells = blocks.sort_by(sort_keys)
        self.is_own = self.cells["is_own"].to_numpy()
        flat_values = pc.list_flatten(self.cells["value"])
        self.has_row = flat_values.is_valid().to_numpy().reshape(blocks.num_rows, -1)
        values = flat_values.to_numpy().reshape(self.has_row.shape)
        self.values = np.pad(values, ((0, 1), (0, 0)), constant_values=np.nan)

    def neighbours(self, steps: Sequence[tuple[int, int]]) -> np.ndarray:
        """Return each cell's neighbour index at each offset in ``steps``, or -1 if there is none."""
        rows, columns = (self.cells[axis].to_numpy() for axis in ("row", "column"))
        rows, columns = rows - rows.min() + 1, columns - columns.min() + 1
        index_grid = np.full((rows.max() + 2, columns.max() + 2), -1)
        index_grid[rows, columns] = np.arange(rows.size)
        return np.column_stack(
            [index_grid[rows + dy, columns + dx] for dy, dx in steps]
        )

    def cell_days(
        self, cells: np.ndarray, days: np.ndarray, **extra_cols: pa.Array
    ) -> pa.Table:
        """Build a table of reading keys for the given cell and day indices, plus ``extra_cols``."""
        dates = (self.cells["first_day"][0].as_py() + days).astype("datetime64[D]")
        return pa.table(
            {
                "variable": self.cells["variable"].take(cells),
                "date": pa.array(dates),
                **{name: self.cells[name].take(cells) for name in CELL_KEY},
                **extra_cols,
            }
        )


def map_tiles(
    readings: DataFrame, func: Callable[[Tile], pa.Table], schema: str, rim: int
) -> DataFrame:
    """Apply ``func`` to each tile of the readings, with a halo ``rim`` cells wide."""
    register_pickle_by_value()
    blocks = pack_cell_blocks(readings)
    is_own = lit(True)
    for coord_col, axis, offset_col in zip(CELL_KEY, ("row", "column"), OFFSET_COLUMNS):
        grid_index = floor(col(coord_col) * POINTS_PER_DEGREE).cast("int")
        first_tile, owner_tile, last_tile = (
            floor((col(axis) + shift) / TILE_SIDE) for shift in (-rim, 0, rim)
        )
        blocks = blocks.withColumns(
            {axis: grid_index, offset_col: grid_offset(col(coord_col))}
        )
        blocks = blocks.withColumn(
            f"tile_{axis}", explode(sequence(first_tile, last_tile))
        )
        is_own &= col(f"tile_{axis}") == owner_tile

    def process_tile(group: pa.Table) -> pa.Table:
        return func(Tile(group))

    tile_keys = ["first_day", "tile_row", "tile_column", "variable", *OFFSET_COLUMNS]
    return (
        blocks.withColumn("is_own", is_own)
        .groupBy(*tile_keys)
        .applyInArrow(process_tile, schema)
    )
