"""Group stressed cell-days into patches and events using connected components."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnotnull, struct, when

from cropsky.operators.components import connected_components, label_components
from cropsky.operators.daily import DAYS_PER_BLOCK
from cropsky.operators.indicators import HI35, PL40, filter_qualifying_readings
from cropsky.operators.tiles import OFFSET_COLUMNS, Tile, map_tiles
from cropsky.schemas import CELL_KEY, GRID_SCHEMA
from cropsky.workspace import materialize

_NORTH_EAST_OFFSETS = ((1, 0), (0, 1))
_LOCAL_COMPONENT_SCHEMA = (
    f"{GRID_SCHEMA}, is_own boolean, "
    "piece struct<lat_offset: double, lon_offset: double, row: int, column: int, date: date>"
)


def label_connected_components(readings: DataFrame, across_days: bool) -> DataFrame:
    """Label one variable's cell-days with the ``patch`` (connected component) they belong to.

    Cell-days are adjacent if they share a side on the same date or, with ``across_days``, are the
    same cell on consecutive dates. Each tile first labels its local components. A cell-day in a
    tile's halo belongs to local components of two tiles and forms an edge between them, so the
    global graph is far smaller than the set of cells.
    """
    label_tile = partial(_label_local_components, across_days=across_days)
    labelled = materialize(
        map_tiles(readings, label_tile, _LOCAL_COMPONENT_SCHEMA, rim=1)
    )
    owned = labelled.filter("is_own")
    halo = labelled.filter(~col("is_own")).select(
        "date", *CELL_KEY, col("piece").alias("target")
    )
    edges = owned.withColumnRenamed("piece", "source").join(halo, ["date", *CELL_KEY])
    components = connected_components(
        edges, OFFSET_COLUMNS if across_days else [*OFFSET_COLUMNS, "date"]
    )
    return owned.join(
        components.withColumnRenamed("node", "piece"), "piece", "left"
    ).select("date", *CELL_KEY, "value", coalesce("component", "piece").alias("patch"))


def _label_local_components(tile: Tile, across_days: bool) -> pa.Table:
    """Label a tile's cell-days by local component, identified by its first non-halo cell-day."""
    cells, days = np.nonzero(tile.has_row)
    node_ids = np.arange(cells.size)
    node_lookup = np.full(np.add(tile.has_row.shape, 1), -1)
    node_lookup[cells, days] = node_ids
    neighbour_ids = node_lookup[
        tile.neighbours(_NORTH_EAST_OFFSETS)[cells], days[:, None]
    ]
    if across_days:
        neighbour_ids = np.column_stack([neighbour_ids, node_lookup[cells, days + 1]])
    roots = label_components(
        node_ids.size,
        np.nonzero(neighbour_ids >= 0)[0],
        neighbour_ids[neighbour_ids >= 0],
    )

    is_own = tile.is_own[cells]
    cell_days = tile.cell_days(
        cells, days, value=pa.array(tile.values[cells, days]), is_own=pa.array(is_own)
    )
    coordinates = tile.cells.select([*OFFSET_COLUMNS, "row", "column"]).take(cells)
    component_ids = (
        coordinates.append_column("date", cell_days["date"])
        .take(roots)
        .to_struct_array()
    )
    labelled = cell_days.append_column("piece", component_ids).filter(is_own[roots])
    if not across_days:
        return labelled

    # The day after the block is a temporal halo. It forms an edge only if that cell-day exists.
    last_day_nodes = node_ids[is_own & (days == DAYS_PER_BLOCK - 1)]
    next_day_halo = tile.cell_days(
        cells[last_day_nodes],
        days[last_day_nodes] + 1,
        value=pa.nulls(last_day_nodes.size, pa.float64()),
        is_own=pa.repeat(False, last_day_nodes.size),
        piece=component_ids.take(last_day_nodes),
    )
    return pa.concat_tables([labelled, next_day_halo])


def find_hot_patches(readings: DataFrame) -> DataFrame:
    """Find each date's connected patches of hot cells, identified by their south-western cell."""
    return (
        label_connected_components(
            filter_qualifying_readings(readings, HI35), across_days=False
        )
        .groupBy("date", "patch")
        .agg(
            F.min(struct(*CELL_KEY)).alias("first"),
            count("*").alias("cells"),
            F.max("value").alias("peak_tmax"),
            avg("value").alias("mean_tmax"),
        )
        .select("date", "first.*", "cells", "peak_tmax", "mean_tmax")
    )


def find_droughts(readings: DataFrame) -> DataFrame:
    """Find dry cell-days connected in space and time, identified by their first date and cell."""
    labelled = label_connected_components(
        filter_qualifying_readings(readings, PL40), across_days=True
    )
    # Grouping sets aggregate each event by date and by cell in one pass, regardless of its size.
    grouping_sets = [["patch", "date"], ["patch", *CELL_KEY]]
    subtotals = labelled.groupingSets(grouping_sets, "patch", "date", *CELL_KEY).agg(
        count("*").alias("members"), F.min(struct("date", *CELL_KEY)).alias("first")
    )
    daily_cell_count = when(isnotnull("date"), col("members"))
    return (
        subtotals.groupBy("patch")
        .agg(
            F.min("first").alias("first"),
            F.max("date").alias("end_date"),
            count("lat").alias("cells"),
            F.sum(daily_cell_count).alias("cell_days"),
            F.max(daily_cell_count).alias("peak_cells"),
        )
        .select("first.*", "end_date", "cells", "cell_days", "peak_cells")
        .withColumnRenamed("date", "start_date")
    )
