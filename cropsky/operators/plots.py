"""Spatially join harvested plots to regions and aggregate their yields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    greatest,
    hypot,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from cropsky.functions.coordinates import POINTS_PER_DEGREE
from cropsky.functions.dates import month_index
from cropsky.functions.rings import is_valid_ring, ring_edges
from cropsky.operators.seasons import SEASON_SUM_CODES
from cropsky.schemas import CELL_KEY, REGION_KEY

# Points within this distance of an edge (in degrees, inclusive) count as outside the ring.
EDGE_TOLERANCE = 1e-9

_HARVEST_KEY = [*REGION_KEY, "crop", "harvest_year"]


def join_containing_regions(points: DataFrame, rings: DataFrame) -> DataFrame:
    """Join each row to every region whose ring contains its exact ``lat`` and ``lon``.

    Candidate regions come from a grid index with cells a quarter degree high and one degree wide.
    The point-in-polygon test then uses only their edges in the point's latitude band.
    """
    lat, lon = col("lat"), col("lon")

    def crosses_eastward_ray(edge: Column) -> Column:
        cross_product = edge["dx"] * (lat - edge["y"]) - (lon - edge["x"]) * edge["dy"]
        return (edge["y"] <= lat) & (lat < edge["top"]) & (cross_product > 0)

    def is_on_edge(edge: Column) -> Column:
        rel_y = lat - edge["y"]
        rel_x = lon - edge["x"]
        dy = edge["dy"]
        dx = edge["dx"]
        projection = try_divide(rel_y * dy + rel_x * dx, dy * dy + dx * dx)
        projection = least(greatest(projection, lit(0)), lit(1))
        return hypot(rel_y - projection * dy, rel_x - projection * dx) <= EDGE_TOLERANCE

    is_inside = size(F.filter("edges", crosses_eastward_ray)) % 2 == 1
    return (
        points.withColumns({"band": _latitude_band(lat), "column": floor(lon)})
        .join(_index_edges_by_grid_cell(rings).hint("merge"), ["band", "column"])
        .filter(is_inside & ~exists("edges", is_on_edge))
        .select(*REGION_KEY, *points.columns)
    )


def compute_regional_yields(
    reports: DataFrame, rings: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Compute the report count and mean yield per region, crop and harvest year.

    Duplicate reports and reports with null fields are dropped first.
    """
    plot_totals = (
        reports.dropna()
        .distinct()
        .groupBy(*CELL_KEY, "crop", "harvest_year")
        .agg(count("*").alias("reports"), F.sum("yield_t_ha").alias("total"))
    )
    mean_yield = (F.sum("total") / F.sum("reports")).alias("mean_yield")
    return (
        join_containing_regions(plot_totals, rings)
        .groupBy(*_HARVEST_KEY)
        .agg(F.sum("reports").alias("reports"), mean_yield)
        .join(seasons, "crop")
    )


def with_season_sums(yields: DataFrame, indicators: DataFrame) -> DataFrame:
    """Add each region's growing-season indicator sums to the ``compute_regional_yields`` output."""
    value, type_col = col("value"), col("type")
    monthly_sums = indicators.groupBy(
        *REGION_KEY, month_index("date").alias("month")
    ).agg(
        *(
            F.sum(when(type_col == code, value)).alias(name)
            for name, code in SEASON_SUM_CODES.items()
        )
    )
    last_month = col("harvest_year").cast("long") * 12 + col("end_month") - 1
    first_month = last_month - pmod(col("end_month") - col("start_month"), 12)
    return (
        yields.withColumn("month", explode(sequence(first_month, last_month)))
        .join(monthly_sums, [*REGION_KEY, "month"], "left")
        .groupBy(*_HARVEST_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("reports", "mean_yield")),
            *(F.sum(name).alias(name) for name in SEASON_SUM_CODES),
        )
    )


def _latitude_band(lat: Column) -> Column:
    return floor(lat * POINTS_PER_DEGREE)


def _index_edges_by_grid_cell(rings: DataFrame) -> DataFrame:
    """Collect each region's ``edges`` per ``band``, repeated for each ``column`` in their extent."""
    ring = col("coordinates")
    (y, x), (top_y, top_x) = (
        (col(endpoint)[0], col(endpoint)[1]) for endpoint in ("south", "north")
    )
    edge_fields = {"y": y, "x": x, "top": top_y, "dy": top_y - y, "dx": top_x - x}
    edge = struct(*(field.alias(name) for name, field in edge_fields.items()))
    return (
        rings.select(*REGION_KEY, inline(when(is_valid_ring(ring), ring_edges(ring))))
        .withColumn(
            "band",
            explode(
                sequence(
                    _latitude_band(y - EDGE_TOLERANCE),
                    _latitude_band(top_y + EDGE_TOLERANCE),
                )
            ),
        )
        .groupBy(*REGION_KEY, "band")
        .agg(
            collect_list(edge).alias("edges"),
            floor(F.min(least(x, top_x))).alias("west"),
            floor(F.max(greatest(x, top_x))).alias("east"),
        )
        .select(
            *REGION_KEY,
            "band",
            explode(sequence("west", "east")).alias("column"),
            "edges",
        )
    )
