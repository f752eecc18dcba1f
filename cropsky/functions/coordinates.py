"""Column expressions for longitude normalization and the quarter-degree grid."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, floor, radians, struct, when, xxhash64

POINTS_PER_DEGREE = 4
# A power of two that divides 180, so neither rounding nor wrapping moves a cell out of its box.
BOX_DEGREES = 4


def wrap_longitude(lon: Column) -> Column:
    """Normalize a longitude to [-180, 180). Values already in range are preserved exactly."""
    in_range = (lon >= -180) & (lon < 180)
    return when(in_range, lon).otherwise(lon - 360 * floor((lon + 180) / 360))


def legacy_longitude(lon: Column) -> Column:
    """Apply the legacy conversion used for older facts, which shifts a 0-360 grid by 180 degrees."""
    return F.abs(lon) - 180


LONGITUDE_RULES = {"wrap": wrap_longitude, "abs_shift": legacy_longitude}


def grid_offset(degrees: Column) -> Column:
    """Return a coordinate's offset from the grid line below it, in quarter degrees."""
    steps = degrees * POINTS_PER_DEGREE
    return F.abs(steps - floor(steps))


def is_on_grid(degrees: Column) -> Column:
    """Return whether a coordinate is a multiple of a quarter degree."""
    return degrees * POINTS_PER_DEGREE % 1 == 0


def truncated_grid_index(degrees: Column) -> Column:
    """Convert a coordinate to an integer quarter-degree index, truncating toward zero."""
    return (degrees * POINTS_PER_DEGREE).cast("long")


def nearest_lattice_line(degrees: Column) -> Column:
    """Round a coordinate to the nearest quarter degree, with ties toward positive infinity."""
    steps = degrees * POINTS_PER_DEGREE
    lower_index = floor(steps)
    return (lower_index + (steps >= lower_index + 0.5).cast("int")) / POINTS_PER_DEGREE


def area_weight(lat: Column) -> Column:
    """Return a cell's area relative to that of a cell on the equator."""
    return cos(radians(lat))


def neighbourhood() -> Column:
    """Return a partition key shared by at most 16 cells of a one-degree box, at any resolution.

    Cells with the same key mostly fall in one region, so they can be pre-aggregated before a
    shuffle by region. Even the largest region is still spread over many tasks, which avoids skew.
    """
    lat, lon = col("lat"), col("lon")
    return xxhash64(floor(lat), floor(lon), grid_offset(lat), grid_offset(lon))


def grid_box() -> Column:
    """Return the lat/lon indices of the ``BOX_DEGREES``-wide box that contains a cell."""
    return struct(*(floor(col(name) / BOX_DEGREES) for name in ("lat", "lon")))
