"""Planar polygon rings, represented as arrays of ``[lat, lon]`` vertices."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    concat,
    forall,
    get,
    greatest,
    least,
    lit,
    size,
    struct,
    transform,
    zip_with,
)


def is_valid_ring(ring: Column) -> Column:
    """Return whether a ring has at least three vertices, each a valid ``[lat, lon]`` pair."""

    def is_valid_vertex(vertex: Column) -> Column:
        lat, lon = get(vertex, 0), get(vertex, 1)
        return (size(vertex) == 2) & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)

    return coalesce((size(ring) >= 3) & forall(ring, is_valid_vertex), lit(False))


def ring_bounds(ring: Column) -> list[Column]:
    """Return a valid ring's bounding box: ``min_lat``, ``max_lat``, ``min_lon``, ``max_lon``."""
    lats = transform(ring, lambda vertex: get(vertex, 0))
    lons = transform(ring, lambda vertex: get(vertex, 1))
    return [
        array_min(lats).alias("min_lat"),
        array_max(lats).alias("max_lat"),
        array_min(lons).alias("min_lon"),
        array_max(lons).alias("max_lon"),
    ]


def ring_edges(ring: Column) -> Column:
    """Return a valid ring's edges, including the closing edge, oriented ``south`` to ``north``.

    Normalizing the direction makes edge arithmetic independent of the ring's winding order.
    """
    next_vertices = concat(F.slice(ring, 2, size(ring)), F.slice(ring, 1, 1))
    return zip_with(
        ring,
        next_vertices,
        lambda a, b: struct(least(a, b).alias("south"), greatest(a, b).alias("north")),
    )
