"""Run-length encoding of areas on the quarter-degree grid.

A *span* covers the points of one grid ``row`` from column ``west`` to column ``east``, inclusive.
Row and column indices are latitude and longitude multiplied by four. With spans, the cost of
processing a region scales with its perimeter rather than its area.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    stack,
    try_divide,
    when,
)

from cropsky.functions.coordinates import POINTS_PER_DEGREE
from cropsky.functions.rings import is_valid_ring, ring_edges
from cropsky.schemas import REGION_KEY

SEGMENT_COLUMNS = 16


def span_width() -> Column:
    """Return the number of points in a span."""
    return col("east") - col("west") + 1


def compute_interior_spans(rings: DataFrame) -> DataFrame:
    """Compute the spans strictly inside each region's ring, using the even-odd rule.

    Each grid row is a scanline swept from west to east. An interval is inside when an odd number of
    edges has been crossed and it does not lie on an edge. Invalid rings produce no rows.
    """
    sweep_window = Window.partitionBy(*REGION_KEY, "row").orderBy("west")
    running_window = sweep_window.rowsBetween(Window.unboundedPreceding, 0)
    is_inside = (F.sum("crossings").over(running_window) % 2 == 1) & (
        F.sum("on_edge").over(running_window) == 0
    )
    return (
        _build_sweep_events(_explode_edges_by_row(rings))
        .withColumns({"inside": is_inside, "east": lead("west").over(sweep_window) - 1})
        .filter(col("inside") & (span_width() > 0))
        .select(*REGION_KEY, "row", "west", "east")
    )


def _explode_edges_by_row(rings: DataFrame) -> DataFrame:
    """Convert edges to grid units and emit each one once per grid row it intersects."""
    ring = col("coordinates")
    edges = rings.select(
        *REGION_KEY, inline(when(is_valid_ring(ring), ring_edges(ring)))
    )
    first_row, last_row = ceil("y1"), floor("y2")
    return (
        edges.select(
            *REGION_KEY,
            (col("south")[0] * POINTS_PER_DEGREE).alias("y1"),
            (col("south")[1] * POINTS_PER_DEGREE).alias("x1"),
            (col("north")[0] * POINTS_PER_DEGREE).alias("y2"),
            (col("north")[1] * POINTS_PER_DEGREE).alias("x2"),
        )
        .filter(first_row <= last_row)
        .withColumn("row", explode(sequence(first_row, last_row)))
    )


def _build_sweep_events(edges: DataFrame) -> DataFrame:
    """Emit two events per edge and row: the first column at or past the edge, and the first past it."""
    x1, y1, x2, y2, row = (col(name) for name in ("x1", "y1", "x2", "y2", "row"))
    is_horizontal = y1 == y2
    # Division only picks the nearest column. A cross product then tells which side of it the edge
    # passes, so points on the edge are detected even when the slope is not exactly representable.
    nearest_x = floor(x1 + try_divide(row - y1, y2 - y1) * (x2 - x1) + 0.5)
    cross_product = (x2 - x1) * (row - y1) - (nearest_x - x1) * (y2 - y1)
    enter_x = when(is_horizontal, ceil(x1)).otherwise(
        nearest_x + (cross_product > 0).cast("int")
    )
    exit_x = when(is_horizontal, floor(x2) + 1).otherwise(
        nearest_x + (cross_product >= 0).cast("int")
    )
    # Edges are half-open (southern endpoint only), so a vertex on the row is not counted twice.
    crossings = (row < y2).cast("int")
    events = stack(lit(2), enter_x, crossings, lit(1), exit_x, lit(0), lit(-1))
    return edges.select(
        *REGION_KEY, "row", events.alias("west", "crossings", "on_edge")
    )


def split_into_segments(spans: DataFrame) -> DataFrame:
    """Split spans at fixed columns, so only spans with the same ``row, segment`` can overlap."""
    first_segment, last_segment = (
        floor(col(bound) / SEGMENT_COLUMNS) for bound in ("west", "east")
    )
    segment_start = col("segment") * SEGMENT_COLUMNS
    return spans.withColumn(
        "segment", explode(sequence(first_segment, last_segment))
    ).withColumns(
        {
            "west": greatest("west", segment_start),
            "east": least("east", segment_start + SEGMENT_COLUMNS - 1),
        }
    )


def remove_span_overlaps(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim overlapping spans so that each point is covered only once per key."""
    preceding_window = (
        Window.partitionBy(*keys, "row")
        .orderBy("west", "east")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*keys, "row", "west")
        .agg(F.max("east").alias("east"))
        .withColumn("west", greatest("west", F.max("east").over(preceding_window) + 1))
        .filter(span_width() > 0)
    )


def count_points(
    spans: DataFrame, keys: Sequence[str], output_col: str = "points"
) -> DataFrame:
    """Count the points in the spans of each key."""
    return spans.groupBy(*keys).agg(F.sum(span_width()).alias(output_col))


def explode_spans(spans: DataFrame) -> DataFrame:
    """Explode spans into one row per point, replacing the span columns with ``lat`` and ``lon``."""
    points = spans.withColumn("column", explode(sequence("west", "east")))
    return points.withColumns(
        {
            "lat": col("row") / POINTS_PER_DEGREE,
            "lon": col("column") / POINTS_PER_DEGREE,
        }
    ).drop("row", "column", "west", "east")
