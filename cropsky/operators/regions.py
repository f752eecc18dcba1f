"""Region boundaries and reports on their geometry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from cropsky.functions.coordinates import truncated_grid_index
from cropsky.functions.rings import is_valid_ring, ring_bounds
from cropsky.operators.grids import drop_missing
from cropsky.operators.joins import add_salt, find_hot_keys
from cropsky.operators.masks import Mask
from cropsky.operators.spans import (
    count_points,
    split_into_segments,
    compute_interior_spans,
    explode_spans,
    span_width,
    remove_span_overlaps,
)
from cropsky.schemas import CELL_KEY, REGION_KEY
from cropsky.workspace import materialize, get_shuffle_partitions

STACKED_SHAPES = 500


def get_first_rings(polygons: DataFrame) -> DataFrame:
    """Return the ring with the lowest ``record_id`` per region, regardless of its validity."""
    return (
        polygons.dropna(subset=REGION_KEY)
        .groupBy(*REGION_KEY)
        .agg(
            F.min("record_id").alias("record_id"),
            min_by("coordinates", "record_id").alias("coordinates"),
        )
    )


def compute_bounding_boxes(rings: DataFrame) -> DataFrame:
    """Compute the minimum and maximum latitude and longitude of each valid ring."""
    ring = col("coordinates")
    return rings.filter(is_valid_ring(ring)).select(*REGION_KEY, *ring_bounds(ring))


def _bounding_box_indices() -> list[Column]:
    bounds = ("min_lat", "max_lat", "min_lon", "max_lon")
    return [truncated_grid_index(col(name)) for name in bounds]


def box_points(boxes: DataFrame) -> DataFrame:
    """Return the grid points in each box, with its bounds truncated toward zero onto the grid."""
    south, north, west, east = _bounding_box_indices()
    grid_row = explode(sequence(south, north)).alias("row")
    spans = boxes.select(*REGION_KEY, grid_row, west.alias("west"), east.alias("east"))
    return explode_spans(spans.repartition(*REGION_KEY, "row"))


def find_regions_without_points(rings: DataFrame, mask: Mask) -> DataFrame:
    """Return the regions missing from the mask, with the reason in the ``problem`` column."""
    is_valid = is_valid_ring(col("coordinates"))
    problem = (
        when(is_valid, "no_inner_point").otherwise("unusable_ring").alias("problem")
    )
    mask_regions = mask.spans.select(*REGION_KEY).distinct()
    return rings.select(*REGION_KEY, problem).join(
        mask_regions, REGION_KEY, "left_anti"
    )


def coverage(rings: DataFrame, readings: DataFrame) -> DataFrame:
    """Report each valid ring's bounding box, interior point count and how many of those have data."""
    mask = Mask.of_rings(rings)
    observed_cells = drop_missing(readings).select(*CELL_KEY).distinct()
    observed_counts = (
        mask.attach(observed_cells)
        .groupBy(*REGION_KEY)
        .agg(count("*").alias("data_points"))
    )
    south, north, west, east = _bounding_box_indices()
    return (
        compute_bounding_boxes(rings)
        .withColumn("box_points", (north - south + 1) * (east - west + 1))
        .join(count_points(mask.spans, REGION_KEY, "inner_points"), REGION_KEY, "left")
        .join(observed_counts, REGION_KEY, "left")
        .fillna(0, ["inner_points", "data_points"])
        .withColumn("coverage", try_divide("data_points", "inner_points"))
    )


def overlaps(mask: Mask) -> DataFrame:
    """Return ordered pairs of overlapping regions and the overlap's ``share`` of the first region.

    Regions with identical points are deduplicated into one shape before comparison, so duplicate
    boundaries only add the cost of their output rows.
    """
    # collect_list is safe here because the grid bounds the number of spans per region.
    sorted_spans = sort_array(collect_list(struct("row", "west", "east")))
    regions = materialize(
        mask.spans.groupBy(*REGION_KEY, "points")
        .agg(sorted_spans.alias("outline"))
        .withColumn("shape", sha2(to_json("outline"), 256))
    )
    shapes = regions.dropDuplicates(["shape"]).select("shape", inline("outline"))
    other_region_key = [f"other_{name}" for name in REGION_KEY]
    share = col("shared_points") / col("points")
    return (
        _count_shared_points(shapes)
        .join(regions.drop("outline"), "shape")
        .repartition(*REGION_KEY)
        .join(
            regions.select("shape", *REGION_KEY).toDF("other_shape", *other_region_key),
            "other_shape",
        )
        .filter(array(*REGION_KEY) != array(*other_region_key))
        .select(*REGION_KEY, *other_region_key, "shared_points", share.alias("share"))
    )


def _count_shared_points(shapes: DataFrame) -> DataFrame:
    """Count the points shared by each pair of shapes, including each shape with itself.

    Span segments are self-joined on grid row and segment, so only co-located shapes are compared
    and spans are never exploded into points. Hot keys are salted to spread them across tasks.
    """
    segments, join_keys = split_into_segments(shapes), ["row", "segment"]
    rename_map = {name: f"other_{name}" for name in ("shape", "west", "east")}
    other_segments = segments.withColumnsRenamed(rename_map)
    hot_keys = find_hot_keys(segments, join_keys, STACKED_SHAPES)
    if hot_keys is not None:
        join_keys = [*join_keys, "salt"]
        # Pin the partition count: a small input produces many pairs, so AQE coalescing would hurt.
        num_partitions = get_shuffle_partitions(shapes.sparkSession)
        salted_dfs = add_salt(segments, other_segments, hot_keys, ["shape"])
        segments, other_segments = (
            df.repartition(num_partitions, *join_keys) for df in salted_dfs
        )
    overlap_width = least("east", "other_east") - greatest("west", "other_west") + 1
    return (
        segments.join(other_segments.hint("merge"), join_keys)
        .filter(overlap_width > 0)
        .groupBy("shape", "other_shape")
        .agg(F.sum(overlap_width).alias("shared_points"))
    )


def compute_boundary_changes(old_rings: DataFrame, new_rings: DataFrame) -> DataFrame:
    """Count the points each region would gain and lose if ``new_rings`` replaced ``old_rings``."""
    old_spans = compute_interior_spans(old_rings)
    new_spans = compute_interior_spans(new_rings)
    tagged_spans = materialize(
        old_spans.withColumn("side", lit("old")).unionByName(
            new_spans.withColumn("side", lit("new"))
        )
    )
    union_spans = remove_span_overlaps(tagged_spans, REGION_KEY).withColumn(
        "side", lit("united")
    )
    old_points, new_points, union_points = (
        F.sum(when(col("side") == side, span_width()).otherwise(0))
        for side in ("old", "new", "united")
    )
    status = (
        when(col("old_points") == 0, "added")
        .when(col("new_points") == 0, "removed")
        .when(col("gained") + col("lost") == 0, "same")
        .otherwise("redrawn")
    )
    return (
        tagged_spans.unionByName(union_spans)
        .groupBy(*REGION_KEY)
        .agg(
            old_points.alias("old_points"),
            new_points.alias("new_points"),
            (union_points - old_points).alias("gained"),
            (union_points - new_points).alias("lost"),
        )
        .withColumn("status", status)
    )
