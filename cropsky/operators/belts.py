"""Group regions that grow the same crop into contiguous belts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, sequence, struct

from cropsky.operators.catalog import Catalog
from cropsky.operators.components import connected_components
from cropsky.operators.joins import salted_lookup_join
from cropsky.operators.spans import (
    count_points,
    split_into_segments,
    compute_interior_spans,
    remove_span_overlaps,
)
from cropsky.schemas import REGION_KEY
from cropsky.workspace import materialize

# Two regions are adjacent if they have points at most this many lattice steps apart on both axes.
LINK_STEPS = 2

_MEMBER_KEYS = ["crop", *REGION_KEY]


def find_crop_belts(catalog: Catalog) -> DataFrame:
    """Return the belt's first region, region count and distinct point count per crop and region."""
    spans = materialize(catalog.with_crops(compute_interior_spans(catalog.rings)))
    components = connected_components(_build_region_edges(spans), ["crop"]).select(
        "node.*", "component"
    )
    members = materialize(
        catalog.region_crops()
        .join(components, _MEMBER_KEYS, "left")
        .select(
            *_MEMBER_KEYS, coalesce("component", struct(*_MEMBER_KEYS)).alias("belt")
        )
    )
    belt_sizes = members.groupBy("belt").agg(
        F.min(struct(*REGION_KEY)).alias("first"), count("*").alias("belt_regions")
    )
    point_counts = count_points(
        remove_span_overlaps(spans.join(members, _MEMBER_KEYS), ["belt"]), ["belt"]
    )
    belt_stats = materialize(belt_sizes.join(point_counts, "belt", "left"))
    keyed_members = members.withColumn("member", struct(*_MEMBER_KEYS))
    return salted_lookup_join(keyed_members, belt_stats, ["belt"], "member").select(
        *_MEMBER_KEYS,
        *(col("first")[name].alias(f"belt_{name}") for name in REGION_KEY),
        "belt_regions",
        coalesce("points", lit(0)).alias("belt_points"),
    )


def _build_region_edges(spans: DataFrame) -> DataFrame:
    """Build enough edges to connect all adjacent regions without enumerating every pair.

    Spans of adjacent regions overlap once extended north and east by ``LINK_STEPS``. In a
    west-to-east sweep, each span then needs only one edge: to the preceding span that ends
    furthest east.
    """
    extended_spans = spans.select(
        "crop",
        struct(*_MEMBER_KEYS).alias("source"),
        explode(sequence("row", col("row") + LINK_STEPS)).alias("row"),
        "west",
        (col("east") + LINK_STEPS).alias("east"),
    )
    preceding_window = (
        Window.partitionBy("crop", "row", "segment")
        .orderBy("west", "east", "source")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        split_into_segments(extended_spans)
        .withColumn("furthest", F.max(struct("east", "source")).over(preceding_window))
        .filter(col("furthest.east") >= col("west"))
        .select("source", col("furthest.source").alias("target"))
    )
