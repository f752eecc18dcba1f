from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cropsky.functions.coordinates import (
    legacy_longitude,
    nearest_lattice_line,
    wrap_longitude,
)
from cropsky.operators.masks import Mask
from cropsky.operators.regions import compute_bounding_boxes, box_points
from cropsky.operators.spans import count_points, compute_interior_spans, explode_spans
from cropsky.plans.regions import region_mask_build
from cropsky.sources.stored import read_published
from tests.awkward import box
from tests.comparing import assert_rows
from tests.rows import UNIT_SQUARE, day, create_df, create_readings_df, rings

COORDINATE_STRATEGY = st.integers(-12, 12).map(lambda steps: steps / 8)
RING_STRATEGY = st.lists(
    st.lists(COORDINATE_STRATEGY, min_size=2, max_size=2), min_size=3, max_size=9
)


def find_exact_interior_points(ring):
    """Yield grid points strictly inside the ring, using the even-odd rule with exact fractions."""
    vertices = [tuple(map(Fraction, vertex)) for vertex in ring]
    edges = list(zip(vertices, vertices[1:] + vertices[:1]))
    for y, x in product([Fraction(steps, 4) for steps in range(-6, 7)], repeat=2):
        crossings = sum(
            (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
            for (y1, x1), (y2, x2) in edges
        )
        on_edge = any(
            (b[1] - a[1]) * (y - a[0]) == (x - a[1]) * (b[0] - a[0])
            and min(a, b) <= (y, x) <= max(a, b)
            for a, b in edges
        )
        if crossings % 2 and not on_edge:
            yield float(y), float(x)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(RING_STRATEGY, min_size=25, max_size=25))
def test_equivalent_ring_representations_yield_exact_interior_points(spark, shapes):
    rings_by_name, expected = {}, []
    for ring_index, ring in enumerate(shapes):
        points = list(find_exact_interior_points(ring))
        variants = (
            ring,
            ring[::-1],
            ring[2:] + ring[:2],
            ring + ring[:1],
            ring[:2] + ring[1:],
        )
        for variant_index, variant in enumerate(variants):
            rings_by_name[f"{ring_index}/{variant_index}"] = variant
            expected += [
                ("Land", f"{ring_index}/{variant_index}", *point) for point in points
            ]
    assert_rows(
        explode_spans(compute_interior_spans(rings(spark, rings_by_name))), expected
    )


def test_point_counts_of_known_shapes(spark):
    shapes = {
        "square": UNIT_SQUARE,
        "oblong": box(37, -102.5, 40, -100),
        "concave": [
            [37, -105],
            [37, -102.25],
            [39.25, -102.25],
            [39.25, -103.5],
            [42, -103.5],
            [42, -105],
        ],
        "triangle": [[38, -100], [42, -100], [42, -104], [38, -100]],
        "off lattice": box(45.1, -110.9, 45.9, -110.1),
        "globe": box(-90, -180, 90, 180),
    }
    counts_df = count_points(
        compute_interior_spans(rings(spark, shapes)), ["sub_location"]
    )
    assert_rows(counts_df, zip(shapes, (9, 99, 135, 105, 9, 719 * 1439)))


def test_bounding_box_is_truncated_toward_zero(spark):
    points_df = box_points(
        compute_bounding_boxes(rings(spark, {"a": box(45.1, -110.9, 45.9, -110.1)}))
    )
    expected = product((45, 45.25, 45.5, 45.75), (-110.75, -110.5, -110.25, -110))
    assert_rows(points_df.select("lat", "lon"), expected)


@pytest.mark.parametrize(
    ("rule", "inputs", "outputs"),
    [
        (
            wrap_longitude,
            (1e-20, 180, 255.25, 359.75, -540),
            (1e-20, -180, -104.75, -0.25, -180),
        ),
        (legacy_longitude, (0.25, 180, 255.25, 359.75), (-179.75, 0, 75.25, 179.75)),
        (nearest_lattice_line, (0.125, -0.125, -0.13, 0.12), (0.25, 0, -0.25, 0)),
    ],
)
def test_coordinate_transforms(spark, rule, inputs, outputs):
    result_df = create_df(spark, zip(inputs), "x double").select(rule(col("x")))
    assert result_df.collect() == list(zip(outputs))


def test_empty_mask_matches_no_cells(spark):
    mask = Mask.of_rings(rings(spark, {"line": [[0, 0], [1, 1]]}))
    readings_df = create_readings_df(spark, [("tmax", day(1), 0.5, 0.5, 1.0)])
    assert mask.clip(readings_df).isEmpty()
    assert mask.attach(readings_df).isEmpty()


def test_regions_without_points_are_reported(spark, awkward_dir, tmp_path):
    region_mask_build(spark, awkward_dir, str(tmp_path))
    unmapped_df = read_published(spark, f"{tmp_path}/unmapped_regions").drop("location")
    invalid_regions = (
        "Line",
        "None",
        "Empty",
        "Short",
        "Long",
        "Holed",
        "Blank",
        "Off",
    )
    assert_rows(
        unmapped_df,
        [("Sliver", "no_inner_point"), *product(invalid_regions, ["unusable_ring"])],
    )
