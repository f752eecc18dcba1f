"""Tests for operations on neighbouring cells, including tiny tiles that force border crossings."""

from collections import Counter, defaultdict
from itertools import product
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct

from cropsky.operators import components, neighbours, tiles
from cropsky.operators.components import connected_components
from cropsky.operators.neighbours import impute_from_neighbours
from cropsky.operators.patches import label_connected_components
from cropsky.plans.climate import drought_events, heat_patches
from cropsky.plans.common_sql import build_trailing_sum_sql
from cropsky.plans.quality import missing_cell_infill
from tests.brute_force import (
    find_connected_components,
    fill_missing_cells,
    select,
    touching,
)
from tests.comparing import assert_rows
from tests.rows import day, create_df, create_readings_df


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(tiles, "TILE_SIDE", 5)


def make_square_grid(num_days, side_length):
    """Return (date, lat, lon) tuples for a square grid centred on latitude 0, longitude 0."""
    coordinates = [step / 4 for step in range(-side_length // 2, side_length // 2)]
    return list(product(map(day, range(num_days)), coordinates, coordinates))


def edges(spark, pairs):
    """Build an edge DataFrame from pairs of integer node IDs, all in the same scope."""
    source, target = (
        struct(lit("all").alias("scope"), col(column).alias("n")) for column in "ab"
    )
    return create_df(spark, pairs, "a int, b int").withColumns(
        {"source": source, "target": target}
    )


def group_nodes_by_label(rows):
    """Return sorted groups of nodes that share a label, taken from the last field of each row."""
    nodes_by_label = defaultdict(list)
    for *node, label in rows:
        nodes_by_label[label].append(tuple(node))
    return sorted(map(sorted, nodes_by_label.values()))


def test_heat_patches_match_flood_fill(spark, data_dir):
    hot_readings = select(
        "SELECT * FROM measured WHERE variable = 'tmax' AND value > 35", data_dir
    )
    tmax = {row[1:4]: row[4] for row in hot_readings}
    expected = [
        (*patch[0], len(patch), max(map(tmax.get, patch)), fmean(map(tmax.get, patch)))
        for patch in find_connected_components(tmax, touching)
    ]
    assert_rows(heat_patches(spark, data_dir), expected)


def test_drought_events_match_flood_fill(spark, data_dir):
    precip_sql = "SELECT date, lat, lon FROM measured WHERE variable = 'precip'"
    dry_cell_days = select(
        f"{precip_sql} QUALIFY {build_trailing_sum_sql(40)} < 40", data_dir
    )
    expected = [
        (
            *event[0],
            event[-1][0],
            len({node[1:] for node in event}),
            len(event),
            max(Counter(node[0] for node in event).values()),
        )
        for event in find_connected_components(
            dry_cell_days, lambda node: touching(node, across_days=True)
        )
    ]
    assert expected
    assert_rows(drought_events(spark, data_dir), expected)


@pytest.mark.parametrize(("across_days", "density"), [(False, 0.6), (True, 0.33)])
def test_patches_merge_across_tile_borders(spark, small_tiles, across_days, density):
    rng = np.random.default_rng(1)
    nodes = [cell_day for cell_day in make_square_grid(8, 20) if rng.random() < density]
    readings_df = create_readings_df(spark, [("tmax", *node, 40) for node in nodes])
    labelled_rows = (
        label_connected_components(readings_df, across_days).drop("value").collect()
    )
    expected = find_connected_components(
        nodes, lambda node: touching(node, across_days)
    )
    assert group_nodes_by_label(labelled_rows) == sorted(expected)


def test_contracts_graph_exceeding_task_edge_limit(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 40)
    chain = [(node, node + 1) for node in range(150)]
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    edges_df = edges(spark, [*chain, *star, (-1, -2), (-2, -1), (-5, -5)])
    components_df = connected_components(edges_df, ["scope"])
    expected = [list(zip(nodes)) for nodes in ((-2, -1), range(151), range(1000, 1200))]
    assert (
        group_nodes_by_label(components_df.select("node.n", "component.n").collect())
        == expected
    )


def test_component_label_is_independent_of_edge_order(spark):
    chain = [(node, node + 1) for node in range(20)]
    for pairs in (chain, [pair[::-1] for pair in reversed(chain)]):
        components_df = connected_components(edges(spark, pairs), ["scope"])
        assert_rows(components_df.select("component.n").distinct(), [(0,)])


def test_imputation_matches_iterative_reference(spark, data_dir):
    cell_days = select("SELECT * FROM cell_days WHERE variable <> 'precip'", data_dir)
    assert_rows(missing_cell_infill(spark, data_dir), fill_missing_cells(cell_days))


def test_large_gaps_are_imputed_over_multiple_passes(spark, small_tiles, monkeypatch):
    monkeypatch.setattr(neighbours, "FILL_STEPS_PER_PASS", 4)
    rng = np.random.default_rng(2)
    rows = [
        ("tmin", *cell_day, rng.normal() if rng.random() < 0.015 else None)
        for cell_day in make_square_grid(3, 14)
        if rng.random() < 0.8
    ]
    expected = list(fill_missing_cells(rows))
    assert {None, 9} <= {row[-1] for row in expected}
    assert_rows(impute_from_neighbours(create_readings_df(spark, rows)), expected)
