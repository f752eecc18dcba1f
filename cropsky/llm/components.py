"""Connected components of a similarity graph: computed per task, then merged across all tasks."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least

from cropsky.operators.components import label_components
from cropsky.workspace import materialize, materialize_with_count

PARTIAL_COMPONENTS_SCHEMA = "node long, root long, links long"
EDGES_PER_FILE = 1_000_000


def summarise_links(
    tile: pa.Table, links: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Reduce a task's links, which may be all pairs of its rows, to one row per linked node.

    Args:
        tile: Each ``node`` and its ``copies``, the number of identical rows it represents.
        links: Batches of row index pairs into the tile. Each pair must appear only once.

    Returns:
        A table matching ``PARTIAL_COMPONENTS_SCHEMA``: for each node, the smallest node reachable
        within the tile and the number of rows linked to it.
    """
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    sorted_nodes, ranks = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for left, right in links:
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        sources = roots[ranks[left]]
        targets = roots[ranks[right]]
        roots_differ = sources != targets
        roots = label_components(
            len(roots), sources[roots_differ], targets[roots_differ]
        )[roots]
    summary = pa.table(
        {"node": nodes, "root": sorted_nodes[roots[ranks]], "links": link_counts}
    )
    return summary.filter(link_counts > 0)


def merge_partial_components(partial_components: DataFrame) -> DataFrame:
    """Merge per-task results into each ``node``'s total ``links`` and global ``component``."""
    partial_components = materialize(partial_components)
    link_counts = partial_components.groupBy("node").agg(F.sum("links").alias("links"))
    roots = find_component_roots(partial_components.select("node", "root"))
    return link_counts.join(roots, "node", "left").select(
        "node", "links", coalesce("root", "node").alias("component")
    )


def assign_component_ids(nodes: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` within each ``component``."""
    nodes = materialize(nodes)
    component_ids = materialize(
        nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    return materialize(nodes.join(component_ids, "component"))


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Alternates large-star and small-star steps (Kiveris et al. 2014) until the graph is a set of
    stars. Each step computes a minimum, which is partially aggregated before the shuffle, and joins
    a materialized table, so AQE can split a high-degree node's skewed edges across many tasks.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    edges, num_edges = materialize_with_count(_orient_edges(edges))

    def checkpoint(df: DataFrame) -> tuple[DataFrame, int]:
        """Coalesce, materialize and count. No step adds edges, so a few files per table suffice."""
        return materialize_with_count(
            df.coalesce(max(parallelism, num_edges // EDGES_PER_FILE))
        )

    while num_edges:
        min_neighbours, num_nodes = checkpoint(_min_neighbours(edges))
        if num_nodes < num_edges:
            endpoints = explode(array("node", "root"))
            edges, num_edges = checkpoint(
                _orient_edges(
                    edges.join(min_neighbours, "node").select(endpoints, "lowest")
                )
            )
            min_neighbours, num_nodes = checkpoint(_min_neighbours(edges))
        next_hops = edges.join(
            min_neighbours.withColumnRenamed("node", "root"), "root", "left"
        )
        if (
            num_nodes == num_edges
            and not next_hops.filter(col("lowest").isNotNull()).count()
        ):
            break
        edges, num_edges = checkpoint(
            _orient_edges(next_hops.select("node", coalesce("lowest", "root")))
        )
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that ``node`` > ``root``, dropping self-loops and duplicates."""
    endpoints = greatest("one", "other").alias("node"), least("one", "other").alias(
        "root"
    )
    return (
        edges.toDF("one", "other")
        .filter(col("one") != col("other"))
        .select(*endpoints)
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))
