"""Distributed connected components for graphs of any size."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from cropsky.workspace import (
    materialize,
    register_pickle_by_value,
    get_shuffle_partitions,
)

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Map each ``node`` with an edge to the representative node of its ``component``.

    The graph is hash-partitioned by ``scope``. While any partition is too large for one task,
    nodes are contracted into a neighbour chosen by hash. Each round shrinks the graph by a
    constant factor regardless of its diameter (Boegeholz et al. 2020, "In-database connected
    component analysis").

    Args:
        edges: Struct columns ``source`` and ``target`` of the same type, without null fields.
        scope: The struct fields that are always equal for both endpoints of an edge.
    """
    register_pickle_by_value()
    scope_cols = (col("source")[name] for name in scope)
    partition_id = pmod(
        xxhash64(*scope_cols), get_shuffle_partitions(edges.sparkSession)
    ).alias("part")

    def has_oversized_partition(graph: DataFrame) -> bool:
        if graph.count() <= EDGES_PER_TASK:
            return False
        return (
            graph.groupBy(partition_id).count().agg(F.max("count")).first()[0]
            > EDGES_PER_TASK
        )

    edges = _simplify_edges(edges)
    contractions = []
    while has_oversized_partition(edges):
        contractions.append(
            materialize(_pick_representatives(edges, seed=len(contractions)))
        )
        edges = _simplify_edges(_contract_edges(edges, contractions[-1]))

    output_schema = edges.toDF("node", "component").schema
    components = (
        edges.select("*", partition_id)
        .groupBy("part")
        .applyInArrow(_find_local_components, output_schema)
    )
    for representatives in reversed(contractions):
        contracted_components = materialize(components).withColumnRenamed(
            "node", "host"
        )
        components = representatives.join(contracted_components, "host", "left").select(
            "node", coalesce("component", "host").alias("component")
        )
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.select("source", "target").where(
        col("source") != col("target")
    )
    return materialize(non_loop_edges.distinct())


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    source, target = col("source"), col("target")
    source_if_lower = when(
        xxhash64(lit(seed), source) < xxhash64(lit(seed), target), source
    )
    return (
        edges.select(
            explode(array(source, target)).alias("node"),
            source_if_lower.otherwise(target).alias("host"),
        )
        .groupBy("node")
        .agg(min_by("host", xxhash64(lit(seed), "host")).alias("host"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    return (
        edges.join(representatives.toDF("source", "source_host"), "source")
        .join(representatives.toDF("target", "target_host"), "target")
        .select(col("source_host").alias("source"), col("target_host").alias("target"))
    )


def _find_local_components(edges: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays([*edges["source"].chunks, *edges["target"].chunks])
    endpoints_pdf = pa.Table.from_struct_array(endpoints).to_pandas()
    # Assign node IDs in sorted order so that a retried task picks the same component labels.
    node_ids = endpoints_pdf.groupby(list(endpoints_pdf), sort=True).ngroup().to_numpy()
    nodes = endpoints.take(np.unique(node_ids, return_index=True)[1])
    roots = label_components(len(nodes), *np.split(node_ids, 2))
    return pa.table({"node": nodes, "component": nodes.take(roots)})


def label_components(size: int, sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Label each of ``size`` nodes with the lowest node ID in its component, within one task."""
    roots = np.arange(size)
    while sources.size:
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[sources] != roots[targets]
        sources = roots[sources[roots_differ]]
        targets = roots[targets[roots_differ]]
    return roots
