"""Partition shingle sets into tiles, so each task can find similar pairs with signature trees.

Prefix filtering: two similar sets must share one of their rarest shingles, called *probes*. Sets
connected through probes form a neighbourhood, and no link crosses neighbourhoods. Each one is split
into blocks of bounded size, and a tile holds the sets from one block or from a pair of blocks.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from cropsky.llm.arrays import sizes_to_offsets
from cropsky.llm.components import (
    PARTIAL_COMPONENTS_SCHEMA,
    find_component_roots,
    merge_partial_components,
    summarise_links,
)
from cropsky.llm.shingles import Similarity
from cropsky.llm.signature_tree import TokenSets, find_similar_pairs
from cropsky.workspace import materialize

SHINGLES_PER_BLOCK = 400_000
# Fixed cost added to each node's shingle count. This also bounds the number of nodes per block.
NODE_OVERHEAD = 150

_NODE_COLUMNS = ["node", "size", "shingles", "copies"]


def find_links(
    nodes: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    """Return ``links`` and ``component`` for each ``node`` that is similar to another.

    If ``count_links`` is false, an initial pass compares each block only with itself and the first
    block of its neighbourhood. This merges each large cluster of near-duplicates into one
    component, whose nodes need no further comparison with each other. The components are still
    exact, but ``links`` only indicates that at least one link exists.

    Args:
        nodes: ``node``, its ``size``, its shared ``shingles`` (rarest first) and ``copies``.
    """
    nodes = materialize(_assign_blocks(_assign_neighbourhoods(nodes, similarity)))
    if count_links:
        unsettled = nodes.withColumn("settled", lit(False))
        return merge_partial_components(
            _compare_block_pairs(
                _remaining_block_pairs(unsettled, similarity), similarity
            )
        )

    components = merge_partial_components(
        _compare_block_pairs(_initial_block_pairs(nodes), similarity)
    )
    pending = nodes.filter(col("blocks") > 2)
    if not pending.count():
        return components
    components = materialize(components)
    regrouped = materialize(
        _assign_blocks(_isolate_large_components(pending, components))
    )
    second_pass = _compare_block_pairs(
        _remaining_block_pairs(regrouped, similarity), similarity
    )
    return merge_partial_components(
        second_pass.unionByName(components.withColumnRenamed("component", "root"))
    )


def _probes(similarity: Similarity) -> Column:
    prefix_length = (
        size("shingles") - similarity.least_overlap(col("size")).cast("int") + 1
    )
    return explode(F.slice("shingles", 1, prefix_length)).alias("probe")


def _required_block_count() -> Column:
    total_cost = F.sum(size("shingles").cast("long") + NODE_OVERHEAD)
    return ceil(total_cost / SHINGLES_PER_BLOCK).alias("blocks")


def _assign_neighbourhoods(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep nodes that share a probe with another, adding their neighbourhood id as ``group``."""
    probes = nodes.select("node", _probes(similarity))
    hubs = probes.groupBy("probe").agg(
        F.min("node").alias("hub"), count("*").alias("nodes")
    )
    edges = probes.hint("merge").join(
        materialize(hubs.filter(col("nodes") > 1)), "probe"
    )
    node_roots = find_component_roots(edges.select("node", "hub"))
    members = node_roots.union(
        node_roots.select("root").distinct().select("root", "root")
    )
    return nodes.join(members.toDF("node", "group"), "node")


def _isolate_large_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Move each component larger than one block into its own group, flagged as ``settled``."""
    nodes = nodes.select(*_NODE_COLUMNS, "group").join(components, "node", "left")
    large_components = (
        nodes.groupBy("component")
        .agg(_required_block_count())
        .filter(col("blocks") > 1)
    )
    is_settled = col("blocks").isNotNull()
    return nodes.join(materialize(large_components), "component", "left").select(
        *_NODE_COLUMNS,
        xxhash64("group", when(is_settled, col("component"))).alias("group"),
        is_settled.alias("settled"),
    )


def _assign_blocks(nodes: DataFrame) -> DataFrame:
    """Add ``blocks``, the group's block count, and ``block``, the node's hash-assigned block."""
    block_counts = materialize(nodes.groupBy("group").agg(_required_block_count()))
    return nodes.join(block_counts, "group").withColumn(
        "block", pmod(xxhash64("node"), "blocks")
    )


def _initial_block_pairs(nodes: DataFrame) -> DataFrame:
    block = col("block")
    other_blocks = when(block == 0, sequence(block, col("blocks") - 1))
    other_block = explode(other_blocks.otherwise(array(lit(0), block))).alias(
        "other_block"
    )
    return nodes.select("*", col("group").alias("other_group"), other_block)


def _remaining_block_pairs(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each node with every block containing one of its probes, outside its own settled group.

    A settled group is represented as a single block range, so its nodes skip it in one step.
    """
    is_settled = col("settled")
    range_cols = {
        "other_group": col("group"),
        "first": when(is_settled, 0).otherwise(col("block")),
        "last": when(is_settled, col("blocks") - 1).otherwise(col("block")),
    }
    probe_ranges = materialize(
        nodes.withColumns(range_cols)
        .select(*range_cols, _probes(similarity))
        .distinct()
    )
    candidates = (
        nodes.select("node", "group", "settled", _probes(similarity))
        .hint("merge")
        .join(probe_ranges, "probe")
        .filter(~is_settled | (col("group") != col("other_group")))
        .select("node", *range_cols)
        .distinct()
    )
    return nodes.join(candidates, "node").withColumn(
        "other_block", explode(sequence("first", "last"))
    )


def _compare_block_pairs(block_pairs: DataFrame, similarity: Similarity) -> DataFrame:
    block_key = xxhash64("group", "block")
    other_key = xxhash64("other_group", "other_block")
    tile_key = least(block_key, other_key).alias("low"), greatest(
        block_key, other_key
    ).alias("high")
    tiles = block_pairs.select(
        *_NODE_COLUMNS, block_key.alias("block"), *tile_key
    ).groupBy("low", "high")
    return tiles.applyInArrow(
        lambda tile: _link_tile(tile, similarity.ratio), PARTIAL_COMPONENTS_SCHEMA
    )


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    shingles = tile["shingles"].combine_chunks()
    # Similar sets usually share a minimum hash, so sorting by it puts them in the same subtrees.
    min_hashes = np.minimum.reduceat(
        shingles.flatten().to_numpy(), sizes_to_offsets(shingles.value_lengths())[:-1]
    )
    blocks = tile["block"].to_numpy()
    order = np.lexsort((tile["size"].to_numpy(), min_hashes, blocks))
    tile = tile.drop_columns("shingles").take(order)
    shingles = shingles.take(order)
    sets = TokenSets(
        shingles.flatten().to_numpy(),
        shingles.value_lengths().to_numpy(),
        tile["size"].to_numpy(),
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    split_index = None if low == high else int((blocks == low).sum())
    return summarise_links(tile, find_similar_pairs(sets, threshold, split_index))
