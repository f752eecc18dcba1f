"""Exact near-duplicate detection for embeddings, using PCA-ordered tiled comparison.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity and
concentrates most of it in the leading dimensions. By Cauchy-Schwarz, the remaining dimensions can
add at most the product of the two suffix norms. Each dot product is therefore accumulated in
stages, and a pair is pruned as soon as its upper bound falls below the threshold. Vectors are
range-partitioned into blocks along the first axis, and each is replicated only to the tiles (block
pairs) close enough on that axis to contain a match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from cropsky.llm.arrays import sizes_to_offsets
from cropsky.llm.components import (
    PARTIAL_COMPONENTS_SCHEMA,
    merge_partial_components,
    assign_component_ids,
    summarise_links,
)
from cropsky.llm.vectors import (
    is_valid_vector,
    principal_axes,
    rowwise_dot,
    sample_vectors,
    to_matrix,
    normalise_rows,
)
from cropsky.workspace import materialize_with_metrics, register_pickle_by_value

# Cumulative energy fractions at which a pair's upper bound is checked.
STAGE_ENERGIES = (0.45, 0.75)
# Well above float32 rounding error. Pairs this close to the threshold are rechecked in float64.
MARGIN = 1e-3
LEADING_AXIS_BINS = 256
PATCH_ROWS = 512
# Below this fraction of candidate pairs, gathering their rows is cheaper than a matrix product.
SPARSE_FRACTION = 0.02

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Rotation:
    """A PCA rotation: the principal axes as columns, and the dimensions that delimit each stage."""

    axes: np.ndarray
    stages: tuple[int, ...]

    @classmethod
    def fit(cls, sample: np.ndarray) -> "Rotation":
        """Fit the rotation. The sample affects only how early pairs are pruned, not the result."""
        energies, axes = principal_axes(normalise_rows(sample))
        stage_ends = (
            np.searchsorted(
                np.cumsum(energies), energies.sum() * np.array(STAGE_ENERGIES)
            )
            + 1
        )
        return cls(axes, tuple(sorted({0, *stage_ends.tolist(), len(axes)})))


class StagedVectors:
    """A task's vectors, rotated and split by dimension into stages."""

    def __init__(self, vectors: np.ndarray, rotation: Rotation):
        self._vectors = vectors
        self._squares = rowwise_dot(vectors, vectors)
        rotated = (normalise_rows(vectors) @ rotation.axes).astype(np.float32)
        # Append the suffix norm to each stage so that a single dot product gives the upper bound.
        self._stages = [
            np.column_stack(
                [rotated[:, start:end], np.linalg.norm(rotated[:, end:], axis=1)]
            )
            for start, end in pairwise(rotation.stages)
        ]

    def links(self, threshold: float, split: int | None) -> Iterator[Pairs]:
        """Yield batches of pairs that meet the threshold, only those across ``split`` if given."""
        num_vectors = len(self._vectors)
        left_end = num_vectors if split is None else split
        for row_start in range(0, left_end, PATCH_ROWS):
            rows = slice(row_start, min(row_start + PATCH_ROWS, left_end))
            for column_start in range(
                row_start if split is None else split, num_vectors, PATCH_ROWS
            ):
                columns = slice(column_start, column_start + PATCH_ROWS)
                left, right, cosines = self._accumulate(
                    rows, columns, threshold - MARGIN
                )
                is_linked = left < right
                borderline = np.flatnonzero(is_linked & (cosines < threshold + MARGIN))
                for batch in np.array_split(
                    borderline, len(borderline) // PATCH_ROWS + 1
                ):
                    is_linked[batch] = (
                        self._cosines(left[batch], right[batch]) >= threshold
                    )
                if is_linked.any():
                    yield left[is_linked], right[is_linked]

    def _accumulate(
        self, rows: slice, columns: slice, cutoff: float
    ) -> tuple[np.ndarray, ...]:
        """Return the pairs whose upper bound never falls below ``cutoff``, and their cosines."""
        current, *remaining = self._stages
        bounds = current[rows] @ current[columns].T
        is_candidate = bounds >= cutoff
        while (
            remaining
            and np.count_nonzero(is_candidate) > SPARSE_FRACTION * is_candidate.size
        ):
            bounds -= np.outer(current[rows, -1], current[columns, -1])
            current, *remaining = remaining
            bounds += current[rows] @ current[columns].T
            is_candidate = bounds >= cutoff

        indices = np.flatnonzero(is_candidate)
        left, right = np.divmod(indices, bounds.shape[1])
        left = left + rows.start
        right = right + columns.start
        bounds = bounds.ravel()[indices]
        for stage in remaining:
            bounds += (
                rowwise_dot(stage[left], stage[right])
                - current[left, -1] * current[right, -1]
            )
            current, is_candidate = stage, bounds >= cutoff
            left = left[is_candidate]
            right = right[is_candidate]
            bounds = bounds[is_candidate]
        return left, right, bounds

    def _cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        dot_products = rowwise_dot(self._vectors[left], self._vectors[right])
        return dot_products / np.sqrt(self._squares[left] * self._squares[right])


def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    block_rows: int = 8_192,
    sample_rows: int = 10_000,
) -> DataFrame:
    """Link vectors whose cosine similarity meets the threshold, returning one row per input row.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Shorter vectors are zero-padded. Duplicate rows count as copies of each other. A row with a null
    id is linked as usual but never supplies the component id. Other columns are ignored, and an
    empty input gives an empty result.

    Args:
        vectors: A DataFrame with ``vec_id`` and ``embedding``.
        threshold: Minimum cosine similarity for a link, evaluated in double precision.
        block_rows: Approximate number of distinct vectors per block. A task holds two blocks.
        sample_rows: Maximum number of vectors sampled to estimate the principal axes.

    Returns:
        ``vec_id``; ``n_links``, the number of other rows linked to it; ``component_id``, the
        minimum id in its connected component; ``kept``, whether that id is the row's own.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    register_pickle_by_value()
    embedding = col("embedding")
    content_hash = struct(
        *(xxhash64(lit(seed), embedding).alias(seed) for seed in "ab")
    )
    hashed_vectors = vectors.select(
        "vec_id",
        embedding,
        when(is_valid_vector(embedding), content_hash).alias("content"),
    )
    nodes, metrics = materialize_with_metrics(
        hashed_vectors.filter(col("content").isNotNull())
        .groupBy("content")
        .agg(
            first(embedding).alias("embedding"),
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id()),
        dimensions=F.max(size(embedding)),
    )
    dimensions = metrics["dimensions"] or 1
    sample = sample_vectors(nodes.select(embedding), sample_rows)
    rotation = Rotation.fit(to_matrix(sample["embedding"], dimensions))

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("bin", "ascending")])
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        split = None if low == high else int((tile["block"].to_numpy() == low).sum())
        staged = StagedVectors(to_matrix(tile["embedding"], dimensions), rotation)
        return summarise_links(tile, staged.links(threshold, split))

    tiles = _assign_tiles(nodes, rotation.axes[:, 0], threshold, block_rows)
    components = merge_partial_components(
        tiles.groupBy("low", "high").applyInArrow(link_tile, PARTIAL_COMPONENTS_SCHEMA)
    )
    labelled_nodes = assign_component_ids(
        nodes.join(components, "node", "left").select(
            "content",
            "first_id",
            coalesce("component", "node").alias("component"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    component_id = coalesce("component_id", "vec_id").cast("long")
    return hashed_vectors.join(labelled_nodes, "content", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _assign_tiles(
    nodes: DataFrame, axis: np.ndarray, threshold: float, block_rows: int
) -> DataFrame:
    """Replicate each node to every tile (``low`` and ``high`` block) in which it may have a link.

    A histogram along the axis gives each bin a range of offsets, and each node is hashed to an
    offset within its bin's range. This keeps blocks balanced under skew, even when one bin holds a
    third of all vectors.
    """

    @arrow_udf("long")
    def leading_axis_bin(embeddings: pa.Array) -> pa.Array:
        projection = normalise_rows(to_matrix(embeddings, len(axis))) @ axis
        return pa.array(
            ((projection + 1) / 2 * LEADING_AXIS_BINS)
            .astype(np.int64)
            .clip(0, LEADING_AXIS_BINS - 1)
        )

    binned = nodes.select(
        "node", "copies", "embedding", leading_axis_bin("embedding").alias("bin")
    )
    bin_counts = dict(binned.groupBy("bin").count().collect())
    bin_offsets = lit(
        sizes_to_offsets(
            [bin_counts.get(bin_index, 0) for bin_index in range(LEADING_AXIS_BINS)]
        ).tolist()
    )

    def bin_start(bin_delta: int) -> Column:
        bin_index = least(
            greatest(col("bin") + bin_delta, lit(0)), lit(LEADING_AXIS_BINS)
        )
        return bin_offsets[bin_index.cast("int")]

    def block_id(offset: Column) -> Column:
        return floor(offset / block_rows)

    # Linked unit vectors are at most this many bins apart along any axis.
    bin_radius = int(np.sqrt(2 - 2 * (threshold - MARGIN)) / 2 * LEADING_AXIS_BINS) + 1
    offset_in_bin = pmod(
        xxhash64("node"), greatest(bin_start(1) - bin_start(0), lit(1))
    )
    candidate_blocks = sequence(
        block_id(bin_start(-bin_radius)), block_id(bin_start(bin_radius + 1) - 1)
    )
    return (
        binned.withColumn("block", block_id(bin_start(0) + offset_in_bin))
        .withColumn("partner", explode(candidate_blocks))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )
