"""Approximate nearest neighbour search by multi-index hashing (Norouzi, Punjani and Fleet 2012).

Vectors are encoded as binary codes using a learned rotation. Each code is split into substrings,
with one hash table per substring. Two codes within a Hamming radius must nearly match in at least
one substring, so probing the tables finds every such code. Candidates are then re-ranked exactly.

The index is split into shards of bounded size. Each (shard, query block) pair runs in one task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    xxhash64,
)

from cropsky.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges
from cropsky.llm.vectors import (
    is_valid_vector,
    principal_axes,
    rowwise_dot,
    sample_vectors,
    to_matrix,
    normalise_rows,
)
from cropsky.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    register_pickle_by_value,
    get_shuffle_partitions,
)

SUBSTRING_BITS = 16
# Probing is cheapest when a hash table has about one row per bucket.
SHARD_ROWS = 1 << SUBSTRING_BITS
# Maximum vector components per task, applied separately to its shard and its queries.
VALUES_PER_TASK = 1 << 23
ROTATION_STEPS = 20
MATCHES_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes vectors as binary codes whose Hamming distance decreases as inner product increases.

    Indexed vectors are divided by the maximum norm, ``longest``, and augmented with one component
    that gives them unit norm, while queries are padded with 0. Ranking by angle then equals ranking
    by inner product (Neyshabur and Srebro 2015). The bits are the signs obtained by subtracting
    ``centre`` and applying ``projection``.
    """

    longest: float
    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, longest: float, bits: int) -> "BinaryCoder":
        """Rotate the principal axes to minimise quantisation error (Gong and Lazebnik 2011).

        If there are more bits than dimensions, several rotations are learned from different random
        initialisations.
        """
        augmented = _augment_vectors(sample, longest)
        centre = augmented.sum(axis=0) / max(len(augmented), 1)
        axes = principal_axes(augmented - centre)[1][:, :bits]
        projected = (augmented - centre) @ axes
        num_axes = axes.shape[1]
        rng, rotations = np.random.default_rng(0), []
        for _ in range(-(-bits // num_axes)):
            rotation = np.linalg.qr(rng.standard_normal((num_axes, num_axes)))[0]
            for _ in range(ROTATION_STEPS):
                u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
                rotation = u @ vt
            rotations.append(rotation)
        return cls(longest, centre, axes @ np.hstack(rotations)[:, :bits])

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return len(self.centre) - 1

    @property
    def bits(self) -> int:
        """The code length in bits."""
        return self.projection.shape[1]

    def encode_stored(self, vectors: np.ndarray) -> np.ndarray:
        """Encode indexed vectors as rows of 64-bit words."""
        return self._signs(_augment_vectors(vectors, self.longest))

    def encode_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Encode query vectors as rows of 64-bit words."""
        return self._signs(np.pad(normalise_rows(vectors), ((0, 0), (0, 1))))

    def _signs(self, augmented: np.ndarray) -> np.ndarray:
        return np.packbits(
            (augmented - self.centre) @ self.projection > 0, axis=1
        ).view(np.uint64)


class SubstringTables:
    """One shard's codes, with a hash table per substring that maps its values to row indices."""

    def __init__(self, codes: np.ndarray, radius: int):
        self._codes, self._radius = codes, radius
        keys = self._keys(codes)
        num_tables = keys.shape[1]
        self._rows = (np.argsort(keys.ravel()) // num_tables).astype(np.int32)
        self._sizes = np.bincount(
            keys.ravel(), minlength=num_tables << SUBSTRING_BITS
        ).astype(np.int32)
        self._starts = sizes_to_offsets(self._sizes).astype(np.int32)
        # Pigeonhole principle: the per-table limits sum to radius + 1, so a code within the radius
        # differs by fewer bits than the limit in at least one table.
        masks = np.arange(1 << SUBSTRING_BITS)
        bit_limits = (
            (radius + num_tables - table) // num_tables for table in range(num_tables)
        )
        probes = [masks[np.bitwise_count(masks) < limit] for limit in bit_limits]
        self._flips = np.concatenate(probes)
        self._probes = [len(part) for part in probes]

    def within_radius(self, code: np.ndarray) -> np.ndarray:
        """Return the row indices of all codes within Hamming distance ``radius`` of ``code``."""
        buckets = np.repeat(self._keys(code), self._probes) ^ self._flips
        buckets = buckets.compress(self._sizes.take(buckets) > 0)
        is_candidate = np.zeros(len(self._codes), bool)
        is_candidate[
            self._rows.take(
                concat_ranges(self._starts.take(buckets), self._sizes.take(buckets))
            )
        ] = True
        rows = np.flatnonzero(is_candidate)
        return rows[
            hamming_distances(self._codes.take(rows, axis=0), code) <= self._radius
        ]

    @staticmethod
    def _keys(codes: np.ndarray) -> np.ndarray:
        """Split codes into substrings and offset each into its own table's key range."""
        substrings = codes.view(np.uint16)
        return substrings + (np.arange(substrings.shape[-1]) << SUBSTRING_BITS)


@dataclass(frozen=True)
class VectorIndex:
    """The indexed ``rows`` (``vec_id, embedding, code``), their count and their encoder."""

    rows: DataFrame
    size: int
    coder: BinaryCoder


def build_index(
    vectors: DataFrame, bits: int = 64, sample_rows: int = 10_000
) -> VectorIndex:
    """Encode every vector, using a rotation learned from at most ``sample_rows`` of them.

    Rows are dropped if their id is null, or their vector is null, empty or zero or has a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Shorter vectors are treated as zero-padded, and other columns are ignored.
    """
    if bits < 64 or bits % 64:
        raise ValueError("bits must be a multiple of 64")
    register_pickle_by_value()
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    rows, metrics = materialize_with_metrics(
        _prepare_vectors(vectors),
        size=count("*"),
        dimensions=F.max(F.size("embedding")),
        longest=sqrt(F.max(squared_norm)),
    )
    sample = to_matrix(
        sample_vectors(rows, sample_rows)["embedding"], metrics["dimensions"] or 1
    )
    coder = BinaryCoder.fit(sample, metrics["longest"] or 1.0, bits)

    @arrow_udf("binary")
    def encode_udf(embeddings: pa.Array) -> pa.Array:
        codes = coder.encode_stored(to_matrix(embeddings, coder.dimensions))
        return pa.array([row.tobytes() for row in codes], pa.binary())

    encoded = materialize(rows.withColumn("code", encode_udf("embedding")))
    return VectorIndex(encoded, metrics["size"], coder)


def search(
    index: VectorIndex, queries: DataFrame, neighbours: int, radius: int | None = None
) -> DataFrame:
    """Find each query's top indexed vectors by inner product, excluding the one with its own id.

    Queries are cleaned as in ``build_index``. Ties are broken by the smaller id. A query with too
    few matches is retried with a larger radius, so it gets ``neighbours`` rows, or all available
    rows if there are fewer. The result is empty if there are no queries or the index is empty.

    Args:
        index: The index to search.
        queries: A DataFrame with ``vec_id`` and ``embedding`` columns.
        neighbours: The number of neighbours to return per query.
        radius: The initial Hamming radius. Defaults to the result of ``calibrate_radius``.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and the exact inner product as ``score``.
    """
    if neighbours < 1:
        raise ValueError("neighbours must be at least 1")
    pending, num_pending = materialize_with_count(_prepare_vectors(queries))
    if radius is None:
        radius = calibrate_radius(index, pending, neighbours)
    results, radius_step = [], index.coder.bits // 8
    while True:
        matches = materialize(
            _rank_matches(
                _probe_shards(index, pending, num_pending, neighbours, radius),
                neighbours,
            )
        )
        complete_ids = matches.filter(col("rank") == neighbours).select("query_id")
        incomplete = pending.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
        pending, num_pending = materialize_with_count(incomplete)
        if not num_pending or radius >= index.coder.bits:
            all_matches = reduce(DataFrame.unionByName, results, matches)
            return all_matches.select("query_id", "rank", "vec_id", "score")
        results.append(matches.join(complete_ids, "query_id", "left_semi"))
        radius = radius + radius_step
        radius_step = 4 * radius_step


def calibrate_radius(
    index: VectorIndex,
    queries: DataFrame,
    neighbours: int,
    recall: float = 0.97,
    sample_rows: int = 200,
) -> int:
    """Return the smallest radius that reaches ``recall`` against brute force on sampled queries."""
    coder = index.coder
    sample = sample_vectors(_prepare_vectors(queries), sample_rows)
    vectors = to_matrix(sample["embedding"], coder.dimensions)
    query_ids = sample["vec_id"].to_numpy()
    query_codes = coder.encode_queries(vectors)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = vectors @ to_matrix(batch["embedding"], coder.dimensions).T
            k = min(neighbours + 1, len(batch))
            rows = np.argpartition(-scores, k - 1, axis=1)[:, :k].ravel()
            query_indices = parent_indices(np.full(len(vectors), k))
            yield pa.record_batch(
                {
                    "query_id": query_ids[query_indices],
                    "vec_id": batch["vec_id"].take(rows),
                    "score": scores[query_indices, rows],
                    "distance": hamming_distances(
                        _codes(batch, coder)[rows], query_codes[query_indices]
                    ),
                }
            )

    matches = index.rows.mapInArrow(
        brute_force_search, f"{MATCHES_SCHEMA}, distance int"
    )
    nearest = _rank_matches(
        matches.filter(col("query_id") != col("vec_id")), neighbours
    )
    distances = nearest.select("distance").toArrow()["distance"].to_numpy()
    if len(distances) < max(len(sample), 1) * neighbours:
        return coder.bits
    return int(np.quantile(distances, recall, method="higher"))


def hamming_distances(codes: np.ndarray, other_codes: np.ndarray) -> np.ndarray:
    """Return the number of differing bits in each row."""
    return sum(np.bitwise_count(codes ^ other_codes).T.astype(np.int32))


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    valid = vectors.filter(
        col("vec_id").isNotNull() & is_valid_vector(col("embedding"))
    )
    return valid.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _augment_vectors(vectors: np.ndarray, longest: float) -> np.ndarray:
    scaled = vectors / longest
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - rowwise_dot(scaled, scaled), 0))]
    )


def _codes(rows: pa.Table | pa.RecordBatch, coder: BinaryCoder) -> np.ndarray:
    words = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64)
    return words.reshape(len(rows), coder.bits // 64)


def _rank_matches(matches: DataFrame, neighbours: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= neighbours)


def _probe_shards(
    index: VectorIndex,
    queries: DataFrame,
    query_count: int,
    neighbours: int,
    radius: int,
) -> DataFrame:
    """Return each query's top matches within the radius from every shard."""
    spark, coder = queries.sparkSession, index.coder
    rows_per_task = min(SHARD_ROWS, VALUES_PER_TASK // coder.dimensions + 1)
    num_shards = index.size // rows_per_task + 1
    num_blocks = max(
        query_count // rows_per_task + 1,
        -(-spark.sparkContext.defaultParallelism // num_shards),
    )
    grid_shape = {"shard": num_shards, "block": num_blocks}

    def search_tile(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        ids = shard["vec_id"].to_numpy()
        vectors = to_matrix(shard["embedding"], coder.dimensions)
        tables = SubstringTables(_codes(shard, coder), radius)
        query_vectors = to_matrix(query_block["embedding"], coder.dimensions)
        matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for query_id, vector, code in zip(
            query_block["vec_id"].to_numpy(),
            query_vectors,
            coder.encode_queries(query_vectors),
            strict=True,
        ):
            rows = tables.within_radius(code)
            rows = rows[ids[rows] != query_id]
            scores = rowwise_dot(vectors.take(rows, axis=0), vector)
            top_k = _top_k_indices(scores, ids[rows], neighbours)
            matches.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
        columns = [np.concatenate(column) for column in zip(*matches, strict=True)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    def group_by_tile(rows: DataFrame, hash_col: str, replica_col: str) -> GroupedData:
        replicated = rows.withColumn(
            hash_col, pmod(xxhash64("vec_id"), grid_shape[hash_col])
        ).withColumn(
            replica_col,
            explode(sequence(lit(0).cast("long"), lit(grid_shape[replica_col] - 1))),
        )
        # Fix the partition count, because tiles are small in bytes but expensive to process.
        return replicated.repartition(
            get_shuffle_partitions(spark), *grid_shape
        ).groupBy(*grid_shape)

    tiles = group_by_tile(index.rows, "shard", "block").cogroup(
        group_by_tile(queries, "block", "shard")
    )
    return tiles.applyInArrow(search_tile, MATCHES_SCHEMA)


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by the smaller id."""
    cutoff = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    candidates = np.flatnonzero(scores >= cutoff)
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]
