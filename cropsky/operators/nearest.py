"""Approximate nearest neighbour search using an inverted file (IVF) index.

Candidates are assigned to inverted lists by their nearest k-means centroid. Each query probes its
nearest lists until it reaches a candidate budget. The budget is the smallest for which a sample of
queries stays within the allowed distance ratio to brute force, so it adapts to the data and grows
far more slowly than the dataset.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructType

from cropsky.operators.packing import ROWS_PER_CHUNK, iter_chunks
from cropsky.workspace import materialize, register_pickle_by_value

MAX_INVERTED_LISTS = 4096
SAMPLE_PER_LIST = 24
KMEANS_ITERATIONS = 8
TUNING_QUERY_COUNT = 400
MIN_CANDIDATES = 128
VECTORS_PER_BLOCK = 1024


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    allowance: float = 1.1,
    share: float = 0.985,
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per query ``id`` as ``match, distance, rank``.

    Both inputs need a unique ``id`` and a ``vector`` of the same length. Distances are Euclidean
    and exact. On a sample of up to ``TUNING_QUERY_COUNT`` queries, at least ``share`` of the
    matches are within ``allowance`` times the distance of the true neighbour of the same rank.
    """
    return _search_lists(*plan_probes(queries, candidates, k, allowance, share), k)


def plan_probes(
    queries: DataFrame, candidates: DataFrame, k: int, allowance: float, share: float
) -> tuple[DataFrame, DataFrame]:
    """Return one row per query and probed ``list``, and the candidates with their ``list``."""
    register_pickle_by_value()
    # No query can need more than ``k`` candidates with an identical vector.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    pruned = (
        candidates.withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k)
        .drop("copy")
    )
    candidates = materialize(pruned)
    if candidates.isEmpty():
        return _with_null_list(queries).limit(0), _with_null_list(candidates)
    centroids = _train_centroids(candidates)
    inverted_lists = materialize(
        _assign_nearest_lists(candidates, centroids, np.ones(len(centroids), int), 1)
    )
    counts_by_list = dict(inverted_lists.groupBy("list").count().collect())
    list_sizes = np.array(
        [counts_by_list.get(list_id, 0) for list_id in range(len(centroids))]
    )

    doublings = math.log2(max(list_sizes.sum() / MIN_CANDIDATES, 1))
    budgets = max(MIN_CANDIDATES, k) * 2 ** np.arange(0, doublings + 0.5, 0.5)
    distances = _evaluate_budgets(
        _sample_vectors(queries, TUNING_QUERY_COUNT),
        inverted_lists,
        centroids,
        list_sizes,
        budgets,
        k,
    )
    miss_counts = (distances > allowance * distances[-1]).sum(axis=1)
    budget = budgets[miss_counts <= (1 - share) * distances.shape[1]][0]
    return _assign_nearest_lists(queries, centroids, list_sizes, budget), inverted_lists


def _sample_vectors(rows: DataFrame, size: int) -> np.ndarray:
    return _vectors(rows.orderBy(xxhash64("id")).limit(size).select("vector").toArrow())


def _train_centroids(candidates: DataFrame) -> np.ndarray:
    """Run a few k-means iterations on a bounded sample. Centroid quality only affects cost."""
    num_lists = min(2 * math.isqrt(candidates.count()), MAX_INVERTED_LISTS)
    sample = _sample_vectors(candidates, SAMPLE_PER_LIST * num_lists)
    centroids = sample[:num_lists].copy()
    for _ in range(KMEANS_ITERATIONS):
        chunks = np.array_split(sample, len(sample) // ROWS_PER_CHUNK + 1)
        labels = np.concatenate(
            [_squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        np.add.at(sums, labels, sample)
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids


def _count_closer_candidates(
    vectors: np.ndarray, centroids: np.ndarray, list_sizes: np.ndarray
) -> np.ndarray:
    """For each vector and list, count the candidates in all lists closer to that vector."""
    probe_order = _squared_distances(vectors, centroids).argsort(axis=1)
    closer_counts = np.empty_like(probe_order)
    sorted_sizes = list_sizes[probe_order]
    np.put_along_axis(
        closer_counts, probe_order, sorted_sizes.cumsum(axis=1) - sorted_sizes, axis=1
    )
    return closer_counts


def _assign_nearest_lists(
    rows: DataFrame, centroids: np.ndarray, list_sizes: np.ndarray, budget: float
) -> DataFrame:
    """Emit each row once per nearest list, until those lists cover ``budget`` candidates."""

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            in_budget = (
                _count_closer_candidates(_vectors(batch), centroids, list_sizes)
                < budget
            )
            row_indices, list_ids = np.nonzero(in_budget & (list_sizes > 0))
            yield batch.take(row_indices).append_column("list", pa.array(list_ids))

    return rows.mapInArrow(assign_lists, _with_null_list(rows).schema)


def _evaluate_budgets(
    tuning_queries: np.ndarray,
    inverted_lists: DataFrame,
    centroids: np.ndarray,
    list_sizes: np.ndarray,
    budgets: np.ndarray,
    k: int,
) -> np.ndarray:
    """Compute the tuning queries' top-k match distances for every budget in a single pass."""
    if not len(tuning_queries):
        return np.zeros((len(budgets), 0))
    closer_counts = _count_closer_candidates(tuning_queries, centroids, list_sizes)

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = np.full((len(budgets), len(tuning_queries), k), np.inf)
        for batch in iter_chunks(batches):
            sq_distances = _squared_distances(tuning_queries, _vectors(batch))
            num_closer = closer_counts[:, batch["list"]]
            for budget_top_k, budget in zip(top_k, budgets):
                merged = np.hstack(
                    [budget_top_k, np.where(num_closer < budget, sq_distances, np.inf)]
                )
                budget_top_k[:] = np.partition(merged, k - 1)[:, :k]
        budget, query_indices, _ = finite_indices = np.nonzero(top_k < np.inf)
        yield pa.record_batch(
            {
                "budget": budget,
                "trial": query_indices,
                "distance": np.sqrt(top_k[finite_indices]),
            }
        )

    rank = row_number().over(Window.partitionBy("budget", "trial").orderBy("distance"))
    partition_top_k = inverted_lists.mapInArrow(
        evaluate_partition, "budget long, trial long, distance double"
    )
    table = partition_top_k.withColumn("rank", rank).filter(col("rank") <= k).toArrow()
    sorted_table = table.sort_by(
        [(name, "ascending") for name in ("budget", "trial", "rank")]
    )
    return sorted_table["distance"].to_numpy().reshape(len(budgets), -1)


def _search_lists(probes: DataFrame, inverted_lists: DataFrame, k: int) -> DataFrame:
    """Find each query's top-k candidates in the lists it probes.

    The queries and candidates of a large list are both split into blocks to avoid skew.
    """
    probes = materialize(probes)

    def count_blocks(rows: DataFrame, side: str) -> DataFrame:
        num_blocks = ceil(count("*") / VECTORS_PER_BLOCK)
        return rows.groupBy("list").agg(num_blocks.alias(f"{side}_blocks"))

    # Safe to broadcast: at most MAX_INVERTED_LISTS rows.
    block_counts = broadcast(
        count_blocks(probes, "query").join(count_blocks(inverted_lists, "list"), "list")
    )

    def assign_blocks(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        """Hash each row to one block of its side and replicate it to every block of the other."""
        other_blocks = sequence(lit(0), col(f"{other_side}_blocks") - 1)
        return (
            rows.join(block_counts, "list")
            .withColumn(f"{side}_block", pmod(xxhash64("id"), col(f"{side}_blocks")))
            .withColumn(f"{other_side}_block", explode(other_blocks))
            .drop("query_blocks", "list_blocks")
        )

    def search_block(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        query_indices = candidate_indices = np.empty(0, np.int64)
        distance = np.empty(0)
        if query_table.num_rows and candidate_table.num_rows:
            queries = _vectors(query_table)
            candidates = _vectors(candidate_table)
            top_k = _squared_distances(queries, candidates).argsort(axis=1)[:, :k]
            query_indices = np.indices(top_k.shape)[0].ravel()
            candidate_indices = top_k.ravel()
            distance = np.linalg.norm(
                queries[query_indices] - candidates[candidate_indices], axis=1
            )
        ids = query_table["id"].take(query_indices)
        matches = candidate_table["id"].take(candidate_indices)
        return pa.table({"id": ids, "match": matches, "distance": distance})

    cogroup_keys = ["list", "query_block", "list_block"]
    schema = (
        StructType()
        .add("id", probes.schema["id"].dataType)
        .add("match", inverted_lists.schema["id"].dataType)
        .add("distance", DoubleType())
    )
    query_groups = assign_blocks(probes, "query", "list").groupBy(*cogroup_keys)
    candidate_groups = assign_blocks(inverted_lists, "list", "query").groupBy(
        *cogroup_keys
    )
    return _select_top_matches(
        query_groups.cogroup(candidate_groups).applyInArrow(search_block, schema), k
    )


def _select_top_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("id").orderBy("distance", "match"))
    return matches.withColumn("rank", rank).filter(col("rank") <= k)


def _with_null_list(rows: DataFrame) -> DataFrame:
    return rows.withColumn("list", lit(None).cast("bigint"))


def _vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    flat_values = np.asarray(pc.list_flatten(rows["vector"]))
    return flat_values.reshape(rows.num_rows, flat_values.size // max(rows.num_rows, 1))


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    centre = right.mean(axis=0)
    left, right = left - centre, right - centre
    sq_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.maximum(sq_distances, 0)
