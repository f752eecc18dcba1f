import numpy as np
import pytest
from pyspark.sql.functions import lit

from cropsky.llm.embedding_dedup import Rotation, StagedVectors, link_embeddings
from tests.comparing import assert_rows
from tests.llm.corpus import embeddings, compute_components_and_degrees, table

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
] * 2


def make_clustered_vectors(count, dimensions=24):
    """Generate clusters with many cosine similarities near 0.9. A third of the rows are near-duplicates."""
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(count // 12, dimensions)) * np.linspace(
        2, 0.5, dimensions
    )
    vectors = centroids[rng.integers(len(centroids), size=count)]
    vectors += rng.normal(size=vectors.shape) * 0.45
    vectors[::3] = centroids[0] + rng.normal(size=vectors[::3].shape) * 0.01
    vectors *= rng.uniform(0.1, 10, (count, 1))
    vectors[1::20] = vectors[1]
    return vectors.astype(np.float32).astype(np.float64)


def find_similar_pairs(vectors, threshold):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return list(zip(*np.nonzero(np.triu(normalized @ normalized.T >= threshold, 1))))


def test_components_and_degrees_match_brute_force_across_tiles(spark):
    vectors = make_clustered_vectors(600)
    vectors_df = embeddings(spark, [*vectors.tolist(), *INVALID_EMBEDDINGS]).withColumn(
        "node", lit("clash")
    )
    roots, degrees = compute_components_and_degrees(
        600 + len(INVALID_EMBEDDINGS), find_similar_pairs(vectors, 0.9)
    )
    expected = [
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]
    assert_rows(link_embeddings(vectors_df, block_rows=70, sample_rows=100), expected)


@pytest.mark.parametrize("threshold", [0.3, 0.9, 0.999])
@pytest.mark.parametrize("split", [None, 0, 700])
def test_early_termination_finds_all_pairs(threshold, split):
    vectors = make_clustered_vectors(1_200)
    batches = StagedVectors(vectors, Rotation.fit(vectors[:50])).links(threshold, split)
    expected = [
        (a, b)
        for a, b in find_similar_pairs(vectors, threshold)
        if split is None or a < split <= b
    ]
    assert sorted(pair for batch in batches for pair in zip(*batch)) == expected


def test_handles_threshold_ties_duplicates_null_ids_and_short_vectors(spark):
    rows = [(4, [1.0]), (2, [9.0, 3.0, 3.0, 1.0]), (7, [9.0, -3.0, -3.0, -1.0001])]
    rows += [(9, [0.0, 1.0]), (9, [0.0, 1.0]), (None, [0.0, 2.0])]
    expected = [(4, 1, 2, False), (2, 1, 2, True), (7, 0, 7, True)]
    expected += [(9, 2, 9, True), (9, 2, 9, True), (None, 2, 9, False)]
    vectors_df = table(spark, rows, "vec_id long, embedding array<float>")
    assert_rows(link_embeddings(vectors_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert link_embeddings(embeddings(spark, [])).collect() == []
