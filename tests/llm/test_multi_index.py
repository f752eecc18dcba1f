import numpy as np
import pytest
from pyspark.sql.functions import lit

from cropsky.llm import multi_index
from cropsky.llm.multi_index import SubstringTables, build_index, search
from tests.comparing import assert_rows
from tests.llm.corpus import embeddings, table


@pytest.mark.parametrize("words", [1, 2])
@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 26, 57, 200])
def test_probing_returns_exactly_the_codes_within_hamming_radius(words, radius):
    rng = np.random.default_rng(radius)
    bits = rng.random((2_000, 64 * words)) < rng.random((2_000, 1)) ** 2
    bits[0] = False
    codes = np.packbits(bits ^ (rng.random(64 * words) < 0.5), axis=1).view(np.uint64)
    matches = SubstringTables(codes, radius).within_radius(codes[0])
    assert matches.tolist() == np.flatnonzero(bits.sum(axis=1) <= radius).tolist()


@pytest.mark.parametrize("longest", [1, 4])
def test_recall_against_brute_force_across_shards(spark, monkeypatch, longest):
    monkeypatch.setattr(multi_index, "SHARD_ROWS", 2_000)
    rng = np.random.default_rng(longest)
    vectors = rng.normal(size=(5_000, 32))
    vectors *= (
        rng.uniform(1, longest, (5_000, 1)) / np.linalg.norm(vectors, axis=1)[:, None]
    )
    vectors = vectors.astype(np.float32).astype(np.float64)
    vectors_df = embeddings(spark, vectors.tolist())
    index = build_index(vectors_df, sample_rows=1_000)
    queries_df = vectors_df.where("vec_id % 10 = 0")
    result_pdf = (
        search(index, queries_df, 10).toPandas().sort_values(["query_id", "rank"])
    )

    scores = vectors[::10] @ vectors.T
    scores[np.arange(500), np.arange(0, 5_000, 10)] = -np.inf
    assert result_pdf["rank"].tolist() == list(range(1, 11)) * 500
    np.testing.assert_allclose(
        result_pdf.score, scores[result_pdf.query_id // 10, result_pdf.vec_id], 1e-12
    )
    ranked_scores = result_pdf.score.to_numpy().reshape(500, 10)
    assert (np.diff(ranked_scores) <= 0).all()
    assert (ranked_scores >= np.sort(scores)[:, -10, None] - 1e-9).mean() >= 0.93


def test_search_expands_small_radius_and_ignores_invalid_rows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (5, [2.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [
        (6, None),
        (7, [0.0, 0.0]),
        (8, [float("nan"), 1.0]),
        (9, [None, 1.0]),
        (None, [9.0]),
    ]
    vectors_df = table(spark, rows, "vec_id long, embedding array<float>").withColumn(
        "code", lit(1)
    )
    result_df = search(
        build_index(vectors_df),
        vectors_df.where("vec_id = 0 or vec_id > 5"),
        20,
        radius=0,
    )
    assert_rows(result_df, [(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, 4, -1.0)])


def test_breaks_ties_between_duplicates_by_smallest_id(spark):
    vectors_df = embeddings(spark, [np.linspace(0.1, 3.3, 37).tolist()] * 50)
    result_df = search(build_index(vectors_df), vectors_df.where("vec_id = 1"), 3).drop(
        "score"
    )
    assert_rows(result_df, [(1, 1, 0), (1, 2, 2), (1, 3, 3)])


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    assert search(build_index(empty_df), empty_df, 5).collect() == []
    assert (
        search(build_index(empty_df), embeddings(spark, [[1.0, 2.0]]), 5).collect()
        == []
    )
