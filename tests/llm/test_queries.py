"""Check the fold assignment, accuracy and output columns of the jobs on the sample tables."""

import zlib

import numpy as np
import pandas as pd
import pytest

from cropsky.llm import queries


@pytest.fixture(scope="module")
def docs(sample_dir):
    documents_pdf = pd.read_parquet(f"{sample_dir}/documents.parquet")
    labels_pdf = pd.read_parquet(f"{sample_dir}/labels.parquet")
    return documents_pdf.merge(labels_pdf, how="left").sort_values(
        "doc_id", ignore_index=True
    )


def collect_per_document(result_df, docs, held_out_fold=None, num_folds=None):
    pdf = result_df.toPandas().sort_values("doc_id", ignore_index=True)
    assert pdf.doc_id.equals(docs.doc_id)
    if num_folds:
        checksums = docs.doc_id.map(lambda doc_id: zlib.crc32(b"%d" % doc_id))
        assert pdf.held_out.equals(checksums % num_folds == held_out_fold)
    return pdf


@pytest.mark.parametrize(
    ("job", "label", "folding", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", (0, 5), 0.95),
        (queries.quality_scores, "quality", (1, 3), 0.97),
    ],
)
def test_predicts_held_out_labels(
    spark, sample_dir, docs, job, label, folding, accuracy
):
    pdf = collect_per_document(job(spark, sample_dir), docs, *folding)
    assert pdf.score.between(0, 1).all() and (pdf.predicted == (pdf.score >= 0.5)).all()
    assert (pdf.predicted == docs[label])[
        pdf.held_out & docs[label].notna()
    ].mean() >= accuracy


def test_predicts_held_out_languages(spark, sample_dir, docs):
    pdf = collect_per_document(
        queries.language_predictions(spark, sample_dir), docs, 1, 3
    )
    assert (pdf.lang_pred == docs.lang)[pdf.held_out].mean() >= 0.98


def test_language_model_counts_training_tokens_and_beats_unigram_baseline(
    spark, sample_dir, docs
):
    pdf = collect_per_document(
        queries.suffix_tree_scores(spark, sample_dir), docs, 2, 7
    )
    train_pdf = pdf[~pdf.held_out]
    held_out_pdf = pdf[pdf.held_out]
    assert (
        set(pdf.train_tokens) == {train_pdf.n_tokens.sum()} == {train_pdf.n_known.sum()}
    )
    assert held_out_pdf.score.sum() > held_out_pdf.base_score.sum()


def test_shards_are_contiguous_and_balanced(spark, sample_dir, docs):
    pdf = collect_per_document(queries.balanced_shards(spark, sample_dir), docs)
    assert pdf.text_crc32.tolist() == [zlib.crc32(text.encode()) for text in docs.text]
    shard_sizes = pdf.groupby("shard")["size"].sum()
    assert pdf.shard.is_monotonic_increasing and shard_sizes.index.tolist() == list(
        range(24)
    )
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= pdf["size"].max()


def test_mixture_upweights_low_resource_languages(spark, sample_dir, docs):
    mixed_pdf = queries.mixed_documents(spark, sample_dir).toPandas()
    assert mixed_pdf.groupby("lang").probability.mean().idxmin() == docs.lang.mode()[0]


def test_search_recall_is_at_least_90_percent(spark, sample_dir):
    embeddings_pdf = pd.read_parquet(f"{sample_dir}/embeddings.parquet")
    ids = embeddings_pdf.vec_id.to_numpy()
    vectors = np.stack(embeddings_pdf.embedding).astype(float)
    scores = vectors @ vectors.T - np.diag(np.full(len(ids), np.inf))
    nearest = zip(ids, ids[np.argsort(-scores)[:, :20]])
    expected = {
        (query_id, vec_id)
        for query_id, vec_ids in nearest
        if query_id % 20 == 0
        for vec_id in vec_ids
    }
    actual = (
        queries.nearest_embeddings(spark, sample_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_similar_document_link_counts_are_bounded_by_component_size(
    spark, sample_dir, docs
):
    pdf = collect_per_document(queries.similar_documents(spark, sample_dir), docs)
    max_links = pdf.groupby("component_id").doc_id.transform("size") - 1
    assert (
        pdf.n_links.any()
        and pdf.n_links.between(max_links.clip(upper=1), max_links).all()
    )
