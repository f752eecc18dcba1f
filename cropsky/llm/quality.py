"""Document quality classification with a byte-level CNN over overlapping chunks.

The network scores each chunk from its max-pooled filters. A logistic layer then aggregates a
document's chunk scores, so the tolerance for low-quality content is learned from the labels.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cropsky.llm.convnet import ByteConvNet, split_into_windows, sample_training_windows
from cropsky.llm.texts import annotate_texts
from cropsky.llm.training import sample_labelled_documents, sigmoid

CHUNK_BYTES = 256
# Wider than any filter, so every byte n-gram that a filter spans is fully contained in some chunk.
OVERLAP_BYTES = 32
FILTER_WIDTHS = (2, 3, 4, 5)
FILTERS_PER_WIDTH = 16
SUMMARY_FEATURES = ("mean_logit", "lowest_logit", "good_share")
NEWTON_STEPS = 25


@dataclass(frozen=True)
class QualityClassifier:
    """A chunk-level network, with logistic weights for ``SUMMARY_FEATURES`` and an intercept."""

    network: ByteConvNet
    combination: np.ndarray

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the probability that each text is of good quality."""
        features = np.column_stack(
            [*_summarise_chunks(self.network, texts), np.ones(len(texts))]
        )
        return [sigmoid(features @ self.combination)]


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 12_000,
    chunks_per_text: int = 4,
    steps: int = 1_200,
) -> QualityClassifier:
    """Train on ``labels.quality`` (1 for good, 0 for bad) using at most ``sample_rows`` texts."""
    targets = labels.select("doc_id", col("quality").cast("int").alias("label"))
    sample = sample_labelled_documents(
        docs, targets.filter(col("label").isin(0, 1)), sample_rows
    )
    network = ByteConvNet(2, FILTER_WIDTHS, FILTERS_PER_WIDTH)
    network.fit(*sample_training_windows(sample, CHUNK_BYTES, chunks_per_text), steps)

    schema = ", ".join(f"{name} double" for name in SUMMARY_FEATURES)
    annotated = annotate_texts(
        sample, lambda texts: _summarise_chunks(network, texts), schema
    )
    table = (
        annotated.select(*SUMMARY_FEATURES, lit(1.0), "label")
        .toArrow()
        .sort_by(SUMMARY_FEATURES[0])
    )
    *features, y_train = (column.to_numpy() for column in table.columns)
    return QualityClassifier(network, _fit_logistic(np.column_stack(features), y_train))


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add ``score``, the probability of good quality, to every row, including duplicates.

    Texts are never truncated. A null text is scored as an empty string, which is one chunk of
    padding. A classifier trained without labels scores 0.5, and empty input gives an empty result.
    An existing ``score`` column is replaced.
    """
    return annotate_texts(docs, classifier.predict, "score double")


def _summarise_chunks(network: ByteConvNet, texts: pa.Array) -> list[np.ndarray]:
    chunks = split_into_windows(texts, CHUNK_BYTES, CHUNK_BYTES - OVERLAP_BYTES)
    bad_logits, good_logits = network.logits(chunks.symbols).T
    logits = good_logits - bad_logits
    return [
        chunks.total(logits) / chunks.counts,
        chunks.lowest(logits),
        chunks.total(sigmoid(logits)) / chunks.counts,
    ]


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with a unit L2 penalty, which keeps it finite on separable data."""
    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + np.eye(len(weights))
        weights -= np.linalg.solve(hessian, features.T @ (probs - labels) + weights)
    return weights
