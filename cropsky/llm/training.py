"""Shared classifier utilities: fold assignment, training set sampling and an optimiser."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, shiftrightunsigned, xxhash64

from cropsky.llm.texts import sanitised_text
from cropsky.workspace import materialize


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` using CRC-32. Null ids belong to no fold."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return assigned_fold.eqNullSafe(fold)


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, thinning: Column | float = 1.0
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents and return their ``text`` and ``label``.

    Ids are sampled first, so only the sampled texts are shuffled. Null ids and labels are dropped.
    An id with multiple labels or texts uses the maximum, and (text, label) pairs are deduplicated.

    Args:
        docs: Documents to sample from.
        labels: DataFrame with ``doc_id`` and ``label`` columns.
        max_rows: Maximum sample size.
        thinning: Downsampling factor per label row; higher values make selection less likely.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    matched = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled = matched.orderBy(
        deterministic_uniform("doc_id") * thinning, "doc_id"
    ).limit(max_rows)
    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    examples = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return materialize(examples.select(sanitised_text(), "label").distinct())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class Adam:
    """Adam optimiser (Kingma and Ba 2015) with a learning rate that decays linearly to zero."""

    def __init__(self, parameters: Mapping[str, np.ndarray], lr: float, steps: int):
        self._parameters = parameters
        self._rate = lr
        self._steps = steps
        self._taken = 0
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Run one optimisation step, updating the parameters in place."""
        lr = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        lr *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._parameters[name][...] -= (
                lr * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
