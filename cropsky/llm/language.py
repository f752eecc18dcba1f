"""Language identification using a byte-level convolutional network over fixed-length windows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, map_from_arrays

from cropsky.llm.convnet import (
    PADDING_ID,
    ByteConvNet,
    split_into_windows,
    sample_training_windows,
)
from cropsky.llm.texts import annotate_texts
from cropsky.llm.training import sample_labelled_documents, softmax

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (1, 2, 3, 4)
FILTERS_PER_WIDTH = 16
MAX_LANGUAGES = 2_000


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language label for each of its classes."""

    network: ByteConvNet
    languages: tuple[str, ...]

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's language and mean probability, weighting windows by letter count."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        windows = split_into_windows(pc.utf8_lower(texts), WINDOW_BYTES, WINDOW_BYTES)
        window_weights = _count_letter_bytes(windows.symbols)[:, None] + 1e-9
        votes = windows.total(
            softmax(self.network.logits(windows.symbols)) * window_weights
        )
        predictions = pa.array(self.languages).take(votes.argmax(axis=1))
        has_letter = pc.match_substring_regex(texts, r"\pL")
        scores = (
            votes.max(axis=1)
            / votes.sum(axis=1)
            * has_letter.to_numpy(zero_copy_only=False)
        )
        return pc.if_else(has_letter, predictions, UNDETERMINED), scores


def fit_language_identifier(
    docs: DataFrame,
    sample_rows: int = 8_000,
    windows_per_text: int = 8,
    steps: int = 1_000,
) -> LanguageIdentifier:
    """Train a language identifier on at most ``sample_rows`` documents with a non-null ``lang``.

    The sample is roughly balanced across languages so that rare ones are learned too.
    """
    labels = docs.select("doc_id", col("lang").alias("label")).dropna()
    sample = sample_labelled_documents(
        docs, labels, sample_rows, thinning=_label_document_count(labels)
    )
    lowercased = sample.withColumn("text", lower("text"))
    windows, window_labels = sample_training_windows(
        lowercased, WINDOW_BYTES, windows_per_text
    )
    has_letter = _count_letter_bytes(windows) > 0
    languages, class_ids = np.unique(window_labels[has_letter], return_inverse=True)
    network = ByteConvNet(len(languages), FILTER_WIDTHS, FILTERS_PER_WIDTH)
    network.fit(windows[has_letter], class_ids, steps)
    return LanguageIdentifier(network, tuple(languages))


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1) to every row, including duplicates.

    Texts are never truncated: every window contributes, and ties go to the language that sorts
    first. Texts that are null or contain no letters get ``und`` with score 0, as do all texts if
    the identifier had no training data. An empty input gives an empty result. Existing
    ``lang_pred`` and ``score`` columns are overwritten.
    """
    return annotate_texts(docs, identifier.predict, "lang_pred string, score double")


def _label_document_count(labels: DataFrame) -> Column:
    label_counts = dict(
        labels.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not label_counts:
        return lit(1)
    return map_from_arrays(lit(list(label_counts)), lit(list(label_counts.values())))[
        col("label")
    ]


def _count_letter_bytes(windows: np.ndarray) -> np.ndarray:
    """Count the bytes in each window that are lowercase ASCII letters or non-ASCII."""
    is_ascii_letter = (windows >= ord("a")) & (windows <= ord("z"))
    return (is_ascii_letter | (windows >= 0x80) & (windows != PADDING_ID)).sum(axis=1)
