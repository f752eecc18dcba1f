"""Toxicity scoring with sparse logistic regression and counterfactual logit pairing.

Abusive text often mentions identity groups, so a naive classifier learns to flag the identity terms
themselves. To counter this, each labelled sentence with an identity term is paired with copies that
name a different group, and training penalises the difference between their logits (Garg et al.
2019, "Counterfactual fairness in text classification through robustness").

Features are unigrams, prefix stems and bigrams. Weights are constrained to be non-negative, so
padding an insult with non-toxic text cannot lower its score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    concat,
    explode,
    greatest,
    length,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    struct,
    xxhash64,
)

from cropsky.llm.arrays import sizes_to_offsets, parent_indices, splitmix64
from cropsky.llm.texts import Words, annotate_texts, flat_map_texts, hash_strings
from cropsky.llm.training import Adam, sample_labelled_documents, sigmoid

# Identity terms covering gender, sexuality, religion, origin, age and disability.
IDENTITY_TERMS = (
    "woman",
    "women",
    "man",
    "men",
    "female",
    "male",
    "transgender",
    "trans",
    "nonbinary",
    "gay",
    "gays",
    "lesbian",
    "lesbians",
    "bisexual",
    "queer",
    "homosexual",
    "heterosexual",
    "muslim",
    "muslims",
    "christian",
    "christians",
    "jew",
    "jews",
    "jewish",
    "hindu",
    "hindus",
    "buddhist",
    "buddhists",
    "sikh",
    "sikhs",
    "catholic",
    "catholics",
    "atheist",
    "atheists",
    "black",
    "white",
    "asian",
    "asians",
    "african",
    "africans",
    "arab",
    "arabs",
    "latino",
    "latina",
    "hispanic",
    "mexican",
    "indian",
    "chinese",
    "european",
    "american",
    "immigrant",
    "immigrants",
    "refugee",
    "refugees",
    "elderly",
    "teenagers",
    "disabled",
    "blind",
    "deaf",
)
STEM_LENGTHS = (5, 7)
# Minimum G-test statistic for a feature to be selected, corresponding to p = 0.001.
MIN_EVIDENCE = 10.8
SWAPS_PER_SENTENCE = 4
# Spans of more characters than this are not treated as sentences and get no counterfactual copies.
MAX_SENTENCE_LENGTH = 2_000
L1_PENALTY = 0.3
L2_PENALTY = 0.02
TRAINING_STEPS = 400


@dataclass(frozen=True)
class ToxicityClassifier:
    """A logistic regression model: the selected feature hashes, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the probability that each text is toxic."""
        feature_matrix = _SparseRows.from_lists(*_vectorise_texts(self.features, texts))
        return [sigmoid(feature_matrix.times(self.weights) + self.bias)]


def fit_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    fairness: float = 1.0,
    sample_rows: int = 20_000,
    max_features: int = 32_768,
) -> ToxicityClassifier:
    """Fit a classifier on ``labels.toxic``, where 1 is toxic and 0 is non-toxic.

    Args:
        docs: Input documents.
        labels: Labels with columns ``doc_id`` and ``toxic``.
        identity_terms: Single lowercase words that should be interchangeable without changing a score.
        fairness: Weight of the mean squared logit difference, relative to the mean log loss.
        sample_rows: Maximum number of labelled documents, and of counterfactual pairs, to train on.
            Each is held in memory with all of its features.
        max_features: Maximum number of features to select, in descending order of G statistic.
    """
    toxic_labels = labels.select("doc_id", col("toxic").cast("int").alias("label"))
    sample = sample_labelled_documents(
        docs, toxic_labels.where(col("label").isin(0, 1)), sample_rows
    )
    features = _select_features(sample, max_features)

    def vectorise_column(df: DataFrame, column: str) -> DataFrame:
        vectorised = annotate_texts(
            df.withColumn("text", col(column)),
            partial(_vectorise_texts, features),
            "features array<int>, counts array<int>",
        )
        return vectorised.withColumn(column, struct("features", "counts")).select(
            *df.columns
        )

    keyed_sample = sample.withColumn("draw", xxhash64("text", "label"))
    examples = vectorise_column(keyed_sample, "text").toArrow().sort_by("draw")
    counterfactuals = build_counterfactual_pairs(sample, identity_terms)
    counterfactuals = counterfactuals.withColumn(
        "draw", xxhash64("original", "swapped")
    )
    counterfactuals = counterfactuals.orderBy("draw").limit(sample_rows)
    pairs = (
        vectorise_column(vectorise_column(counterfactuals, "original"), "swapped")
        .toArrow()
        .sort_by("draw")
    )
    texts, originals, swapped = (
        _SparseRows.from_lists(*column.combine_chunks().flatten())
        for column in (examples["text"], pairs["original"], pairs["swapped"])
    )
    targets = examples["label"].to_numpy()
    weights, bias = _fit_weights(
        texts, targets, originals.minus(swapped), len(features), fairness
    )
    return ToxicityClassifier(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(docs: DataFrame, classifier: ToxicityClassifier) -> DataFrame:
    """Add the toxicity probability as ``score`` to every row, including duplicates.

    Texts are never truncated. Null and empty texts get the lowest possible score. A classifier
    fitted without labels returns 0.5, and empty input gives an empty result. An existing ``score``
    column is replaced.
    """
    return annotate_texts(docs, classifier.predict, "score double")


def build_counterfactual_pairs(
    docs: DataFrame, identity_terms: Sequence[str]
) -> DataFrame:
    """Pair each ``original`` sentence that has an identity term with copies where it is ``swapped``."""
    if len(set(identity_terms)) < 2 or not all(
        term.isalnum() for term in identity_terms
    ):
        raise ValueError("identity_terms must be two or more single words")
    terms = lit(list(identity_terms))
    identity_pattern = lit(rf"(?U)\b({'|'.join(identity_terms)})\b")
    sentences = split(lower("text"), r"(?<=[.!?])\s+|\n")
    mentions = (
        docs.select(explode(sentences).alias("original"))
        .where(length("original") <= MAX_SENTENCE_LENGTH)
        .withColumn(
            "term",
            explode(array_distinct(regexp_extract_all("original", identity_pattern))),
        )
        .withColumn("swap", explode(sequence(lit(1), lit(SWAPS_PER_SENTENCE))))
    )
    offset = pmod(xxhash64("original", "term", "swap"), len(identity_terms) - 1)
    replacement_index = (array_position(terms, col("term")) + offset) % len(
        identity_terms
    )
    term_pattern = concat(lit(r"(?U)\b"), "term", lit(r"\b"))
    swapped = regexp_replace(
        "original", term_pattern, terms[replacement_index.cast("int")]
    )
    return mentions.select("original", swapped.alias("swapped"))


@dataclass(frozen=True)
class _SparseRows:
    """A sparse text-by-feature matrix in coordinate (COO) format."""

    size: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def from_lists(cls, features: pa.ListArray, counts: pa.ListArray) -> "_SparseRows":
        rows = parent_indices(features.value_lengths().to_numpy())
        # Saturate term frequencies so that text length alone does not drive up the score.
        values = 3 - 6 / (counts.flatten().to_numpy() + 2)
        return cls(len(features), rows, features.flatten().to_numpy(), values)

    def minus(self, other: "_SparseRows") -> "_SparseRows":
        rows = np.r_[self.rows, other.rows]
        features = np.r_[self.features, other.features]
        return _SparseRows(self.size, rows, features, np.r_[self.values, -other.values])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.features], self.size)

    def transposed_times(self, errors: np.ndarray, num_features: int) -> np.ndarray:
        return np.bincount(self.features, self.values * errors[self.rows], num_features)


def _iter_feature_occurrences(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of all feature occurrences, one feature type at a time."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " "
    )
    words = Words.from_lists(pc.ascii_split_whitespace(normalised))
    text_ids = words.owners
    hashes = hash_strings(words.vocabulary)[words.codes]
    yield text_ids, hashes
    same_text = text_ids[1:] == text_ids[:-1]
    yield text_ids[1:][same_text], (splitmix64(hashes[:-1]) + hashes[1:])[same_text]
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            words.vocabulary, 0, stem_length
        ).dictionary_encode()
        stem_hashes = (hash_strings(stems.dictionary) + stem_length)[
            stems.indices.to_numpy()
        ]
        has_stem = lengths >= stem_length
        yield text_ids[has_stem], stem_hashes[words.codes[has_stem]]


def _count_document_frequencies(texts: pa.Array) -> list[np.ndarray]:
    """Return the distinct feature hashes and the document frequency of each."""
    text_ids, hashes = map(
        np.concatenate, zip(*_iter_feature_occurrences(texts), strict=True)
    )
    codes, features = pd.factorize(hashes)
    pair_keys, _ = np.unique(codes * len(texts) + text_ids, return_counts=True)
    return [features, np.bincount(pair_keys // len(texts), minlength=len(features))]


def _vectorise_texts(features: np.ndarray, texts: pa.Array) -> list[pa.ListArray]:
    """Return each text's sorted feature indices and their counts."""
    index, pair_keys = pd.Index(features), []
    for text_ids, hashes in _iter_feature_occurrences(texts):
        positions = index.get_indexer(hashes)
        hits = np.flatnonzero(positions >= 0)
        pair_keys.append(text_ids[hits] << 32 | positions[hits])
    pair_keys, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    offsets = sizes_to_offsets(np.bincount(pair_keys >> 32, minlength=len(texts)))
    return [
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (pair_keys, counts)
    ]


def _select_features(sample: DataFrame, limit: int) -> np.ndarray:
    """Select the features that are significantly more common in toxic texts, ranked by G statistic."""
    class_sizes = dict(sample.groupBy("label").count().collect())
    if len(class_sizes) < 2:
        return np.zeros(0, np.int64)
    non_toxic_counts, toxic_counts = (
        flat_map_texts(
            sample.where(col("label") == label),
            _count_document_frequencies,
            f"feature long, {name} long",
        )
        for label, name in enumerate(("harmless", "toxic"))
    )
    partial_counts = non_toxic_counts.unionByName(
        toxic_counts, allowMissingColumns=True
    ).fillna(0)
    counts = partial_counts.groupBy("feature").agg(
        *(F.sum(n).alias(n) for n in ("harmless", "toxic"))
    )
    non_toxic = col("harmless")
    toxic = col("toxic")
    g_statistic = 2 * (
        _log_likelihood(non_toxic, toxic)
        + _log_likelihood(class_sizes[0] - non_toxic, class_sizes[1] - toxic)
        - _log_likelihood(lit(class_sizes[0]), lit(class_sizes[1]))
    )
    significant = counts.where(
        (toxic * class_sizes[0] > non_toxic * class_sizes[1])
        & (g_statistic >= MIN_EVIDENCE)
    )
    top_features = significant.orderBy(g_statistic.desc(), "feature").limit(limit)
    return top_features.toArrow()["feature"].to_numpy()


def _log_likelihood(non_toxic: Column, toxic: Column) -> Column:
    """Return the log-likelihood of two class counts under their empirical proportions."""

    def xlogx(count: Column) -> Column:
        return count * log(greatest(count, lit(1)))

    return xlogx(non_toxic) + xlogx(toxic) - xlogx(non_toxic + toxic)


def _fit_weights(
    texts: _SparseRows,
    targets: np.ndarray,
    pair_diffs: _SparseRows,
    num_features: int,
    fairness: float,
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus an elastic net penalty and the squared logits of ``pair_diffs``."""
    weights = np.zeros(num_features)
    bias = np.zeros(1)
    optimiser = Adam({"weights": weights, "bias": bias}, 0.2, TRAINING_STEPS)
    pairing_weight = 2 * fairness * texts.size / max(pair_diffs.size, 1)
    for _ in range(TRAINING_STEPS):
        errors = sigmoid(texts.times(weights) + bias) - targets
        gradient = (
            texts.transposed_times(errors, num_features)
            + pairing_weight
            * pair_diffs.transposed_times(pair_diffs.times(weights), num_features)
            + L1_PENALTY
            + L2_PENALTY * weights
        )
        optimiser.step({"weights": gradient, "bias": errors.sum(keepdims=True)})
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])
