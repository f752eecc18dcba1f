"""Shingle sets (word n-grams as 64-bit hashes) and the Jaccard threshold for comparing them."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit

from cropsky.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    splitmix64,
    segment_sums,
)
from cropsky.llm.texts import hash_strings, split_words

ODD_MULTIPLIER = 0x2545F4914F6CDD1D


@dataclass(frozen=True)
class Similarity:
    """The shingle width (``words``) and minimum Jaccard index (``threshold``) for similar texts."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that comparisons at the boundary are exact."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size shares with any similar set."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return call_function(
            "div", size * numerator + (denominator - 1), lit(denominator)
        )


@dataclass(frozen=True)
class ShingleSets:
    """The size of each text's set, and all sets' hashes concatenated, ascending within each set."""

    sizes: np.ndarray
    hashes: np.ndarray

    @property
    def digests(self) -> np.ndarray:
        """A fingerprint of each set."""
        return segment_sums(self.hashes, self.sizes)

    @property
    def lists(self) -> pa.ListArray:
        """The sets as Arrow lists."""
        return pa.ListArray.from_arrays(sizes_to_offsets(self.sizes), self.hashes)


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's distinct ``width``-word shingles. A shorter, non-empty text yields one."""
    words = split_words(texts)
    # Zero padding after each text stops shingles from crossing into the next and pads short texts.
    offsets = sizes_to_offsets(words.sizes + width - 1)
    padded = np.zeros(offsets[-1] + width - 1, np.int64)
    padded[concat_ranges(offsets[:-1], words.sizes)] = hash_strings(words.vocabulary)[
        words.codes
    ]
    ngram_hashes = padded[: offsets[-1]].copy()
    for shift in range(1, width):
        ngram_hashes *= ODD_MULTIPLIER
        ngram_hashes += padded[shift : shift + len(ngram_hashes)]

    counts = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
    hashes = splitmix64(ngram_hashes[concat_ranges(offsets[:-1], counts)])
    for start, end in pairwise(sizes_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    is_distinct = run_start_mask(hashes) | run_start_mask(parent_indices(counts))
    return ShingleSets(segment_sums(is_distinct, counts), hashes[is_distinct])
