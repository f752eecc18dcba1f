"""Set similarity join within a task, using a dual-tree traversal of signature trees.

A set's signature is a bitmap with one bit set per token; tokens may collide on the same bit. Each
tree node stores the bitwise OR of the signatures in its subtree and the range of their set sizes. A
node pair is pruned, along with all its descendant pairs, when its overlap upper bound is too low.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from cropsky.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)

FAN_OUT = 4
BITS_PER_TOKEN = 4
COMMON_TOKEN_DIVISOR = 16
WORDS_PER_BATCH = 1 << 18

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Level:
    """The nodes at one level of a signature tree.

    Attributes:
        bitmaps: One row of 64-bit words per node.
        smallest: Minimum set size in each node's subtree.
        largest: Maximum set size in each node's subtree.
        hidden: Maximum number of tokens that any set in the subtree loses to bit collisions.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def __getitem__(self, nodes: slice) -> "Level":
        return Level(*(values[nodes] for values in vars(self).values()))

    def parents(self) -> "Level":
        """Build the parent level by merging each group of ``FAN_OUT`` nodes."""
        starts = np.arange(0, len(self), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
            np.maximum.reduceat(self.hidden, starts),
        )


class TokenSets:
    """A collection of token sets. Tokens that occur in only one set may be omitted.

    Args:
        tokens: The tokens of all sets, concatenated.
        token_counts: Number of entries in ``tokens`` for each set.
        sizes: Full size of each set, including omitted tokens.
    """

    def __init__(self, tokens: np.ndarray, token_counts: np.ndarray, sizes: np.ndarray):
        _, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        is_shared = counts > 1
        shared_mask = is_shared[codes]
        set_ids = parent_indices(token_counts)[shared_mask]
        codes = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
        self.sizes = sizes.astype(np.int64)
        self.leaves = _build_signatures(set_ids, codes, self.sizes)

        # For exact overlaps, each common token gets a dedicated bit. Rare tokens are stored in lists.
        is_common = counts[is_shared] * COMMON_TOKEN_DIVISOR >= len(sizes)
        common_mask = is_common[codes]
        bits = (np.cumsum(is_common) - 1)[codes[common_mask]]
        self._common = _build_bitmaps(set_ids[common_mask], bits, len(sizes))
        self._rare = codes[~common_mask]
        self._rare_counts = np.bincount(set_ids[~common_mask], minlength=len(sizes))
        self._rare_offsets = sizes_to_offsets(self._rare_counts)
        self._vocabulary = len(is_common)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of each pair of sets."""
        overlaps = _popcount(self._common[left] & self._common[right])
        rare_pairs = np.flatnonzero(
            (self._rare_counts[left] > 0) & (self._rare_counts[right] > 0)
        )
        rare_pairs = rare_pairs[np.argsort(left[rare_pairs])]
        group_starts = np.flatnonzero(run_start_mask(left[rare_pairs]))
        in_left_set = np.zeros(self._vocabulary, bool)
        for start, end in pairwise([*group_starts, len(rare_pairs)]):
            pairs = rare_pairs[start:end]
            left_tokens = self._rare_tokens(left[pairs[:1]])
            in_left_set[left_tokens] = True
            hits = in_left_set[self._rare_tokens(right[pairs])]
            in_left_set[left_tokens] = False
            overlaps[pairs] += segment_sums(hits, self._rare_counts[right[pairs]])
        return overlaps

    def _rare_tokens(self, set_ids: np.ndarray) -> np.ndarray:
        return self._rare[
            concat_ranges(self._rare_offsets[set_ids], self._rare_counts[set_ids])
        ]


def find_similar_pairs(
    sets: TokenSets, threshold: Fraction, split: int | None
) -> Iterator[Pairs]:
    """Yield batches of distinct set pairs whose Jaccard similarity is at least ``threshold``.

    If ``split`` is given, only sets before that index are paired with sets at or after it. Pruning
    is most effective when similar sets are adjacent.
    """
    leaves = sets.leaves
    sides = (leaves, leaves) if split is None else (leaves[:split], leaves[split:])
    for left, right in find_candidate_pairs(*sides, threshold):
        right += split or 0
        overlaps = sets.overlaps(left, right)
        is_similar = _meets_threshold(
            threshold, overlaps, sets.sizes[left], sets.sizes[right]
        )
        yield left[is_similar], right[is_similar]


def find_candidate_pairs(
    left_leaves: Level, right_leaves: Level, threshold: Fraction
) -> Iterator[Pairs]:
    """Build a tree over each side's leaves and traverse both to yield candidate pairs.

    The traversal is depth-first and processes node pairs in batches of bounded size.
    """
    levels = [(left_leaves, right_leaves)]
    while max(map(len, levels[-1])) > FAN_OUT:
        levels.append(tuple(level.parents() for level in levels[-1]))
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    batch_size = max(1, WORDS_PER_BATCH // (FAN_OUT**2 * left_leaves.bitmaps.shape[1]))
    stack = [(len(levels) - 1, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        height, left, right = stack.pop()
        left_level, right_level = levels[height]
        left = (FAN_OUT * left[:, None] + left_child).ravel()
        right = (FAN_OUT * right[:, None] + right_child).ravel()
        is_valid = (left < len(left_level)) & (right < len(right_level))
        if left_leaves is right_leaves:
            is_valid &= (left <= right) if height else (left < right)
        left, right = left[is_valid], right[is_valid]

        max_overlap = _popcount(left_level.bitmaps[left] & right_level.bitmaps[right])
        max_overlap += np.minimum(left_level.hidden[left], right_level.hidden[right])
        max_overlap = np.minimum(
            max_overlap,
            np.minimum(left_level.largest[left], right_level.largest[right]),
        )
        sizes = np.maximum(left_level.smallest[left], max_overlap), np.maximum(
            right_level.smallest[right], max_overlap
        )
        is_candidate = _meets_threshold(threshold, max_overlap, *sizes)
        left, right = left[is_candidate], right[is_candidate]
        if height:
            batches = (
                slice(start, start + batch_size)
                for start in range(0, len(left), batch_size)
            )
            stack += [(height - 1, left[batch], right[batch]) for batch in batches]
        else:
            yield left, right


def _meets_threshold(
    threshold: Fraction,
    overlap: np.ndarray,
    left_size: np.ndarray,
    right_size: np.ndarray,
) -> np.ndarray:
    return threshold.denominator * overlap >= threshold.numerator * (
        left_size + right_size - overlap
    )


def _build_signatures(
    set_ids: np.ndarray, codes: np.ndarray, sizes: np.ndarray
) -> Level:
    num_bits = BITS_PER_TOKEN * len(codes) // len(sizes) + 1
    bitmaps = _build_bitmaps(set_ids, codes % num_bits, len(sizes))
    collisions = np.bincount(set_ids, minlength=len(sizes)) - _popcount(bitmaps)
    return Level(bitmaps, sizes, sizes, collisions)


def _build_bitmaps(set_ids: np.ndarray, bits: np.ndarray, num_sets: int) -> np.ndarray:
    flags = np.zeros((num_sets, 64 * (bits.max(initial=0) // 64 + 1)), bool)
    flags[set_ids, bits] = True
    return np.packbits(flags, axis=1).view(np.uint64)


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
