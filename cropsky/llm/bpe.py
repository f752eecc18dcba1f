"""Byte-level BPE encoding and decoding with a pretrained rank table.

Merges run as a fold over Spark's higher-order functions. Because those are interpreted, the corpus
words are counted first and the most frequent are pre-encoded into a size-limited lookup table, the
lexicon. Texts are then encoded within their partitions: most words are found in the lexicon, and
the rest go through the same fold. Neither texts nor tokens are shuffled.
"""

import base64
import heapq
import os
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, compress
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, log2, octet_length, when

from cropsky.llm.arrays import sizes_to_offsets, segment_sums
from cropsky.llm.bpe_expressions import concatenate_pieces, merge_parts
from cropsky.llm.bpe_words import split_by_pattern
from cropsky.llm.texts import annotate_texts, flat_map_texts, hash_strings
from cropsky.workspace import materialize

RANK_FILE = "byte_bpe_50k.tiktoken"
# The fold is quadratic in word length, so longer words use a heap-based merge instead.
MAX_FOLD_WORD_BYTES = 256
LEXICON_ENTRY_BYTES = 8
TOKEN_LIST_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to merge rank, which is also the token id."""

    ranks: Mapping[bytes, int]

    def __post_init__(self):
        if sorted(self.ranks.values()) != list(range(len(self.ranks))):
            raise ValueError("the ranks must count from 0 without gaps")
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("every single byte must be a token")

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a file with one Base64 token and rank per line, by default from ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
        lines = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def prepare(self, words: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each word's token ids and a mask of the words whose bytes still need merging."""
        ranks = self.ranks
        word_bytes = words.cast(pa.binary()).to_pylist()
        lengths = pc.binary_length(words).to_numpy()
        is_token = np.array([word in ranks for word in word_bytes], bool)
        is_merged = is_token | (lengths > MAX_FOLD_WORD_BYTES)
        merged_ids = [
            [ranks[word]] if word in ranks else _merge_long_word(word, ranks)
            for word in compress(word_bytes, is_merged)
        ]
        byte_to_id = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        byte_ids = byte_to_id[np.frombuffer(b"".join(word_bytes), np.uint8)]
        unmerged_ids = pa.ListArray.from_arrays(sizes_to_offsets(lengths), byte_ids)
        indices = np.arange(len(word_bytes))
        indices[is_merged] = len(word_bytes) + np.arange(len(merged_ids))
        ids = pa.concat_arrays(
            [unmerged_ids, pa.array(merged_ids, TOKEN_LIST_TYPE)]
        ).take(indices)
        return ids, ~is_merged


class Lexicon:
    """A ``text, hash, ids`` lookup table of pre-encoded words, indexed lazily in each task."""

    def __init__(self, table: pa.Table):
        self._table = table

    @cached_property
    def _indexed(self) -> tuple[pd.Index, pa.Array, pa.ListArray]:
        deduplicated = self._table.filter(
            ~pd.Index(self._table["hash"].to_numpy()).duplicated()
        )
        words, hashes, ids = (
            column.combine_chunks() for column in deduplicated.columns
        )
        return pd.Index(hashes.to_numpy()), words, ids.cast(TOKEN_LIST_TYPE)

    def find(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words found in the lexicon, and the token ids of those words."""
        hash_index, lexicon_words, ids = self._indexed
        indices = hash_index.get_indexer(hash_strings(words))
        is_match = pc.equal(
            lexicon_words.take(pa.array(indices, mask=indices < 0)), words
        )
        is_known = is_match.fill_null(False).to_numpy(zero_copy_only=False)
        return is_known, ids.take(indices[is_known])


def encode(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_bytes: int = 16 << 20
) -> DataFrame:
    """Add ``token_ids`` to every row, including duplicates. Special tokens are treated as text.

    Texts and words are never truncated, and ties between merges go to the leftmost pair. A null or
    empty text produces no tokens, and empty input gives empty output. An existing ``token_ids``
    column is overwritten.

    Args:
        docs: Documents to encode.
        vocabulary: The BPE vocabulary.
        lexicon_bytes: Size limit for the lexicon sent to every task. Does not affect the output.
    """
    lexicon = _build_lexicon(docs, vocabulary, lexicon_bytes)
    parts_df = annotate_texts(
        docs, partial(_lookup_words, vocabulary, lexicon), "token_ids array<array<int>>"
    )
    return merge_parts(parts_df, "token_ids", vocabulary.ranks)


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. A partial sequence may end in the middle of a UTF-8 character."""
    return concatenate_pieces(
        token_ids, sorted(vocabulary.ranks, key=vocabulary.ranks.get)
    )


def _build_lexicon(docs: DataFrame, vocabulary: Vocabulary, max_bytes: int) -> Lexicon:
    def count_words(texts: pa.Array) -> list[np.ndarray | pa.Array]:
        words = split_by_pattern(texts)
        return [words.vocabulary, words.counts]

    def prepare_words(words: pa.Array) -> list[np.ndarray | pa.Array]:
        return [hash_strings(words), *vocabulary.prepare(words)]

    # Bucket counts on a log2 scale in steps of 0.25, which gives at most 256 frequency buckets.
    words_df = materialize(
        flat_map_texts(docs, count_words, "text string, count long")
        .where(octet_length("text") <= MAX_FOLD_WORD_BYTES)
        .groupBy("text")
        .agg(floor(4 * log2(F.sum("count"))).alias("frequency"))
    )
    size = F.sum(octet_length("text") + LEXICON_ENTRY_BYTES)
    bucket_sizes = dict(
        sorted(words_df.groupBy("frequency").agg(size).collect(), reverse=True)
    )
    cumulative_sizes = zip(bucket_sizes, accumulate(bucket_sizes.values()), strict=True)
    top_buckets = [bucket for bucket, total in cumulative_sizes if total <= max_bytes]

    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    frequent_df = words_df.where(col("frequency").isin(top_buckets)).repartition(
        num_partitions
    )
    ids_df = annotate_texts(
        frequent_df, prepare_words, "hash long, ids array<int>, unmerged boolean"
    )
    parts = when(col("unmerged"), array(array(), "ids")).otherwise(array("ids"))
    parts_df = ids_df.select("text", "hash", parts.alias("ids"))
    return Lexicon(merge_parts(parts_df, "ids", vocabulary.ranks).toArrow())


def _lookup_words(
    vocabulary: Vocabulary, lexicon: Lexicon, texts: pa.Array
) -> list[pa.Array]:
    """Split each text into parts: final ids at even indices, one unmerged word at each odd index."""
    words = split_by_pattern(texts)
    is_known, known_ids = lexicon.find(words.vocabulary)
    known = np.flatnonzero(is_known)
    unknown = np.flatnonzero(~is_known)
    is_unmerged = np.zeros(len(is_known), bool)
    unknown_ids, is_unmerged[unknown] = vocabulary.prepare(
        words.vocabulary.take(unknown)
    )
    distinct_ids = pa.concat_arrays([known_ids, unknown_ids])
    ids = distinct_ids.take(np.argsort(np.r_[known, unknown])[words.codes])

    offsets = ids.offsets.to_numpy()
    needs_merge = is_unmerged[words.codes]
    boundaries = np.r_[
        offsets[sizes_to_offsets(words.sizes)],
        offsets[:-1][needs_merge],
        offsets[1:][needs_merge],
    ]
    parts = pa.ListArray.from_arrays(np.sort(boundaries), ids.values)
    return [
        pa.ListArray.from_arrays(
            sizes_to_offsets(2 * segment_sums(needs_merge, words.sizes) + 1), parts
        )
    ]


def _merge_long_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply the same merges as the Spark fold, using a linked list and a heap of candidates."""
    end_of = {start: start + 1 for start in range(len(word))}
    start_of = {end: start for start, end in end_of.items()}
    merge_heap = []

    def push_candidate(boundary: int) -> None:
        if boundary in start_of and boundary in end_of:
            rank = ranks.get(word[start_of[boundary] : end_of[boundary]])
            if rank is not None:
                heapq.heappush(
                    merge_heap, (rank, start_of[boundary], boundary, end_of[boundary])
                )

    for boundary in range(len(word)):
        push_candidate(boundary)
    while merge_heap:
        _, start, boundary, end = heapq.heappop(merge_heap)
        if end_of.get(start) == boundary and end_of[boundary] == end:
            del end_of[boundary], start_of[boundary]
            end_of[start], start_of[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in end_of.items()]
