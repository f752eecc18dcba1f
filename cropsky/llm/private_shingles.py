"""Count each text's private shingles: those that occur in no text with a different shingle set.

This requires shuffling every shingle in the corpus. To reduce shuffle size, shingles are packed
into one row per text batch and bucket, and their hashes are truncated to 32 bits within a bucket.
The resulting hash collisions can only lower a count.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from cropsky.llm.arrays import parent_indices, run_start_mask
from cropsky.llm.shingles import build_shingle_sets
from cropsky.llm.texts import flat_map_texts

POSTINGS_PER_BUCKET = 2_000_000
BUCKETS_PER_CORE = 4


def count_private_shingles(
    docs: DataFrame, words: int, total_shingles: int
) -> DataFrame:
    """Return a lower bound on the number of ``private`` shingles for each set's ``digest``.

    Args:
        docs: The input documents.
        words: The number of words per shingle.
        total_shingles: The total size of the distinct shingle sets, used to size the buckets.
    """
    cores = docs.sparkSession.sparkContext.defaultParallelism
    buckets = max(total_shingles // POSTINGS_PER_BUCKET + 1, BUCKETS_PER_CORE * cores)
    schema = "bucket long, digests binary, numbers binary"
    return (
        flat_map_texts(docs, partial(_partition_postings, words, buckets), schema)
        .groupBy("bucket")
        .applyInArrow(lambda postings: _count_in_bucket(postings, buckets), schema)
        .groupBy("bucket")
        .applyInArrow(_sum_private_counts, "digest long, private long")
    )


def _partition_postings(words: int, buckets: int, texts: pa.Array) -> list[pa.Array]:
    """Bucket the postings, keeping at most two per shingle: enough to prove that it is shared."""
    sets = build_shingle_sets(texts, words)
    digests = sets.digests
    set_indices = parent_indices(sets.sizes)
    in_first_copy = ~pd.Index(digests).duplicated()[set_indices]
    hashes = sets.hashes[in_first_copy]
    set_indices = set_indices[in_first_copy]
    is_redundant = pd.Index(hashes).duplicated()
    is_redundant[is_redundant] = pd.Index(hashes[is_redundant]).duplicated()
    hashes = hashes[~is_redundant]
    set_indices = set_indices[~is_redundant]
    return _pack_buckets(hashes, buckets, digests[set_indices], hashes)


def _count_in_bucket(packed: pa.Table, buckets: int) -> pa.Table:
    postings, digests = pd.factorize(_unpack(packed["digests"], np.int64))
    postings |= _unpack(packed["numbers"], np.uint32).astype(np.int64) << 32
    postings.sort()
    postings = postings[run_start_mask(postings)]
    is_run_start = run_start_mask(postings >> 32)
    is_private = is_run_start & np.append(is_run_start[1:], True)
    counts = np.bincount(postings[is_private].astype(np.int32), minlength=len(digests))
    digests = digests[counts > 0]
    counts = counts[counts > 0]
    return pa.table(
        _pack_buckets(digests, buckets, digests, counts), packed.column_names
    )


def _sum_private_counts(packed: pa.Table) -> pa.Table:
    set_indices, digests = pd.factorize(_unpack(packed["digests"], np.int64))
    counts = np.bincount(set_indices, _unpack(packed["numbers"], np.uint32))
    return pa.table({"digest": digests, "private": counts.astype(np.int64)})


def _pack_buckets(
    keys: np.ndarray, num_buckets: int, digests: np.ndarray, values: np.ndarray
) -> list[pa.Array]:
    """Partition (digest, 32-bit value) pairs into buckets by the high bits of their keys."""
    bucket_ids = ((keys >> 32).astype(np.uint32) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    columns = (
        pa.array(
            [part.tobytes() for part in np.split(column[order], starts)[1:]],
            pa.binary(),
        )
        for column in (digests, values.astype(np.uint32))
    )
    return [pa.array(bucket_ids[order[starts]], pa.int64()), *columns]


def _unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(part.as_buffer(), dtype) for part in column])
