"""Byte-level BPE as Spark expressions: encode by folding ranked merges, decode by concatenation."""

import base64
import json
import uuid
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    lit,
    shiftleft,
    shiftright,
    size,
    transform,
    when,
    zip_with,
)

from cropsky.llm.arrays import sizes_to_offsets

# The fold's accumulator holds one packed 64-bit cell per token: the token id in the low bits, and
# the rank of its merge with the next token in the high bits.
TOKEN_BITS = 32
TOKEN_MASK = (1 << TOKEN_BITS) - 1
NO_MERGE = 1 << 62
# Most pairs have low ids. Shifting the left id spreads them across buckets to reduce collisions.
LEFT_SHIFT = 8


def merge_parts(df: DataFrame, parts_col: str, ranks: Mapping[bytes, int]) -> DataFrame:
    """Apply BPE merges to the nested array column ``parts_col`` and flatten it to token ids.

    Parts at even indices hold final token ids. Each part at an odd index holds the single-byte
    token ids of one unmerged word.
    """

    def merge_all(rank_map: Column) -> Column:
        def merge_part(part: Column, index: Column) -> Column:
            return when(
                index % 2 == 1, _merge_bytes(part, rank_map, len(ranks))
            ).otherwise(part)

        return transform(parts_col, merge_part)

    # Higher-order functions can only reference a subquery via a column, which the optimizer inlines.
    ranks_col = f"ranks_{uuid.uuid4().hex}"
    with_ranks = df.withColumn(ranks_col, _build_rank_map(df.sparkSession, ranks))
    return with_ranks.withColumn(
        parts_col, flatten(_let(col(ranks_col), merge_all))
    ).drop(ranks_col)


def _merge_bytes(byte_ids: Column, rank_map: Column, vocabulary_size: int) -> Column:
    """Apply BPE merges to one word, padded at both ends with a sentinel id that never merges.

    Each step merges the leftmost pair with the lowest rank, which is also the merged token's id,
    and looks up only the two adjacent pairs affected by the merge.
    """
    sentinel = lit(vocabulary_size)
    mask = _bucket_mask(vocabulary_size)

    def lookup_cell(token: Column, next_token: Column) -> Column:
        bucket = shiftleft(token, LEFT_SHIFT).bitwiseXOR(next_token).bitwiseAND(mask)
        return coalesce(rank_map[bucket][token], token + NO_MERGE)

    def merge_at(cells: Column, position: Column) -> Column:
        merged_id = shiftright(cells[position - 1], TOKEN_BITS).cast("int")
        prev_id = _unpack_token_id(cells[position - 2])
        next_id = _unpack_token_id(cells[position + 1])
        return concat(
            F.slice(cells, 1, position - 2),
            array(lookup_cell(prev_id, merged_id), lookup_cell(merged_id, next_id)),
            F.slice(cells, position + 2, size(cells)),
        )

    def merge_step(cells: Column, _: Column) -> Column:
        position = array_position(cells, array_min(cells)).cast("int")
        merged = _let(position, lambda position: merge_at(cells, position))
        return when(array_min(cells) < NO_MERGE, merged).otherwise(cells)

    def extract_ids(cells: Column) -> Column:
        return transform(F.slice(cells, 2, size(cells) - 2), _unpack_token_id)

    tokens = concat(array(sentinel), byte_ids, array(sentinel))
    next_tokens = concat(byte_ids, array(sentinel, sentinel))
    return aggregate(
        byte_ids, zip_with(tokens, next_tokens, lookup_cell), merge_step, extract_ids
    )


def concatenate_pieces(ids: Column, pieces: Sequence[bytes]) -> Column:
    """Concatenate the pieces indexed by ``ids``. A null array gives null; null ids are skipped."""
    # Pass the pieces as one JSON string, which the optimizer constant-folds into an array literal.
    pieces_json = json.dumps([base64.b64encode(piece).decode() for piece in pieces])
    # Spark only concatenates in linear time for strings. Neither cast validates or alters the bytes.
    lookup_table = from_json(lit(pieces_json), "array<binary>").cast("array<string>")
    return array_join(transform(ids, lambda token: lookup_table[token]), "").cast(
        "binary"
    )


def _unpack_token_id(cell: Column) -> Column:
    return cell.bitwiseAND(TOKEN_MASK).cast("int")


def _bucket_mask(vocabulary_size: int) -> int:
    """Return a mask covering all id bits, so a bucket and left token uniquely identify a pair."""
    return (1 << vocabulary_size.bit_length()) - 1


def _build_rank_map(spark: SparkSession, ranks: Mapping[bytes, int]) -> Column:
    """Build a constant lookup where ``[bucket][left]`` is the packed cell for a mergeable pair.

    Spark map lookups are linear scans, so the pairs are hash-bucketed into many small maps. These
    enter the plan as a scalar subquery over a one-row table. As an inline literal, they would be
    copied into every plan description, costing hundreds of megabytes.
    """
    merges = (
        (ranks[piece[:split]], ranks[piece[split:]], rank)
        for piece, rank in ranks.items()
        for split in range(1, len(piece))
        if piece[:split] in ranks and piece[split:] in ranks
    )
    left, right, merged = np.fromiter(merges, (np.int64, 3)).T
    mask = _bucket_mask(len(ranks))
    buckets = (left << LEFT_SHIFT ^ right) & mask
    cells = merged << TOKEN_BITS | left
    order = np.lexsort((merged, buckets))
    sizes = np.bincount(buckets, minlength=mask + 1)
    maps = pa.MapArray.from_arrays(
        sizes_to_offsets(sizes), left[order].astype(np.int32), cells[order]
    )
    rank_table = pa.table({"ranks": pa.ListArray.from_arrays([0, len(maps)], maps)})
    return spark.createDataFrame(rank_table).scalar()


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` using a let-binding, so ``value`` appears only once in the plan."""
    return transform(array(value), body)[0]
