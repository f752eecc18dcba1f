"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby 1996).

A text is tokenised into its words plus an end-of-text token, which also serves as the context of
the first word. The root is the add-one smoothed unigram distribution. Deeper contexts are built
level by level from the corpus's frequent n-grams, and are retained only if their next-token
distribution diverges from that of their suffix. Each token is scored in its longest retained context.

The minimum count for a frequent n-gram is fixed, so the tree grows with the corpus and is stored as
a DataFrame. A text's score is a sum of one term per n-gram. Terms for the most common n-grams are
broadcast, and the rest are looked up with a join. Words and n-grams are keyed by 64-bit hashes.

The hashes are several times larger than the text, so they are shuffled in compressed packets, and
only one tree level or one split of the texts being scored is on disk at a time.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from cropsky.llm.arrays import sizes_to_offsets, run_start_mask, splitmix64
from cropsky.llm.packets import (
    PACKET_SCHEMA,
    Columns,
    assign_buckets,
    group_by_bucket,
    concat_batches,
    rebatch,
    pack_columns,
    unpack,
)
from cropsky.llm.texts import (
    TextFunction,
    Words,
    annotate_texts,
    flat_map_texts,
    hash_strings,
    split_words,
)
from cropsky.operators.pieces import estimate_task_count
from cropsky.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_step,
    eager_shuffle_cleanup,
)

DISCOUNT = 0.75
# Limits on task memory and disk usage. These do not affect the scores.
BROADCAST_SEQUENCES = 500_000
SIEVE_BLOCKS = 1 << 21
TOKENS_PER_BUCKET = 1_000_000
SCORING_SPLITS = 3

_SUM_COLUMNS = ("known", "log_counts", "gain")
_SUMS_SCHEMA = "known long, log_counts double, gain double"


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    Attributes:
        sequences: The ``key`` and ``count`` of every word (``is_word``) and every longer n-gram
            that affects a score, with its per-occurrence ``gain`` in log10 probability relative
            to the root.
        depth: Maximum context length, in tokens.
        tokens: Number of training tokens.
        vocabulary: Number of distinct training tokens.
    """

    sequences: DataFrame
    depth: int
    tokens: int
    vocabulary: int


def fit_suffix_tree(
    docs: DataFrame, depth: int = 3, min_count: int = 5, divergence: float = 1.0
) -> SuffixTree:
    """Fit a suffix tree on all texts in full, one pass per level. Null texts count as empty.

    Args:
        docs: Training documents. If empty, every token has probability 1.
        depth: Maximum context length, in tokens.
        min_count: Minimum count for an n-gram to be frequent, regardless of corpus size.
        divergence: A context is retained if its log-likelihood gain exceeds this multiple of the
            Bayesian information criterion (BIC) penalty for its parameters.
    """
    counts = flat_map_texts(docs, _count_words, "key long, count long")
    with eager_shuffle_cleanup(docs.sparkSession):
        words, metrics = materialize_with_metrics(
            counts.groupBy("key").agg(F.sum("count").alias("count")),
            tokens=F.sum("count"),
            vocabulary=F.count("*"),
        )
    spark = docs.sparkSession
    num_tokens = metrics["tokens"] or 0
    vocab_size = metrics["vocabulary"]
    penalty = float(divergence * np.log(num_tokens + 1) / 2)
    bloom_filters = []

    def build_next_level(level: DataFrame) -> DataFrame:
        extensions = _find_frequent_extensions(
            docs, level, bloom_filters, min_count, num_tokens
        )
        return _evaluate_contexts(materialize(extensions), penalty)

    def build_score_terms() -> DataFrame:
        smoothed_probability = (col("count") + 1) / (num_tokens + vocab_size + 1)
        level = words.where(col("count") >= min_count).withColumn(
            "probability", smoothed_probability
        )
        terms = [words.withColumns({"gain": lit(0.0), "is_word": lit(True)})]
        while len(bloom_filters) < depth and (level_size := level.count()):
            bloom_filters.append(_Sieve.of(level, level_size))
            next_level = materialize_step(spark, partial(build_next_level, level))
            level = next_level.dropna(subset="probability")
            terms.append(
                next_level.drop("probability")
                .dropna()
                .withColumn("is_word", lit(False))
            )
        return (
            reduce(DataFrame.unionByName, terms)
            .groupBy("key")
            .agg(
                F.max("count").alias("count"),
                F.sum("gain").alias("gain"),
                F.max("is_word").alias("is_word"),
            )
        )

    sequences = materialize_step(spark, build_score_terms)
    return SuffixTree(sequences, len(bloom_filters), num_tokens, vocab_size)


def score_texts(
    docs: DataFrame, tree: SuffixTree, broadcast_sequences: int = BROADCAST_SEQUENCES
) -> DataFrame:
    """Score each text in full and return one row per input row, including duplicates.

    A null or empty text is scored as a single end-of-text token. Null ids pass through, other
    columns are ignored, and empty input gives an empty result. At most ``broadcast_sequences``
    n-grams are broadcast; the rest are looked up with a join.

    Returns:
        ``doc_id``; ``n_tokens``; ``n_known``, the number of tokens seen in training; ``base_score``,
        the log10 probability under the root alone; ``score``, the same under the full tree.
    """
    spark = docs.sparkSession
    word_count = col("is_word").cast("long") * col("count")
    columns = ("key", word_count.alias("word_count"), "gain")
    count_cutoff, num_rare = _rare_counts(tree.sequences, broadcast_sequences)
    common = (
        tree.sequences.where(col("count") > count_cutoff).select(*columns).toArrow()
    )
    rare = tree.sequences.where(col("count") <= count_cutoff).select(*columns)
    keys, *values = (column.to_numpy() for column in common.columns)
    bloom_filter = _Sieve.of(rare, num_rare)
    model = spark.sparkContext.broadcast(
        (pd.Index(keys), _compute_score_terms(*values), bloom_filter.blocks)
    )
    score_fn = partial(_score_batch, model, tree.depth)
    # A saturated Bloom filter sends every level's n-grams to the join, so splits must be smaller.
    num_splits = round(SCORING_SPLITS * (1 + tree.depth * bloom_filter.leak))
    num_splits = min(num_splits, num_rare // BROADCAST_SEQUENCES + 1)
    split_id = pmod(xxhash64("doc_id"), lit(num_splits))
    steps = (
        partial(_score_split, docs.where(split_id == i), tree, score_fn, rare, num_rare)
        for i in range(num_splits)
    )
    scored_splits = [materialize_step(spark, step) for step in steps]
    model.unpersist()
    return reduce(DataFrame.unionByName, scored_splits)


def _score_split(
    docs: DataFrame, tree: SuffixTree, score: TextFunction, rare: DataFrame, size: int
) -> DataFrame:
    """Compute map-side partial scores with ``score``, then join in ``rare`` (``size`` rows)."""
    schema = f"n_tokens long, {_SUMS_SCHEMA}, rare binary"
    partial_scores, metrics = materialize_with_metrics(
        annotate_texts(docs.select("doc_id", "text"), score, schema)
        .drop("text")
        .withColumn("row", monotonically_increasing_id()),
        key_bytes=F.sum(octet_length("rare")),
    )
    num_keys = (metrics["key_bytes"] or 0) // 8
    num_buckets = estimate_task_count(
        docs.sparkSession, max(size, num_keys), TOKENS_PER_BUCKET
    )
    rare_sums = _sum_rare_terms(partial_scores.select("row", "rare"), rare, num_buckets)

    def total(name: str) -> Column:
        return col(name) + coalesce(f"rare_{name}", lit(0))

    normaliser = tree.tokens + tree.vocabulary + 1
    base_score = total("log_counts") - col("n_tokens") * log10(lit(normaliser))
    return partial_scores.join(rare_sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        total("known").alias("n_known"),
        base_score.alias("base_score"),
        (base_score + total("gain")).alias("score"),
    )


@dataclass(frozen=True)
class _Sieve:
    """A blocked Bloom filter that sets two bits in one block per key.

    There are no false negatives, and the false positive rate rises as the filter fills. False
    positives only cost time, since the source table is joined afterwards.
    """

    blocks: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, rows: int) -> "_Sieve":
        blocks = np.zeros(min(rows // 2 + 1, SIEVE_BLOCKS), np.int64)
        block = shiftright(shiftrightunsigned("key", 32) * len(blocks), 32).alias(
            "block"
        )
        bits = expr(
            "shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63))"
        )
        block_bits = df.groupBy(block).agg(bit_or(bits).alias("bits")).toArrow()
        blocks[block_bits["block"].to_numpy()] = block_bits["bits"].to_numpy()
        return cls(blocks)

    @property
    def leak(self) -> float:
        """The estimated false positive rate."""
        return float(np.bitwise_count(self.blocks.view(np.uint64)).mean() / 64) ** 2

    def passes(self, keys: np.ndarray) -> np.ndarray:
        bits = 1 << (keys & 63) | 1 << (keys >> 6 & 63)
        return self.blocks[assign_buckets(keys, len(self.blocks))] & bits == bits


def _tokenise(texts: pa.Array) -> Words:
    """Split each text into words and append the end-of-text token (the empty string)."""
    words = split_words(texts)
    codes = np.insert(words.codes, np.cumsum(words.sizes), len(words.vocabulary))
    end_token = pa.array([""], words.vocabulary.type)
    return Words(
        words.sizes + 1, codes, pa.concat_arrays([words.vocabulary, end_token])
    )


def _count_words(texts: pa.Array) -> list[np.ndarray]:
    tokens = _tokenise(texts)
    return [hash_strings(tokens.vocabulary), tokens.counts]


def _sequence_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Hash each n-gram from the keys of its context (last word dropped) and suffix (first dropped)."""
    return splitmix64(splitmix64(contexts) + suffixes)


class _TreeTraversal:
    """Vectorised level-by-level tree traversal for all tokens in a batch of texts.

    Attributes:
        places: Token positions at which the n-grams of the current level end.
        keys: Keys of those n-grams.
    """

    def __init__(self, texts: pa.Array):
        self.tokens = _tokenise(texts)
        hashes = hash_strings(self.tokens.vocabulary)
        self.places, self.keys = (
            np.arange(len(self.tokens.codes)),
            hashes[self.tokens.codes],
        )
        self._is_first = np.zeros(len(self.keys), bool)
        self._is_first[sizes_to_offsets(self.tokens.sizes)[:-1]] = True
        self._length = 1

    def descend(
        self, bloom_filter: _Sieve | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance to the (n+1)-grams whose context and suffix pass the filter; return both keys."""
        mask = (
            np.ones(len(self.keys), bool)
            if bloom_filter is None
            else bloom_filter.passes(self.keys)
        )
        mask &= np.roll(mask, 1)
        # A first word's context is another text's end-of-text token and must not extend past it.
        if self._length > 1:
            mask &= (np.roll(self.places, 1) == self.places - 1) & ~self._is_first[
                self.places
            ]
        contexts = np.roll(self.keys, 1)[mask]
        suffixes = self.keys[mask]
        self.places, self.keys = self.places[mask], _sequence_keys(contexts, suffixes)
        self._length += 1
        return contexts, suffixes


def _candidate_extensions(sieves: Sequence[_Sieve], texts: pa.Array) -> Columns:
    """Return the key, context and suffix of each occurrence of a potentially frequent n-gram."""
    traversal = _TreeTraversal(texts)
    for bloom_filter in sieves:
        contexts, suffixes = traversal.descend(bloom_filter)
    return traversal.keys, contexts, suffixes


def _find_frequent_extensions(
    docs: DataFrame,
    level: DataFrame,
    sieves: Sequence[_Sieve],
    min_count: int,
    tokens: int,
) -> DataFrame:
    """Return the next level's n-grams with their context count and suffix probability (``expected``).

    For the shuffle, the most common contexts and suffixes are dictionary-encoded as their 1-based
    frequency rank. All others are encoded as 0 plus their full key.
    """
    count_cutoff, _ = _rare_counts(level, BROADCAST_SEQUENCES)
    common = level.where(col("count") > count_cutoff).select("key", "count").toArrow()
    ranked_keys = common.sort_by([("count", "descending")])["key"].to_numpy()
    num_buckets = tokens // TOKENS_PER_BUCKET + 1

    def combine_counts(occurrences: Iterator[Columns]) -> Iterator[Sequence]:
        index = pd.Index(ranked_keys)

        def encode_packet(part_keys: np.ndarray, counts: np.ndarray) -> bytes:
            ranks = index.get_indexer(part_keys) + 1
            return pack_columns(ranks, part_keys[ranks == 0], counts)

        for keys, *parts in rebatch(occurrences):
            order = np.argsort(keys)
            starts = np.flatnonzero(run_start_mask(keys[order]))
            unique_indices, counts = order[starts], np.diff(starts, append=len(keys))
            pairs = np.stack([part[unique_indices] for part in parts])
            bucket_ids, bucket_indices = group_by_bucket(
                keys[unique_indices], num_buckets
            )
            packets = [
                encode_packet(pairs[:, indices].ravel(), counts[indices])
                for indices in bucket_indices
            ]
            yield bucket_ids, pa.array(packets)

    def decode_packet(packet: pa.Scalar) -> Columns:
        parts, unranked_keys, counts = unpack(packet.as_py())
        has_rank = parts > 0
        parts[has_rank] = ranked_keys[parts[has_rank] - 1]
        parts[~has_rank] = unranked_keys
        return *parts.reshape(2, -1), counts

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        names = ["context", "suffix", "count"]
        rows = pa.table(concat_batches(map(decode_packet, bucket["packet"])), names)
        totals = rows.group_by(names[:2], use_threads=False).aggregate(
            [("count", "sum")]
        )
        totals = totals.rename_columns({"count_sum": "count"})
        totals = totals.filter(pc.greater_equal(totals["count"], min_count))
        keys = _sequence_keys(totals["context"].to_numpy(), totals["suffix"].to_numpy())
        return totals.append_column("key", pa.array(keys))

    contexts = level.select(
        col("key").alias("context"), col("count").alias("context_count")
    )
    suffixes = level.select(
        col("key").alias("suffix"), col("probability").alias("expected")
    )
    return (
        flat_map_texts(
            docs,
            partial(_candidate_extensions, tuple(sieves)),
            PACKET_SCHEMA,
            combine_counts,
        )
        .groupBy("bucket")
        .applyInArrow(
            aggregate_bucket, "context long, suffix long, count long, key long"
        )
        .join(contexts, "context")
        .join(suffixes, "suffix")
        .drop("suffix")
    )


def _evaluate_contexts(extensions: DataFrame, penalty: float) -> DataFrame:
    """Select the contexts to retain and compute the probabilities of their frequent extensions.

    A context's test statistic is its count times the Kullback-Leibler divergence from its suffix's
    distribution, with all other next words pooled into one category. A retained context applies
    absolute discounting and backs off to its suffix with the remaining probability mass.

    Returns:
        The extensions with the ``probability`` of their last word, and the retained contexts with
        a null probability. A retained context's ``gain`` is its log backoff weight, which applies
        to every next token. The gain of its extensions is the remaining correction needed to reach
        their probability. Other extensions have a null gain.
    """
    count = col("count")
    context_count = col("context_count")
    expected = col("expected")
    context_stats = extensions.groupBy("context", "context_count").agg(
        F.count("*").alias("followers"),
        F.sum(count).alias("count"),
        F.sum(expected).alias("expected"),
        F.sum(count * log(count / context_count / expected)).alias("evidence"),
    )
    other_observed, other_expected = (
        greatest(1 - mass, lit(1e-15)) for mass in (count / context_count, expected)
    )
    log_likelihood_ratio = col("evidence") + context_count * other_observed * log(
        other_observed / other_expected
    )
    backoff_weight = (
        context_count - count + DISCOUNT * col("followers")
    ) / context_count
    retained = materialize(
        context_stats.where(log_likelihood_ratio > penalty * col("followers")).select(
            "context", "context_count", backoff_weight.alias("backoff")
        )
    )
    backoff_probability = col("backoff") * expected
    probability = (count - DISCOUNT) / context_count + backoff_probability
    level = extensions.join(retained.drop("context_count"), "context", "left").select(
        "key",
        "count",
        coalesce(probability, expected).alias("probability"),
        log10(probability / backoff_probability).alias("gain"),
    )
    return level.union(
        retained.select("context", "context_count", lit(None), log10("backoff"))
    )


def _rare_counts(sequences: DataFrame, max_common: int) -> tuple[int, int]:
    """Return the lowest count that at most ``max_common`` n-grams exceed, and how many do not."""
    # Safe to collect: there are fewer distinct counts than the square root of twice their sum.
    histogram = sorted(sequences.groupBy("count").agg(F.count("*")).collect())
    while histogram and histogram[-1][1] <= max_common:
        max_common -= histogram.pop()[1]
    return histogram[-1][0] if histogram else 0, sum(size for _, size in histogram)


def _compute_score_terms(word_counts: np.ndarray, gains: np.ndarray) -> Columns:
    """Return each n-gram's contribution to a text's sums. Only unigrams have a non-zero word count."""
    return np.sign(word_counts), np.log10(word_counts + 1), gains


def _score_batch(
    model: Broadcast, depth: int, texts: pa.Array
) -> list[np.ndarray | pa.Array]:
    """Return each text's token count, sums of broadcast terms, and keys left for the join."""
    common_index, terms, bloom_blocks = model.value
    traversal = _TreeTraversal(texts)
    token_text_ids = traversal.tokens.owners
    pending_lookups = []
    sums = [np.zeros(len(texts), values.dtype) for values in terms]
    for level in range(depth + 1):
        if level:
            traversal.descend()
        text_ids = token_text_ids[traversal.places]
        positions = common_index.get_indexer(traversal.keys)
        hits = np.flatnonzero(positions >= 0)
        for total, values in zip(sums, terms, strict=True):
            np.add.at(total, text_ids[hits], values[positions[hits]])
        misses = np.flatnonzero(positions < 0)
        rare_candidates = misses[_Sieve(bloom_blocks).passes(traversal.keys[misses])]
        pending_lookups.append(
            (text_ids[rare_candidates], traversal.keys[rare_candidates])
        )
    text_ids, keys = concat_batches(pending_lookups)
    ends = np.cumsum(np.bincount(text_ids, minlength=len(texts)))
    keys_per_text = np.split(keys[np.argsort(text_ids, kind="stable")], ends[:-1])
    return [
        traversal.tokens.sizes,
        *sums,
        pa.array([text_keys.tobytes() for text_keys in keys_per_text]),
    ]


def _sum_rare_terms(texts: DataFrame, terms: DataFrame, num_buckets: int) -> DataFrame:
    """Sum the score terms of each text's ``rare`` keys, grouped by ``row``.

    This is a shuffle hash join: each task indexes one bucket's terms and probes it with batches of
    keys. With many buckets there is nearly one partial sum per key, so the partial sums are also
    shuffled in packets.
    """

    def pack_by_bucket(hashes: np.ndarray, columns: Columns) -> pa.RecordBatch:
        bucket_ids, bucket_indices = group_by_bucket(hashes, num_buckets)
        packets = [
            pack_columns(*(column[indices] for column in columns))
            for indices in bucket_indices
        ]
        return pa.record_batch([bucket_ids, pa.array(packets)], ["bucket", "packet"])

    def explode_keys(batch: pa.RecordBatch) -> Columns:
        keys = np.frombuffer(b"".join(batch["rare"].to_pylist()), np.int64)
        sizes = pc.binary_length(batch["rare"]).to_numpy() // 8
        return keys, np.repeat(batch["row"].to_numpy(), sizes)

    def pack_join_side(
        is_probe: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            explode_keys(batch) if is_probe else [*map(np.array, batch.columns)]
            for batch in batches
        )
        return (pack_by_bucket(columns[0], columns) for columns in rebatch(parts))

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        index = None
        for is_probe, group in groupby(rows, itemgetter("asks")):
            parts = (unpack(row["packet"]) for row in group)
            if not is_probe:
                keys, word_counts, gains = concat_batches(parts)
                index, values = pd.Index(keys), _compute_score_terms(
                    word_counts, gains.view(np.float64)
                )
            elif index is not None:
                for keys, row_ids in rebatch(parts):
                    positions = index.get_indexer(keys)
                    row_ids, positions = (
                        row_ids[positions >= 0],
                        positions[positions >= 0],
                    )
                    starts = np.flatnonzero(run_start_mask(row_ids))
                    sums = (
                        np.add.reduceat(column[positions], starts) for column in values
                    )
                    yield row_ids[starts], *sums

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack_by_bucket(splitmix64(sums[0]), sums)
            for sums in rebatch(compute_partial_sums(batches))
        )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        row_ids, known, *log_sums = concat_batches(
            map(unpack, bucket["packet"].to_pylist())
        )
        sums = pa.table(
            [row_ids, known, *(log_sum.view(np.float64) for log_sum in log_sums)],
            ["row", *_SUM_COLUMNS],
        )
        totals = sums.group_by("row", use_threads=False).aggregate(
            [(n, "sum") for n in _SUM_COLUMNS]
        )
        return totals.rename_columns({f"{name}_sum": name for name in _SUM_COLUMNS})

    build_side, probe_side = (
        side.mapInArrow(partial(pack_join_side, is_probe), PACKET_SCHEMA).withColumn(
            "asks", lit(is_probe)
        )
        for side, is_probe in ((terms, False), (texts, True))
    )
    return (
        build_side.union(probe_side)
        .repartitionById(num_buckets, "bucket")
        .sortWithinPartitions("asks")
        .mapInArrow(join_partition, PACKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(aggregate_bucket, f"row long, {_SUMS_SCHEMA}")
        .withColumnsRenamed({name: f"rare_{name}" for name in _SUM_COLUMNS})
    )
