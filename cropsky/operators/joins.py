"""Join helpers for large inputs and skewed keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    equal_null,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cropsky.workspace import get_shuffle_partitions

BROADCAST_BYTES = 128 << 20
KEY_BUCKETS = 1 << 16
HOT_KEY_ROWS = 10_000
HOT_KEY_FACTOR = 4
PIECES_PER_TASK = 4


def estimate_row_bytes(string_cols: Sequence[str]) -> Column:
    """Estimate the in-memory size of a row with these string columns and a few numeric ones."""
    return octet_length(concat_ws("", *string_cols)) + 80


def fits_broadcast(size_bytes: int) -> bool:
    """Return whether a table of this measured size is small enough to broadcast."""
    return size_bytes <= BROADCAST_BYTES


def with_join_hint(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if the measured size of ``rows`` allows, otherwise a sort-merge join.

    The merge hint is required: Spark estimates the size of exploded rows from their source, and
    would otherwise broadcast them regardless of their actual size.
    """
    return broadcast(rows) if fits_broadcast(size_bytes) else rows.hint("merge")


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str | Column], min_rows: int | None = None
) -> Column | None:
    """Return a predicate matching keys with too many rows for one task, or ``None`` if none exist.

    Rows are counted per hash bucket of the key, so the pass shuffles very little data and collects
    at most ``KEY_BUCKETS`` counts. The few non-hot keys that share a hot bucket also match.
    A hot key must have more than ``min_rows`` rows, which defaults to ``HOT_KEY_ROWS``.
    """
    min_rows = HOT_KEY_ROWS if min_rows is None else min_rows
    bucket = pmod(xxhash64(*keys), KEY_BUCKETS)
    bucket_counts = rows.groupBy(bucket).count()
    large_buckets = dict(bucket_counts.filter(col("count") > min_rows).collect())
    threshold = min_rows + HOT_KEY_FACTOR * sum(large_buckets.values()) / KEY_BUCKETS
    hot_buckets = [
        bucket_id for bucket_id, size in large_buckets.items() if size > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets per hot key, enough to hash evenly across partitions."""
    return PIECES_PER_TASK * get_shuffle_partitions(spark)


def add_salt(
    skewed_df: DataFrame, replicated_df: DataFrame, hot: Column, salt_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` join key to both sides such that each matching pair still joins exactly once.

    Where ``hot`` is true, rows of ``skewed_df`` are hashed into salt buckets by ``salt_by``, and
    rows of ``replicated_df`` are replicated to every bucket.
    """
    num_salts = (
        when(hot, get_salt_bucket_count(skewed_df.sparkSession))
        .otherwise(1)
        .cast("long")
    )
    return (
        skewed_df.withColumn("salt", pmod(xxhash64(*salt_by), num_salts)),
        replicated_df.withColumn("salt", explode(sequence(lit(0), num_salts - 1))),
    )


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which has one row per key, using null-safe key equality.

    Rows with hot keys are salted by their unique ``row_id`` to spread them across all shuffle
    partitions. Only the lookup rows for those keys are replicated.
    """
    is_hot = find_hot_keys(rows, keys)
    if is_hot is not None:
        rows, lookup = add_salt(rows, lookup, is_hot, [row_id])
        keys = [*keys, "salt"]
    key_aliases = {name: f"lookup_{name}" for name in keys}
    join_condition = reduce(
        operator.and_, (equal_null(name, alias) for name, alias in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        "salt", *key_aliases.values()
    )
