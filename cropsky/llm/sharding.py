"""Split rows into contiguous, size-balanced shards using a global prefix sum and no Python UDFs."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
)

from cropsky.workspace import materialize

RECORD_HEADER_BYTES = 8


def record_bytes() -> Column:
    """Return the record size: the UTF-8 byte length of ``text`` (0 if null) plus the header."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_HEADER_BYTES


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within it, both 0-based and following ``order_by``.

    Rows are range-partitioned. A row's global offset is the total of the preceding partitions plus
    a running sum within its own. Each row is assigned to the shard containing its midpoint byte, so
    a shard deviates from the target size by at most the size of the largest row.

    Null keys sort first. Tied and duplicate rows each get a slot, in arbitrary relative order, and
    may span partitions and shards. A size that is null or below 1 is treated as 1. With few or very
    large rows some shards stay empty, and empty input gives an empty result. Existing ``shard`` or
    ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    # Materialize before and after the shuffle, so that neither the tie-breaker nor the sampled
    # range boundaries can change when a task is retried.
    keyed = materialize(
        df.select(
            struct("*").dropFields("shard", "slot").alias("row"),
            struct(*order_by).alias("key"),
            monotonically_increasing_id().alias("tie"),
            greatest(size.cast("long"), lit(1)).alias("bytes"),
        )
    )
    partitioned = materialize(
        keyed.repartitionByRange("key", "tie").withColumn("range", spark_partition_id())
    )

    running_window = (
        Window.partitionBy("range")
        .orderBy("key", "tie")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Use decimal arithmetic so that the product stays exact beyond 64 bits.
    midpoint = (
        col("earlier_bytes")
        + F.sum("bytes").over(running_window)
        - col("bytes") * Decimal("0.5")
    )
    shard = call_function("div", midpoint * num_shards, col("all_bytes"))
    assigned = partitioned.join(
        broadcast(_compute_range_offsets(partitioned)), "range"
    ).select(
        "row",
        shard.cast("int").alias("shard"),
        (col("earlier_rows") + count("*").over(running_window)).alias("place"),
    )
    shard_starts = assigned.groupBy("shard").agg(F.min("place").alias("first_place"))
    return assigned.join(broadcast(shard_starts), "shard").select(
        "row.*", "shard", (col("place") - col("first_place")).alias("slot")
    )


def write_shards(docs: DataFrame, output_dir: str, num_shards: int) -> None:
    """Write the documents to a new directory as one Parquet file per shard, sorted by slot."""
    assigned = assign_shards(docs, num_shards, record_bytes())
    by_shard = assigned.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    by_shard.write.partitionBy("shard").parquet(output_dir)


def _compute_range_offsets(partitioned: DataFrame) -> DataFrame:
    """Return each range's byte and row offsets, with at most one row per shuffle partition."""
    totals = partitioned.groupBy("range").agg(
        F.sum("bytes").alias("bytes"), count("*").alias("rows")
    )
    running_window = Window.orderBy("range")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return totals.select(
        "range",
        (F.sum("bytes").over(running_window) - col("bytes")).alias("earlier_bytes"),
        (F.sum("rows").over(running_window) - col("rows")).alias("earlier_rows"),
        F.sum("bytes").over(full_window).alias("all_bytes"),
    )
