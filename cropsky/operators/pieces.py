"""Repartition a table into partitions with a bounded row count, one per task.

A fact row takes a few bytes in Parquet, about 30 in a row-based shuffle and over 100 in a sort or
aggregation, so tasks sized by bytes run out of memory. These operators count the rows first, derive
the partition count from the result, and shuffle the rows as compressed batches.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import floor, lit, pmod, split, xxhash64

from cropsky.workspace import register_pickle_by_value

ROWS_PER_PIECE = 1_000_000
ROWS_PER_BATCH = 500_000
MIN_ROWS_PER_TASK = 50_000
SAMPLES_PER_PARTITION = 100
PERIOD_BUCKETS = 256

TableFunction = Callable[[pa.Table], pa.Table]


def estimate_task_count(
    spark: SparkSession, rows: int, rows_per_task: int | None = None
) -> int:
    """Return a task count that respects ``rows_per_task`` and uses all cores when worthwhile."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // MIN_ROWS_PER_TASK)
    return max(1, parallelism, math.ceil(rows / (rows_per_task or ROWS_PER_PIECE)))


def shuffle_by_key(
    rows: DataFrame,
    period_cols: Sequence[Column | str],
    keys: Sequence[Column | str],
    combine: TableFunction | None = None,
    finish: TableFunction | None = None,
) -> DataFrame:
    """Co-locate rows with the same ``period_cols`` and ``keys``. Scans the input twice.

    Args:
        period_cols: Low-cardinality columns. Each value spans only as many partitions as its row
            count requires, so a table partitioned by these columns is written as few files.
        combine: Map-side combiner applied to each batch. Without it, the input must have no hot
            keys.
        finish: Applied to each complete partition after the shuffle. Both functions must preserve
            the schema.
    """
    bucket = pmod(xxhash64(*period_cols), PERIOD_BUCKETS).cast("int")
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    bucket_sizes = [
        bucket_counts.get(bucket_id, 0) for bucket_id in range(PERIOD_BUCKETS)
    ]
    num_partitions = estimate_task_count(rows.sparkSession, sum(bucket_sizes))

    def lookup_by_bucket(values: Iterable[int]) -> Column:
        return split(lit(" ".join(map(str, values))), " ").cast("array<long>")[bucket]

    def split_batch(batch: pa.Table) -> Iterator[tuple[int, pa.Table]]:
        partition_ids = batch.columns[-1].to_numpy()
        batch = batch.remove_column(batch.num_columns - 1)
        batch = batch.take(np.argsort(partition_ids, kind="stable"))
        lengths = np.bincount(partition_ids)
        offsets = np.cumsum(lengths) - lengths
        for partition_id in np.flatnonzero(lengths):
            chunk = batch.slice(offsets[partition_id], lengths[partition_id])
            yield partition_id, combine(chunk) if combine else chunk

    position = lookup_by_bucket(accumulate(bucket_sizes, initial=0)) + pmod(
        xxhash64(*keys), lookup_by_bucket(bucket_sizes)
    )
    partition_col = floor(position / (sum(bucket_sizes) // num_partitions + 1)).alias(
        "_piece"
    )
    return _shuffle_batches(
        rows, rows.select("*", partition_col), split_batch, num_partitions, finish
    )


def aggregate_by_key(
    rows: DataFrame,
    period_cols: Sequence[Column | str],
    aggregations: Mapping[str, str],
) -> DataFrame:
    """Apply ``aggregations`` (``sum``, ``min`` or ``max``), if any, grouping by all other columns."""
    keys = [name for name in rows.columns if name not in aggregations]
    rename_map = {f"{name}_{agg_func}": name for name, agg_func in aggregations.items()}

    def aggregate(table: pa.Table) -> pa.Table:
        aggregated = table.group_by(keys, use_threads=False).aggregate(
            list(aggregations.items())
        )
        return aggregated.rename_columns(rename_map).select(table.column_names)

    series_keys = [name for name in keys if name != "date"]
    return shuffle_by_key(rows, period_cols, series_keys, aggregate, aggregate)


def sort_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort rows by ``keys`` in ascending order, nulls first. Scans the input three times.

    As in Spark's own sort, the keys are sampled only to choose the range partition boundaries.
    """
    row_count = rows.count()
    num_partitions = estimate_task_count(rows.sparkSession, row_count)
    if num_partitions == 1:
        return rows.coalesce(1).sortWithinPartitions(*keys)

    def argsort(table: pa.Table) -> np.ndarray:
        sort_keys = [(name, "ascending") for name in keys]
        return pc.sort_indices(table, sort_keys, null_placement="at_start").to_numpy()

    sample = (
        rows.select(*keys)
        .sample(min(1.0, SAMPLES_PER_PARTITION * num_partitions / row_count), 0)
        .toArrow()
    )
    bounds = sample.take(
        argsort(sample)[np.arange(1, num_partitions) * len(sample) // num_partitions]
    )

    def split_batch(batch: pa.Table) -> Iterator[tuple[int, pa.Table]]:
        batch_keys = batch.select(keys)
        order = argsort(
            pa.concat_tables(
                [batch_keys, bounds.cast(batch_keys.schema)]
            ).combine_chunks()
        )
        for partition_id, indices in enumerate(
            np.split(order, np.flatnonzero(order >= len(batch)))
        ):
            yield partition_id, batch.take(indices[indices < len(batch)])

    return _shuffle_batches(
        rows, rows, split_batch, num_partitions
    ).sortWithinPartitions(*keys)


def _shuffle_batches(
    rows: DataFrame,
    source: DataFrame,
    split_batch: Callable[[pa.Table], Iterator[tuple[int, pa.Table]]],
    num_partitions: int,
    finish: TableFunction | None = None,
) -> DataFrame:
    """Split each ``source`` batch by partition and shuffle the chunks, using the ``rows`` schema."""
    register_pickle_by_value()

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"piece": pa.int32(), "rows": pa.binary()})
        for batch in _coalesce_batches(batches):
            records = [
                {"piece": n, "rows": _compress(chunk)}
                for n, chunk in split_batch(batch)
                if len(chunk)
            ]
            yield pa.RecordBatch.from_pylist(records, schema)

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = (
            pa.BufferReader(chunk.as_buffer())
            for batch in batches
            for chunk in batch["rows"]
        )
        tables = (pq.ParquetFile(reader).read(use_threads=False) for reader in readers)
        if finish and (tables := list(tables)):
            tables = [finish(pa.concat_tables(tables))]
        for table in tables:
            yield from table.to_batches(MIN_ROWS_PER_TASK)

    serialized = source.mapInArrow(serialize, "piece int, rows binary")
    return serialized.repartitionById(num_partitions, "piece").mapInArrow(
        deserialize, rows.schema
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Merge batches into tables of about ``ROWS_PER_BATCH`` rows, so their chunks compress well."""
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += len(batch)
        if row_count >= ROWS_PER_BATCH:
            table = pa.Table.from_batches(buffered).combine_chunks()
            buffered = []
            row_count = 0
            yield table
    if row_count:
        yield pa.Table.from_batches(buffered).combine_chunks()


def _compress(table: pa.Table) -> bytes:
    string_cols = [
        field.name for field in table.schema if pa.types.is_string(field.type)
    ]
    delta_cols = [
        field.name for field in table.schema if field.type in (pa.int64(), pa.date32())
    ]
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=string_cols,
        column_encoding=dict.fromkeys(delta_cols, "DELTA_BINARY_PACKED"),
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()
