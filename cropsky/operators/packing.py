"""Pack each daily series into a single row for matrix operations inside tasks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct, unix_date

ROWS_PER_CHUNK = 1024


def pack_series(daily: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Return one row per series, with parallel arrays of epoch ``days`` and their ``values``.

    ``daily`` has one row per series and date, so the array length is bounded by the date range.
    """
    points = collect_list(struct(unix_date("date").alias("day"), "value"))
    return daily.groupBy(*series_keys).agg(
        points["day"].alias("days"), points["value"].alias("values")
    )


def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``ROWS_PER_CHUNK`` rows to keep dense matrices small."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_CHUNK):
            yield batch.slice(start, ROWS_PER_CHUNK)


def to_series_matrix(
    packed: pa.Table | pa.RecordBatch, days: np.ndarray | None = None
) -> np.ndarray:
    """Convert packed series to a series-by-day matrix, with NaN for missing days.

    ``days`` must be sorted, and defaults to all days present in ``packed``.
    """
    flat_days = np.asarray(pc.list_flatten(packed["days"]))
    days = np.unique(flat_days) if days is None else days
    row_indices = np.repeat(
        np.arange(packed.num_rows), np.asarray(pc.list_value_length(packed["days"]))
    )
    matrix = np.full((packed.num_rows, days.size), np.nan)
    matrix[row_indices, np.searchsorted(days, flat_days)] = np.asarray(
        pc.list_flatten(packed["values"])
    )
    return matrix
