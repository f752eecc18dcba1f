"""Empirical orthogonal functions (EOFs): the leading spatial patterns of anomalies.

There are far more cells than dates, so the eigenproblem is solved in the time dimension, using
matrix products aggregated on the executors. Each cell's series is then projected onto the
eigenvectors to get its loadings.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, avg, col, inline, month

from cropsky.models.training import ConvergenceError
from cropsky.operators.grids import observed_cell_days
from cropsky.operators.packing import iter_chunks, pack_series, to_series_matrix
from cropsky.schemas import CELL_SERIES_KEY
from cropsky.workspace import materialize, register_pickle_by_value

# Oversampling: extra basis vectors per pass, in addition to the number of modes.
SPARE_DIRECTIONS = 29
MAX_PASSES = 40
TOLERANCE = 1e-5
VALUES_PER_CHUNK = 1 << 10

_MIN_VARIANCE_SHARE = 1e-12
_SCHEMA = "mode int, lat double, lon double, loading double, variance_share double"


def compute_leading_modes(readings: DataFrame, num_modes: int) -> DataFrame:
    """Compute each cell's ``loading`` on the leading modes of one variable's monthly anomalies.

    Each mode's loadings have unit norm and a non-negative sum. Missing values are treated as zero
    anomalies.
    """
    register_pickle_by_value()
    month_window = Window.partitionBy(*CELL_SERIES_KEY, month("date"))
    anomaly = col("value") - avg("value").over(month_window)
    anomalies = observed_cell_days(readings, gather=True).withColumn("value", anomaly)
    cells = materialize(pack_series(anomalies, CELL_SERIES_KEY))
    daily_stats = (
        cells.select(inline(arrays_zip("days", "values")))
        .groupBy("days")
        .agg(F.sum("values").alias("total"), F.sum(col("values") ** 2).alias("squares"))
        .toArrow()
        .sort_by("days")
    )
    days, totals, sums_of_squares = (
        column.to_numpy() for column in daily_stats.columns
    )
    if sums_of_squares.sum() == 0:
        return readings.sparkSession.createDataFrame([], _SCHEMA)

    weights, explained = _compute_leading_directions(cells, days, num_modes)
    weights *= np.where(totals @ weights < 0, -1, 1)
    variance_shares = explained / sums_of_squares.sum()

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            matrix = np.nan_to_num(to_series_matrix(chunk, days))
            for mode, loadings in enumerate((matrix @ weights).T):
                yield pa.record_batch(
                    {
                        "mode": np.full(loadings.size, mode + 1, np.int32),
                        "lat": chunk["lat"],
                        "lon": chunk["lon"],
                        "loading": loadings,
                        "variance_share": np.full(loadings.size, variance_shares[mode]),
                    }
                )

    return cells.mapInArrow(compute_loadings, _SCHEMA)


def _compute_leading_directions(
    cells: DataFrame, days: np.ndarray, num_modes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights that project a series to loadings, and each mode's sum of squares.

    Each pass extends a block Krylov subspace and extracts the leading eigenvectors with a
    Rayleigh-Ritz step. Raises ``ConvergenceError`` if they do not converge within ``MAX_PASSES``.
    """
    basis = cov_basis = np.zeros((days.size, 0))
    block = np.random.default_rng(0).normal(
        size=(days.size, num_modes + SPARE_DIRECTIONS)
    )
    for _ in range(MAX_PASSES):
        new_vectors = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        block = _multiply_by_covariance(cells, days, new_vectors)
        basis = np.hstack([basis, new_vectors])
        cov_basis = np.hstack([cov_basis, block])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ cov_basis)
        leading = np.flatnonzero(eigvals > _MIN_VARIANCE_SHARE * eigvals[-1])[::-1][
            :num_modes
        ]
        eigvals = eigvals[leading]
        eigvecs = eigvecs[:, leading]
        # Equals the Ritz value for an exact eigenvector of the covariance and exceeds it otherwise.
        explained = ((cov_basis @ eigvecs) ** 2).sum(axis=0) / eigvals
        if np.allclose(explained, eigvals, rtol=TOLERANCE, atol=0):
            return basis @ eigvecs / np.sqrt(eigvals), explained
    raise ConvergenceError(f"the patterns had not settled after {MAX_PASSES} passes")


def _multiply_by_covariance(
    cells: DataFrame, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``X.T @ X @ basis``, where ``X`` is the distributed cell-by-date matrix."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(basis.shape)
        for chunk in iter_chunks(batches):
            matrix = np.nan_to_num(to_series_matrix(chunk, days))
            product += matrix.T @ (matrix @ basis)
        flattened = product.ravel()
        for start in range(0, flattened.size, VALUES_PER_CHUNK):
            yield _chunk_to_record_batch(
                start, flattened[start : start + VALUES_PER_CHUNK]
            )

    def sum_chunks(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            np.frombuffer(part.as_buffer())
            for batch in batches
            for part in batch["numbers"]
        )
        yield _chunk_to_record_batch(key[0].as_py(), sum(parts))

    schema = "start bigint, numbers binary"
    chunks = (
        cells.mapInArrow(multiply_partition, schema)
        .groupBy("start")
        .applyInArrow(sum_chunks, schema)
    )
    buffer = b"".join(chunks.toArrow().sort_by("start")["numbers"].to_pylist())
    return np.frombuffer(buffer).reshape(basis.shape)


def _chunk_to_record_batch(start: int, numbers: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"start": [start], "numbers": [numbers.tobytes()]})
