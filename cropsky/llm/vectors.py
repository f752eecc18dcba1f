"""Shared embedding utilities: vector validation, sampling and matrix operations."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit, xxhash64


def is_valid_vector(vector: Column) -> Column:
    """Return false if the vector is null, empty, all zeros, or has a null or non-finite element."""
    all_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(all_finite & exists(vector, lambda value: value != 0), lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors as rows of a float64 matrix, zero-padded or truncated to ``dimensions``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products.

    Unlike matrix multiplication, equal rows give bitwise-identical results at any position.
    """
    return np.einsum("...j,...j", left, right)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. All-zero rows are left unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def sample_vectors(vectors: DataFrame, max_rows: int) -> pa.Table:
    """Collect a deterministic sample of up to ``max_rows`` rows, selected by content hash."""
    return vectors.orderBy(xxhash64(*vectors.columns)).limit(max_rows).toArrow()


def principal_axes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues (descending) and column eigenvectors of ``matrix.T @ matrix``."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    return np.maximum(eigenvalues[::-1], 0), np.ascontiguousarray(eigenvectors[:, ::-1])
