"""Vector utilities shared by the two embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components."""
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(all_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        list_array.flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(list_array), dimension)
    )


def deterministic_dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing left to right so that rounding is reproducible, unlike with matmul."""
    return np.cumsum(a * b, axis=1)[:, -1]
