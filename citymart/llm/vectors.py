"""Helpers for quantising embeddings to integer matrices, on which sums and products are exact."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_size,
    coalesce,
    greatest,
    lit,
)

# Below this squared norm, inner products and squared distances fit in 64 bits, and components in 32 bits.
MAX_SQUARED_NORM = 2.0**60


def is_valid_vector(vector: Column | str, scale: int) -> Column:
    """Check that a vector is non-null, has no null or non-finite components, and will not overflow once scaled."""
    limit = MAX_SQUARED_NORM / scale**2
    # With no NaN present, array_contains returns null if any component is null, so this also rejects nulls.
    has_only_numbers = ~array_contains(vector, lit(float("nan")).cast("float"))
    max_abs = greatest(
        array_max(vector).cast("double"), -array_min(vector).cast("double")
    )
    # Spark interprets aggregate() element by element, so only run it for the rare vector that fails the cheap bound.
    squared_norm = aggregate(vector, lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    is_within_limit = (F.pow(max_abs, 2) * array_size(vector) < limit) | (
        squared_norm < limit
    )
    return coalesce(has_only_numbers & is_within_limit, lit(False))


def quantize_vectors(vectors: pa.Array | pa.ChunkedArray, scale: int) -> np.ndarray:
    """Return ``floor(scale * x)`` with one row per vector. Requires one or more valid vectors of equal dimension."""
    components = np.asarray(pc.list_flatten(vectors).cast(pa.float64()))
    return np.floor(scale * components).astype(np.int64).reshape(len(vectors), -1)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products of the rows of ``left`` and ``right``, using float64 when it is exact."""
    upper_bound = (
        float(np.abs(left).max(initial=0))
        * float(np.abs(right).max(initial=0))
        * left.shape[1]
    )
    dtype = np.float64 if upper_bound < 2**53 else np.int64
    return (left.astype(dtype) @ right.astype(dtype).T).astype(np.int64)


def squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        squared_norms(left)[:, None]
        + squared_norms(right)
        - 2 * inner_products(left, right)
    )
