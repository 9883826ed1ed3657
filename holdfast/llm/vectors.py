"""Integer-valued vectors, whose distances and scores are exact and therefore reproducible across machines."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.execution import MAX_BROADCAST_BYTES

CHUNK_COMPONENTS = 2**20


def quantise(vector: Column, scale: float = 64) -> Column:
    """Apply ``floor(scale * x)`` to each component. Return null if the vector is null or has a null or non-finite component.

    The results are doubles, which represent the floor of any finite value exactly.
    """

    def safe_floor(x: Column) -> Column:
        return F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x)

    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double") * scale) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: safe_floor(x.cast("double") * scale))
    )


def is_complete(vector: Column | str) -> Column:
    """Check that a vector has no null components. The result is null for a null vector."""
    return F.forall(vector, lambda x: x.isNotNull())


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the vectors as rows of a zero-padded int64 matrix, falling back to Python ints on overflow."""
    values = pc.list_flatten(vectors).to_numpy()
    overflows_int64 = max_abs_value(values) >= 2**63
    matrix = np.zeros((len(vectors), width), object if overflows_int64 else np.int64)
    value_mask = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[value_mask] = [int(value) for value in values] if overflows_int64 else values
    return matrix


def iter_matrices(
    batches: Iterable[pa.RecordBatch], column: str, width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of about ``CHUNK_COMPONENTS`` components, each paired with the matrix of its vectors."""
    chunk_size = max(1, CHUNK_COMPONENTS // width)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch[start : start + chunk_size]
            yield chunk, to_matrix(chunk[column], width)


def max_abs_value(*arrays: np.ndarray) -> int:
    """Return the largest absolute value in the arrays."""
    return max(
        max(int(array.max(initial=0)), -int(array.min(initial=0))) for array in arrays
    )


def select_exact_dtype(max_value: int):
    """Return the fastest dtype for matrix multiplication that represents integers up to ``max_value`` exactly."""
    return (
        np.float32 if max_value < 2**24 else np.float64 if max_value < 2**53 else object
    )


def check_model_size(n_components: int) -> None:
    """Raise ``ValueError`` if centroids or codebooks are too large to broadcast."""
    if 8 * n_components > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"A model of {n_components} components is too large to be sent to every task."
        )
