"""Executor-side embedding utilities: L2 normalisation of Arrow lists and cosine similarity of selected pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.arrays import list_offsets

_MAX_VALUES_PER_BATCH = 2**17


def unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to L2-normalised float64 rows. Zero or non-finite vectors become rows of NaN."""
    values = (
        pc.list_flatten(embeddings)
        .cast(pa.float64())
        .fill_null(np.nan)
        .to_numpy()
        .reshape(len(embeddings), -1)
    )
    with np.errstate(invalid="ignore"):
        # Scale by the largest absolute component first to avoid overflow or underflow when squaring.
        scaled = values / np.abs(values).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def group_by_dimension(embeddings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and unit vectors grouped by dimension, skipping embeddings that can't be normalised."""
    dimensions = np.diff(list_offsets(embeddings))
    for dimension in np.unique(dimensions[dimensions > 0]):
        indices = np.flatnonzero(dimensions == dimension)
        vectors = unit_vectors(embeddings.take(indices))
        is_valid = np.isfinite(vectors).all(axis=1)
        yield indices[is_valid], vectors[is_valid]


def pair_cosines(
    vectors: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each unit vector pair ``(left_idx[i], right_idx[i])`` in bounded memory."""
    cosines = np.empty(len(left_idx), vectors.dtype)
    batch_size = max(_MAX_VALUES_PER_BATCH // vectors.shape[1], 1)
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        cosines[batch] = np.einsum(
            "ij,ij->i",
            vectors.take(left_idx[batch], axis=0),
            vectors.take(right_idx[batch], axis=0),
        )
    return cosines
