"""Cluster book vectors by direction and compute angles to the cluster axes."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_AXES = 256

_SAMPLED_PER_AXIS = 32
_KMEANS_ITERATIONS = 5


def fit_axes(books: DataFrame, n_axes: int) -> np.ndarray:
    """Fit up to ``MAX_AXES`` unit vectors by spherical k-means on a sample of the ``factors``."""
    n_axes = min(n_axes, MAX_AXES)
    sample = books.orderBy(xxhash64("isbn")).limit(n_axes * _SAMPLED_PER_AXIS).toArrow()
    points = _to_unit_matrix(sample["factors"].combine_chunks())
    # Farthest-first initialization: each seed is the point farthest from the previous seeds.
    seed_indices = []
    max_similarity = np.zeros(len(points)) - 1
    for _ in range(n_axes):
        seed_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, points @ points[seed_indices[-1]])
    axes = points[seed_indices]
    for _ in range(_KMEANS_ITERATIONS):
        np.add.at(axes, (points @ axes.T).argmax(axis=1), points)
        axes = _normalize_rows(axes)
    return axes


def angles_to_axes(axes: np.ndarray) -> Column:
    """Return an array column with the angle between ``factors`` and each axis."""

    @arrow_udf("array<double>")
    def compute_angles(vectors: pa.Array) -> pa.Array:
        cosines = (_to_unit_matrix(vectors) @ axes.T).clip(-1, 1)
        offsets = np.arange(len(vectors) + 1) * len(axes)
        return pa.ListArray.from_arrays(offsets, np.arccos(cosines).ravel())

    return compute_angles("factors")


def _to_unit_matrix(vectors: pa.ListArray) -> np.ndarray:
    return _normalize_rows(
        vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    # A zero vector always scores 0, so it can be given an arbitrary direction.
    matrix = np.where(matrix.any(axis=1, keepdims=True), matrix, 1.0)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
