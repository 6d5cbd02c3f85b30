"""Detect cliques: dense clusters of vectors in which every pair meets the similarity threshold.

Two vectors within half the threshold angle of a centroid are within that angle of each other. A
cluster of near duplicates can therefore be counted and connected without pairwise comparisons.
Centroids come from a sample; clusters that it misses are compared pairwise like any other vectors.
"""

from collections.abc import Iterator
from math import acos, cos

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from shelfwise.operators.joins import join_lookup
from shelfwise.sources.scratch import materialize

SAMPLE_ROWS = 2_048
MIN_SAMPLED_MEMBERS = 8

# Narrows the angle slightly so that rounding error never links a pair below the threshold.
_TOLERANCE_FACTOR = 1 - 1e-6


def assign_cliques(vectors: DataFrame, min_cosine: float) -> Column:
    """Return the index of the first centroid close enough to ``embedding``, or null if none is."""
    threshold = cos(_TOLERANCE_FACTOR * acos(min_cosine) / 2)
    sample = (
        vectors.orderBy("node")
        .limit(SAMPLE_ROWS)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    centroids = {
        normalized.shape[1]: _find_centroids(normalized, threshold)
        for _, normalized in unit_vectors(sample)
    }
    if not any(centroids.values()):
        return lit(None).cast("int")

    @arrow_udf("int")
    def assign_clique_ids(embeddings: pa.Array) -> pa.Array:
        clique_ids = np.full(len(embeddings), -1, np.int32)
        for row_mask, normalized in unit_vectors(embeddings):
            if candidates := centroids.get(normalized.shape[1]):
                is_close = normalized @ np.array(candidates).T >= threshold
                clique_ids[row_mask] = np.where(
                    is_close.any(axis=1), is_close.argmax(axis=1), -1
                )
        return pa.array(clique_ids, mask=clique_ids < 0)

    return assign_clique_ids("embedding")


def count_clique_links(vectors: DataFrame) -> DataFrame:
    """Return each clique member's ``node``, ``root`` and ``n_links`` (other members' row count)."""
    keys = ["label", "length", "clique"]
    members = vectors.dropna(subset="clique").select(*keys, "node", "n_rows")
    totals = members.groupBy(keys).agg(
        F.min("node").alias("root"), F.sum("n_rows").alias("total")
    )
    n_links = (col("total") - col("n_rows")).alias("n_links")
    return join_lookup(members, materialize(totals), keys).select(
        "node", "root", n_links
    )


def unit_vectors(embeddings: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and the L2-normalized vectors for each distinct embedding dimension."""
    dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(dims):
        matrix = to_scaled_matrix(embeddings.filter(dims == dim))
        yield dims == dim, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two so no square overflows."""
    matrix = (
        embeddings.flatten().to_numpy().reshape(len(embeddings), -1).astype(np.float64)
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _find_centroids(normalized: np.ndarray, threshold: float) -> list[np.ndarray]:
    """Greedily select centroids as the mean direction of the largest remaining neighbourhood."""
    is_neighbour = normalized @ normalized.T >= 2 * threshold**2 - 1
    centroids = []
    while (sizes := is_neighbour.sum(axis=1)).max() >= MIN_SAMPLED_MEMBERS:
        members = is_neighbour[sizes.argmax()].copy()
        total = normalized[members].sum(axis=0)
        centroids.append(total / np.linalg.norm(total))
        is_neighbour[:, members] = False
    return centroids
