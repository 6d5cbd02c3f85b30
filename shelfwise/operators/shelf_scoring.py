"""Executor-side top-k scoring of a batch of user factors against one block of book factors."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOP_K_TYPE = "array<struct<isbn: string, score: double>>"

_SCORES_PER_BLOCK = 1 << 18


def top_k_unread_in_block(
    user_batch: pa.Table, book_block: pa.Table, k: int
) -> pa.ListArray:
    """Return each user's top ``k`` unread books by descending dot product.

    ``user_batch`` has ``factors`` and ``read``, a nullable list of ISBNs. ``book_block`` has
    ``isbn`` and ``factors``. Ties are broken by ascending ISBN.
    """
    book_block = book_block.sort_by("isbn")
    isbns = book_block["isbn"].combine_chunks()
    rank = len(book_block["factors"][0])
    users = _to_matrix(user_batch["factors"], rank)
    books = _to_matrix(book_block["factors"], rank)
    read_rows, read_columns = _already_read_indices(
        user_batch["read"].combine_chunks(), isbns
    )
    # Matmul may round identical vectors differently, so duplicates reuse the first one's score.
    _, first_idx, inverse_idx = np.unique(
        books, axis=0, return_index=True, return_inverse=True
    )
    canonical_idx = first_idx[inverse_idx.ravel()]
    duplicate_idx = np.flatnonzero(canonical_idx != np.arange(len(books)))

    top_idx = np.zeros((len(users), min(k, len(books))), dtype=np.int64)
    scores = np.zeros(top_idx.shape)
    chunk_size = max(1, _SCORES_PER_BLOCK // len(books))
    for start in range(0, len(users), chunk_size):
        rows = slice(start, start + chunk_size)
        chunk_scores = users[rows] @ books.T
        chunk_scores[:, duplicate_idx] = chunk_scores[:, canonical_idx[duplicate_idx]]
        read_slice = slice(*np.searchsorted(read_rows, [start, start + chunk_size]))
        chunk_scores[read_rows[read_slice] - start, read_columns[read_slice]] = -np.inf
        top_idx[rows], is_unread = _pop_top_k(chunk_scores, top_idx.shape[1])
        # Sum left to right so each pair's score exactly matches the one computed elsewhere.
        exact_scores = (users[rows, None, :] * books[top_idx[rows]]).cumsum(axis=2)[
            :, :, -1
        ]
        scores[rows] = np.where(is_unread, exact_scores, -np.inf)

    order = np.lexsort((top_idx, -scores))
    top_idx = np.take_along_axis(top_idx, order, 1)
    scores = np.take_along_axis(scores, order, 1)
    is_valid = scores > -np.inf
    fields = [isbns.take(top_idx[is_valid]), scores[is_valid]]
    recommendations = pa.StructArray.from_arrays(fields, ["isbn", "score"])
    return pa.ListArray.from_arrays(
        np.append(0, is_valid.sum(axis=1).cumsum()), recommendations
    )


def _to_matrix(vectors: pa.ChunkedArray, rank: int) -> np.ndarray:
    values = vectors.combine_chunks().flatten().to_numpy()
    return values.reshape(len(vectors), rank).astype(np.float64)


def _already_read_indices(
    history: pa.ListArray, isbns: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of already-read books in this block, sorted by row."""
    columns = pc.index_in(history.flatten(), isbns).fill_null(-1).to_numpy()
    rows = np.repeat(
        np.arange(len(history)), history.value_lengths().fill_null(0).to_numpy()
    )
    return rows[columns >= 0], columns[columns >= 0]


def _pop_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices of each row's top ``k`` scores and a mask of the finite ones.

    Ties are broken by ascending index. Selected scores are overwritten in place with ``-inf``.
    """
    rows = np.arange(len(scores))
    top_idx = np.empty((len(scores), k), dtype=np.int64)
    is_finite = np.empty(top_idx.shape, dtype=bool)
    for i in range(k):
        top_idx[:, i] = scores.argmax(axis=1)
        is_finite[:, i] = scores[rows, top_idx[:, i]] > -np.inf
        scores[rows, top_idx[:, i]] = -np.inf
    return top_idx, is_finite
