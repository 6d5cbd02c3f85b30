"""Batched solvers for small least-squares systems, run on the executors."""

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOLERANCE = 1e-9
_BLOCK_EXCHANGES = 8
_SYSTEMS_PER_BATCH = 1_000
_RATINGS_PER_BATCH = 4_096
# With less regularization, the dual system is too ill-conditioned when fixed vectors repeat.
_MIN_DUAL_REG = 1e-3


def solve_examples(
    example_lists: pa.ListArray, reg: float, nonnegative: bool
) -> pa.ListArray:
    """Fit one vector per list of examples. An example is the fixed factors, then the rating."""
    groups = np.split(
        _as_matrix(example_lists.flatten()),
        example_lists.value_lengths().to_numpy().cumsum()[:-1],
    )
    solutions = []
    for start in range(0, len(groups), _SYSTEMS_PER_BATCH):
        systems = [
            x[:, :-1].T @ x / len(x) for x in groups[start : start + _SYSTEMS_PER_BATCH]
        ]
        solutions.append(_solve_augmented(np.array(systems), reg, nonnegative))
    return pa.concat_arrays(solutions)


def solve_sums(systems: pa.ListArray, reg: float, nonnegative: bool) -> pa.ListArray:
    """Solve each augmented system, given as rows of mean ``x x'`` with mean ``x y`` appended."""
    rows = _as_matrix(systems.flatten())
    return _solve_augmented(
        rows.reshape(len(systems), -1, rows.shape[1]), reg, nonnegative
    )


def solve_sorted(
    fixed_factors: np.ndarray,
    factor_indices: np.ndarray,
    ratings: np.ndarray,
    counts: np.ndarray,
    reg: float,
    nonnegative: bool,
) -> np.ndarray:
    """Fit one vector per key, given ascending ``counts`` and ``ratings`` contiguous by key.

    ``factor_indices`` maps each rating to its row in ``fixed_factors``.
    """
    rank = fixed_factors.shape[1]
    offsets = np.append(0, counts.cumsum())
    vectors = np.empty((len(counts), rank), np.float32)

    def get_examples(start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        rating_slice = slice(offsets[start], offsets[stop])
        x = fixed_factors.take(factor_indices[rating_slice], axis=0)
        y = ratings[rating_slice, None]
        return tuple(
            a.astype(np.float64).reshape(stop - start, counts[start], -1)
            for a in (x, y)
        )

    # Keys with fewer ratings than factors are batched only with keys of the same count.
    for start, stop in _find_runs(
        offsets[:-1] // _RATINGS_PER_BATCH + counts.clip(max=rank)
    ):
        if counts[start] < rank and reg >= _MIN_DUAL_REG:
            vectors[start:stop] = _solve_dual(
                *get_examples(start, stop), reg, nonnegative
            )
            continue
        groups = [
            get_examples(start + a, start + b)
            for a, b in _find_runs(counts[start:stop])
        ]
        gram = np.concatenate([x.swapaxes(1, 2) @ x / x.shape[1] for x, _ in groups])
        rhs = np.concatenate([x.swapaxes(1, 2) @ y / x.shape[1] for x, y in groups])
        vectors[start:stop] = solve(gram, rhs, reg, nonnegative)
    return vectors


def solve(
    gram: np.ndarray, rhs: np.ndarray, reg: float, nonnegative: bool
) -> np.ndarray:
    """Solve batched normal equations from the means of ``x x'`` and ``x y`` (a column vector).

    Non-negative solutions use block principal pivoting (Kim and Park, SIAM J. Sci. Comput. 2011):
    factors move between the free set and the active set (fixed at 0) until the KKT conditions hold.
    """
    identity = np.eye(gram.shape[1])
    lhs = gram + max(reg, _TOLERANCE) * identity
    solution = np.linalg.solve(lhs, rhs)
    free = np.ones(rhs.shape, bool)
    pending = np.arange(len(lhs))
    exchanges = 0
    while nonnegative and len(pending):
        gradient = lhs[pending] @ solution[pending] - rhs[pending]
        infeasible = np.where(free[pending], solution[pending], gradient) < -_TOLERANCE
        exchanges += 1
        if exchanges > _BLOCK_EXCHANGES:
            # Fall back to pivoting one factor at a time, which cannot cycle.
            infeasible &= infeasible.cumsum(axis=1) == 1
        free[pending] ^= infeasible
        pending = pending[infeasible.any(axis=(1, 2))]
        mask = free[pending]
        reduced = np.where(mask & mask.transpose(0, 2, 1), lhs[pending], identity)
        solution[pending] = np.linalg.solve(reduced, rhs[pending] * mask)
    return solution[:, :, 0].clip(min=0) if nonnegative else solution[:, :, 0]


def _solve_dual(
    x: np.ndarray, y: np.ndarray, reg: float, nonnegative: bool
) -> np.ndarray:
    """Compute the same solutions as ``solve`` using the dual form ``x' (x x' + n reg I)^-1 y``.

    The dual has one equation per rating, and most keys have far fewer ratings than factors.
    """
    ridge = x.shape[1] * reg * np.eye(x.shape[1])

    def solve_ridge(x: np.ndarray, free_x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.linalg.solve(free_x @ x.swapaxes(1, 2) + ridge, y).swapaxes(1, 2) @ x

    if not nonnegative:
        return solve_ridge(x, x, y)[:, 0]
    solution = np.empty((len(x), x.shape[2]))
    free, pending, exchanges = y.swapaxes(1, 2) @ x > 0, np.arange(len(x)), 0
    while len(pending):
        # For a factor fixed at 0, this is the loss gradient divided by ``-reg``.
        candidate = solve_ridge(x, x * free, y)
        solution[pending] = (candidate * free)[:, 0]
        infeasible = ((candidate > 0) != free) & (np.abs(candidate) > _TOLERANCE)
        exchanges += 1
        if exchanges > _BLOCK_EXCHANGES:
            infeasible &= infeasible.cumsum(axis=2) == 1
        unconverged = infeasible.any(axis=(1, 2))
        x, y, free, pending = (
            a[unconverged] for a in (x, y, free ^ infeasible, pending)
        )
    return solution.clip(min=0)


def _find_runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the ``(start, stop)`` indices of each run of equal, non-negative values."""
    return list(
        pairwise([*np.flatnonzero(np.diff(values, prepend=-1)).tolist(), len(values)])
    )


def _solve_augmented(
    systems: np.ndarray, reg: float, nonnegative: bool
) -> pa.ListArray:
    vectors = solve(systems[:, :, :-1], systems[:, :, -1:], reg, nonnegative)
    offsets = np.arange(len(vectors) + 1) * vectors.shape[1]
    return pa.ListArray.from_arrays(offsets, vectors.astype(np.float32).ravel())


def _as_matrix(rows: pa.ListArray) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1).astype(np.float64)
