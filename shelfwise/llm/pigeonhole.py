"""An exact Hamming-distance self-join of 64-bit fingerprints.

Based on the general pigeonhole principle (Qin et al., "GPH: Similarity Search in Hamming Space",
2018). Split the bits into m partitions and assign thresholds (-1 is allowed) that sum to d - m + 1.
Two fingerprints within distance d are then within the threshold on at least one partition. Any such
allocation is valid, so each fingerprint uses the one with the fewest estimated candidates, and
skips partitions where its bit pattern is very common.

The first few bits of a partition determine a cell (bucket). Each fingerprint is indexed in its own
cell and replicated to probe every cell within its threshold. Flips of the remaining bits are looked
up within the cell, so they add no shuffle. Partitions, thresholds and cells are chosen from the
data, but do not affect the result.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import slice_by_size, share, spread
from shelfwise.llm.tiles import UnionFind, compare_in_cells

N_BITS = 64
BLOCK_ROWS = 50_000

# One key lookup takes about as long as verifying this many candidates.
_LOOKUP_COST = 8
_HISTOGRAM_BITS = 11
_CANDIDATES_PER_BATCH = 1 << 19


def find_hamming_links(
    df: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect fingerprints within ``max_distance`` bits.

    The edges form the same connected components as the full set of matching pairs. ``df`` must be
    a materialized table of distinct, non-null ``fingerprint`` values.
    """
    if not 0 <= max_distance < N_BITS:
        raise ValueError(f"max_distance must be from 0 to {N_BITS - 1}")
    df = df.select("fingerprint")
    plan = share(df.sparkSession, plan_partitions(df, max_distance, block_rows))

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in map(_codes, batches):
            thresholds = allocate_thresholds([part.costs(codes) for part in plan.value])
            for part_id, part in enumerate(plan.value):
                for cells in part.visits(codes, thresholds[part_id]):
                    yield cells.append_column(
                        "part", pa.repeat(np.int8(part_id), len(cells))
                    )

    def compare(rows: pa.RecordBatch, left: range, right: range) -> pa.RecordBatch:
        return plan.value[rows["part"][0].as_py()].link(rows, left, right)

    probes = df.mapInArrow(
        generate_probes, "fingerprint long, cell long, radius byte, part byte"
    )
    cell_keys = ["part", "cell"]
    return compare_in_cells(
        probes, cell_keys, "fingerprint", compare, "a long, b long", block_rows
    )


def plan_partitions(
    df: DataFrame, max_distance: int, block_rows: int
) -> list["Partition"]:
    """Partition the bits and build their histograms, in two aggregations over all fingerprints."""
    moments = _sum_batch_counts(df, _count_bit_pairs, (N_BITS + 1) ** 2).reshape(
        N_BITS + 1, -1
    )
    n_prints = max(int(moments[-1, -1]), 1)
    max_parts = max(3, max_distance // 2 + 1)
    n_parts = min(
        range(2, max_parts + 1),
        key=partial(_estimate_uniform_cost, n_prints, max_distance),
    )
    groups = group_correlated_bits(moments[:-1, :-1] / n_prints, n_parts)
    group_fields = [_fields(bits) for bits in groups]

    def count_patterns(codes: np.ndarray) -> np.ndarray:
        patterns = (
            _extract_bits(codes, field) for fields in group_fields for field in fields
        )
        return np.concatenate(
            [np.bincount(p, minlength=1 << _HISTOGRAM_BITS) for p in patterns]
        )

    counts = _sum_batch_counts(
        df, count_patterns, sum(map(len, group_fields)) << _HISTOGRAM_BITS
    )
    histograms = iter(counts.reshape(-1, 1 << _HISTOGRAM_BITS))

    def rows_per_cell(n_bits: int) -> float:
        return (
            n_prints * _hamming_ball_size(n_bits, max_distance // n_parts) / 2**n_bits
        )

    cell_bits = next(
        (n for n in range(N_BITS) if 2 * rows_per_cell(n) <= block_rows), N_BITS
    )
    return [
        Partition(bits, cell_bits, max_distance, [next(histograms) for _ in fields])
        for bits, fields in zip(groups, group_fields, strict=True)
    ]


def group_correlated_bits(pair_freq: np.ndarray, n_groups: int) -> list[list[int]]:
    """Split the bits into evenly sized groups of correlated bits.

    ``pair_freq`` holds the fraction of fingerprints with each pair of bits set. Each group greedily
    adds the bit most correlated with it. This concentrates skew in a few partitions, which the
    affected fingerprints can then skip.
    """
    bit_freq = np.diag(pair_freq)
    stddev = np.sqrt(bit_freq * (1 - bit_freq)).clip(min=1e-9)
    correlation = np.abs(pair_freq - np.outer(bit_freq, bit_freq)) / np.outer(
        stddev, stddev
    )
    unassigned = list(range(len(bit_freq)))
    groups = []
    for n_remaining in range(n_groups, 0, -1):
        group = []
        for _ in range(len(unassigned) // n_remaining):
            scores = correlation[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(scores.argmax()))
        groups.append(group)
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost thresholds, one row per partition and one column per fingerprint.

    ``costs[p][t + 1]`` is the per-fingerprint cost of threshold t on partition p. Dynamic
    programming tracks the minimum cost for each budget over the partitions processed so far.
    """
    budget = len(costs[0]) - 1
    code_indices = np.arange(costs[0].shape[1])
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[spent::-1] + cost[: spent + 1] for spent in range(budget + 1)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(len(code_indices), budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, code_indices])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


class Partition:
    """A subset of the fingerprint bits, split into short bit fields with one histogram each."""

    def __init__(
        self,
        bits: list[int],
        cell_bits: int,
        max_distance: int,
        histograms: Sequence[np.ndarray],
    ):
        self.bits, self._max_distance = bits, max_distance
        # The bits added to the group last are the least correlated, so they give balanced cells.
        self._cell_bits = bits[::-1][:cell_bits]
        self._inner_bits = bits[::-1][cell_bits:]
        self._n_prints = max(histograms[0].sum(), 1)
        self._shares = [
            _histogram_by_distance(h / self._n_prints, max_distance) for h in histograms
        ]

    def costs(self, codes: np.ndarray) -> np.ndarray:
        """Estimate lookup plus candidate cost per threshold from -1, assuming independent fields."""
        distances = range(self._max_distance + 1)
        fields = zip(_fields(self.bits), self._shares, strict=True)
        joint, *marginals = (
            probs[:, _extract_bits(codes, field)] for field, probs in fields
        )
        for marginal in marginals:
            joint = np.array(
                [(joint[d::-1] * marginal[: d + 1]).sum(axis=0) for d in distances]
            )
        lookups = np.array(
            [[float(_hamming_ball_size(len(self.bits), d))] for d in distances]
        )
        costs = self._n_prints * joint.cumsum(axis=0) + _LOOKUP_COST * lookups
        return np.vstack([np.zeros(len(codes)), costs])

    def visits(
        self, codes: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's own cell and the cells to probe, with the remaining ``radius``."""
        for flip in _iter_flip_masks(self._cell_bits, thresholds.max(initial=0)):
            radius = (thresholds - flip.bit_count()).astype(np.int8)
            should_emit = (radius >= 0) | (flip == 0)
            cells = (codes[should_emit] ^ flip) & _bitmask(self._cell_bits)
            columns = [
                codes[should_emit].view(np.int64),
                cells.view(np.int64),
                radius[should_emit],
            ]
            yield pa.record_batch(columns, ["fingerprint", "cell", "radius"])

    def link(self, rows: pa.RecordBatch, left: range, right: range) -> pa.RecordBatch:
        """Probe each block against the other and return a spanning forest of verified matches."""
        codes = _codes(rows)
        radius = rows["radius"].to_numpy()
        forest = UnionFind(len(rows))
        is_member = (codes & _bitmask(self._cell_bits)).view(np.int64) == rows[
            "cell"
        ].to_numpy()
        for probe_side, build_side in {(left, right), (right, left)}:
            probes = np.arange(probe_side.start, probe_side.stop)
            members = build_side.start + np.flatnonzero(
                is_member[build_side.start : build_side.stop]
            )
            for a, b in self._probe(codes, radius, probes, members):
                is_match = np.bitwise_count(codes[a] ^ codes[b]) <= self._max_distance
                forest.link(a[is_match], b[is_match])
        children = np.flatnonzero(forest.roots != np.arange(len(rows)))
        endpoints = [
            rows["fingerprint"].take(idx) for idx in (children, forest.roots[children])
        ]
        return pa.record_batch(endpoints, ["a", "b"])

    def _probe(
        self,
        codes: np.ndarray,
        radius: np.ndarray,
        probes: np.ndarray,
        members: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (probe, member) pairs whose inner bits are within the radius."""
        keys = codes & _bitmask(self._inner_bits)
        probes = probes[keys[probes].argsort()]
        members = members[keys[members].argsort()]
        index = keys[members]
        for flip in _iter_flip_masks(self._inner_bits, radius[probes].max()):
            probes = probes[radius[probes] >= flip.bit_count()]
            starts = index.searchsorted(keys[probes] ^ flip)
            counts = index.searchsorted(keys[probes] ^ flip, "right") - starts
            for batch in slice_by_size(counts, _CANDIDATES_PER_BATCH):
                yield probes[batch].repeat(counts[batch]), members[
                    spread(starts[batch], counts[batch])
                ]


def _sum_batch_counts(
    df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_fn`` to each fingerprint batch and sum the resulting length-``size`` arrays."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(count_fn, map(_codes, batches)), np.zeros(size, np.int64))
        yield pa.record_batch(
            [np.flatnonzero(total), total[total != 0]], ["place", "n"]
        )

    sums = (
        df.mapInArrow(sum_partition, "place long, n long")
        .groupBy("place")
        .agg(F.sum("n"))
    )
    indices, counts = sums.toArrow().columns
    return np.bincount(indices.to_numpy(), counts.to_numpy(), size)


def _count_bit_pairs(codes: np.ndarray) -> np.ndarray:
    """Count the fingerprints with each pair of bits set, including an extra always-set bit."""
    bits = np.unpackbits(codes.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, N_BITS
    )
    bits = np.column_stack([bits, np.ones(len(bits))])
    return (bits.T @ bits).astype(np.int64).ravel()


def _histogram_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the histogram mass at each exact Hamming distance from each pattern."""
    patterns = np.arange(len(histogram))
    mass = np.vstack([histogram, np.zeros((max_distance, len(histogram)))])
    for bit in range(_HISTOGRAM_BITS):
        mass[1:] += mass[:-1, patterns ^ (1 << bit)]
    return mass


def _estimate_uniform_cost(n_prints: int, max_distance: int, n_parts: int) -> float:
    """Estimate the cost per fingerprint, assuming evenly split thresholds and uniform random bits."""
    width = N_BITS // n_parts
    lookups = sum(
        _hamming_ball_size(width, (max_distance - i) // n_parts) for i in range(n_parts)
    )
    return lookups * (_LOOKUP_COST + n_prints / 2**width)


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(comb(n_bits, n) for n in range(radius + 1))


def _iter_flip_masks(bits: Sequence[int], radius: int) -> Iterator[np.uint64]:
    return (
        _bitmask(subset) for n in range(radius + 1) for subset in combinations(bits, n)
    )


def _bitmask(bits: Sequence[int]) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


def _fields(bits: list[int]) -> list[list[int]]:
    return [bits[i : i + _HISTOGRAM_BITS] for i in range(0, len(bits), _HISTOGRAM_BITS)]


def _extract_bits(codes: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum(
        (codes.view(np.int64) >> bit & 1) << position
        for position, bit in enumerate(bits)
    )


def _codes(rows: pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)
