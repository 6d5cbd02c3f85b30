"""Tests for SimHash fingerprints, the pigeonhole join and near-duplicate removal."""

import random
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shelfwise.llm import queries
from shelfwise.llm.pigeonhole import (
    allocate_thresholds,
    find_hamming_links,
    plan_partitions,
)
from shelfwise.session import create_local_df
from tests.llm.corpus import (
    reference_connected_components,
    sort_rows,
    lower_ascii,
    read_rows,
    split_words,
)
from tests.support import rows


def reference_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    codes = np.array(sorted(fingerprints), np.uint64)
    close_pairs = np.argwhere(np.bitwise_count(codes[:, None] ^ codes) <= max_distance)
    return reference_connected_components(fingerprints, codes[close_pairs].tolist())


def create_fingerprints_df(spark, fingerprints):
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    return create_local_df(spark, [(value,) for value in signed], "fingerprint long")


def generate_skewed_fingerprints(max_distance):
    """Generate pairs at or just over ``max_distance``; a third start with every third bit set."""
    rng = random.Random(max_distance)
    fingerprints = {0, 2**64 - 1}
    for i in range(900):
        value = rng.getrandbits(64) | (0x9249249249249249 if i % 3 == 0 else 0)
        flipped_bits = rng.sample(range(64), max_distance + i % 2)
        fingerprints |= {value, value ^ sum(1 << bit for bit in flipped_bits)}
    return fingerprints


def test_groups_match_brute_force(spark, corpus_dir):
    docs = [
        (d["doc_id"], reference_simhash(d["text"]))
        for d in read_rows(corpus_dir, "documents")
    ]
    groups = brute_force_components({value for _, value in docs}, 4)

    def get_canonical_id(fp):
        return min(
            (i for i, v in docs if i is not None and groups[v] == groups[fp]),
            default=None,
        )

    expected = [
        (doc_id, f"{value:016x}", get_canonical_id(value)) for doc_id, value in docs
    ]
    assert rows(queries.simhash_groups(spark, corpus_dir)) == sort_rows(expected)


@pytest.mark.parametrize(
    "max_distance, block_rows", [(0, 500), (4, 150), (4, 50_000), (7, 1_000)]
)
def test_hamming_join_components_match_brute_force(spark, max_distance, block_rows):
    fingerprints = generate_skewed_fingerprints(max_distance)

    links = rows(
        find_hamming_links(
            create_fingerprints_df(spark, fingerprints), max_distance, block_rows
        )
    )

    actual = reference_connected_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in links]
    )
    assert actual == brute_force_components(fingerprints, max_distance)


def test_dense_cluster_yields_spanning_forest_instead_of_all_pairs(spark):
    fingerprints = {1 << a | 1 << b for a in range(64) for b in range(64)}

    assert (
        len(fingerprints)
        <= find_hamming_links(create_fingerprints_df(spark, fingerprints), 4).count()
        + 1
        < 4 * len(fingerprints)
    )


def test_correlated_bits_share_partition_skipped_by_skewed_fingerprints(spark):
    rng = random.Random(0)
    shared_mask = sum(1 << bit for bit in range(0, 63, 3))
    skewed = [rng.getrandbits(64) | shared_mask for _ in range(8_000)]
    uniform = [rng.getrandbits(64) for _ in range(2_000)]

    partitions = plan_partitions(
        create_fingerprints_df(spark, skewed + uniform), 4, 50_000
    )

    assert sorted(partitions[0].bits) == list(range(0, 63, 3))
    thresholds = allocate_thresholds(
        [p.costs(np.array(skewed + uniform, np.uint64)) for p in partitions]
    )
    assert (thresholds[0, : len(skewed)] == -1).all() and (
        thresholds[0, len(skewed) :] >= 0
    ).all()


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 6, 200)).cumsum(axis=1)
    allocations = [alloc for alloc in product(range(6), repeat=3) if sum(alloc) == 5]

    thresholds = allocate_thresholds(costs)

    assert (thresholds.sum(axis=0) == 4 - 3 + 1).all()
    actual_costs = np.take_along_axis(costs, thresholds[:, None] + 1, axis=1).sum(
        axis=(0, 1)
    )
    min_costs = np.min(
        [costs[range(3), alloc].sum(axis=0) for alloc in allocations], axis=0
    )
    np.testing.assert_allclose(actual_costs, min_costs)
