"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

from math import inf, nan

import numpy as np
import pytest

from shelfwise.llm import queries
from shelfwise.llm.cliques import assign_cliques
from shelfwise.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpus import (
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import rows


def brute_force_dedup(vectors, labels):
    unit_vectors = (
        vectors.astype(np.float64)
        / np.linalg.norm(vectors.astype(np.float64), axis=1)[:, None]
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    components = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, adjacency[i].sum(), components[i], components[i] == i)
        for i in range(len(unit_vectors))
    ]


def create_embeddings_df(spark, vectors, labels):
    return table(
        spark, "embeddings", zip(range(len(labels)), vectors, labels, strict=True)
    )


def test_dense_cluster_forms_one_clique_and_keeps_edges_to_nearby_vectors(spark):
    rng = np.random.default_rng(2)
    noise = np.repeat([0.03, 0.35, 5.0], [400, 50, 750])[:, None]
    vectors = (
        rng.standard_normal(64) + noise * rng.standard_normal((1_200, 64))
    ).astype("f4")
    df = create_embeddings_df(spark, vectors, np.arange(1_200) % 2)
    labels = np.arange(1_200) % 2

    result_df = find_near_duplicate_vectors(df, miss_rate=1e-8, block_rows=32)

    assert rows(result_df) == brute_force_dedup(vectors, labels)
    clique = assign_cliques(df.withColumnRenamed("vec_id", "node"), 0.93)
    assert rows(df.filter(clique == 0).select("vec_id")) == list(zip(range(400)))


def test_meets_recall_target_at_threshold_with_no_matches_below_it(spark):
    rng = np.random.default_rng(1)
    planes = np.linalg.qr(rng.standard_normal((1_000, 64, 2))).Q
    cosines = np.tile([0.9301, 0.9299], 500)[:, None]
    rotated_vectors = (
        cosines * planes[..., 0] + np.sqrt(1 - cosines**2) * planes[..., 1]
    )
    vectors = np.vstack([planes[..., 0], 7 * rotated_vectors]).astype(np.float32)

    actual = rows(
        find_near_duplicate_vectors(
            create_embeddings_df(spark, vectors, np.zeros(2_000, int))
        )
    )

    n_links = np.array([row[1] for row in actual])
    assert (
        n_links[::2].mean() >= 0.99 and n_links.max() == 1 and not n_links[1::2].any()
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 2.0], None)
    ] * 2
    singletons += [([1.0, 2.0], 2), ([1.0, 2.0, 0.0], 1), ([-1.0, -2.0], 1)]
    duplicates = [
        (50, [1e38, 2e38], 1),
        (51, [1e-38, 2e-38], 1),
        (51, [1e-38, 2e-38], 1),
    ]
    vectors = [
        *((i, *row) for i, row in enumerate(singletons)),
        *duplicates,
        (None, [1.0, 2.0], 1),
    ]

    actual = rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(table(spark, "embeddings", vectors))
        )
    )

    assert actual == [
        (None, 3, 50, False),
        *((i, 0, i, True) for i in range(len(singletons))),
        (50, 3, 50, True),
        *[(51, 3, 50, False)] * 2,
    ]


def test_handles_empty_table_and_rejects_zero_miss_rate(spark, empty_corpus_dir):
    groups_df = queries.embedding_groups(spark, empty_corpus_dir)

    assert (
        groups_df.columns == ["vec_id", "n_links", "component_id", "kept"]
        and rows(groups_df) == []
    )
    with pytest.raises(ValueError):
        find_near_duplicate_vectors(table(spark, "embeddings", []), miss_rate=0)
