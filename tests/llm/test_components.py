"""Test connected components and tiled pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when
from shelfwise.llm.tiles import UnionFind, compare_in_cells
from shelfwise.session import create_local_df
from tests.llm.corpus import reference_connected_components
from tests.support import rows


def test_union_find_root_is_smallest_node_in_each_component():
    a, b = np.random.default_rng(0).integers(300, size=(2, 200))
    union_find = UnionFind(300)
    union_find.link(a[:50], b[:50])
    union_find.link(a[50:], b[50:])

    assert dict(enumerate(union_find.roots)) == reference_connected_components(
        range(300), zip(a, b, strict=True)
    )


@pytest.mark.parametrize("clique_size", [0, 100, 120])
def test_skewed_cell_compares_non_clique_pairs_once_in_small_tiles(spark, clique_size):
    cells = [(0 if node < 120 else node // 3, node) for node in range(150)]

    def list_pairs(tile, left_indices, right_indices):
        nodes = tile["node"].to_pylist()
        pairs = [
            sorted((nodes[i], nodes[j]))
            for i in left_indices
            for j in right_indices
            if i < j
        ]
        return pa.record_batch({"pair": pairs, "n_rows": [len(tile)] * len(pairs)})

    df = create_local_df(spark, cells, "cell long, node long")
    df = df.withColumn("clique", when(col("node") < clique_size, 7))
    schema = "pair array<long>, n_rows long"
    actual = rows(
        compare_in_cells(df, ["cell"], "node", list_pairs, schema, 10, "clique")
    )

    expected = [
        (a, b)
        for (x, a), (y, b) in combinations(cells, 2)
        if x == y and b >= clique_size
    ]
    assert Counter(tuple(pair) for pair, _ in actual) == Counter(expected)
    assert max(n_rows for _, n_rows in actual) < 40
