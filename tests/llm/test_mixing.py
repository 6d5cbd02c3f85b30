"""Test per-source target sizes and systematic sampling."""

import random
from collections import Counter, defaultdict
from math import ceil, floor

import pytest
from pyspark.sql.functions import col

from shelfwise.llm import queries
from shelfwise.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    compute_source_targets,
    assign_systematic_copies,
)
from shelfwise.session import create_local_df
from tests.llm.corpus import sort_rows, read_rows, table, split_words
from tests.support import physical_plan, rows


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source for source in weights if weights[source] * rate > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(weights.pop(source) * rate, 3 * sizes[source])
    return targets


def test_sizes_and_targets_match_reference_and_sample_is_within_tolerance(
    spark, corpus_dir
):
    docs = read_rows(corpus_dir, "documents")
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))

    mix_df = queries.source_mix(spark, corpus_dir)

    assert "Python" not in physical_plan(mix_df)
    for row in (actual := mix_df.collect()):
        rows_by_source[row.source].append(row)
    expected = [(doc["doc_id"], len(split_words(doc["text"]))) for doc in docs]
    assert sort_rows(row[:2] for row in actual) == sort_rows(expected)
    for source, target in reference_targets(sizes).items():
        source_rows, rate = rows_by_source[source], target / max(sizes[source], 1)
        assert all(
            row[2:4] == (sizes[source], pytest.approx(target)) for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {floor(rate), ceil(rate)}
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_excess_is_redistributed_until_no_source_exceeds_cap(spark):
    sources = [(10, 1.0), (100, 1.0), (800, 1.0), (0, 5.0), (60, None), (30, -1.0)]
    df = create_local_df(spark, sources, "source_size long, weight double")

    assert [row.target for row in compute_source_targets(df).collect()] == [
        30,
        300,
        670,
        0,
        0,
        0,
    ]
    assert [row.target for row in compute_source_targets(df, 9).collect()] == [
        30,
        300,
        2400,
        0,
        0,
        0,
    ]


def test_systematic_sampling_is_unbiased_with_cumulative_error_below_one_copy(spark):
    rates = [0.3, 1.5, 0.05, 2.0, 0.65]
    input_rows = [(str(s), i, rate) for s in range(800) for i, rate in enumerate(rates)]
    df = create_local_df(spark, input_rows, "stratum string, place int, share double")

    sampled_rows = rows(assign_systematic_copies(df, col("share"), ["place"]))

    cumulative_error, totals = Counter(), Counter()
    for stratum, position, rate, copies in sampled_rows:
        cumulative_error[stratum] += copies - rate
        totals[position] += copies
        assert abs(cumulative_error[stratum]) < 1
    assert [totals[position] / 800 for position in range(5)] == pytest.approx(
        rates, abs=0.06
    )


def test_mixing_preserves_edge_case_rows_and_extra_columns(odd_docs):
    mixed_df = mix_sources(
        odd_docs, assign_cyclic_weights(odd_docs, [1]), share=9, max_copies=2
    )

    assert mixed_df.dtypes == odd_docs.dtypes
    assert Counter(map(str, mixed_df.collect())) == Counter(
        map(str, odd_docs.collect() * 2)
    )
