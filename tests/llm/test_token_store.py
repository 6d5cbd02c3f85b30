"""Tests for wavelet matrices and the sharded token store."""

from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from shelfwise.llm import queries
from shelfwise.llm.token_store import TokenStore
from shelfwise.llm.tokenizer import tokenizer_path
from shelfwise.llm.wavelet import WaveletMatrix
from tests.llm.corpus import sort_rows, read_rows, table
from tests.support import rows, session_settings


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize(
    "length, n_ids",
    [(1, 1), (9, 1), (511, 2), (512, 3), (1_025, 257), (300_000, 70_000)],
)
def test_access_rank_and_select_match_uncompressed_sequence(length, n_ids):
    rng = np.random.default_rng(length)
    tokens = (3 * rng.integers(n_ids, size=length)).astype(np.uint32)
    positions = np.append(rng.integers(length + 1, size=200), [0, length])

    matrix = WaveletMatrix.build(tokens)

    assert len(matrix.planes) == (len(set(tokens)) - 1).bit_length()
    np.testing.assert_array_equal(matrix.tokens(), tokens)
    np.testing.assert_array_equal(
        matrix.access(positions % length), tokens[positions % length]
    )
    assert not matrix.rank(1, positions).any()
    for token in tokens[:5]:
        indices = np.flatnonzero(tokens == token)
        np.testing.assert_array_equal(
            matrix.rank(token, positions), indices.searchsorted(positions)
        )
        np.testing.assert_array_equal(
            matrix.select(token, np.arange(len(indices))), indices
        )
    sampled_tokens = tokens[positions % length]
    ranks = matrix.rank(sampled_tokens, positions % length)
    assert ranks.tolist() == [
        (tokens[:p] == tokens[p]).sum() for p in positions % length
    ]
    np.testing.assert_array_equal(
        matrix.select(sampled_tokens, ranks), positions % length
    )


def test_shards_round_trip_all_documents_in_id_order(spark, corpus_dir, library):
    actual = sorted(
        queries.token_shards(spark, corpus_dir).collect(), key=lambda row: row.start
    )

    expected = []
    for doc in read_rows(corpus_dir, "documents"):
        ids = encode_with_eos(library, doc["text"])
        expected.append((doc["doc_id"], len(ids), crc32(np.array(ids, "<u4"))))
    assert sort_rows((r.doc_id, r.n_tokens, r.ids_crc32) for r in actual) == sort_rows(
        expected
    )
    assert [row.doc_id for row in actual] == [
        doc_id for doc_id, *_ in sort_rows(expected)
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual]),
    ][:-1]


def test_token_frequencies_match_reference(spark, corpus_dir, out_dir, library):
    actual = rows(queries.token_frequencies(spark, corpus_dir, out_dir))

    texts = (doc["text"] for doc in read_rows(corpus_dir, "documents"))
    counts = Counter(
        token for text in texts for token in encode_with_eos(library, text)
    )
    first_seen = {}
    stored_docs = TokenStore.open(spark, f"{out_dir}/tokens/current").documents()
    for doc in stored_docs.orderBy("start").collect():
        for position, token in enumerate(
            np.frombuffer(doc.token_ids, "<u4").tolist(), doc.start
        ):
            first_seen.setdefault(token, (position, doc.doc_id))
    assert actual == [
        (token, counts[token], *first_seen[token]) for token in sorted(counts)
    ]


def test_lookup_decodes_only_required_shards(spark, small_dir, out_dir):
    df = spark.read.parquet(f"{small_dir}/documents.parquet")
    store = TokenStore.write(
        df, out_dir, tokenizer_path(), end_id=2, shard_tokens=5_000
    )
    starts = [start for (start,) in rows(store.shards.select("start"))]

    def count_decoded_shards(result_df):
        assert result_df.collect()
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for position in (
            0,
            starts[7] - 1,
            starts[7],
            store.range_starts[3],
            store.n_tokens - 1,
        ):
            assert count_decoded_shards(store.tokens_at([position])) == 1
        assert count_decoded_shards(store.count([2], starts[3], starts[12])) == 9


def test_multi_shard_queries_match_unsharded_sequence(
    spark, small_dir, out_dir, library
):
    docs = sorted(read_rows(small_dir, "documents"), key=lambda doc: doc["doc_id"])
    tokens = [
        (token, doc["doc_id"])
        for doc in docs
        for token in encode_with_eos(library, doc["text"])
    ]
    df = spark.read.parquet(f"{small_dir}/documents.parquet")

    TokenStore.write(df, out_dir, tokenizer_path(), end_id=2, shard_tokens=15_000)
    store = TokenStore.open(spark, out_dir)

    shard_files = list(Path(out_dir, "shards").glob("*.parquet"))
    assert len(shard_files) == store.shards.count() > 8 and store.n_tokens == len(
        tokens
    )
    assert sum(path.stat().st_size for path in shard_files) < 2 * len(tokens)
    positions = [0, 15_000, 99_999, len(tokens) - 1]
    actual = rows(store.tokens_at([-1, *positions, len(tokens)]))
    assert actual == [(position, *tokens[position]) for position in positions]
    counts = Counter(token for token, _ in tokens[777:123_456])
    assert rows(store.count([2, 262, 50_256], 777, 123_456)) == [
        (2, counts[2]),
        (262, counts[262]),
    ]
    expected = [
        (position, doc_id) for position, (t, doc_id) in enumerate(tokens) if t == 262
    ]
    assert rows(store.occurrences(262)) == expected
    assert rows(store.occurrences(50_256)) == rows(store.tokens_at([])) == []


def test_write_ignores_extra_columns_and_fails_if_store_exists(odd_docs, out_dir):
    store = TokenStore.write(
        odd_docs, out_dir, tokenizer_path(), end_id=60_000, shard_tokens=1
    )

    with pytest.raises(AnalysisException):
        TokenStore.write(odd_docs, out_dir, tokenizer_path(), end_id=2)
    assert rows(store.count([60_000])) == [(60_000, odd_docs.count())]


def test_duplicate_rows_in_one_shuffle_partition_are_spread_across_ranges(
    spark, out_dir
):
    docs = table(spark, "documents", [(7, "word", "en", "web", 0)] * 4_000).repartition(
        "doc_id"
    )

    store = TokenStore.write(docs, out_dir, tokenizer_path(), end_id=2)

    assert max(np.diff(store.range_starts)) < store.n_tokens / 4
    assert rows(store.documents().select("start")) == [(2 * i,) for i in range(4_000)]
