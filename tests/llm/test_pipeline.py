"""Test each stage of the corpus pipeline."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfwise.sources.outputs import Workspace
from tests.llm.corpus import read_rows, split_words
from tests.support import rows


def read_stage_results(spark, out_dir):
    stage_dirs = (
        Workspace(spark, out_dir).current(name) for name, _ in corpus_pipeline.STAGES
    )
    return [pq.read_table(stage_dir).to_pylist() for stage_dir in stage_dirs]


def ids(docs):
    return Counter(doc["doc_id"] for doc in docs)


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, out_dir, library, monkeypatch
):
    docs_by_id = {doc["doc_id"]: doc for doc in read_rows(sample_dir, "documents")}
    labels = read_rows(sample_dir, "labels")

    result_df = corpus_pipeline.run(spark, sample_dir, out_dir)

    non_toxic, lang_filtered, deduplicated, mixed, encoded = read_stage_results(
        spark, out_dir
    )
    assert all(
        doc == docs_by_id[doc["doc_id"]]
        for doc in non_toxic + lang_filtered + deduplicated + mixed
    )
    for toxic, min_retention, max_retention in ((0, 0.99, 1), (1, 0, 0.2)):
        is_retained = [
            row["doc_id"] in ids(non_toxic) for row in labels if row["toxic"] == toxic
        ]
        assert min_retention <= np.mean(is_retained) <= max_retention
    assert ids(deduplicated) < ids(lang_filtered) <= ids(non_toxic)
    assert len(lang_filtered) > 0.99 * len(non_toxic) and len(
        deduplicated
    ) > 0.85 * len(lang_filtered)
    assert len({doc["text"] for doc in deduplicated}) == len(deduplicated)
    assert (
        set(ids(mixed)) < set(ids(deduplicated)) and 1 < max(ids(mixed).values()) <= 3
    )
    n_words = [
        sum(len(split_words(doc["text"])) for doc in stage_docs)
        for stage_docs in (deduplicated, mixed)
    ]
    assert n_words[1] == pytest.approx(n_words[0], rel=0.03)
    assert ids(encoded) == ids(mixed) and result_df.count() == len(mixed)
    for row in encoded:
        text = docs_by_id[row["doc_id"]]["text"]
        assert (
            np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode(text).ids
        )
        assert row["decoded_sha256"] == sha256(text.encode()).hexdigest()

    row_counts = Workspace(spark, out_dir).read_report("rows_by_stage")
    assert [*row_counts.values()] == [
        *map(len, (docs_by_id, non_toxic, lang_filtered, deduplicated, mixed, encoded))
    ]

    completed_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stages)
    assert corpus_pipeline.run(spark, sample_dir, out_dir).count() == len(mixed)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, odd_docs, odd_corpus_dir, name, stage
):
    result_df = stage(spark, odd_docs, odd_corpus_dir)

    output_ids = {row.doc_id for row in result_df.collect()}
    assert set() < output_ids <= {row.doc_id for row in odd_docs.collect()}
    assert result_df.dtypes == odd_docs.dtypes or name == "bpe_encoding"


def test_filters_unlabelled_corpus_using_separate_training_corpus(
    spark, sample_dir, tmp_path, monkeypatch
):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").filter(
        "doc_id < 400"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])

    filtered_df = corpus_pipeline.run(spark, str(tmp_path), training_dir=sample_dir)

    assert set() < set(rows(filtered_df)) < set(rows(docs_df))


@pytest.mark.parametrize("name", ["simhash_near_dedup", "bpe_encoding"])
def test_first_stage_after_restart_sets_arrow_batch_limit(
    spark, empty_corpus_dir, name
):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    docs_df = spark.read.parquet(f"{empty_corpus_dir}/documents.parquet")
    spark.conf.unset(config_key)

    dict(corpus_pipeline.STAGES)[name](spark, docs_df, empty_corpus_dir)

    assert spark.conf.get(config_key, None) is not None


def test_empty_corpus_returns_empty_result(spark, empty_corpus_dir):
    result_df = corpus_pipeline.run(spark, empty_corpus_dir)

    assert result_df.isEmpty() and "token_ids" in result_df.columns
