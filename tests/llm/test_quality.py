"""Tests for text quality statistics and learned decision lists."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import avg, col

from shelfwise.llm import queries
from shelfwise.llm.decision_list import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from shelfwise.llm.quality import apply_quality_rules, learn_quality_rules
from shelfwise.llm.rows import sample_labelled_texts
from shelfwise.session import create_local_df
from tests.llm.corpus import documents, sort_rows, read_rows, table, split_words
from tests.support import physical_plan, rows


def reference_base_statistics(text):
    words = split_words(text)
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + j for i, gram in enumerate(trigrams) if counts[gram] > 1 for j in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_statistics_match_reference(spark, corpus_dir):
    verdicts = queries.quality_verdicts(spark, corpus_dir).collect()

    docs = read_rows(corpus_dir, "documents")
    expected = [
        (doc["doc_id"], *reference_base_statistics(doc["text"])) for doc in docs
    ]
    assert sort_rows(row[:7] for row in verdicts) == sort_rows(expected)
    assert all(
        row.kept is (not row.base_failed and row.rejected_by is None)
        for row in verdicts
    )


def test_rules_generalize_to_held_out_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    is_test = col("doc_id") % 3 == 0

    rules = learn_quality_rules(docs, labels.filter(~is_test))

    verdicts = apply_quality_rules(docs.join(labels, "doc_id"), rules).filter(is_test)
    verdicts = verdicts.filter("NOT base_failed")
    pass_rates = dict(
        verdicts.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.2


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6_000) for name in "abcd"}
    labels = (features["a"] > 0.9) | ((features["b"] <= 0.3) & (features["c"] > 0.5))

    rules = learn_rules(features, labels ^ (rng.random(6_000) < 0.02), min_support=6)

    assert (
        np.any([rule.holds(features) for rule in rules], axis=0) == labels
    ).mean() > 0.99
    assert sum(len(rule.conditions) for rule in rules) <= 12


def test_learns_no_rules_from_single_class_or_constant_features():
    constant_features = {"a": np.ones(30)}
    mixed_labels = np.arange(30) % 2 == 0

    assert learn_rules(constant_features, mixed_labels) == []
    assert learn_rules({"a": np.arange(30.0)}, np.ones(30, bool)) == []
    assert learn_rules({"a": np.arange(30.0)}, np.zeros(30, bool)) == []


def test_expression_returns_first_matching_rule(spark):
    narrow_rule = Rule((Condition("x", True, 1.0), Condition("x", False, 2.0)))
    broad_rule = Rule((Condition("x", True, 0.0),))
    df = create_local_df(spark, [(0.0,), (1.0,), (2.0,), (None,)], "x double")

    actual = df.select(
        first_matching_rule([narrow_rule, broad_rule], {"x": col("x")})
    ).collect()

    assert [row[0] for row in actual] == [None, "x > 0", "x > 1 AND x <= 2", None]


def test_sample_is_bounded_and_excludes_conflicting_or_null_labels(spark):
    docs = documents(spark, ["text"] * 400)
    dirty_labels = table(
        spark, "labels", [(0, 1, 0), (0, 0, 0), (1, None, 0), (2, 1, 0), (2, 1, 0)]
    )
    valid_labels = table(spark, "labels", [(i, 1, 0) for i in range(400)])

    assert rows(sample_labelled_texts(docs, dirty_labels, "quality", 10)) == [
        (2, "text", True)
    ]
    assert sample_labelled_texts(docs, valid_labels, "quality", 10).count() == 10


def test_preserves_extra_columns_and_evaluates_udf_once(odd_docs):
    verdicts = apply_quality_rules(odd_docs, [Rule((Condition("n_words", True, 1e5),))])

    assert physical_plan(verdicts).count("ArrowEvalPython") == 1
    assert rows(verdicts.groupBy("row", "kept").count()) == [
        ("mine", False, odd_docs.count())
    ]
