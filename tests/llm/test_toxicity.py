"""Tests for Kneser-Ney models and toxicity scoring. All toxic terms are made-up words."""

import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from shelfwise.llm import queries
from shelfwise.llm.kneser_ney import estimate, extract_trigrams
from shelfwise.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from shelfwise.session import create_local_df
from tests.llm.corpus import documents, read_rows, table
from tests.support import reference_auc, physical_plan, rows, session_settings

SYMBOLS = range(1, 7)
RARE_WORDS = [f"{letter}quartz" for letter in "abcdefghijklmnopqrst"]


def reference_kneser_ney(counts, label, gram):
    """Return a trigram's Kneser-Ney probability. ``counts`` is keyed by label and three symbols."""

    def interpolate(gram_counts, gram, lower_order_prob):
        siblings = [n for other, n in gram_counts.items() if other[:-1] == gram[:-1]]
        if not siblings:
            return lower_order_prob
        return (
            max(gram_counts[gram] - 0.75, 0) + 0.75 * len(siblings) * lower_order_prob
        ) / sum(siblings)

    def count_continuations(grams):
        return Counter(gram[1:] for gram in set(grams))

    class_counts = Counter({key[1:]: n for key, n in counts.items() if key[0] == label})
    prob = interpolate(
        count_continuations(key[2:] for key in counts), gram[2:], 1 / len(SYMBOLS)
    )
    prob = interpolate(
        count_continuations(count_continuations(class_counts)), gram[2:], prob
    )
    return interpolate(
        class_counts,
        gram,
        interpolate(count_continuations(class_counts), gram[1:], prob),
    )


def packed(a, b, c):
    return a << 32 | b << 16 | c


def generate_text(rng, n_words, *extra_words):
    words = [f"w{rng.randrange(300)}" for _ in range(n_words)] + list(extra_words)
    return " ".join(rng.sample(words, len(words)))


def train_model(spark, clean, toxic):
    texts = [*clean, *toxic]
    labels = table(
        spark, "labels", [(i, 1, int(i >= len(clean))) for i in range(len(texts))]
    )
    return train_toxicity_model(documents(spark, texts), labels)


def predict_labels(spark, model, texts):
    scored_df = score_toxicity(documents(spark, texts), model)
    return [predicted for _, predicted in rows(scored_df.select("doc_id", "predicted"))]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    clean = [generate_text(rng, 80, "grand") for _ in range(400)]
    toxic = [
        generate_text(rng, 80, rng.choice(["Blorp!", "blorp"]), f"grax{i}")
        for i in range(50)
    ]
    duplicated_text = generate_text(rng, 60, "blorp", "graxon", *RARE_WORDS)
    texts = [*clean, *toxic, *(f"{duplicated_text} w{i}" for i in range(30))]
    labels = table(
        spark, "labels", [(i, 1, int(i >= len(clean))) for i in range(len(texts))]
    )
    return train_toxicity_model(documents(spark, texts), labels)


@pytest.mark.parametrize("max_ngrams", [25, 10_000])
def test_probabilities_match_reference_and_sum_to_one(spark, max_ngrams):
    rng = random.Random(0)
    skewed_symbols = [1, 1, 1, 2, 3, 4, 5]
    counts = Counter(
        (rng.random() < 0.3, *rng.choices(skewed_symbols, k=3)) for _ in range(99)
    )
    entries = [(label, packed(*gram), n) for (label, *gram), n in counts.items()]
    counts_df = create_local_df(spark, entries, "label boolean, gram long, count long")

    models = estimate(counts_df, len(SYMBOLS), max_ngrams=max_ngrams)

    for label, a, b in [
        (True, 1, 1),
        (False, 1, 2),
        (True, 6, 3),
        (False, 6, 6),
        (True, 0, 0),
    ]:
        probs = models.probabilities(
            label, np.array([packed(a, b, c) for c in SYMBOLS])
        )
        assert probs.sum() == pytest.approx(1) and probs.min() > 0
        if max_ngrams > 1_000:
            expected = [reference_kneser_ney(counts, label, (a, b, c)) for c in SYMBOLS]
            assert probs.tolist() == pytest.approx(expected)


def test_trigrams_do_not_cross_document_boundaries():
    grams = extract_trigrams(np.array([1, 2, 3, 4, 5]), np.array([3, 0, 1, 1]))

    assert grams.tolist() == [1, packed(0, 1, 2), packed(1, 2, 3), 4, 5]


def test_held_out_auc_and_accuracy_exceed_thresholds(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")}

    actual = rows(queries.toxicity_scores(spark, sample_dir))

    assert all(held_out == (crc32(b"%d" % i) % 5 == 0) for i, held_out, _, _ in actual)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in actual
    )
    scored = [
        (labels[i], score)
        for i, held_out, score, _ in actual
        if held_out and i in labels
    ]
    assert reference_auc(scored) > 0.9
    assert np.mean([label == (score >= 0.5) for label, score in scored]) > 0.95


def test_flags_unseen_stem_variants_but_not_words_from_duplicated_text(spark, model):
    rng = random.Random(1)
    cases = {
        generate_text(rng, 40, "GRAXISH", "graxling"): 1,
        generate_text(rng, 20_000) + " blorp w1 w2" * 500: 1,
        generate_text(rng, 40, "grand"): 0,
        generate_text(rng, 40, *RARE_WORDS[10:]): 0,
        generate_text(rng, 20_000, "blorp"): 0,
    }

    scored_df = score_toxicity(documents(spark, cases), model)

    assert rows(scored_df.select("doc_id", "predicted")) == list(
        enumerate(cases.values())
    )


def test_learns_marker_that_always_cooccurs_with_stronger_markers(spark):
    rng = random.Random(2)
    strong_markers = ["blorp", "snarg", "fwump", "drozz", "klemp"]
    clean = [generate_text(rng, 80) for _ in range(400)]
    toxic = [
        generate_text(rng, 80, *strong_markers, *["zibble"] * (i < 15))
        for i in range(50)
    ]

    model = train_model(spark, clean, toxic)

    assert predict_labels(
        spark, model, [generate_text(rng, 40, *["zibble"] * 4), generate_text(rng, 40)]
    ) == [1, 0]


def test_near_duplicates_do_not_create_markers(spark):
    rng = random.Random(3)
    clean = [generate_text(rng, 80) for _ in range(400)]
    toxic = [generate_text(rng, 80, "blorp") for _ in range(50)]
    words = generate_text(rng, 80, "blorp", *RARE_WORDS).split()
    near_duplicates = [
        " ".join([*words[: i % 100], f"w{i}", *words[i % 100 + 1 :]])
        for i in range(300)
    ]

    model = train_model(spark, clean, toxic + near_duplicates)

    assert model.markers.stems.to_pylist() == ["blorp "]


def test_rare_markers_are_discounted_for_chance_correlation(spark):
    rng = random.Random(4)
    extra_words = [["zibble"] * (i >= 447) + ["blorp"] * (i >= 400) for i in range(450)]
    doc_ids_by_word = {f"{i}x": rng.sample(range(450), 2) for i in range(2_000)}
    for word, (first, second) in doc_ids_by_word.items():
        extra_words[first].append(word)
        extra_words[second].append(word)
    spurious_markers = [
        word for word, doc_ids in doc_ids_by_word.items() if min(doc_ids) >= 400
    ]
    texts = [generate_text(rng, 80, *words) for words in extra_words]

    model = train_model(spark, texts[:400], texts[400:])

    cases = [
        generate_text(rng, 40, *["zibble"] * 3),
        generate_text(rng, 40, *spurious_markers[:3]),
    ]
    assert predict_labels(spark, model, cases) == [1, 0]
    assert f"{spurious_markers[2]} " in model.markers.stems.to_pylist()


def test_detects_toxic_phrases_of_neutral_words(spark):
    rng = random.Random(5)
    phrases = ["w1 w2 w3", "w4 w5"]
    clean = [f"w1 w2 {generate_text(rng, 80)} w2 w3" for _ in range(400)]
    toxic = [
        f"{generate_text(rng, 40)} {phrases[i % 2]} {generate_text(rng, 40)}"
        for i in range(60)
    ]

    model = train_model(spark, clean, toxic)

    cases = [
        f"{generate_text(rng, 40)} {suffix}"
        for suffix in [*phrases, "w3 w1 w2", "w5 w4"]
    ]
    assert predict_labels(
        spark, model, [*cases, f"w5 {generate_text(rng, 40)}", ""]
    ) == [1, 1, 0, 0, 0, 0]


@pytest.mark.parametrize("broadcast_ids", [10**6, 0], ids=["broadcast", "shuffled"])
def test_training_uses_all_labelled_texts_regardless_of_label_count(
    spark, monkeypatch, broadcast_ids
):
    rng = random.Random(6)
    clean = [generate_text(rng, 40) for _ in range(200)]
    toxic = [generate_text(rng, 40, "blorp") for _ in range(30)] * 2
    reference_model = train_model(spark, clean, toxic)
    docs = documents(spark, clean + toxic)
    labels = spark.range(900_000).selectExpr("id AS doc_id", "int(id >= 200) AS toxic")
    monkeypatch.setattr("shelfwise.llm.rows.BROADCAST_IDS", broadcast_ids)

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        model = train_toxicity_model(docs, labels)

    assert rows(score_toxicity(docs, model)) == rows(
        score_toxicity(docs, reference_model)
    )


def test_edge_case_rows_are_not_toxic_and_schema_is_preserved(odd_docs, model):
    scored_df = score_toxicity(odd_docs, model)
    filtered_df = drop_toxic(odd_docs, model)

    assert (
        rows(scored_df.filter("doc_id < 3").select("score", "predicted"))
        == [(0, 0)] * 3
    )
    assert physical_plan(scored_df).count("ArrowEvalPython") == 1
    assert (
        filtered_df.dtypes == odd_docs.dtypes
        and filtered_df.count() == odd_docs.count()
    )


@pytest.mark.parametrize("folder", ["odd_corpus_dir", "empty_corpus_dir"])
def test_predicts_non_toxic_without_valid_labels(spark, request, folder):
    folder = request.getfixturevalue(folder)

    actual = rows(queries.toxicity_scores(spark, folder).select("score", "predicted"))

    assert actual == [(0, 0)] * len(read_rows(folder, "documents"))
