"""Test the byte-level CNN and language identification."""

from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from shelfwise.llm import queries
from shelfwise.llm.byte_cnn import ByteCnn, softmax
from shelfwise.llm.language_id import (
    identify_language,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import documents, read_rows
from tests.support import physical_plan, rows


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return queries.language_model(spark, sample_dir)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filters = [rng.standard_normal((width, 256, 3)) for width in (2, 3)]
    network = ByteCnn(filters, rng.standard_normal((6, 4)), rng.standard_normal(4))
    windows = rng.integers(256, size=(20, 12), dtype=np.uint8)
    labels = rng.integers(4, size=20)

    def compute_perturbed_loss(parameter, step):
        parameter += step
        loss = -np.log(softmax(network.logits(windows))[range(20), labels]).mean()
        parameter -= step
        return loss

    parameters = [*filters, network.weights, network.bias]
    for parameter, gradient in zip(
        parameters, network.gradients(windows, labels), strict=True
    ):
        step = 1e-7 * rng.standard_normal(parameter.shape)
        loss_delta = (
            compute_perturbed_loss(parameter, step)
            - compute_perturbed_loss(parameter, -step)
        ) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_rows(sample_dir, "documents")
    }

    predictions = rows(queries.language_predictions(spark, sample_dir))

    assert [row[:2] for row in predictions] == [
        (i, crc32(b"%d" % i) % 3 == 1) for i in sorted(true_labels)
    ]
    assert (
        np.mean(
            [lang == true_labels[i] for i, held_out, lang, _ in predictions if held_out]
        )
        > 0.97
    )
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_held_out_rows_do_not_leak_into_training(spark, sample_dir, tmp_path, model):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    lang = expr("if(crc32(cast(doc_id AS string)) % 3 = 1, 'leak', lang)")
    docs_df.withColumn("lang", lang).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    retrained_model = queries.language_model(spark, str(tmp_path))

    assert retrained_model.languages == model.languages
    np.testing.assert_array_equal(
        retrained_model.network.weights, model.network.weights
    )


def test_prediction_uses_full_text_and_is_independent_of_adjacent_rows(
    spark, sample_dir, model
):
    text_by_lang = {"de": "", "fr": ""}
    for doc in read_rows(sample_dir, "documents"):
        text_by_lang[doc["lang"]] = text_by_lang.get(doc["lang"], "") + doc["text"]
    mixed_text = text_by_lang["de"][:20_000] + text_by_lang["fr"][:100_000]

    predictions = rows(
        identify_language(
            documents(spark, [mixed_text, "der", mixed_text]).coalesce(1), model
        )
    )

    assert predictions[0][-2] == "fr" and predictions[0][1:] == predictions[2][1:]


def test_texts_without_letters_are_undetermined_and_filtered_out(odd_docs, model):
    predictions = rows(
        identify_language(odd_docs, model).select("text", "lang_pred", "score", "row")
    )
    filtered_df = filter_by_language(odd_docs, model, min_score=0)

    for text, language, score, passthrough_value in predictions:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            language in model.languages
            if has_letter
            else (language, score) == ("und", 0)
        )
        assert passthrough_value == "mine"
    assert (
        filtered_df.dtypes == odd_docs.dtypes
        and filtered_df.count() == len(predictions) - 5
    )
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert filter_by_language(odd_docs, model, wanted=["tlh"]).isEmpty()


def test_model_trained_without_labels_predicts_undetermined(
    spark, odd_docs, empty_corpus_dir
):
    untrained = train_language_model(
        odd_docs.withColumn("lang", lit(None).cast("string"))
    )

    assert rows(
        identify_language(odd_docs, untrained).select("lang_pred").distinct()
    ) == [("und",)]
    assert filter_by_language(odd_docs, untrained).count() == odd_docs.count() - 5
    assert rows(queries.language_predictions(spark, empty_corpus_dir)) == []
