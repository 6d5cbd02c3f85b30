"""Test model persistence and inference with saved models on an unlabelled corpus."""

import pytest
from pyspark.sql.functions import expr

from shelfwise.llm import queries
from tests.support import rows

# Maps each job that trains a model to a SQL predicate for rows where the model made a detection.
JOBS = {
    queries.quality_verdicts: "rejected_by IS NOT NULL",
    queries.language_predictions: "score > 0",
    queries.toxicity_scores: "score > 0",
}


@pytest.mark.parametrize("job", JOBS)
def test_saved_model_matches_newly_trained_model_on_unlabelled_texts(
    spark, sample_dir, out_dir, tmp_path, job
):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    docs_df.select("doc_id", "text").write.parquet(
        str(tmp_path / "crawl" / "documents.parquet")
    )

    job(spark, sample_dir, model_dir=out_dir)
    predictions_df = job(spark, str(tmp_path / "crawl"), model_dir=out_dir)

    assert rows(predictions_df) == rows(job(spark, sample_dir))


@pytest.mark.parametrize("job", JOBS)
def test_model_trained_on_empty_corpus_can_be_saved_and_loaded(
    spark, empty_corpus_dir, small_dir, out_dir, job
):
    job(spark, empty_corpus_dir, model_dir=out_dir)

    predictions_df = job(spark, small_dir, model_dir=out_dir)

    assert rows(predictions_df.groupBy(expr(JOBS[job])).count()) == [(False, 200)]
