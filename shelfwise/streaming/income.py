"""Streaming income prediction for census records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfwise.models.classifiers import Classifier
from shelfwise.plans.income import SCORE_COLUMNS, write_income_model
from shelfwise.sources.outputs import Workspace
from shelfwise.sources.tables import FILES_PER_BATCH, read_table, stream_table
from shelfwise.streaming.runner import StreamRun


def stream_income_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
) -> DataFrame:
    """Score incoming census records with a saved logistic regression model and store the scores.

    The first run fits and saves the model; later runs load it, so all stored scores are consistent.
    """
    workspace = Workspace(spark, out_dir)
    write_model = partial(
        write_income_model, read_table(spark, data_dir, "census"), "logistic"
    )
    model = Classifier.load(
        spark, workspace.stage("stream_income_model", [], write_model)
    )
    scores = model.score(stream_table(spark, data_dir, "census", files_per_batch))
    run = StreamRun(workspace, "income_scores", poll_every)
    return run.append_to_files(scores.select(SCORE_COLUMNS))
