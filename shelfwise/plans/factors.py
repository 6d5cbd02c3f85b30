"""Jobs that tune, train, evaluate and apply the ALS factor model."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, sqrt

from shelfwise.functions.scoring import squared_error
from shelfwise.models import tuning
from shelfwise.models.baseline import predict_book_mean
from shelfwise.models.factors import FINAL_SETTINGS, FactorModel, FactorSettings
from shelfwise.models.tuning import Sweep, Trial, Tuner
from shelfwise.operators import feed
from shelfwise.operators.joins import HotKeys
from shelfwise.operators.metrics import error_per_book, summarize_book_errors
from shelfwise.operators.ordering import union_all
from shelfwise.operators.ratings import RATING_KEY, entity_columns
from shelfwise.operators.splits import rating_holdout, materialize_train_test
from shelfwise.plans.inputs import read_split_ratings, usable_ratings
from shelfwise.session import collect_to_local_df, create_local_df
from shelfwise.sources import files, scratch
from shelfwise.sources.outputs import Workspace, digest
from shelfwise.sources.tables import fingerprint, read_table, table_path

MODEL_OUTPUT = "factor_model"

TRIALS_SCHEMA = (
    "trial int, stage string, rank int, reg double, iterations int, "
    "n_scored bigint, rmse double, is_best boolean"
)


def als_sweep_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate six ranks on the shared holdout and flag the one with the lowest error."""
    return _run_sweep(spark, data_dir, tuning.FIRST_GUESS, tuning.RANK_SWEEP)


def als_sweep_regularisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate six regularisation strengths and flag the one with the lowest holdout error."""
    return _run_sweep(spark, data_dir, tuning.FIRST_GUESS, tuning.REG_SWEEP)


def als_sweep_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate seven iteration counts and flag the one with the lowest holdout error."""
    settings = replace(tuning.FIRST_GUESS, reg=FINAL_SETTINGS.reg)
    return _run_sweep(spark, data_dir, settings, tuning.ITERATIONS_SWEEP)


def als_tune_stepwise(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune rank, regularisation and iterations sequentially, then refit and save the best model.

    A rerun with the same ``out_dir`` and unchanged ratings skips completed steps.
    """
    workspace = Workspace(spark, out_dir)
    ratings = usable_ratings(spark, data_dir)
    source_version = fingerprint(spark, table_path(data_dir, "ratings"))
    trials, best_settings = tune_resumably(
        workspace, rating_holdout(ratings), source_version
    )
    train_resumably(workspace, ratings, source_version, best_settings)
    return trials


def als_final_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rank: int = FINAL_SETTINGS.rank,
    reg: float = FINAL_SETTINGS.reg,
    iterations: int = FINAL_SETTINGS.iterations,
) -> DataFrame:
    """Train a non-negative model on all ratings, save it and return the reloaded factor vectors.

    The model is published as ``factor_model``; other jobs accept its directory as ``model_dir``.
    """
    ratings = usable_ratings(spark, data_dir)
    settings = FactorSettings(rank, reg, iterations)
    return _factor_vectors(train_and_save(Workspace(spark, out_dir), ratings, settings))


def als_holdout_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rank: int = FINAL_SETTINGS.rank,
    reg: float = FINAL_SETTINGS.reg,
    iterations: int = FINAL_SETTINGS.iterations,
) -> DataFrame:
    """Fit the factor model on the training set and return held-out ratings with predictions.

    The ``als_error`` report has the same metrics as ``baseline_error_summary``, for comparison.
    """
    workspace = Workspace(spark, out_dir)
    with scratch.scratch_scope(spark):
        train, test = materialize_train_test(read_split_ratings(spark, data_dir))
        model = FactorModel.fit(train, FactorSettings(rank, reg, iterations))
        predictions = workspace.store("als_predictions", model.predict(test))
        n_test = test.count()
    summary = summarize_book_errors(error_per_book(predictions)).first().asDict()
    workspace.report("als_error", **(summary | {"n_test": n_test}))
    return predictions


def als_error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ALS and book-mean baseline RMSE for users with 1+, 10+, 100+, ... ratings."""
    with scratch.scratch_scope(spark):
        return collect_to_local_df(
            _error_by_activity(
                *materialize_train_test(read_split_ratings(spark, data_dir))
            )
        )


def score_with_saved_factors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict a rating for each user-book pair in the feed using a saved model.

    If ``model_dir`` is set, only that model and the feed are read. Otherwise a model is trained
    first.
    """
    model = load_or_train_model(Workspace(spark, out_dir), data_dir, model_dir)
    pairs = read_table(spark, data_dir, "rating_feed").select(*RATING_KEY)
    hot_keys = HotKeys(pairs, RATING_KEY)
    return model.in_slices(
        lambda submodel, in_slice: submodel.predict(
            pairs.filter(in_slice).distinct(), hot_keys
        )
    )


def extend_saved_factors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Fold the feed's new users and books into a saved model without retraining.

    The ``extended_model`` output loads like any other model. An event is used if exactly one of
    its user and book is in the model; the ``extension`` report also counts events where neither
    is. If ``model_dir`` is set, only that model and the feed are read. Otherwise a model is trained
    first.
    """
    workspace = Workspace(spark, out_dir)
    model = load_or_train_model(workspace, data_dir, model_dir)
    events = feed.opinions(read_table(spark, data_dir, "rating_feed")).distinct()
    with scratch.scratch_scope(spark) as retain:
        events = model.knows(events.select(*RATING_KEY, "rating", "event_id"))
        events = scratch.materialize_and_release(events)
        extended = model.extended(events)
        join_keys = ["side", "entity"]
        # Materialize first, because publishing may overwrite the source model.
        new_keys = _factor_vectors(extended).join(
            _factor_vectors(model), join_keys, "left_anti"
        )
        new_keys = scratch.materialize(
            new_keys.select(*join_keys, lit(True).alias("is_new"))
        )
        retain(new_keys)
        folder = workspace.publish("extended_model", extended.save)
        n_used, n_skipped = events.selectExpr(
            "count_if(user_known != book_known)",
            "count_if(NOT (user_known OR book_known))",
        ).first()
    workspace.report("extension", n_events_used=n_used, n_events_left_out=n_skipped)
    flagged = _factor_vectors(FactorModel.load(spark, folder)).join(
        new_keys, join_keys, "left"
    )
    return flagged.fillna({"is_new": False}).select(
        *new_keys.columns, "n_ratings", "factors"
    )


def load_or_train_model(
    workspace: Workspace, data_dir: str, model_dir: str | None
) -> FactorModel:
    """Load the model from ``model_dir`` if set, otherwise train the final model on ``data_dir``."""
    if model_dir is not None:
        return FactorModel.load(workspace.spark, model_dir)
    return train_and_save(
        workspace, usable_ratings(workspace.spark, data_dir), FINAL_SETTINGS
    )


def train_and_save(
    workspace: Workspace, ratings: DataFrame, settings: FactorSettings
) -> FactorModel:
    """Fit and publish a model, then return it reloaded from the published files."""
    folder = workspace.publish(MODEL_OUTPUT, partial(_write_model, ratings, settings))
    return FactorModel.load(workspace.spark, folder)


def train_resumably(
    workspace: Workspace,
    ratings: DataFrame,
    source_version: str,
    settings: FactorSettings,
) -> str:
    """Return the model directory for these ratings and settings, training only if it is missing.

    ``source_version`` is a fingerprint of the ratings or the version of the stage that wrote them.
    """
    stage_inputs = [source_version, asdict(settings)]
    return workspace.stage(
        MODEL_OUTPUT, stage_inputs, partial(_write_model, ratings, settings)
    )


def tune_resumably(
    workspace: Workspace, split_df: DataFrame, source_version: str
) -> tuple[DataFrame, FactorSettings]:
    """Run or resume the stepwise hyperparameter search on a train/test split.

    Returns the trials and the best settings, with ``nonnegative`` enabled.
    """
    log_folder = files.child(workspace.root, "trial_log", digest(source_version))
    with scratch.scratch_scope(workspace.spark):
        stages = Tuner(split_df, log_folder).stepwise()
    _, last_trials = stages[-1]
    best_settings = replace(tuning.winning_settings(last_trials), nonnegative=True)
    return _build_trials_df(workspace.spark, stages), best_settings


def _error_by_activity(train: DataFrame, test: DataFrame) -> DataFrame:
    model = FactorModel.fit(train)
    with_means = predict_book_mean(train, test).withColumnRenamed(
        "prediction", "book_mean"
    )
    user_errors = (
        model.predict(with_means)
        .groupBy("user_id")
        .agg(
            count("*").alias("n_scored"),
            F.sum(squared_error(predicted="book_mean")).alias("baseline_error"),
            F.sum(squared_error()).alias("als_error"),
        )
        .join(model.users.select("user_id", "n_ratings"), "user_id")
    )
    n_digits = length(col("n_ratings").cast("string"))
    return user_errors.groupBy(
        F.pow(10, n_digits - 1).cast("bigint").alias("band")
    ).agg(
        count("*").alias("n_users"),
        F.sum("n_scored").alias("n_scored"),
        sqrt(F.sum("baseline_error") / F.sum("n_scored")).alias("baseline_rmse"),
        sqrt(F.sum("als_error") / F.sum("n_scored")).alias("als_rmse"),
    )


def _factor_vectors(model: FactorModel) -> DataFrame:
    return union_all(
        vectors.select(*entity_columns(side), "n_ratings", "factors")
        for side, vectors in (("user", model.users), ("book", model.books))
    )


def _write_model(ratings: DataFrame, settings: FactorSettings, folder: str) -> None:
    with scratch.scratch_scope(ratings.sparkSession):
        FactorModel.fit(ratings, settings).save(folder)


def _run_sweep(
    spark: SparkSession, data_dir: str, base_settings: FactorSettings, sweep: Sweep
) -> DataFrame:
    with scratch.scratch_scope(spark):
        trials = Tuner(read_split_ratings(spark, data_dir)).sweep(base_settings, sweep)
    return _build_trials_df(spark, [(sweep, trials)]).drop("stage")


def _build_trials_df(
    spark: SparkSession, stages: Sequence[tuple[Sweep, list[Trial]]]
) -> DataFrame:
    rows = []
    for sweep, trials in stages:
        best_trial = tuning.best_trial(trials)
        for trial in trials:
            params = (
                trial.settings.rank,
                trial.settings.reg,
                trial.settings.iterations,
            )
            results = (trial.n_scored, trial.rmse, trial is best_trial)
            rows.append((len(rows) + 1, sweep.setting, *params, *results))
    return create_local_df(spark, rows, TRIALS_SCHEMA)
