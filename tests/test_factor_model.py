"""Tests for factor model training, persistence, scoring and tuning."""

from collections import defaultdict
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from time import monotonic, sleep

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from shelfwise.models import alternation, normal_equations
from shelfwise.models import factors as factor_models
from shelfwise.models.factors import FactorModel, FactorSettings, RatingMatrix
from shelfwise.operators.splits import rating_holdout, get_train_test
from shelfwise.plans import factors
from shelfwise.plans.inputs import usable_ratings
from shelfwise.plans.inputs_sql import HOLDOUT_CTES, EXPLICIT_RATINGS_CTE
from shelfwise.session import create_local_df
from shelfwise.sources import scratch
from shelfwise.sources.outputs import Workspace
from tests import awkward
from tests.support import (
    assert_same_rows,
    rmse,
    rows,
    sql_rows,
    vectors_by_key,
    write_tables,
)

SCORABLE_CTES = f"""{HOLDOUT_CTES},
scorable AS (
    SELECT user_id, isbn, rating, book_mean, n_rated
    FROM test
    JOIN (SELECT isbn, avg(rating) AS book_mean FROM train GROUP BY isbn) USING (isbn)
    JOIN (SELECT user_id, count(*) AS n_rated FROM train GROUP BY user_id) USING (user_id)
)"""


def assert_optimal(vectors, fixed_vectors, ratings, settings):
    """Assert each key's vector minimises regularised loss on its (key, fixed_key, rating) rows."""
    for key in {key for key, _, _ in ratings}:
        samples = np.array(
            [[*fixed_vectors[fixed_key], y] for k, fixed_key, y in ratings if k == key]
        )
        x, y, vector = samples[:, :-1], samples[:, -1], np.array(vectors[key])
        gradient = x.T @ (x @ vector - y) / len(y) + settings.reg * vector
        # KKT conditions: at the constrained optimum, a factor is 0 wherever its gradient is positive.
        violation = np.minimum(gradient, vector) if settings.nonnegative else gradient
        assert violation == pytest.approx(0, abs=1e-3)


def shuffle_ids_on_disk(spark):
    """Return the IDs of shuffles with files in Spark's local directories."""
    manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    shuffle_files = (
        file
        for root in manager.localDirsString()
        for file in Path(root).glob("*/shuffle_*")
    )
    return {int(file.name.split("_")[1]) for file in shuffle_files}


def count_new_shuffles(spark, baseline_ids):
    """Count on-disk shuffles not in `baseline_ids`, allowing up to 5 seconds for Spark's cleanup."""
    deadline = monotonic() + 5
    while (
        n := len(shuffle_ids_on_disk(spark) - baseline_ids)
    ) and monotonic() < deadline:
        sleep(0.05)
    return n


def skewed_ratings(spark):
    """Generate ratings for 120 users and 40 books, skewed on both keys."""
    rng = np.random.default_rng(3)
    cells = (rng.random((900, 3)) ** [3, 3, 1] * [120, 40, 10]).astype(int).tolist()
    ratings = [(user, f"b{book:02}", 1 + rating) for user, book, rating in cells]
    return create_local_df(spark, ratings, "user_id bigint, isbn string, rating int")


def test_fit_cleans_up_shuffles_from_previous_iterations(spark, monkeypatch):
    matrix = RatingMatrix(skewed_ratings(spark))
    before = shuffle_ids_on_disk(spark)
    shuffle_counts = []
    checkpoint = alternation.checkpoint

    def checkpoint_spy(*args):
        shuffle_counts.append(count_new_shuffles(spark, before))
        return checkpoint(*args)

    monkeypatch.setattr(alternation, "RATINGS_PER_CHECKPOINT", matrix.n_ratings)
    monkeypatch.setattr(alternation, "checkpoint", checkpoint_spy)
    matrix.factorize(FactorSettings(rank=3, iterations=4))

    assert [*shuffle_counts, count_new_shuffles(spark, before)] == [0] * 5


def force_four_waves(spark, monkeypatch, n_ratings):
    """Patch the block size so that fitting `n_ratings` ratings takes four task waves."""
    n_blocks = 4 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(factor_models, "_RATINGS_PER_BLOCK", -(-n_ratings // n_blocks))


def list_scratch_files(spark):
    """Return the part files under the checkpoint directory."""
    return set(
        Path(scratch.get_checkpoint_dir(spark).removeprefix("file:")).rglob("part-*")
    )


def test_multi_wave_fit_reduces_peak_shuffle_size_with_same_factors(spark, monkeypatch):
    monkeypatch.setattr(factor_models, "RATINGS_PER_ID", 100)
    force_four_waves(spark, monkeypatch, 900)
    manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = list(map(Path, manager.localDirsString()))
    checkpoint = alternation.checkpoint

    def fit_and_measure(max_waves):
        monkeypatch.setattr(alternation, "MAX_WAVES", max_waves)
        matrix = RatingMatrix(skewed_ratings(spark))
        sizes = []
        seen_ids = shuffle_ids_on_disk(spark)

        def checkpoint_spy(*args):
            checkpointed = checkpoint(*args)
            new_ids = shuffle_ids_on_disk(spark) - seen_ids
            shuffle_files = (
                f
                for root in local_dirs
                for n in new_ids
                for f in root.glob(f"*/shuffle_{n}_*.data")
            )
            sizes.append(sum(file.stat().st_size for file in shuffle_files))
            seen_ids.update(new_ids)
            return checkpointed

        before = set(seen_ids)
        with monkeypatch.context() as patch:
            patch.setattr(alternation, "checkpoint", checkpoint_spy)
            model = matrix.factorize(FactorSettings(iterations=2))
        assert count_new_shuffles(spark, before) == 0
        users = vectors_by_key(model.users)
        books = vectors_by_key(model.books)
        assert_optimal(users, books, rows(skewed_ratings(spark)), model.settings)
        return max(sizes), rows(model.users) + rows(model.books)

    (single_wave_peak, expected), (multi_wave_peak, actual) = fit_and_measure(
        1
    ), fit_and_measure(4)

    assert multi_wave_peak < single_wave_peak / 3
    assert len(actual) > 150 and [row[:2] for row in actual] == [
        row[:2] for row in expected
    ]
    actual_vectors, expected_vectors = (
        np.array([row[2] for row in table]) for table in (actual, expected)
    )
    assert actual_vectors == pytest.approx(expected_vectors, abs=1e-6)


def test_fit_leaves_only_factor_files_in_scratch(spark):
    before = list_scratch_files(spark)

    with scratch.scratch_scope(spark):
        model = FactorModel.fit(
            skewed_ratings(spark), FactorSettings(rank=2, iterations=2)
        )
        model_files = {
            Path(path).name
            for path in model.users.inputFiles() + model.books.inputFiles()
        }
        assert {path.name for path in list_scratch_files(spark) - before} == model_files

    assert list_scratch_files(spark) <= before


def test_large_matrix_cleans_up_indexing_shuffles(spark, monkeypatch):
    monkeypatch.setattr(factor_models, "_RATINGS_PER_BLOCK", 300)
    before = shuffle_ids_on_disk(spark)
    number_rows = factor_models.number_rows
    indexing_shuffles = set()

    def number_rows_spy(*args):
        numbered = number_rows(*args)
        indexing_shuffles.update(shuffle_ids_on_disk(spark) - before)
        # Py4J releases Python's references to Java objects once per second.
        sleep(1.5)
        return numbered

    monkeypatch.setattr(factor_models, "number_rows", number_rows_spy)
    matrix = RatingMatrix(skewed_ratings(spark))

    assert (
        indexing_shuffles
        and count_new_shuffles(spark, shuffle_ids_on_disk(spark) - indexing_shuffles)
        == 0
    )
    assert matrix.factorize(FactorSettings(rank=2, iterations=1)).books.count() == 40


@pytest.mark.parametrize(
    ("nonnegative", "reg"), [(False, 0.1), (True, 0.25), (False, 0.0005)]
)
def test_factors_match_spark_als(spark, monkeypatch, nonnegative, reg):
    monkeypatch.setattr(factor_models, "_RATINGS_PER_BLOCK", 300)
    matrix = RatingMatrix(skewed_ratings(spark))

    model = matrix.factorize(FactorSettings(8, reg, 3, nonnegative, seed=7))

    als = ALS(
        rank=8, regParam=reg, maxIter=3, nonnegative=nonnegative, seed=7
    ).setNumBlocks(3)
    als_model = als.fit(matrix.cells)
    for actual_df, expected_df in (
        (model.users, als_model.userFactors),
        (model.books, als_model.itemFactors),
    ):
        expected = np.array([vector for _, vector in rows(expected_df)])
        assert np.array([*vectors_by_key(actual_df).values()]) == pytest.approx(
            expected, abs=1e-3
        )


def test_final_model_has_one_vector_per_user_and_book(spark, data_dir):
    actual = rows(factors.als_final_model(spark, data_dir))

    sql = f"""WITH {EXPLICIT_RATINGS_CTE}
        SELECT 'user', user_id::VARCHAR, count(*) FROM usable GROUP BY ALL
        UNION ALL SELECT 'book', isbn, count(*) FROM usable GROUP BY ALL"""
    assert [row[:3] for row in actual] == sql_rows(sql, data_dir)
    for *_, vector in actual:
        assert len(vector) == 32 and 0 <= min(vector) <= max(vector) < np.inf


@pytest.mark.parametrize("nonnegative", [False, True])
@pytest.mark.parametrize("ratings_per_id", [1_000, 12], ids=["whole", "split"])
def test_saved_user_vectors_minimise_squared_error_with_regularisation_per_rating(
    spark, monkeypatch, out_dir, nonnegative, ratings_per_id
):
    monkeypatch.setattr(factor_models, "RATINGS_PER_ID", ratings_per_id)
    hot_user_rows = [(0, f"b{book % 50}", 1 + book * 7 % 10) for book in range(60)]
    other_rows = [
        (user, f"b{user * step % 20}", step * 3)
        for user in range(1, 20)
        for step in (1, 3)
    ]
    other_rows += [(user % 16, "bestseller", 1 + user * 3 % 10) for user in range(40)]
    ratings = create_local_df(
        spark, hot_user_rows + other_rows, "user_id bigint, isbn string, rating int"
    )
    settings = FactorSettings(rank=6, reg=0.05, iterations=2, nonnegative=nonnegative)

    FactorModel.fit(ratings, settings).save(out_dir)

    model = FactorModel.load(spark, out_dir)
    books = vectors_by_key(model.books)
    users = vectors_by_key(model.users)
    assert (
        list(users) == list(range(20))
        and model.users.count() + model.books.count() == 71
    )
    assert_optimal(users, books, hot_user_rows + other_rows, settings)


def test_fit_raises_when_max_ids_exceeded(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(factor_models, "MAX_IDS", 5)

    with pytest.raises(ValueError, match="at most 5"):
        FactorModel.fit(usable_ratings(spark, awkward_dir))


@pytest.mark.parametrize("ratings_per_id", [1_000, 2], ids=["gathered", "summed"])
def test_fold_in_adds_optimal_vectors_and_preserves_existing_ones(
    spark, awkward_dir, tmp_path, out_dir, monkeypatch, ratings_per_id
):
    saved = rows(
        factors.als_final_model(spark, awkward_dir, out_dir, rank=4, iterations=2)
    )
    workspace, (isbn_a, isbn_b) = Workspace(spark, out_dir), (
        row[1] for row in saved[:2]
    )
    new_user_ratings = [
        (-1, isbn_a, 9),
        (-1, isbn_a, 7),
        (-1, isbn_b, 2),
        (-2, isbn_b, 5),
    ]
    ignored = [
        (-1, "fresh", 4),
        (-9, "lost", 4),
        (1, isbn_a, 1),
        (-4, isbn_a, 0),
        (-5, isbn_a, 7.5),
    ]
    timestamp = datetime(2024, 3, 1, tzinfo=UTC)
    ratings = [*new_user_ratings, (1, "fresh", 3), (2, "fresh", 8), *ignored]
    events = [(i, *rating, timestamp, timestamp) for i, rating in enumerate(ratings)]
    feed_dir = write_tables(tmp_path / "feed", rating_feed=events + events[:2])
    monkeypatch.setattr(factor_models, "RATINGS_PER_ID", ratings_per_id)
    monkeypatch.delattr(RatingMatrix, "factorize")

    model_dir = workspace.current("factor_model")
    extended_df = factors.extend_saved_factors(
        spark, feed_dir, out_dir, model_dir=model_dir
    )

    assert rows(extended_df.filter("NOT is_new").drop("is_new")) == saved
    expected_new = [("book", "fresh", 2), ("user", "-1", 3), ("user", "-2", 1)]
    assert rows(extended_df.filter("is_new").drop("is_new", "factors")) == expected_new
    model = FactorModel.load(spark, workspace.current("extended_model"))
    users = vectors_by_key(model.users)
    books = vectors_by_key(model.books)
    assert_optimal(users, books, new_user_ratings, model.settings)
    assert_optimal(books, users, [("fresh", 1, 3), ("fresh", 2, 8)], model.settings)
    assert workspace.read_report("extension") == {
        "n_events_used": 6,
        "n_events_left_out": 2,
    }


def test_extending_empty_model_returns_no_rows(spark, empty_dir):
    assert rows(factors.extend_saved_factors(spark, empty_dir)) == []


def test_loaded_model_predictions_match_fitted_model(spark, awkward_dir, out_dir):
    ratings = usable_ratings(spark, awkward_dir)
    fitted = FactorModel.fit(ratings, FactorSettings(rank=3, iterations=2))

    fitted.save(out_dir)

    loaded = FactorModel.load(spark, out_dir)
    assert loaded.settings == fitted.settings
    assert rows(loaded.predict(ratings)) == rows(fitted.predict(ratings))
    assert loaded.predict(ratings).count() == ratings.count()


@pytest.mark.parametrize("reg", [0.0, 0.001, 0.25])
def test_nonnegative_solutions_are_optimal_for_rank_deficient_systems(reg):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(500, 9, 12))
    y = rng.normal(size=(500, 9, 1))
    xtx = x.transpose(0, 2, 1) @ x
    xty = x.transpose(0, 2, 1) @ y

    solutions = normal_equations.solve(xtx, xty, reg, nonnegative=True)[:, :, None]

    gradient = xtx @ solutions + reg * solutions - xty
    assert np.abs(np.minimum(gradient, solutions)).max() < 1e-5


def test_holdout_predictions_beat_book_mean_baseline(spark, sample_dir, out_dir):
    predictions = rows(factors.als_holdout_predictions(spark, sample_dir, out_dir))

    scorable = sql_rows(
        f"WITH {SCORABLE_CTES} SELECT * EXCLUDE (n_rated) FROM scorable", sample_dir
    )
    assert [row[:3] for row in predictions] == [row[:3] for row in scorable]
    als_rmse = rmse(row[2:] for row in predictions)
    assert als_rmse < 0.8 * rmse(row[2:] for row in scorable)
    [(n_test,)] = sql_rows(f"WITH {HOLDOUT_CTES} SELECT count(*) FROM test", sample_dir)
    report = Workspace(spark, out_dir).read_report("als_error")
    squared_errors_by_book = defaultdict(list)
    for _, isbn, rating, prediction in predictions:
        squared_errors_by_book[isbn].append((rating - prediction) ** 2)
    assert report == pytest.approx(
        {
            "n_test": n_test,
            "n_scored": len(predictions),
            "n_books": len(squared_errors_by_book),
            "n_zero_error_books": 0,
            "macro_mse": np.mean(
                [np.mean(errors) for errors in squared_errors_by_book.values()]
            ),
            "rmse": als_rmse,
        }
    )


def test_holdout_predictions_do_not_depend_on_test_ratings(
    spark, awkward_dir, tmp_path
):
    altered_sql = f"WITH {HOLDOUT_CTES} FROM train UNION ALL SELECT user_id, isbn, 11 - rating FROM test"
    altered_dir = write_tables(tmp_path, ratings=sql_rows(altered_sql, awkward_dir))

    before, after = (
        rows(factors.als_holdout_predictions(spark, input_dir).drop("rating"))
        for input_dir in (awkward_dir, altered_dir)
    )

    assert before and [row[:2] for row in before] == [row[:2] for row in after]
    assert [row[2] for row in before] == pytest.approx(
        [row[2] for row in after], abs=1e-4
    )


def test_errors_by_user_activity(spark, sample_dir):
    actual = rows(factors.als_error_by_user_activity(spark, sample_dir))

    sql = f"""WITH {SCORABLE_CTES}
        SELECT pow(10, floor(log10(n_rated)))::BIGINT, count(DISTINCT user_id), count(*),
               sqrt(avg(pow(rating - book_mean, 2)))
        FROM scorable GROUP BY ALL"""
    assert_same_rows([row[:4] for row in actual], sql_rows(sql, sample_dir))
    [(baseline_rmse, als_rmse)] = [row[3:] for row in actual if row[0] == 10]
    assert als_rmse < baseline_rmse


def test_scoring_requires_only_saved_model_and_user_book_pairs(
    spark, awkward_dir, out_dir, tmp_path
):
    initial_scores = rows(factors.score_with_saved_factors(spark, awkward_dir, out_dir))
    model_dir = Workspace(spark, out_dir).current("factor_model")
    feed_dir = write_tables(tmp_path / "feed", rating_feed=awkward.RATING_FEED)

    actual = rows(
        factors.score_with_saved_factors(spark, feed_dir, model_dir=model_dir)
    )

    model = FactorModel.load(spark, model_dir)
    users = vectors_by_key(model.users)
    books = vectors_by_key(model.books)
    pairs = {
        event[1:3]
        for event in awkward.RATING_FEED
        if event[1] in users and event[2] in books
    }
    assert_same_rows(
        actual, [(u, b, float(np.dot(users[u], books[b]))) for u, b in sorted(pairs)]
    )
    assert actual == initial_scores


@pytest.mark.parametrize(
    ("job", "tried"),
    [
        (
            factors.als_sweep_rank,
            [(rank, 0.1, 10) for rank in (16, 20, 24, 28, 32, 36)],
        ),
        (
            factors.als_sweep_regularisation,
            [(32, reg, 10) for reg in (0.01, 0.05, 0.1, 0.15, 0.2, 0.25)],
        ),
        (
            factors.als_sweep_iterations,
            [(32, 0.25, n) for n in (8, 10, 12, 14, 16, 18, 20)],
        ),
    ],
)
def test_sweep_marks_lowest_rmse_trial_as_best(spark, sample_dir, job, tried):
    trials = rows(job(spark, sample_dir))

    sql = f"""WITH {SCORABLE_CTES}
        SELECT count(*), sqrt(avg(pow(rating - (SELECT avg(rating) FROM train), 2)))
        FROM scorable"""
    [(n_scorable, global_mean_rmse)] = sql_rows(sql, sample_dir)
    assert [row[:5] for row in trials] == [
        (i, *params, n_scorable) for i, params in enumerate(tried, 1)
    ]
    [best_rmse] = [error for *_, error, is_best in trials if is_best]
    assert best_rmse == min(error for *_, error, _ in trials) < global_mean_rmse


def test_sweep_without_test_rows_has_no_best_trial(spark, empty_dir):
    assert [row[4:] for row in rows(factors.als_sweep_rank(spark, empty_dir))] == [
        (0, None, False)
    ] * 6


@pytest.mark.parametrize("setting", [{"rank": 0}, {"iterations": 0}, {"reg": -0.1}])
def test_invalid_settings_are_rejected(setting):
    with pytest.raises(ValueError):
        FactorSettings(**setting)
