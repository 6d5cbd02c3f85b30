"""Tests for the runtime and disk usage of factor model training and inference."""

import re

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.models import alternation, blocks
from shelfwise.models import factors as factor_models
from shelfwise.models.factors import FactorModel, FactorSettings
from shelfwise.operators.splits import rating_holdout, get_train_test
from shelfwise.plans import factors
from shelfwise.session import comes_straight_from_files
from shelfwise.sources import files
from tests.support import brute_force_recommendations, rows, vectors_by_key
from tests.test_factor_model import (
    force_four_waves,
    list_scratch_files,
    skewed_ratings,
)

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8_000


@pytest.fixture(scope="module")
def model(spark):
    return FactorModel.fit(skewed_ratings(spark), FactorSettings(rank=36, iterations=1))


@pytest.mark.parametrize(("last", "n_bytes"), [(10, 1), (-128, 1), (7.5, 4), (300, 4)])
def test_block_layout_downcasts_ratings_to_one_byte_only_if_lossless(last, n_bytes):
    ratings = pa.array([1, 5, last], pa.float32())
    cells = pa.table({"id": [0, 0, 0], "partner": [0, 1, 2], "rating": ratings})
    keys = pa.table(
        {"block": [0], "id": [0], "share": [0], "n_shares": [1], "isbn": ["b"]}
    )

    block_ratings = blocks.build_block_layout(cells, keys, 1)["ratings"]

    assert block_ratings.tolist() == [1, 5, last] and block_ratings.itemsize == n_bytes


def test_recommend_materializes_requested_users_before_search(
    spark, model, monkeypatch
):
    reads = skewed_ratings(spark).drop("rating")
    original_search = factor_models.top_unread
    search_inputs = []

    def search_spy(users, books, user_reads, *args):
        search_inputs.extend([users, user_reads])
        return original_search(users, books, user_reads, *args)

    monkeypatch.setattr(factor_models, "top_unread", search_spy)
    recs_df = model.recommend(
        model.books.select("isbn"), reads, 3, reads.filter("user_id % 7 = 1")
    )

    assert list(map(comes_straight_from_files, search_inputs)) == [True, True]
    users = vectors_by_key(model.users.filter("user_id % 7 = 1"))
    assert rows(recs_df) == brute_force_recommendations(
        users, vectors_by_key(model.books), rows(reads), 3
    )


@pytest.mark.parametrize(
    ("job", "next_step"),
    [
        (factors.score_with_saved_factors, "save"),
    ],
)
def test_job_deletes_solver_blocks_before_next_step(
    spark, awkward_dir, monkeypatch, job, next_step
):
    before = list_scratch_files(spark)
    new_files = set()

    def interrupt(*_):
        new_files.update(list_scratch_files(spark) - before)
        raise InterruptedError

    monkeypatch.setattr(FactorModel, next_step, interrupt)
    with pytest.raises(InterruptedError):
        job(spark, awkward_dir)

    assert {path.suffix for path in new_files} == {".parquet"}


@pytest.mark.parametrize(
    "array",
    [
        np.array([[0.0, -0.0, np.nan], [np.inf, 1e-45, -3.3]], np.float32),
        np.arange(12, dtype=np.float32).reshape(3, 4).T,
        np.array([0, -1, 2**31 - 1], np.int32),
        np.empty((0, 4), np.float32),
    ],
)
def test_pack_array_round_trip_is_bit_exact(array):
    restored = blocks.unpack_array(blocks.pack_array(array))

    assert (restored.dtype, restored.shape) == (array.dtype, array.shape)
    assert restored.tobytes() == array.tobytes()


def test_fit_does_not_duplicate_ratings_or_factors_on_disk(spark, monkeypatch):
    force_four_waves(spark, monkeypatch, 900)
    factorize = factor_models.RatingMatrix.factorize
    materialize = alternation.materialize_in_turn
    before = list_scratch_files(spark)
    cell_files_exist = []
    block_counts = []

    def factorize_spy(matrix, settings):
        cell_files_exist.extend(
            files.exists(spark, path) for path in matrix.cells.inputFiles()
        )
        return factorize(matrix, settings)

    def record_block_count(part):
        block_counts.append(
            sum(not path.suffix for path in list_scratch_files(spark) - before)
        )
        return part

    def materialize_spy(session, parts, schema):
        return materialize(session, map(record_block_count, parts), schema)

    monkeypatch.setattr(factor_models.RatingMatrix, "factorize", factorize_spy)
    monkeypatch.setattr(alternation, "materialize_in_turn", materialize_spy)
    model = FactorModel.fit(skewed_ratings(spark), FactorSettings(rank=2, iterations=1))

    assert cell_files_exist and not any(cell_files_exist)
    assert (
        np.diff(block_counts[:5]).tolist()
        == [-spark.sparkContext.defaultParallelism] * 4
    )
    rating_counts_df = skewed_ratings(spark).groupBy("user_id").count()
    assert rows(model.users.drop("factors")) == rows(rating_counts_df)
