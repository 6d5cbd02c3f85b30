"""Tests comparing the top-k search for unread books with brute-force scoring."""

import numpy as np
import pytest

from shelfwise.models.factors import FINAL_SETTINGS, FactorModel
from shelfwise.operators.factor_search import top_unread
from shelfwise.plans.inputs import read_catalogue, usable_ratings
from shelfwise.session import create_local_df
from shelfwise.sources.outputs import Workspace
from tests.support import brute_force_recommendations, rows, vectors_by_key


@pytest.fixture(scope="module")
def market():
    """Return random user factors, book factors and reading history.

    Includes negative, duplicate and zero vectors, and users who have read all or nearly all books.
    """
    rng = np.random.default_rng(3)

    def make_vector():
        return (
            (rng.normal(0.7, 0.5, 5) * rng.uniform(0.3, 2)).astype(np.float32).tolist()
        )

    users = {user: make_vector() for user in range(70)} | {
        70: [0.0] * 5,
        2**40: [-1.0] * 5,
    }
    books = {f"b{book:02d}": make_vector() for book in range(45)} | {"zero": [0.0] * 5}
    books |= dict.fromkeys(["～", "\U0001f4d6", "X", "x", "", *"cdefghi"], [1.5] * 5)
    reads = [(user, isbn) for user in users for isbn in books if rng.random() < 0.1]
    reads += [(0, isbn) for isbn in books] + [(1, isbn) for isbn in list(books)[2:]]
    return users, books, [*reads, (2, "not a book"), (999, "b00")]


def run_top_unread(spark, dataset, k, **options):
    users, books, reads = dataset
    return rows(
        top_unread(
            create_local_df(
                spark, users.items(), "user_id bigint, factors array<float>"
            ),
            create_local_df(spark, books.items(), "isbn string, factors array<float>"),
            create_local_df(spark, reads, "user_id bigint, isbn string"),
            k,
            **options,
        )
    )


def test_top_unread_matches_brute_force_for_small_catalogue(spark, market):
    assert run_top_unread(spark, market, 5) == brute_force_recommendations(*market, 5)


def recommendations_from_saved_model(spark, data_dir, out_dir):
    model = FactorModel.load(spark, Workspace(spark, out_dir).current("factor_model"))
    assert model.settings == FINAL_SETTINGS
    catalogue = {
        isbn: details for isbn, *details in rows(read_catalogue(spark, data_dir))
    }
    books = {
        isbn: v for isbn, v in vectors_by_key(model.books).items() if isbn in catalogue
    }
    reads = rows(usable_ratings(spark, data_dir).drop("rating"))
    recs = brute_force_recommendations(vectors_by_key(model.users), books, reads, 5)
    return [(*row, *catalogue[row[2]]) for row in recs]
