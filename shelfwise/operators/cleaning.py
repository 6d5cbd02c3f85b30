"""Clean users, books and ratings, and enforce referential integrity between them.

Only null counts as missing here. Keys match exactly, and duplicate rows are neither dropped nor
multiplied.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping,
    lit,
    struct,
    when,
)

from shelfwise.functions.numbers import parse_truncated_int
from shelfwise.functions.text import (
    is_non_empty,
    parse_location_fields,
    split_location_parts,
    starts_with_letter,
)
from shelfwise.operators.joins import HotKeys, join_lookup, join_lookups, semi_join
from shelfwise.operators.ratings import RATING_KEY, explicit_ratings
from shelfwise.operators.star import Star
from shelfwise.session import run_concurrently, create_local_df, repartition_small_input

DEFAULT_COUNTRY = "usa"

BOOK_TEXT_COLUMNS = ("author", "title", "publisher")
LOCATION_COLUMNS = ("city", "state", "country")
CASE_COLUMNS = [
    *RATING_KEY,
    "rating",
    *BOOK_TEXT_COLUMNS,
    *LOCATION_COLUMNS,
    "year",
    "age",
]


class SiteTables(NamedTuple):
    """The users, books and ratings tables of a book site."""

    users: DataFrame
    books: DataFrame
    ratings: DataFrame


def split_location(users: DataFrame) -> DataFrame:
    """Replace ``location`` with ``city``, ``state`` and ``country``."""
    # The explode blocks predicate pushdown, which would re-evaluate the split in later filters.
    with_parts = users.withColumn(
        "location", explode(array(split_location_parts(col("location"))))
    )
    return with_parts.select("*", *parse_location_fields(col("location"))).drop(
        "location"
    )


def is_located_in(country: str) -> Column:
    """Check that a parsed location is in ``country`` and its city starts with a letter."""
    return (col("country") == country) & starts_with_letter(col("city"))


def drop_incomplete(site: SiteTables) -> SiteTables:
    """Drop users without location or age, books without publisher, and ratings of 0."""
    return SiteTables(
        site.users.dropna(subset=["location", "age"]),
        site.books.dropna(subset="publisher"),
        site.ratings.filter(~col("rating").eqNullSafe(0)),
    )


def filter_eligible(site: SiteTables, country: str) -> SiteTables:
    """Apply the single-table filters and split user locations into columns."""
    complete = drop_incomplete(site)
    return complete._replace(
        users=split_location(complete.users).filter(is_located_in(country))
    )


def matched_ratings(site: SiteTables) -> DataFrame:
    """Return the ratings that have both a matching user and a matching book."""
    lookups = [
        (site.users.select("user_id"), "user_id"),
        (site.books.select("isbn"), "isbn"),
    ]
    return join_lookups(site.ratings, lookups, "left_semi").select(site.ratings.columns)


def restrict_to_ratings(site: SiteTables, ratings: DataFrame) -> SiteTables:
    """Return the given ratings with only the users and books they reference."""
    return SiteTables(
        semi_join(site.users, ratings, "user_id"),
        semi_join(site.books, ratings, "isbn"),
        ratings,
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row that sorts last by the remaining columns."""
    value_struct = struct(*(name for name in df.columns if name != key))
    return df.groupBy(key).agg(F.max(value_struct).alias("kept")).select(key, "kept.*")


def compute_funnel_counts(site: SiteTables, country: str) -> DataFrame:
    """Count the rows left in each table after each cleaning step. Assumes unique keys."""
    spark = site.ratings.sparkSession
    complete = drop_incomplete(site)
    actions = [
        _count_matched_rows(complete, country).first,
        *(df.count for df in (*site, *complete)),
    ]
    (
        counts,
        n_users,
        n_books,
        n_ratings,
        n_complete_users,
        n_complete_books,
        n_explicit,
    ) = run_concurrently(spark, actions)
    stages = [
        ("raw", n_users, n_books, n_ratings),
        ("complete", n_complete_users, n_complete_books, n_ratings),
        ("explicit", n_complete_users, n_complete_books, n_explicit),
        (
            "matched",
            counts.matched_users,
            counts.matched_books,
            counts.matched_ratings or 0,
        ),
        (
            "located",
            counts.final_users,
            counts.matched_books,
            counts.matched_ratings or 0,
        ),
        ("final", counts.final_users, counts.final_books, counts.final_ratings or 0),
    ]
    schema = "step int, stage string, n_users bigint, n_books bigint, n_ratings bigint"
    return create_local_df(
        spark, [(step, *stage) for step, stage in enumerate(stages)], schema
    )


def complete_cases(users: DataFrame, books: DataFrame, ratings: DataFrame) -> Star:
    """Build a star of ratings with user and book dimensions, dropping rows with missing values.

    ``users`` must have their location split. ``year`` and ``age`` are parsed as integers. Invalid
    numbers and empty strings count as missing. Joining the star yields the ``CASE_COLUMNS``.
    """
    book_dim = books.select(
        "isbn", *BOOK_TEXT_COLUMNS, parse_truncated_int(col("pub_year")).alias("year")
    )
    user_dim = users.select(
        "user_id", *LOCATION_COLUMNS, parse_truncated_int(col("age")).alias("age")
    )
    dimensions = {
        "user_id": _drop_missing_values(user_dim, LOCATION_COLUMNS),
        "isbn": _drop_missing_values(book_dim, BOOK_TEXT_COLUMNS),
    }
    return Star(ratings.select(*RATING_KEY, "rating").dropna(), dimensions)


def modelling_cases(site: SiteTables, country: str) -> Star:
    """Return the complete cases among the explicit ratings from users in ``country``."""
    country_users = split_location(site.users).filter(is_located_in(country))
    return complete_cases(
        country_users,
        site.books,
        repartition_small_input(explicit_ratings(site.ratings)),
    )


def _drop_missing_values(df: DataFrame, text_cols: tuple[str, ...]) -> DataFrame:
    for name in text_cols:
        df = df.filter(is_non_empty(col(name)))
    return df.dropna()


def _count_matched_rows(complete: SiteTables, country: str) -> DataFrame:
    """Return one row with each table's row count at the matched and final stages.

    Each rating is flagged once with the steps it passes, instead of running the steps in sequence.
    """
    hot_keys = HotKeys(complete.ratings, RATING_KEY)
    in_country = coalesce(is_located_in(country), lit(False))
    users = split_location(complete.users).select(
        "user_id", in_country.alias("located")
    )
    isbns = complete.books.select("isbn")
    matched = join_lookup(complete.ratings, isbns, "isbn", "left_semi", hot_keys)
    # ``located`` is null for a rating whose user is unknown or incomplete.
    flagged = join_lookup(matched, users, "user_id", "left", hot_keys)
    key_counts = flagged.groupingSets([["user_id"], ["isbn"]], *RATING_KEY).agg(
        (grouping("isbn") == 0).alias("is_book"),
        count("*").alias("n_matched"),
        count("located").alias("n_with_user"),
        count_if("located").alias("n_final"),
    )
    is_book = col("is_book")
    is_retained = col("n_final") > 0
    return key_counts.agg(
        count_if(~is_book & (col("n_with_user") > 0)).alias("matched_users"),
        count_if(is_book).alias("matched_books"),
        F.sum(when(is_book, col("n_matched"))).alias("matched_ratings"),
        count_if(~is_book & is_retained).alias("final_users"),
        count_if(is_book & is_retained).alias("final_books"),
        F.sum(when(is_book, col("n_final"))).alias("final_ratings"),
    )
