"""Explicit rating filters, ID mappings and per-user views of the ratings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from shelfwise.functions.hashing import hashed_item_id
from shelfwise.operators.joins import HotKeys, distinct_keys, join_lookup, join_lookups
from shelfwise.operators.ordering import number_rows, top_k, top_k_per_group

RATING_KEY = ("user_id", "isbn")

# Key column for each entity type (``side``) in results that combine users and books.
KEY_BY_SIDE = {"user": "user_id", "book": "isbn"}


def is_explicit() -> Column:
    """Check that a row has a user, a book and a non-zero rating. A 0 is implicit feedback."""
    return col("user_id").isNotNull() & col("isbn").isNotNull() & (col("rating") != 0)


def explicit_ratings(ratings: DataFrame) -> DataFrame:
    """Return the explicit ratings used for training, keeping duplicate user-book pairs."""
    return ratings.filter(is_explicit()).select(*RATING_KEY, "rating")


def entity_columns(side: str) -> list[Column]:
    """Return the ``side`` and ``entity`` (key cast to string) columns for users or books."""
    return [
        lit(side).alias("side"),
        col(KEY_BY_SIDE[side]).cast("string").alias("entity"),
    ]


def assign_dense_ids(frame: DataFrame, key: str) -> DataFrame:
    """Assign each distinct key a consecutive, zero-based ``dense_id`` in ascending key order."""
    return number_rows(distinct_keys(frame, key), [key], "dense_id")


def item_id_collisions(isbns: DataFrame) -> DataFrame:
    """Return each distinct ``isbn``, its hashed ``item_id`` and how many ISBNs share that ID."""
    hashed = distinct_keys(isbns, "isbn").withColumn(
        "item_id", hashed_item_id(col("isbn"))
    )
    return hashed.withColumn(
        "n_sharing", count("*").over(Window.partitionBy("item_id"))
    )


def user_activity(ratings: DataFrame) -> DataFrame:
    """Count rows, explicit ratings and distinct explicitly rated books for each user."""
    pair_counts = (
        ratings.dropna(subset="user_id")
        .groupBy("user_id", when(is_explicit(), col("isbn")).alias("rated_isbn"))
        .count()
    )
    is_rated = col("rated_isbn").isNotNull()
    return pair_counts.groupBy("user_id").agg(
        F.sum("count").alias("n_rows"),
        F.sum(when(is_rated, col("count")).otherwise(0)).alias("n_ratings"),
        count("rated_isbn").alias("n_books"),
    )


def most_active_users(ratings: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` users by row count, breaking ties by ascending ``user_id``."""
    counts = ratings.groupBy("user_id").agg(count("*").alias("n_ratings"))
    return top_k(counts, [desc("n_ratings"), "user_id"], k).select(
        "rank", *counts.columns
    )


def top_rated_books_per_user(ratings: DataFrame, books: DataFrame, k: int) -> DataFrame:
    """Return each user's ``k`` top-rated catalogue books. Duplicate pairs use their max rating."""
    hot_keys = HotKeys(ratings, ["isbn"])
    matched = join_lookup(ratings, books.select("isbn"), "isbn", "left_semi", hot_keys)
    max_ratings = matched.groupBy(*RATING_KEY).agg(F.max("rating").alias("rating"))
    top_rated = top_k_per_group(max_ratings, "user_id", [desc("rating"), "isbn"], k)
    with_titles = join_lookup(
        top_rated, books.select("isbn", "title"), "isbn", "inner", hot_keys
    )
    return with_titles.select("user_id", "rank", "isbn", "rating", "title")


def reading_history(
    ratings: DataFrame, books: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the given users' ratings of catalogue books, joined with the book titles."""
    lookups = [
        (distinct_keys(users, "user_id"), "user_id"),
        (books.select("isbn", "title"), "isbn"),
    ]
    return join_lookups(ratings, lookups).select("user_id", "rating", "isbn", "title")
