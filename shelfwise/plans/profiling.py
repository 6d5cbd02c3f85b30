"""Jobs that profile the raw tables before cleaning or training."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first, lit

from shelfwise.operators import profiling, sketches
from shelfwise.operators.cleaning import SiteTables, drop_incomplete
from shelfwise.operators.ordering import union_all, top_k
from shelfwise.operators.ratings import (
    RATING_KEY,
    KEY_BY_SIDE,
    most_active_users,
    entity_columns,
    user_activity,
)
from shelfwise.plans.inputs import read_site_tables, usable_ratings
from shelfwise.session import run_concurrently
from shelfwise.sources.tables import read_table, read_tables

CENSUS_NUMERIC_COLUMNS = (
    "age",
    "education_years",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and empty strings in every column of the raw tables."""
    table_names = ("users", "books", "ratings", "census")
    return count_missing_by_table(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def nan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NaNs and nulls separately in the numeric columns of the rating tables."""
    tables = {
        name: read_table(spark, data_dir, name) for name in ("ratings", "rating_feed")
    }
    return _profile_tables(tables, profiling.nan_counts)


def key_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct user and book counts for each table before joining."""
    return key_counts(read_site_tables(spark, data_dir))


def orphan_rating_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the user and book keys in ratings that are missing from their dimension tables."""
    tables = read_site_tables(spark, data_dir)
    return union_all(
        profiling.find_orphan_keys(tables.ratings, dimension, KEY_BY_SIDE[side]).select(
            *entity_columns(side), "n_ratings"
        )
        for side, dimension in (("user", tables.users), ("book", tables.books))
    )


def location_defect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users whose location is missing or malformed, by defect type."""
    return profiling.count_location_defects(read_table(spark, data_dir, "users"))


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, explicit ratings and distinct books per user."""
    return user_activity(read_table(spark, data_dir, "ratings"))


def top_raters(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Find the users with the most explicit ratings."""
    return most_active_users(usable_ratings(spark, data_dir), k)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each rating, including zeros, and the exact quartiles."""
    return rating_shares(read_table(spark, data_dir, "ratings"))


def rating_density(
    spark: SparkSession, data_dir: str, *, n_points: int = 100
) -> DataFrame:
    """Compute a kernel density estimate of the ratings for a violin plot."""
    return profiling.kernel_density(
        read_table(spark, data_dir, "ratings"), "rating", n_points
    )


def ratings_head_and_tail(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Preview the first and last ratings in key order, with nulls last."""
    ratings = read_table(spark, data_dir, "ratings")
    ascending = [asc_nulls_last(name) for name in ratings.columns]
    tail = ratings.orderBy(*(desc_nulls_first(name) for name in ratings.columns)).limit(
        k
    )
    return union_all(
        top_k(df, ascending, k, "position").select(
            lit(edge).alias("edge"), "position", *ratings.columns
        )
        for edge, df in (("head", ratings), ("tail", tail))
    )


def approx_key_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of users, books, user-book pairs and categories."""
    ratings, books = read_tables(spark, data_dir, "ratings", "books")
    rating_keys = {"raters": ["user_id"], "rated_books": ["isbn"], "pairs": RATING_KEY}
    book_keys = {
        "titles": ["title"],
        "authors": ["author"],
        "publishers": ["publisher"],
    }
    return sketches.estimate_distinct(ratings, rating_keys).union(
        sketches.estimate_distinct(books, book_keys)
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter users and books in the ratings without counting every key."""
    ratings = read_table(spark, data_dir, "ratings")

    def find_heavy_keys(side: str) -> DataFrame:
        heavy_hitters = sketches.find_heavy_hitters(ratings, KEY_BY_SIDE[side], share)
        return heavy_hitters.select(*entity_columns(side), "estimate", "n_total")

    return union_all(
        run_concurrently(
            spark, [partial(find_heavy_keys, side) for side in KEY_BY_SIDE]
        )
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the ratings and of each numeric census column."""
    ratings, census = read_tables(spark, data_dir, "ratings", "census")
    return sketches.estimate_quartiles(ratings, ["rating"]).union(
        sketches.estimate_quartiles(census, CENSUS_NUMERIC_COLUMNS)
    )


def count_missing_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls and empty strings per ``table_name`` and ``column_name``."""
    return _profile_tables(tables, profiling.missing_counts)


def key_counts(tables: SiteTables) -> DataFrame:
    """Count rows and distinct keys per table after dropping incomplete rows and zero ratings."""
    keys_by_table = {
        name: table.select(*(key for key in RATING_KEY if key in table.columns))
        for name, table in drop_incomplete(tables)._asdict().items()
    }
    return _profile_tables(keys_by_table, profiling.distinct_counts)


def rating_shares(ratings: DataFrame) -> DataFrame:
    """Compute the count and share of each rating, along with the quartiles."""
    return profiling.value_distribution(ratings, "rating").withColumnRenamed(
        "count", "n_ratings"
    )


def _profile_tables(
    tables: Mapping[str, DataFrame], profile: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        profile(table).select(lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )
