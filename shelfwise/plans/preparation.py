"""Jobs that prepare ratings for modelling: integer IDs, splits and cold-start coverage."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwise.operators.ordering import union_all
from shelfwise.operators.ratings import (
    KEY_BY_SIDE,
    assign_dense_ids,
    item_id_collisions,
    entity_columns,
)
from shelfwise.operators.splits import cold_start_groups, nested_rating_sample
from shelfwise.plans.inputs import read_split_ratings, usable_ratings
from shelfwise.session import run_concurrently
from shelfwise.sources.tables import read_tables


def dense_id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup between user and book keys and zero-based dense IDs assigned in key order."""
    ratings = usable_ratings(spark, data_dir)

    def build_id_map(side: str) -> DataFrame:
        dense_ids = assign_dense_ids(ratings, KEY_BY_SIDE[side])
        return dense_ids.select(*entity_columns(side), col("dense_id").cast("int"))

    return union_all(
        run_concurrently(spark, [partial(build_id_map, side) for side in KEY_BY_SIDE])
    )


def hashed_isbn_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map ISBNs to hashed item IDs and report hash collisions."""
    tables = read_tables(spark, data_dir, "books", "ratings")
    return item_id_collisions(union_all(table.select("isbn") for table in tables))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic 80/20 train/test split of the ratings that all models use."""
    return read_split_ratings(spark, data_dir)


def nested_sample_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 20% sample for quick experiments and split it into train and test."""
    return nested_rating_sample(usable_ratings(spark, data_dir)).drop("bucket")


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many holdout ratings cannot be scored because the user or book is unseen."""
    return cold_start_groups(read_split_ratings(spark, data_dir))
