"""Deterministic train/test splits.

``DataFrame.randomSplit`` depends on how the rows are partitioned. These splits hash the keys, so a
row and all its duplicates are assigned to the same split in every job and on every cluster.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from shelfwise.functions.hashing import N_BUCKETS, split_bucket
from shelfwise.operators.joins import HotKeys, distinct_keys, join_lookups
from shelfwise.operators.ratings import RATING_KEY
from shelfwise.sources.scratch import materialize

TRAIN = "train"
TEST = "test"
SALT = "1"


def split_by_key_hash(
    frame: DataFrame,
    keys: Sequence[str],
    weights: Mapping[str, float],
    salt: str = SALT,
) -> DataFrame:
    """Add ``bucket`` and ``split`` columns, assigning bucket ranges in the order of ``weights``."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(f"weights must be non-negative and not all zero: {weights}")
    bounds = [
        round(N_BUCKETS * cum_weight / total)
        for cum_weight in accumulate(weights.values())
    ]
    *leading_splits, (last_name, _) = zip(weights, bounds, strict=True)
    split_expr = lit(last_name)
    for name, upper_bound in reversed(leading_splits):
        split_expr = when(col("bucket") < upper_bound, name).otherwise(split_expr)
    return frame.withColumn("bucket", split_bucket(salt, *keys)).withColumn(
        "split", split_expr
    )


def rating_holdout(ratings: DataFrame, salt: str = SALT) -> DataFrame:
    """Return the holdout split shared by all rating models: about 20% test and 80% train."""
    return split_by_key_hash(ratings, RATING_KEY, {TEST: 0.2, TRAIN: 0.8}, salt)


def inner_rating_holdout(ratings: DataFrame, salt: str = SALT) -> DataFrame:
    """Split the shared holdout's training set again, for tuning without test set leakage."""
    train, _ = get_train_test(rating_holdout(ratings, salt))
    return rating_holdout(train, f"{salt}/tuning")


def nested_rating_sample(ratings: DataFrame, salt: str = SALT) -> DataFrame:
    """Take a 20% sample for quick experiments and split it into 80% train and 20% test."""
    outer_split = split_by_key_hash(
        ratings, RATING_KEY, {"rest": 0.8, "sample": 0.2}, salt
    )
    sample = outer_split.filter(col("split") == "sample")
    return split_by_key_hash(
        sample, RATING_KEY, {TRAIN: 0.8, TEST: 0.2}, f"{salt}/inner"
    )


def census_holdout(census: DataFrame, key: str, salt: str = SALT) -> DataFrame:
    """Return the holdout split shared by all income models: about 70% train and 30% test."""
    return split_by_key_hash(census, [key], {TRAIN: 0.7, TEST: 0.3}, salt)


def get_train_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets without the ``bucket`` and ``split`` columns."""
    train, test = (split_df.filter(col("split") == name) for name in (TRAIN, TEST))
    return train.drop("bucket", "split"), test.drop("bucket", "split")


def materialize_train_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the same sets as ``get_train_test``, materialized once for repeated reads."""
    return get_train_test(materialize(split_df.drop("bucket")))


def cold_start_groups(split_df: DataFrame) -> DataFrame:
    """Count test ratings, users and books by ``user_known`` and ``book_known``, with ``share``."""
    train, test = get_train_test(split_df)
    flags = {"user_id": "user_known", "isbn": "book_known"}
    train_key_lookups = [
        (distinct_keys(train, key).withColumn(flag, lit(True)), key)
        for key, flag in flags.items()
    ]
    groups = (
        join_lookups(test, train_key_lookups, "left", HotKeys(split_df, RATING_KEY))
        .fillna(False, list(flags.values()))
        .groupBy(*flags.values())
        .agg(
            count("*").alias("n_ratings"),
            count_distinct("user_id").alias("n_users"),
            count_distinct("isbn").alias("n_books"),
        )
    )
    # The unpartitioned window is safe because there are at most four rows.
    n_test = F.sum("n_ratings").over(Window.partitionBy())
    return groups.withColumn("share", col("n_ratings") / n_test)
