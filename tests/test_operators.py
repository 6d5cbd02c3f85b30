"""Tests for joins, ordering, splits, sketches and metrics against plain Python references."""

import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    monotonically_increasing_id,
    rand,
    when,
)

from shelfwise.functions.numbers import parse_truncated_int
from shelfwise.operators import joins, ordering, sketches, splits
from shelfwise.plans import income, profiling
from shelfwise.plans.income_sql import LABELLED_PEOPLE_CTES
from shelfwise.session import create_local_df
from shelfwise.sources.scratch import materialize
from tests.support import reference_auc, physical_plan, rows, session_settings, sql_rows


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table where a third of the rows share one hot key and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 997)
    return spark.range(0, 12_000, numPartitions=16).select(key.alias("key"))


def test_row_hashes_are_independent_of_input_order(spark):
    records = [(1, None), (None, 1), (None, None), (2, 2)] * 5

    def hash_rows(input_rows):
        df = create_local_df(spark, input_rows, "a int, b int").coalesce(1)
        return rows(
            joins.with_row_hash(df.withColumn("c", create_map(lit(0), "a"))).drop("c")
        )

    assert hash_rows(records) == hash_rows(records[::-1])
    assert len(set(hash_rows(records))) == len(records)


def test_join_lookup_broadcasts_only_small_tables(spark, skewed_facts):
    small_df, large_df = (
        spark.range(n).withColumnRenamed("id", "key") for n in (10, 10**12)
    )

    assert "Broadcast" in physical_plan(
        joins.join_lookup(skewed_facts, small_df, "key", "left")
    )
    assert "Broadcast" not in physical_plan(
        joins.join_lookup(skewed_facts, large_df, "key", "left")
    )
    with pytest.raises(ValueError):
        joins.join_lookup(skewed_facts, small_df, "key", "full")


def test_top_k_applies_group_limit_before_shuffle(skewed_facts):
    scored_df = skewed_facts.withColumn("score", rand(1))

    plan = physical_plan(ordering.top_k_per_group(scored_df, "key", ["score"], 3))

    assert "row_number(), 3, Partial" in plan.split("Exchange")[-1]


def test_hash_split_ignores_partitioning_and_respects_weights(spark):
    weights = {"a": 1, "b": 2, "c": 7}
    keys_df = spark.range(20_000)

    split_df = splits.split_by_key_hash(keys_df, ["id"], weights)

    assert rows(split_df) == rows(
        splits.split_by_key_hash(keys_df.repartition(3), ["id"], weights)
    )
    assert rows(split_df) != rows(
        splits.split_by_key_hash(keys_df, ["id"], weights, salt="other")
    )
    fractions = {
        name: count / 20_000 for name, count in rows(split_df.groupBy("split").count())
    }
    assert fractions == pytest.approx({"a": 0.1, "b": 0.2, "c": 0.7}, abs=0.01)
    with pytest.raises(ValueError):
        splits.split_by_key_hash(keys_df, ["id"], {"a": 2, "b": -1})


SCORE_DISTRIBUTIONS = {
    "spread": lambda value: value,
    "few ties": lambda value: float(round(value)),
    "all tied": lambda value: 0.5,
    "crowded": lambda value: 1e6 if value > 3 else value * 1e-12,
    "infinite": lambda value: float("inf") if value > 1 else value,
}


def test_approx_auc_matches_reference_on_census_holdout(spark, sample_dir):
    scored = sql_rows(
        f"""WITH {LABELLED_PEOPLE_CTES},
        shares AS (
            SELECT age, education_years, gender, race, avg(label) AS score
            FROM labelled WHERE split = 'train' GROUP BY ALL
        )
        SELECT label, score FROM labelled NATURAL JOIN shares WHERE split = 'test'""",
        sample_dir,
    )
    n_positive = sum(label for label, _ in scored)

    assert rows(income.approx_auc(spark, sample_dir)) == [
        (
            n_positive,
            len(scored) - n_positive,
            pytest.approx(reference_auc(scored), abs=0.0022),
        )
    ]


def test_approx_cardinalities_are_within_tolerance(spark, data_dir):
    sources = {
        "authors": "author FROM books",
        "pairs": "user_id || ':' || isbn FROM ratings",
        "publishers": "publisher FROM books",
        "rated_books": "isbn FROM ratings",
        "raters": "user_id FROM ratings",
        "titles": "title FROM books",
    }
    expected = []
    for measure, source in sources.items():
        sql = f"SELECT count(v), count(DISTINCT v) FROM (SELECT {source}) AS t(v)"
        [(n_values, n_distinct)] = sql_rows(sql, data_dir)
        expected.append((measure, n_values, pytest.approx(n_distinct, rel=0.03)))

    assert rows(profiling.approx_key_cardinalities(spark, data_dir)) == expected


def test_heavy_hitters_match_exact_counts(spark, data_dir):
    sql = " UNION ALL ".join(
        f"""SELECT '{side}', {key}::VARCHAR, count(*), (SELECT count({key}) FROM ratings) AS n
        FROM ratings WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) * 200 >= n"""
        for side, key in (("user", "user_id"), ("book", "isbn"))
    )

    assert rows(profiling.approx_heavy_keys(spark, data_dir)) == sql_rows(sql, data_dir)


def test_heavy_hitter_at_threshold_is_detected_among_unique_keys(spark):
    row_id = col("id")
    key = when(row_id % 200 == 0, -1).when(row_id % 250 == 1, -2).otherwise(row_id)
    keys_df = spark.range(0, 100_000, numPartitions=13).select(key.alias("key"))

    assert rows(sketches.find_heavy_hitters(keys_df, "key", 0.005)) == [
        (-1, 500, 100_000)
    ]


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    estimates = rows(profiling.approx_quartiles(spark, data_dir))

    assert len(estimates) == 6
    for column, n, *quartiles in estimates:
        table = "ratings" if column == "rating" else "census"
        sql = f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL"
        values = [value for (value,) in sql_rows(sql, data_dir)]
        assert n == len(values)
        if n == 0:
            assert quartiles == [None] * 3
            continue
        for probability, value in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.001 * n + 1)
                <= probability * n
                <= max_rank + (0.001 * n + 1)
            )


def test_parse_truncated_int_does_not_round_long_decimals(spark):
    expected = {
        "34.99999999999999999": 34,
        " -0.99999999999999999999 ": 0,
        "2147483647.9999999999999": 2**31 - 1,
        "0000000000000000000034.9999999999999999": 34,
        "0.0034999999999999999999e4": 34,
        "3400000000000000000000.0e-20": 34,
        "2147483648.0000000000001": None,
    }
    df = create_local_df(spark, zip(expected), "text string")

    assert dict(rows(df.select("text", parse_truncated_int(col("text"))))) == expected


def test_inner_holdout_splits_the_training_set(spark):
    ratings = spark.range(2_000).selectExpr("id AS user_id", "'b' AS isbn")
    train_df, _ = splits.get_train_test(splits.rating_holdout(ratings))

    fit_df, validation_df = splits.get_train_test(splits.inner_rating_holdout(ratings))

    assert (
        rows(fit_df.union(validation_df)) == rows(train_df)
        and 250 < validation_df.count() < 400
    )


def test_top_k_uses_salting_above_window_group_limit_threshold(spark, skewed_facts):
    scored_df = skewed_facts.withColumn("score", monotonically_increasing_id())
    expected = rows(ordering.top_k_per_group(scored_df, "key", ["score"], 4))

    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "3"}
    ):
        salted_df = ordering.top_k_per_group(scored_df, "key", ["score"], 4)
        assert rows(salted_df) == expected and "_salt" in physical_plan(salted_df)
