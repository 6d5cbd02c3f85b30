"""Least-squares fold-in: solve for each key's factors with the other side's factors held fixed."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    avg,
    col,
    collect_list,
    get,
    posexplode,
    sort_array,
    struct,
)

from shelfwise.models.normal_equations import solve_examples, solve_sums


@dataclass(frozen=True)
class FactorSettings:
    """Factor model hyperparameters. Defaults match the final model; ``reg`` applies per rating."""

    rank: int = 32
    reg: float = 0.25
    iterations: int = 20
    nonnegative: bool = True
    seed: int = 5

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.reg < 0:
            raise ValueError(
                f"rank and iterations must be positive and reg not negative: {self}"
            )


def fold_in(
    ratings: DataFrame, key: str, settings: FactorSettings, hot_key_threshold: int
) -> DataFrame:
    """Return ``n_ratings`` and the least-squares ``factors`` per key, for keys of any size.

    ``ratings`` has one row per rating: the key, its ``n_ratings``, the fixed side's ``factors`` and
    the ``rating``. Keys with up to ``hot_key_threshold`` ratings have their rows collected into a
    list. Hot keys use partial aggregation of the normal equations, which gives the same solution.
    """
    reg = settings.reg
    nonnegative = settings.nonnegative
    is_hot = col("n_ratings") > hot_key_threshold
    example = array_append("factors", col("rating").cast("float"))
    examples = ratings.select(key, "n_ratings", example.alias("example"))

    @arrow_udf("array<float>")
    def solve_examples_udf(example_lists: pa.Array) -> pa.Array:
        return solve_examples(example_lists, reg, nonnegative)

    @arrow_udf("array<float>")
    def solve_sums_udf(systems: pa.Array) -> pa.Array:
        return solve_sums(systems, reg, nonnegative)

    x = col("x").cast("double")
    means = (avg(x * get("example", column)) for column in range(settings.rank + 1))
    hot_key_factors = (
        examples.filter(is_hot)
        .select("*", posexplode(F.slice("example", 1, settings.rank)).alias("row", "x"))
        .groupBy(key, "n_ratings", "row")
        .agg(array(*means).alias("means"))
        .groupBy(key, "n_ratings")
        .agg(sort_array(collect_list(struct("row", "means")))["means"].alias("factors"))
        .withColumn("factors", solve_sums_udf("factors"))
    )
    regular_key_factors = (
        examples.filter(~is_hot)
        .groupBy(key, "n_ratings")
        .agg(collect_list("example").alias("factors"))
        .withColumn("factors", solve_examples_udf("factors"))
    )
    return regular_key_factors.union(hot_key_factors)
