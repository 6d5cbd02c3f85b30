"""Sketch-based profiling: each task emits one fixed-size sketch, so no input rows are shuffled."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from shelfwise.operators.profiling import QUARTILES, compute_named_aggregates
from shelfwise.session import create_local_df

# 2**14 HyperLogLog registers have a standard error of 0.8%.
_REGISTER_BITS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 10_000


def estimate_distinct(
    table: DataFrame, measures: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count rows without nulls and estimate their cardinality for each named group of columns."""
    aggregates = {}
    for name, columns in measures.items():
        all_non_null = lit(True)
        for column in columns:
            all_non_null &= col(column).isNotNull()
        sketch = hll_sketch_agg(when(all_non_null, xxhash64(*columns)), _REGISTER_BITS)
        aggregates[name] = {
            "n_values": count_if(all_non_null),
            "estimate": hll_sketch_estimate(sketch),
        }
    return compute_named_aggregates(table, "measure", aggregates)


def estimate_quartiles(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null count and approximate quartiles of each column."""
    aggregates = {}
    for column in columns:
        percentiles = percentile_approx(
            column, list(QUARTILES.values()), QUANTILE_ACCURACY
        )
        quartiles = {name: get(percentiles, i) for i, name in enumerate(QUARTILES)}
        aggregates[column] = {"n_values": F.count(column), **quartiles}
    return compute_named_aggregates(table, "column_name", aggregates)


def find_heavy_hitters(table: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return keys in at least ``min_share`` of non-null rows, with ``estimate`` and ``n_total``.

    A frequent-items sketch yields at most ``2 / min_share`` candidates, including every heavy
    hitter. A second scan counts only those candidates individually, so the estimates are exact.
    """
    keys = table.select(key).dropna()
    candidates = keys.stat.freqItems([key], min_share / 2).first()[0]
    candidate_key = when(col(key).isin(candidates), col(key))
    counts = dict(keys.groupBy(candidate_key).count().collect())
    n_total = sum(counts.values())
    heavy_hitters = [
        (value, count, n_total)
        for value, count in counts.items()
        if value is not None and count / n_total >= min_share
    ]
    schema = f"{keys.schema.toDDL()}, estimate bigint, n_total bigint"
    return create_local_df(table.sparkSession, heavy_hitters, schema)
