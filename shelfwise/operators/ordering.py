"""Row numbering, running totals and top-k selection without a single-partition global sort."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
)

from shelfwise.functions.numbers import numeric_array_literal
from shelfwise.operators.joins import with_row_hash
from shelfwise.session import shuffle_partitions
from shelfwise.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def number_rows(frame: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Add consecutive, zero-based row numbers. The sort key must not have large groups of ties.

    Rows are range-partitioned, numbered within each partition, and offset by the row counts of
    the preceding partitions.
    """
    partitioned = materialize(
        frame.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_range", spark_partition_id())
        .withColumn(name, monotonically_increasing_id() % (1 << _ROW_BITS))
    )
    return _add_partition_offsets(partitioned, count("*"), name)


def with_running_total(
    frame: DataFrame, order: SortOrder, value_col: str, name: str
) -> DataFrame:
    """Add the running total of the integer column ``value_col``, excluding the current row."""
    partitioned = materialize(
        frame.repartitionByRange(*order)
        .withColumn("_range", spark_partition_id())
        .withColumn(name, exclusive_running_sum(value_col, ["_range"], order))
    )
    return _add_partition_offsets(partitioned, F.sum(value_col), name)


def exclusive_running_sum(value_col: str, keys: SortOrder, order: SortOrder) -> Column:
    """Sum ``value_col`` over preceding rows. Each window partition must fit in one task."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - col(value_col)


def top_k(frame: DataFrame, order: SortOrder, k: int, name: str = "rank") -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task emits only its local top ``k``."""
    top_rows = frame.orderBy(*order).limit(k)
    return top_rows.withColumn(name, row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    frame: DataFrame, group_col: str, order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a one-based ``rank``.

    Safe for skewed groups. For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``,
    Spark limits each group to ``k`` rows per task before the shuffle. For larger ``k``, a salted
    first pass prunes the groups instead.
    """

    def rank_and_limit(df: DataFrame, *keys: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn("rank", rank).filter(col("rank") <= k)

    spark = frame.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod("_draw", lit(shuffle_partitions(spark)))
        salted = with_row_hash(frame).withColumn("_salt", salt).drop("_draw")
        frame = rank_and_limit(salted, group_col, "_salt").drop("_salt", "rank")
    return rank_and_limit(frame, group_col)


def _add_partition_offsets(
    partitioned: DataFrame, total_expr: Column, name: str
) -> DataFrame:
    # Collects only one total per shuffle partition, regardless of data size.
    totals = dict(partitioned.groupBy("_range").agg(total_expr).collect())
    offsets = accumulate(
        (totals.get(i) or 0 for i in range(max(totals, default=0))), initial=0
    )
    offset = numeric_array_literal(offsets)[col("_range")]
    return partitioned.withColumn(name, col(name) + offset).drop("_range")
