"""Skew-aware joins between a large fact table and lookup tables.

One bestseller or one account can hold a third of all ratings. Adaptive query execution (AQE) splits
a skewed key only when both sides come directly from a shuffle, which is not the case for a freshly
aggregated lookup, such as book means. These joins do not rely on AQE.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfwise.session import (
    comes_straight_from_files,
    fits_broadcast,
    shuffle_partitions,
)

JoinKey = str | Sequence[str]

SAMPLE_FRACTION = 0.01
MIN_HOT_ROWS = 100_000
# A hot key gets at least this many salts for each shuffle partition that it would fill.
SALTS_PER_PARTITION = 8


class HotKeys:
    """Lazily detects the join key values that would overload a task.

    All keys share one sample. Sampling errors affect a join's distribution, never its result.
    """

    def __init__(self, facts: DataFrame, keys: Sequence[JoinKey]):
        self._facts = facts
        self._keys = [_key_columns(key) for key in keys]

    def salts(self, key: JoinKey) -> dict[int, int]:
        """Map the ``xxhash64`` of each value that fills over half a partition to its salt count."""
        target_index = self._keys.index(_key_columns(key))
        return {
            key_hash: n_salts
            for key_index, key_hash, n_salts in self._found
            if key_index == target_index
        }

    @cached_property
    def _found(self) -> list[tuple[int, int, int]]:
        if fits_broadcast(self._facts):
            return []
        hashes = array(*(xxhash64(*key) for key in self._keys))
        sample = self._facts.sample(SAMPLE_FRACTION, seed=0)
        sampled_hashes = sample.select(posexplode(hashes).alias("which", "value"))
        counts = sampled_hashes.groupingSets(
            [["which", "value"], []], "which", "value"
        ).count()
        # The grand total has a null key and sorts first. Fewer than 2 * n_partitions values per key
        # can each fill over half a partition, so the limit never drops a hot value.
        n_partitions = shuffle_partitions(self._facts.sparkSession)
        ranked = counts.orderBy(desc("count"), "which")
        top_counts = ranked.take(2 * n_partitions * len(self._keys))
        if not top_counts:
            return []
        rows_per_partition = top_counts[0]["count"] / len(self._keys) / n_partitions
        threshold = max(rows_per_partition / 2, MIN_HOT_ROWS * SAMPLE_FRACTION)
        return [
            (
                key_index,
                key_hash,
                2 ** ceil(log2(SALTS_PER_PARTITION * count / rows_per_partition)),
            )
            for key_index, key_hash, count in top_counts[1:]
            if count > threshold
        ]


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: JoinKey,
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Perform ``facts.join(lookup, on, how)`` without sending all rows of a hot key to one task.

    A lookup known to be small is broadcast. Otherwise each hot key is salted in proportion to its
    fact count, and its lookup rows are replicated for every salt. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``. Pass ``hot_keys`` to reuse earlier skew detection, or to detect
    the keys in a table that is cheaper to read.
    """
    return join_lookups(facts, [(lookup, on)], how, hot_keys)


def join_lookups(
    facts: DataFrame,
    lookups: Sequence[tuple[DataFrame, JoinKey]],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join several lookups to the facts, each on its own join key, as ``join_lookup`` does."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    hot_keys = hot_keys or HotKeys(facts, [on for _, on in lookups])
    needs_salting = any(
        not fits_broadcast(lookup) and hot_keys.salts(on) for lookup, on in lookups
    )
    joined = with_row_hash(facts) if needs_salting else facts
    for lookup, on in lookups:
        if fits_broadcast(lookup):
            joined = joined.join(broadcast(lookup), _key_columns(on), how)
        else:
            salting = _Salting.of(facts, on, hot_keys)
            joined = salting.spread(joined).join(salting.copy(lookup), salting.key, how)
    return joined.drop("_draw", "_salt")


@contextmanager
def repeated_join(
    facts: DataFrame, on: JoinKey, hot_keys: HotKeys | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins the same facts to successive lookups, for use in loops.

    The facts are salted, shuffled, sorted and cached once, so each join shuffles only its lookup.
    """
    spark = facts.sparkSession
    salting = _Salting.of(facts, on, hot_keys)
    n_partitions = shuffle_partitions(spark)
    if fits_broadcast(facts):
        # AQE cannot coalesce cached partitions, however small they are.
        n_partitions = min(n_partitions, spark.sparkContext.defaultParallelism)
    cached_facts = (
        salting.spread(facts if salting.n_salts is None else with_row_hash(facts))
        .drop("_draw")
        .repartition(n_partitions, *salting.key)
        .sortWithinPartitions(*salting.key)
        .persist()
    )

    def join(lookup: DataFrame) -> DataFrame:
        partitioned_lookup = salting.copy(lookup).repartition(
            n_partitions, *salting.key
        )
        return cached_facts.join(partitioned_lookup.hint("merge"), salting.key).drop(
            "_salt"
        )

    try:
        yield join
    finally:
        cached_facts.unpersist()


def deterministic_row_hash(df: DataFrame) -> Column:
    """Return a pseudorandom integer per row that, unlike ``rand``, is stable across task retries.

    Hashes the row's position where that is stable, which distinguishes even duplicate rows.
    After a shuffle, hashes the row's content and partition ID instead.
    """
    if comes_straight_from_files(df):
        return F.hash(monotonically_increasing_id())
    return F.hash(spark_partition_id(), _content_hash(df))


def with_row_hash(df: DataFrame) -> DataFrame:
    """Add ``_draw``, a deterministic row hash that distinguishes duplicates even after a shuffle.

    This requires sorting each partition by content to make row positions stable. Streaming
    DataFrames cannot be sorted and fall back to ``deterministic_row_hash``.
    """
    if df.isStreaming or comes_straight_from_files(df):
        return df.withColumn("_draw", deterministic_row_hash(df))
    sorted_df = df.sortWithinPartitions(_content_hash(df))
    return sorted_df.withColumn("_draw", F.hash(monotonically_increasing_id()))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return df.select(key).filter(col(key).isNotNull()).distinct()


def semi_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``other``. Both sides may be heavily skewed."""
    return join_lookup(df, distinct_keys(other, key), key, "left_semi").select(
        df.columns
    )


@dataclass(frozen=True)
class _Salting:
    """The join columns and the salt count for a row's key, which is ``None`` if no key is hot."""

    key: list[str]
    n_salts: Column | None = None

    @classmethod
    def of(cls, facts: DataFrame, on: JoinKey, hot_keys: HotKeys | None) -> "_Salting":
        key = _key_columns(on)
        salt_counts = (hot_keys or HotKeys(facts, [on])).salts(on)
        if not salt_counts:
            return cls(key)
        hashes_by_salt_count = defaultdict(list)
        for key_hash, salt_count in salt_counts.items():
            hashes_by_salt_count[salt_count].append(key_hash)
        # Both sides must hash the key as the same data type to agree on which rows are hot.
        hash_expr = xxhash64(
            *(col(name).try_cast(facts.schema[name].dataType) for name in key)
        )
        n_salts = when(~hash_expr.isin(list(salt_counts)), 1)
        for salt_count, key_hashes in hashes_by_salt_count.items():
            n_salts = n_salts.when(hash_expr.isin(key_hashes), salt_count)
        return cls([*key, "_salt"], n_salts)

    def spread(self, facts: DataFrame) -> DataFrame:
        if self.n_salts is None:
            return facts
        return facts.withColumn("_salt", pmod("_draw", self.n_salts))

    def copy(self, lookup: DataFrame) -> DataFrame:
        if self.n_salts is None:
            return lookup
        return lookup.withColumn("_salt", explode(sequence(lit(0), self.n_salts - 1)))


def _content_hash(df: DataFrame) -> Column:
    # Spark's hash functions reject maps and skip nulls, so cast maps and hash null flags as well.
    values = [
        df[index].cast("string") if "map<" in data_type else df[index]
        for index, (_, data_type) in enumerate(df.dtypes)
    ]
    return xxhash64(*values, *(value.isNull() for value in values))


def _key_columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)
