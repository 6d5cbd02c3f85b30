"""Mix sources to target weights by systematic sampling, with DataFrame functions only.

Within a source, each document is assigned a consecutive interval whose length is its expected
number of copies. All intervals are shifted by one random offset, and a document is sampled once per
integer in its interval. The count is thus the expected value rounded down or up, and is unbiased.

Intervals are ordered by document size, so rounding errors cancel between documents of similar size.
A source's sampled word count differs from its target by less than the size of its largest document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfwise.functions.numbers import numeric_array_literal
from shelfwise.llm.rows import (
    IDENTITY_COLUMNS,
    identity_keys,
    alias_columns,
    unpack_rows,
)
from shelfwise.operators.joins import HotKeys, join_lookup, with_row_hash
from shelfwise.operators.ordering import number_rows, with_running_total
from shelfwise.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Expected copies are summed as integer multiples of 1 / _FIXED_POINT_SCALE, so the sums are exact
# regardless of partitioning. A 64-bit sum can hold about 500 billion copies.
_FIXED_POINT_SCALE = 1 << 24


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row, unchanged, repeated the number of times given by ``assign_copies``."""
    packed = docs.select("doc_id", "source", "text", struct("*").alias("original"))
    assigned = assign_copies(packed, weights, share, max_copies, seed)
    return assigned.select("original", explode(array_repeat(lit(0), "copies"))).select(
        "original.*"
    )


def assign_copies(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to each document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; ``weights`` needs ``source`` and ``weight``.
    Sizes are word counts. See ``compute_source_targets`` for how targets are derived. Copy counts
    are deterministic for the same rows and seed.

    A null source is treated as its own source, and a null text has size 0. A source with no words
    or no weight gets no copies. Duplicate rows (same id, possibly null, source and text) count as
    separate documents. The number of duplicates rounded up is deterministic, but which ones is not.
    The new columns overwrite existing columns of the same name.
    """
    keys = identity_keys("source", "text")
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")
    doc_sizes = materialize(
        docs.select(*alias_columns(keys), _stratum_key(), size.alias("size"))
    )
    sources = (
        doc_sizes.groupBy("stratum")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy(_stratum_key()).agg(F.max("weight").alias("weight")),
            "stratum",
            "left",
        )
    )
    targets = compute_source_targets(materialize(sources), share, max_copies).drop(
        "weight"
    )
    # Duplicate rows have adjacent intervals, so they can be merged into one sampling unit.
    units = doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("n_rows"))
    expected = coalesce(try_divide("target", "source_size"), lit(0.0)) * col("n_rows")
    unit_copies = assign_systematic_copies(
        join_lookup(units, targets, "stratum"),
        expected,
        ["size", *reversed(IDENTITY_COLUMNS)],
        seed,
    )
    packed = docs.select(struct("*").alias("row"), *alias_columns(keys))
    row_copies = _distribute_copies(
        packed, unit_copies, HotKeys(doc_sizes, [IDENTITY_COLUMNS])
    )
    new_columns = {name: col(name) for name in ("size", "source_size", "target")}
    return unpack_rows(row_copies, new_columns | {"copies": col("copies").cast("int")})


def assign_systematic_copies(
    units: DataFrame, expected: Column, order_by: Sequence[str], seed: int = 0
) -> DataFrame:
    """Add ``copies`` by systematic sampling within each ``stratum``.

    ``stratum`` must be non-null and ``order_by`` must have no ties. Prefix sums are computed over
    ranges of rows, so a large stratum is distributed across many tasks.
    """
    lengths = units.withColumn(
        "length", F.round(expected * _FIXED_POINT_SCALE).cast("bigint")
    )
    intervals = with_running_total(lengths, ["stratum", *order_by], "length", "before")
    origins = materialize(
        intervals.groupBy("stratum").agg(F.min("before").alias("origin"))
    )
    offset = pmod(xxhash64(lit(seed), "stratum"), lit(_FIXED_POINT_SCALE))
    start = col("before") - col("origin") + offset
    copies = floor((start % _FIXED_POINT_SCALE + col("length")) / _FIXED_POINT_SCALE)
    return join_lookup(intervals, origins, "stratum").select(
        *units.columns, copies.alias("copies")
    )


def compute_source_targets(
    sources: DataFrame, share: float = 1.0, max_copies: float = 3.0
) -> DataFrame:
    """Add a ``target`` word count to a table with one ``source_size`` and ``weight`` per source.

    A budget of ``share`` times the total word count is allocated by weight. Each source is capped
    at ``max_copies`` times its size, and the excess is redistributed by weight until none exceeds
    its cap. Null and negative weights count as 0. Each iteration runs one aggregation; the sources
    are not collected to the driver.
    """
    if share < 0 or max_copies < 0:
        raise ValueError("share and max_copies must not be negative")
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        remaining = F.sum("source_size") * float(share) - F.sum(
            is_capped.cast("int") * cap
        )
        new_rate = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if new_rate is None or new_rate <= words_per_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = new_rate


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return a ``weight`` per ``source``, cycling over sources in code point order, nulls last."""
    ranked = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight = numeric_array_literal(map(float, weights))[col("place") % len(weights)]
    return ranked.select("source", weight.alias("weight"))


def _distribute_copies(df: DataFrame, units: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Join rows to their sampling unit and split its ``copies`` evenly across its ``n_rows``."""
    unique_rows = join_lookup(
        df, units.filter("n_rows = 1"), IDENTITY_COLUMNS, hot_keys=hot_keys
    )
    duplicate_units = materialize(units.filter("n_rows > 1"))
    if duplicate_units.isEmpty():
        return unique_rows
    duplicates = with_row_hash(
        join_lookup(df, duplicate_units, IDENTITY_COLUMNS, hot_keys=hot_keys)
    )
    numbered = number_rows(duplicates, [*IDENTITY_COLUMNS, "_draw"], "place")
    # Row numbers within a unit are consecutive, so each remainder modulo n_rows occurs once.
    row_copies = expr("(copies + place % n_rows) div n_rows")
    return unique_rows.unionByName(
        numbered.withColumn("copies", row_copies).drop("_draw", "place")
    )


def _stratum_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return coalesce(concat(lit("="), col("source")), lit("")).alias("stratum")
