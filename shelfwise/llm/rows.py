"""Helpers to sample corpus rows and join results back to them, preserving any other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, pmod, xxhash64

from shelfwise.operators.joins import HotKeys, join_lookup

IDENTITY_COLUMNS = ["id_key", "content_key"]
# Broadcasting this many ids, with one value each, takes tens of megabytes.
BROADCAST_IDS = 1_000_000

_HASH_RANGE = 1 << 40


def identity_keys(*content_columns: str) -> dict[str, Column]:
    """Build non-null join keys that match for rows with the same ``doc_id`` and content."""
    columns = [col(name) for name in ("doc_id", *content_columns)]
    digest = xxhash64(*(column.isNull() for column in columns), *columns)
    return dict(
        zip(IDENTITY_COLUMNS, [coalesce("doc_id", lit(0)), digest], strict=True)
    )


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each expression with its dictionary key."""
    return [column.alias(name) for name, column in columns.items()]


def unpack_rows(packed: DataFrame, new_columns: dict[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and append ``new_columns``, replacing fields of the same name."""
    fields = packed.schema["row"].dataType.names
    row_columns = {
        name: col("row")[name] for name in fields if name.lower() not in new_columns
    }
    return packed.select(*alias_columns(row_columns | new_columns))


def join_on_computed_keys(
    df: DataFrame,
    keys: dict[str, Column],
    lookup: DataFrame,
    how: str = "left",
    key_table: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup table on computed keys, salting hot keys.

    Lookup columns overwrite existing columns of the same name. ``key_table`` is an optional table
    with the same keys as ``df``, row for row, that is cheaper to scan for hot keys.
    """
    hot_keys = None if key_table is None else HotKeys(key_table, [list(keys)])
    packed = df.select(F.struct("*").alias("row"), *alias_columns(keys))
    joined = join_lookup(packed, lookup, list(keys), how, hot_keys)
    new_columns = {
        name: col(name) for name in joined.columns if name not in packed.columns
    }
    return unpack_rows(joined, new_columns)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, overwriting any of the same name."""
    packed = df.select(F.struct("*").alias("row"), struct.alias("new"))
    new_columns = {
        name: col("new")[name] for name in packed.schema["new"].dataType.names
    }
    return unpack_rows(packed, new_columns)


def in_fold(fold: int, n_folds: int) -> Column:
    """Test if the CRC-32 of ``doc_id`` as a string, mod ``n_folds``, is ``fold``; false for null."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def hash_uniform(*columns: str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return pmod(xxhash64(*columns), lit(_HASH_RANGE)) / _HASH_RANGE


def bottom_k_prefilter(sample_key: Column, k: int, n_rows: int | Column) -> Column:
    """Build a predicate that keeps about ``2 * k`` rows, to bound the final bottom-k selection."""
    return sample_key * n_rows < 2 * k + 100


def can_broadcast_ids(lookup: DataFrame) -> bool:
    """Check whether a materialized table of ``doc_id`` and a value is small enough to broadcast."""
    return lookup.count() <= BROADCAST_IDS


def join_by_id(docs: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Join a narrow, materialized table on ``doc_id``, shuffling texts only if it is large."""
    if can_broadcast_ids(lookup):
        return docs.join(broadcast(lookup), "doc_id", how)
    return join_lookup(docs, lookup, "doc_id", how)


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one row per labelled ``doc_id``, with a boolean ``label``.

    Any nonzero label is true. Null ids, null labels and ids with conflicting labels are dropped.
    """
    return (
        labels.select("doc_id", col(label_col).cast("boolean").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .drop("highest")
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a sample of at most ``max_ids`` ids.

    Ids from ``get_consistent_labels`` are sampled by hash and broadcast to avoid shuffling texts.
    """
    sample_key = hash_uniform("doc_id")
    n_labels = labels.dropna(subset=["doc_id", label_col]).count()
    candidates = labels.filter(bottom_k_prefilter(sample_key, max_ids, n_labels))
    sampled = (
        get_consistent_labels(candidates, label_col)
        .orderBy(sample_key, "doc_id")
        .limit(max_ids)
    )
    return docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
