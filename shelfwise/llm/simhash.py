"""Near-duplicate text detection with SimHash (Charikar, 2002; Manku et al., 2007).

Texts are read once and reduced to fingerprints. Fingerprints are deduplicated before the similarity
search, so any number of exact duplicates contributes only one row.
"""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct
from xxhash import xxh64_intdigest

from shelfwise.llm.batches import make_text_udf, sanitize_text
from shelfwise.llm.components import with_component_leaders
from shelfwise.llm.pigeonhole import BLOCK_ROWS, find_hamming_links
from shelfwise.llm.rows import (
    IDENTITY_COLUMNS,
    join_on_computed_keys,
    identity_keys,
    alias_columns,
)
from shelfwise.operators.joins import join_lookup
from shelfwise.session import choose_partition_count
from shelfwise.sources.scratch import materialize

_SEED = 42


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles,
    duplicates included. Shingles are space-joined word n-grams with A-Z lowercased. A text with too
    few words forms a single shingle; a null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    simhash_udf = make_text_udf(
        partial(_simhash, shingle_words=shingle_words), "bigint"
    )
    return simhash_udf(sanitize_text()).alias("fingerprint")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row, ignoring other columns.

    Fingerprints match if they differ in at most ``max_distance`` bits, with no false negatives.
    ``component_id`` is the smallest id in the connected component. Null and blank texts are matched
    like any others, and duplicate rows get identical results. Rows with a null id are also matched,
    but ``component_id`` is null only if the component has no other id.
    """
    fingerprints = materialize(
        docs.select(col("doc_id").alias("id"), fingerprint(shingle_words))
    )
    grouped = _with_component_leader(fingerprints, max_distance, block_rows)
    return grouped.selectExpr("id AS doc_id", "fingerprint", "leader AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties between rows with the same id and
    text are broken arbitrarily.
    """
    keys = identity_keys("text")
    row_id = struct(col("doc_id").isNull().alias("is_nameless"), *alias_columns(keys))
    fingerprints = materialize(
        docs.select(row_id.alias("id"), fingerprint(shingle_words))
    )
    counts = (
        _with_component_leader(fingerprints, max_distance, block_rows)
        .groupBy("id", "leader")
        .count()
    )
    flagged = counts.select(
        "id.*", "count", (col("id") == col("leader")).alias("leads")
    )
    duplicates = materialize(flagged.filter("NOT leads OR count > 1"))
    drop_keys = duplicates.filter("NOT leads").select(IDENTITY_COLUMNS)
    leaders = join_on_computed_keys(
        docs, keys, drop_keys, "left_anti", key_table=fingerprints.select("id.*")
    )
    if duplicates.filter("leads").isEmpty():
        return leaders
    # Spark reduces duplicates to one row per key within each task before the shuffle.
    row_num = row_number().over(
        Window.partitionBy(*IDENTITY_COLUMNS).orderBy(*IDENTITY_COLUMNS)
    )
    packed = leaders.select(struct("*").alias("row"), *alias_columns(keys))
    return packed.withColumn("nth", row_num).filter("nth = 1").select("row.*")


def _with_component_leader(
    df: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Add ``leader``, the smallest ``id`` in each row's component, to a materialized table."""
    n_files = choose_partition_count(
        df.sparkSession, df.count(), least=5_000, most=2_000_000
    )
    min_ids = df.groupBy("fingerprint").agg(F.min("id").alias("first"))
    nodes = materialize(min_ids.coalesce(n_files))
    edges = find_hamming_links(nodes, max_distance, block_rows)
    components = with_component_leaders(
        nodes.withColumnRenamed("fingerprint", "node"), edges
    )
    return join_lookup(
        df, components.selectExpr("node AS fingerprint", "leader"), "fingerprint"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[i:] for i in range(min(shingle_words, len(words)))), strict=False
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()
