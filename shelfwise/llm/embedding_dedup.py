"""Near-duplicate embedding detection using random-hyperplane LSH (Charikar, 2002).

Each hash table buckets a vector by the signs of its projections for a few hyperplanes. A pair is
only evaluated in the first table where it collides, so each tile can emit per-vector link counts
and a spanning forest instead of individual pairs.

A screening pass first shuffles only the sign-bit sketches. Full vectors are then sent for exact
cosine comparison only to buckets where they have a new candidate within a small Hamming distance.
Most vectors have no candidates and are never replicated to a table. Members of the same clique
(see ``cliques``) are not compared.
"""

from dataclasses import dataclass
from functools import reduce
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    exists,
    forall,
    lit,
    lpad,
    posexplode,
    size,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from shelfwise.llm.batches import pack_binary, unpack_binary
from shelfwise.llm.cliques import (
    to_scaled_matrix,
    assign_cliques,
    count_clique_links,
    unit_vectors,
)
from shelfwise.llm.components import with_component_leaders
from shelfwise.llm.tiles import Comparison, UnionFind, compare_in_cells
from shelfwise.operators.joins import join_lookup
from shelfwise.session import choose_partition_count
from shelfwise.sources.scratch import materialize

BLOCK_ROWS = 1_024

_BUCKET_ROWS = 256
_MIN_BITS = 8
_MIN_PLANES = 256
_CELL_COLUMNS = ["label", "length", "table", "bucket"]
_ENTRY_COLUMNS = [*_CELL_COLUMNS, "node", "clique", "sketch"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    miss_rate: float = 0.001,
    n_bits: int | None = None,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they have the same ``label`` and ``embedding`` length and their cosine
    similarity, in double precision, is at least ``min_cosine``. There are no false positives.
    Identical vectors are always linked; any other qualifying pair is missed with probability at
    most ``miss_rate``, regardless of input size. ``n_bits`` per hash table trades shuffle volume
    against comparisons; the default keeps buckets at a few hundred vectors.

    ``n_links`` counts the other rows that are directly linked, including exact duplicates.
    ``component_id`` is the smallest reachable id, and ``kept`` is true for rows with that id. A row
    is never linked if its label is null or its vector is null, empty, all zeros or contains a null
    or non-finite value. Rows with a null id can be linked, but the component id is null only if
    the component has no other id. Other input columns are ignored.
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1):
        raise ValueError("min_cosine and miss_rate must lie between 0 and 1")
    keyed = _with_node_id(vectors)
    n_partitions = choose_partition_count(
        vectors.sparkSession, vectors.count(), least=2_000, most=200_000
    )
    grouped = keyed.dropna(subset="node").groupBy("node", "label", "embedding")
    node_counts = grouped.agg(
        count("*").alias("n_rows"), F.min("vec_id").alias("first")
    )
    deduped = materialize(node_counts.coalesce(n_partitions))

    if n_bits is None:
        max_label_count = (
            deduped.groupBy("label").count().agg(F.max("count")).first()[0] or 1
        )
        n_bits = max(_MIN_BITS, ceil(log2(max_label_count / _BUCKET_ROWS)))
    tables = HashTables.designed_for(min_cosine, miss_rate, n_bits, seed)
    hashed = materialize(_hash_embeddings(deduped, tables))
    links = _find_lsh_links(hashed, deduped, tables, block_rows, n_partitions)
    links = materialize(
        links.union(count_clique_links(hashed)).repartition(n_partitions)
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = (
        with_component_leaders(
            deduped.select("node", "n_rows", "first"), links.select("node", "root")
        )
        .join(degrees, "node", "left")
        .select(
            "node",
            "leader",
            (col("n_rows") - 1 + zeroifnull("n_links")).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    component_id = coalesce("leader", "vec_id").cast("bigint")
    return join_lookup(
        keyed.select("vec_id", "node"), linked_nodes, "node", "left"
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


@dataclass(frozen=True)
class HashTables:
    """LSH tables. A ``sketch`` has one sign bit per hyperplane; each table uses ``n_bits``."""

    min_cosine: float
    n_bits: int
    n_tables: int
    n_planes: int
    max_differing_signs: int
    seed: int

    @classmethod
    def designed_for(
        cls, min_cosine: float, miss_rate: float, n_bits: int, seed: int
    ) -> "HashTables":
        """Size the tables, allocating 90% of ``miss_rate`` to bucketing and 10% to screening."""
        flip_prob = acos(min_cosine) / pi
        n_tables = ceil(log(0.9 * miss_rate) / log(1 - (1 - flip_prob) ** n_bits))
        n_planes = max(_MIN_PLANES, 64 * ceil(n_tables * n_bits / 64))
        distance_pmf = reduce(np.convolve, [[1 - flip_prob, flip_prob]] * n_planes)
        tail_probs = distance_pmf[::-1].cumsum()[::-1]
        max_distance = int((tail_probs > 0.1 * miss_rate).sum()) - 1
        return cls(min_cosine, n_bits, n_tables, n_planes, max_distance, seed)

    def hash(self, vectors: pa.ListArray) -> pa.StructArray:
        """Compute each vector's ``sketch`` and its ``buckets``, one per table."""
        signs = np.empty((len(vectors), self.n_planes), bool)
        for rows, normalized in unit_vectors(vectors):
            shape = normalized.shape[1], self.n_planes
            signs[rows] = (
                normalized @ np.random.default_rng(self.seed).standard_normal(shape) > 0
            )
        sketches = np.packbits(signs, axis=1)
        offsets = np.arange(len(vectors) + 1)
        buckets = pa.ListArray.from_arrays(
            offsets * self.n_tables, self._buckets(sketches).ravel()
        )
        columns = [pack_binary(sketches.ravel(), offsets * sketches.shape[1]), buckets]
        return pa.StructArray.from_arrays(columns, ["sketch", "buckets"])

    def screen(
        self, batch: pa.RecordBatch, low: range, high: range
    ) -> pa.RecordBatch | None:
        """Return the tile's rows that belong to a candidate pair, or None if there are none."""
        n_pairs = np.bincount(
            self._candidates(batch, low, high).ravel(), minlength=len(batch)
        )
        return (
            batch.select(_ENTRY_COLUMNS).filter(n_pairs > 0) if n_pairs.any() else None
        )

    def verify(self, batch: pa.RecordBatch, low: range, high: range) -> pa.RecordBatch:
        """Verify a tile's candidate pairs by exact cosine similarity.

        Returns each linked vector's union-find ``root`` and the number of input rows it links to.
        """
        left, right = self._candidates(batch, low, high)
        vectors = to_scaled_matrix(batch["embedding"])
        norms = np.linalg.norm(vectors, axis=1)
        dot_products = (vectors[low] @ vectors[high].T)[
            left - low.start, right - high.start
        ]
        is_link = dot_products / (norms[left] * norms[right]) >= self.min_cosine
        left = left[is_link]
        right = right[is_link]
        forest = UnionFind(len(batch))
        forest.link(left, right)
        n_links = np.zeros(len(batch), np.int64)
        n_rows = batch["n_rows"].to_numpy()
        np.add.at(n_links, left, n_rows[right])
        np.add.at(n_links, right, n_rows[left])
        columns = [batch["node"], batch["node"].take(forest.roots), n_links]
        return pa.record_batch(columns, ["node", "root", "n_links"]).filter(n_links > 0)

    def _candidates(self, batch: pa.RecordBatch, low: range, high: range) -> np.ndarray:
        """Return indices of pairs with similar sketches that share no clique or earlier bucket."""
        sketches = unpack_binary(batch["sketch"])[0].reshape(len(batch), -1)
        left = slice(low.start, low.stop)
        right = slice(high.start, high.stop)
        distances = np.zeros((len(low), len(high)), np.uint16)
        for word in sketches.view(np.uint64).T.copy():
            distances += np.bitwise_count(word[left, None] ^ word[right])
        is_candidate = np.triu(
            distances <= self.max_differing_signs, low.start - high.start + 1
        )
        if is_candidate.any():
            # Null cliques become NaN, which compares unequal to everything.
            cliques = batch["clique"].to_numpy(zero_copy_only=False)
            is_candidate &= cliques[left, None] != cliques[right]
            for buckets in (
                self._buckets(sketches).T[: batch["table"][0].as_py()].copy()
            ):
                is_candidate &= buckets[left, None] != buckets[right]
        return np.nonzero(is_candidate) + np.array([[low.start], [high.start]])

    def _buckets(self, sketches: np.ndarray) -> np.ndarray:
        signs = np.unpackbits(sketches, axis=1, count=self.n_tables * self.n_bits)
        return signs.reshape(-1, self.n_tables, self.n_bits) @ 2 ** np.arange(
            self.n_bits
        )


def _with_node_id(vectors: DataFrame) -> DataFrame:
    """Add ``node``, a 128-bit hash of label and vector, or null if the row cannot be linked."""
    embedding = col("embedding")
    label = col("label")
    # Spark orders NaN above infinity, and a null element makes the predicate null.
    is_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    is_valid = label.isNotNull() & is_finite & exists(embedding, lambda x: x != 0)
    hash_parts = (
        lpad(F.hex(xxhash64(lit(i), label, embedding)), 16, "0") for i in range(2)
    )
    node_id = when(is_valid, unhex(concat(*hash_parts)))
    return vectors.select("vec_id", label, embedding, node_id.alias("node"))


def _hash_embeddings(deduped: DataFrame, tables: HashTables) -> DataFrame:
    """Replace each ``embedding`` with its ``length``, ``clique``, ``sketch`` and ``buckets``."""

    @arrow_udf("sketch binary, buckets array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        return tables.hash(vectors)

    derived_columns = {
        "length": size("embedding"),
        "clique": assign_cliques(deduped, tables.min_cosine),
        "hashes": hash_vectors("embedding"),
    }
    columns = ["node", "n_rows", "label", "length", "clique", "hashes.*"]
    return deduped.withColumns(derived_columns).select(columns)


def _find_lsh_links(
    hashed: DataFrame,
    deduped: DataFrame,
    tables: HashTables,
    block_rows: int,
    n_partitions: int,
) -> DataFrame:
    """Return ``node``, ``root`` and ``n_links`` for each tile in which a vector has links."""

    def compare_tiles(df: DataFrame, compare: Comparison, schema: str) -> DataFrame:
        return compare_in_cells(
            df, _CELL_COLUMNS, "node", compare, schema, block_rows, "clique"
        )

    entries = hashed.select("*", posexplode("buckets").alias("table", "bucket")).select(
        _ENTRY_COLUMNS
    )
    candidates = compare_tiles(
        entries, tables.screen, entries.schema.toDDL()
    ).distinct()
    candidates = candidates.join(deduped.select("node", "n_rows", "embedding"), "node")
    candidates = materialize(candidates.repartition(n_partitions))
    return compare_tiles(
        candidates, tables.verify, "node binary, root binary, n_links long"
    )
