"""Store token ids on disk as wavelet matrices, which can be queried without decoding.

    <folder>/shards/part-*.zstd.parquet     one file per shard, with a single row
    <folder>/manifest.json                  written last, as the commit marker

Documents are range-partitioned by id, and each task splits its range into shards of whole
documents. A shard's row holds its bit planes, its alphabet and its documents' ids and lengths, so
each file can be queried on its own. The manifest records the start position of each range.
Positional queries skip irrelevant files using their Parquet statistics.
Files are written by Spark's own writer, so task retries do not produce duplicates.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, min_by, spark_partition_id, xxhash64

from shelfwise.functions.numbers import numeric_array_literal
from shelfwise.llm.batches import in_slices, pack_binary, share, sanitize_text
from shelfwise.llm.tokenizer import TOKEN_ID_DTYPE, ByteBpe, unpack_ids
from shelfwise.llm.wavelet import WaveletMatrix
from shelfwise.operators.joins import with_row_hash
from shelfwise.session import shuffle_partitions
from shelfwise.sources import files

SHARD_TOKENS = 1 << 21

_SHARD_SCHEMA = (
    "offset long, end_offset long, doc_ids array<long>, doc_lengths array<long>, alphabet binary, "
    "planes array<binary>"
)
_WRITE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": 1,
    "parquet.enable.dictionary": False,
}
_MANIFEST_FILE = "manifest.json"
_ENCODE_SLICE_BYTES = 4 << 20
_MATCHES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class TokenStore:
    """A single token id sequence. ``shards`` has one row per file, with its ``start`` position."""

    shards: DataFrame
    range_starts: list[int]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenize each full ``text``, append ``end_id``, and write the ids in ``doc_id`` order.

        Null or empty text yields only ``end_id``. Null document ids sort first, ties are broken by
        a hash of the text, and duplicate rows are preserved. Empty input produces an empty store.
        Other columns are ignored. Fails if the folder already contains a store.
        """
        if shard_tokens < 1:
            raise ValueError("shard_tokens must be positive")
        spark = docs.sparkSession
        end_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
        bpe = share(spark, ByteBpe(tokenizer_file))

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_slices(batches, _ENCODE_SLICE_BYTES):
                ids = pc.binary_join_element_wise(
                    bpe.value.encode(batch["text"]), end_bytes, b""
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": ids})

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            offset = 0
            for shard_docs in _batch_into_shards(encode(batches), shard_tokens):
                yield (row := _build_shard_row(shard_docs, offset))
                offset = row["end_offset"][0].as_py()

        shards = _range_partition_by_id(docs).mapInArrow(build_shards, _SHARD_SCHEMA)
        writer = shards.withColumn("range", spark_partition_id()).write
        writer.options(**_WRITE_OPTIONS).parquet(files.child(folder, "shards"))

        # Collects only one value per shuffle partition, regardless of corpus size.
        sizes = dict(
            _read_shards(spark, folder).groupBy("range").max("end_offset").collect()
        )
        starts = accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0
        )
        manifest = {"end_id": end_id, "range_starts": list(starts)}
        files.write_json(spark, files.child(folder, _MANIFEST_FILE), manifest)
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Open a store previously created by ``write``."""
        starts = files.read_json(spark, files.child(folder, _MANIFEST_FILE))[
            "range_starts"
        ]
        start = numeric_array_literal(starts)[col("range")] + col("offset")
        return cls(_read_shards(spark, folder).withColumn("start", start), starts)

    @property
    def n_tokens(self) -> int:
        """The total number of tokens in the store."""
        return self.range_starts[-1]

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` (with end id) per doc."""

        def read_docs(shard: _Shard) -> Iterator[list]:
            ids = pack_binary(shard.matrix.tokens(), shard.edges)
            doc_offsets = shard.edges
            yield [
                shard.doc_ids,
                shard.start + doc_offsets[:-1],
                np.diff(doc_offsets),
                ids,
            ]

        return _query_shards(
            self.shards,
            read_docs,
            "doc_id long, start long, n_tokens long, token_ids binary",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return ``position``, ``token_id`` and ``doc_id`` for each in-bounds position."""
        requested = np.array(positions, np.int64)
        stop = col("start") + col("end_offset") - col("offset")
        has_position = exists(
            numeric_array_literal(positions), lambda p: (col("start") <= p) & (p < stop)
        )
        candidates = self._overlapping(
            min(positions, default=0), max(positions, default=-1) + 1
        )
        range_ids = np.unique(
            np.searchsorted(self.range_starts, requested, "right") - 1
        ).tolist()

        def lookup_tokens(shard: _Shard) -> Iterator[list]:
            offsets = requested - shard.start
            offsets = offsets[(offsets >= 0) & (offsets < shard.matrix.length)]
            tokens = shard.matrix.access(offsets).astype(np.int64)
            yield [shard.start + offsets, tokens, shard.owners(offsets)]

        schema = "position long, token_id long, doc_id long"
        return _query_shards(
            candidates.filter(col("range").isin(range_ids) & has_position),
            lookup_tokens,
            schema,
        )

    def count(
        self, token_ids: Iterable[int], start: int = 0, stop: int | None = None
    ) -> DataFrame:
        """Return ``token_id`` and ``count`` for the given ids that occur in ``[start, stop)``."""
        tokens = np.unique(np.fromiter(token_ids, np.int64))
        span = (start, self.n_tokens if stop is None else stop)

        def count_tokens(shard: _Shard) -> Iterator[list]:
            low, high = (np.reshape(span, (2, 1)) - shard.start).clip(
                0, shard.matrix.length
            )
            yield [
                tokens,
                shard.matrix.rank(tokens, high) - shard.matrix.rank(tokens, low),
            ]

        counts = _query_shards(
            self._overlapping(*span), count_tokens, "token_id long, count long"
        )
        return (
            counts.filter("count > 0")
            .groupBy("token_id")
            .agg(F.sum("count").alias("count"))
        )

    def frequencies(self) -> DataFrame:
        """Return ``count``, ``first_position`` and ``first_doc_id`` per stored ``token_id``."""

        def compute_stats(shard: _Shard) -> Iterator[list]:
            tokens = shard.matrix.alphabet.astype(np.int64)
            counts = shard.matrix.rank(tokens, shard.edges[-1:])
            first_offsets = shard.matrix.select(tokens, np.zeros_like(tokens))
            yield [
                tokens,
                counts,
                shard.start + first_offsets,
                shard.owners(first_offsets),
            ]

        shard_stats = _query_shards(
            self.shards,
            compute_stats,
            "token_id long, count long, position long, doc_id long",
        )
        return shard_stats.groupBy("token_id").agg(
            F.sum("count").alias("count"),
            F.min("position").alias("first_position"),
            min_by("doc_id", "position").alias("first_doc_id"),
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the ``position`` and ``doc_id`` of every occurrence of a token id."""

        def find_occurrences(shard: _Shard) -> Iterator[list]:
            n_matches = shard.matrix.rank(token_id, shard.edges[-1:]).item()
            for first_rank in range(0, n_matches, _MATCHES_PER_BATCH):
                ranks = np.arange(
                    first_rank, min(first_rank + _MATCHES_PER_BATCH, n_matches)
                )
                offsets = shard.matrix.select(token_id, ranks)
                yield [shard.start + offsets, shard.owners(offsets)]

        return _query_shards(
            self.shards, find_occurrences, "position long, doc_id long"
        )

    def _overlapping(self, start: int, stop: int) -> DataFrame:
        """Return the shards overlapping ``[start, stop)``, using predicates Spark can push down."""
        first, last = np.searchsorted(
            self.range_starts[1:-1], [start, stop], "right"
        ).tolist()
        ends_after = col("end_offset") > start - self.range_starts[first]
        starts_before = col("offset") < stop - self.range_starts[last]
        range_id = col("range")
        candidates = self.shards.filter(range_id.between(first, last))
        return candidates.filter(
            ((range_id > first) | ends_after) & ((range_id < last) | starts_before)
        )


class _Shard:
    """A shard row deserialized on an executor. ``edges`` holds the document boundary offsets."""

    def __init__(self, row: pa.StructScalar):
        self.start = row["start"].as_py()
        self.doc_ids = row["doc_ids"].values
        self.edges = np.append(0, row["doc_lengths"].values.to_numpy().cumsum())
        alphabet = np.frombuffer(row["alphabet"].as_py(), TOKEN_ID_DTYPE)
        self.matrix = WaveletMatrix(
            int(self.edges[-1]), alphabet, row["planes"].as_py()
        )

    def owners(self, offsets: np.ndarray) -> pa.Array:
        return self.doc_ids.take(self.edges.searchsorted(offsets, "right") - 1)


def _query_shards(
    shards: DataFrame, query: Callable[[_Shard], Iterator[list]], schema: str
) -> DataFrame:
    """Run ``query`` on each shard and combine the columns it yields into one DataFrame."""
    col_names = [field.split()[0] for field in schema.split(",")]

    def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield from (
                    pa.record_batch(columns, col_names)
                    for columns in query(_Shard(row))
                )

    return shards.mapInArrow(query_partition, schema)


def _range_partition_by_id(docs: DataFrame) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    # Salt with _draw so that even a large group of identical rows can span several partitions.
    salted = with_row_hash(texts).withColumn("digest", xxhash64("text"))
    n_partitions = shuffle_partitions(docs.sparkSession)
    partitioned = salted.repartitionByRange(n_partitions, "doc_id", "digest", "_draw")
    return partitioned.sortWithinPartitions("doc_id", "digest").select(texts.columns)


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, range int").parquet(
        files.child(folder, "shards")
    )


def _batch_into_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch whole documents, closing each batch once it reaches ``shard_tokens`` tokens."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while (doc_offsets := unpack_ids(pending["token_ids"])[1])[-1] >= shard_tokens:
            n_docs = doc_offsets.searchsorted(shard_tokens)
            yield pending[:n_docs]
            pending = pending[n_docs:]
    if pending:
        yield pending


def _build_shard_row(docs: pa.RecordBatch, offset: int) -> pa.RecordBatch:
    tokens, doc_offsets = unpack_ids(docs["token_ids"])
    matrix = WaveletMatrix.build(tokens)
    row = {
        "offset": [offset],
        "end_offset": [offset + len(tokens)],
        "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
        "doc_lengths": [np.diff(doc_offsets)],
        "alphabet": [matrix.alphabet.tobytes()],
        "planes": pa.array(
            [[p.packed.tobytes() for p in matrix.planes]], pa.list_(pa.binary())
        ),
    }
    return pa.record_batch(row)
