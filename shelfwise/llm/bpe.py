"""BPE encoding and decoding, reusing the encodings of chunks shared across documents.

Content-defined chunking splits texts using a rolling hash of the preceding few bytes, so a passage
yields the same chunks wherever it occurs. Spark counts chunks across the corpus, and repeated
chunks are encoded once. Each text's token ids are then concatenated from its chunks. A chunk
boundary may split a token, so the text around each boundary is re-encoded in an expanding window
until the ids stop changing. Windows end at anchors, which guarantees that the result is final.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, desc, lit
from xxhash import xxh3_64_intdigest

from shelfwise.llm.batches import (
    map_slices,
    pack_binary,
    make_slice_udf,
    share,
    spread,
    unpack_binary,
    sanitize_text,
)
from shelfwise.llm.rows import with_struct_fields
from shelfwise.llm.tokenizer import TOKEN_ID_DTYPE, ByteBpe, find_anchors, unpack_ids

MEAN_CHUNK_BYTES = 256
MAX_SHARED_CHUNKS = 20_000
# Shorter chunks are not worth caching, and longer ones would leave the lookup table size unbounded.
SHARED_CHUNK_BYTES = range(32, 1_025)

# One arbitrary 16-bit number per byte value, for the gear hash of Xia et al. (FastCDC, 2016).
_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)
_NO_TOKEN = -1


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    round_trip: bool = False,
    mean_chunk_bytes: int = MEAN_CHUNK_BYTES,
    max_shared_chunks: int = MAX_SHARED_CHUNKS,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each full ``text``, matching the tokenizer library.

    ``round_trip`` also adds ``decoded`` in the same pass. Documents are not shuffled: a broadcast
    lookup table holds the top ``max_shared_chunks`` chunks by bytes saved. Other chunks are encoded
    locally, once per batch, so the limit affects run time but never the ids.

    Null and empty texts produce no ids. Special token strings map to their ids. All input rows are
    preserved, including duplicates, and the new columns overwrite any with the same name.
    """
    spark = docs.sparkSession
    bpe = share(spark, ByteBpe(tokenizer_file))
    encode_udf = make_slice_udf(lambda chunks: bpe.value.encode(chunks), "binary")
    chunks = find_shared_chunks(docs, mean_chunk_bytes, max_shared_chunks)
    encoded_chunks = chunks.withColumn("token_ids", encode_udf("chunk"))
    lookup = share(spark, encoded_chunks.toArrow().combine_chunks())

    def encode(texts: pa.Array) -> pa.StructArray:
        token_ids = encode_by_chunks(texts, bpe.value, lookup.value, mean_chunk_bytes)
        columns = {
            "token_ids": token_ids,
            "n_tokens": np.diff(unpack_ids(token_ids)[1]),
        }
        if round_trip:
            columns["decoded"] = bpe.value.decode(token_ids)
        return pa.record_batch(columns).to_struct_array()

    schema = "token_ids binary, n_tokens bigint" + (
        ", decoded string" if round_trip else ""
    )
    return with_struct_fields(docs, make_slice_udf(encode, schema)(sanitize_text()))


def decode_texts(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, keeping special tokens. Null gives an empty string.

    As in the tokenizer library, unknown ids are skipped and invalid UTF-8 bytes become U+FFFD.
    """
    bpe = share(encoded.sparkSession, ByteBpe(tokenizer_file))
    decode_udf = make_slice_udf(lambda token_ids: bpe.value.decode(token_ids), "string")
    return encoded.withColumn("decoded", decode_udf(coalesce("token_ids", lit(b""))))


def find_shared_chunks(
    docs: DataFrame, mean_chunk_bytes: int, max_chunks: int
) -> DataFrame:
    """Return the top ``max_chunks`` repeated ``chunk`` values by total duplicate bytes.

    Only hashes are aggregated; a second pass fetches the content of the selected chunks.
    """
    texts = docs.select(sanitize_text().alias("text"))
    extract = partial(_extract_candidate_chunks, mean_chunk_bytes)
    hashes = map_slices(texts, partial(extract, "size"), "hash long, size int")
    bytes_saved = F.sum("size") - F.min("size")
    repeated = (
        hashes.groupBy("hash").agg(bytes_saved.alias("saved")).filter("saved > 0")
    )
    top_hashes = (
        repeated.orderBy(desc("saved"), "hash").limit(max_chunks).select("hash")
    )
    chunks = map_slices(texts, partial(extract, "chunk"), "hash long, chunk binary")
    return (
        chunks.join(broadcast(top_hashes), "hash", "left_semi")
        .select("chunk")
        .distinct()
    )


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, mean_chunk_bytes: int
) -> np.ndarray:
    """Return the sorted byte offsets of all text and chunk boundaries in unpacked texts.

    A chunk starts at a character where the gear hash of the last 16 bytes is below a threshold.
    """
    hashes = _GEAR_TABLE[data]
    for span in (1, 2, 4, 8):
        hashes[span:] += hashes[:-span] << span
    is_boundary = np.append(
        (hashes < (1 << 16) // mean_chunk_bytes) & (data & 0xC0 != 0x80), True
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def encode_by_chunks(
    texts: pa.Array, bpe: ByteBpe, lookup: pa.Table, mean_chunk_bytes: int
) -> pa.BinaryArray:
    """Encode texts, reusing the ``token_ids`` of any ``chunk`` found in the lookup table."""
    data, offsets = unpack_binary(texts)
    boundaries = find_chunk_boundaries(data, offsets, mean_chunk_bytes)
    chunks = pack_binary(data, boundaries).dictionary_encode()
    cached = (
        lookup["token_ids"]
        .take(pc.index_in(chunks.dictionary, lookup["chunk"]))
        .combine_chunks()
    )
    is_miss = cached.is_null()
    encoded = pc.replace_with_mask(
        cached, is_miss, bpe.encode(chunks.dictionary.filter(is_miss))
    )
    ids_by_byte = _align_tokens_to_bytes(bpe, encoded.take(chunks.indices))
    _reencode_boundaries(
        ids_by_byte, np.setdiff1d(boundaries, offsets), data, offsets, bpe
    )
    starts = np.flatnonzero(ids_by_byte != _NO_TOKEN)
    return pack_binary(
        ids_by_byte[starts].astype(TOKEN_ID_DTYPE), starts.searchsorted(offsets)
    )


def _reencode_boundaries(
    ids_by_byte: np.ndarray,
    boundaries: np.ndarray,
    data: np.ndarray,
    offsets: np.ndarray,
    bpe: ByteBpe,
) -> None:
    """Re-encode a window around each chunk boundary, expanding it until the ids stop changing."""
    anchors = find_anchors(data, offsets)
    segments = np.unique(anchors.searchsorted(boundaries, "right") - 1)
    text_bounds = anchors.searchsorted(offsets)
    margin = 0
    while len(segments):
        text_indices = text_bounds.searchsorted(segments, "right")
        starts = anchors[np.maximum(segments - margin, text_bounds[text_indices - 1])]
        lengths = (
            anchors[np.minimum(segments + 1 + margin, text_bounds[text_indices])]
            - starts
        )
        positions = spread(starts, lengths)
        window_offsets = np.append(0, lengths.cumsum())
        windows = pack_binary(data[positions], window_offsets).dictionary_encode()
        new_ids = _align_tokens_to_bytes(
            bpe, bpe.encode_afresh(windows.dictionary).take(windows.indices)
        )
        changed = np.logical_or.reduceat(
            new_ids != ids_by_byte[positions], window_offsets[:-1]
        )
        ids_by_byte[positions] = new_ids
        segments = segments[changed]
        margin = 2 * margin + 1


def _align_tokens_to_bytes(bpe: ByteBpe, token_ids: pa.Array) -> np.ndarray:
    """Map each byte offset in the texts to the id of the token starting there, or ``_NO_TOKEN``."""
    ids, _ = unpack_ids(token_ids)
    sizes = bpe.token_bytes[ids]
    ids_by_byte = np.full(sizes.sum(), _NO_TOKEN, np.int32)
    ids_by_byte[sizes.cumsum() - sizes] = ids
    return ids_by_byte


def _extract_candidate_chunks(
    mean_chunk_bytes: int, column: str, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Return ``hash`` and either ``size`` or ``chunk`` for chunks eligible for the lookup table."""
    data, offsets = unpack_binary(rows["text"])
    boundaries = find_chunk_boundaries(data, offsets, mean_chunk_bytes)
    chunks = pack_binary(data, boundaries).filter(
        np.isin(np.diff(boundaries), SHARED_CHUNK_BYTES)
    )
    hashes = np.fromiter(
        map(xxh3_64_intdigest, chunks.to_numpy(False)), np.uint64
    ).view(np.int64)
    batch = pa.record_batch(
        {"hash": hashes, "size": pc.binary_length(chunks), "chunk": chunks}
    )
    return batch.select(["hash", column])
