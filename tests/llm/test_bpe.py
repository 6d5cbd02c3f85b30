"""Test BPE encoding with piece and chunk caching against the tokenizers library."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import queries, tokenizer
from shelfwise.llm.bpe import (
    decode_texts,
    encode_by_chunks,
    encode_texts,
    find_shared_chunks,
)
from shelfwise.llm.tokenizer import ByteBpe, tokenizer_path
from tests.llm.corpus import documents, sort_rows, read_rows
from tests.support import physical_plan, rows

EMPTY_CHUNK_TABLE = pa.schema(
    {"chunk": pa.binary(), "token_ids": pa.binary()}
).empty_table()
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'.é…ßà😀汉",
    "  ",
    "the",
    "'ll",
    "s",
    "19",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=40).map(
    "".join
)


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(tokenizer_path())


def reference_token_bytes(reference_tokenizer, text):
    return np.array(
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def generate_text(rng, n_words):
    return " ".join(
        "".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(n_words)
    )


@given(st.lists(TEXTS, min_size=1, max_size=5), st.sampled_from([2, 5, 40]))
@settings(max_examples=400, deadline=None, database=None)
def test_encoding_matches_reference_across_chunk_boundaries(
    bpe, library, texts, mean_chunk_bytes
):
    expected = [reference_token_bytes(library, text) for text in texts]

    encoded = encode_by_chunks(
        pa.array(texts), bpe, EMPTY_CHUNK_TABLE, mean_chunk_bytes
    )

    assert encoded.to_pylist() == bpe.encode(pa.array(texts)).to_pylist() == expected
    assert bpe.decode(encoded).to_pylist() == texts


@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=12))
@settings(max_examples=300, deadline=None, database=None)
def test_decoding_arbitrary_ids_matches_reference(bpe, library, ids):
    decoded = bpe.decode(pa.array([np.array(ids, "<u4").tobytes()]))

    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_cache_eviction_does_not_change_token_ids(bpe, library, monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_BYTES", 2_000)
    rng = random.Random(0)

    for text in (generate_text(rng, 200) for _ in range(20)):
        assert bpe.encode(pa.array([text])).to_pylist() == [
            reference_token_bytes(library, text)
        ]


def test_round_trip_digests_match_reference(spark, corpus_dir, library):
    expected = []
    for doc in read_rows(corpus_dir, "documents"):
        token_bytes = reference_token_bytes(library, doc["text"])
        text = library.decode(
            np.frombuffer(token_bytes, "<u4").tolist(), skip_special_tokens=False
        )
        digests = (sha256(data).hexdigest() for data in (token_bytes, text.encode()))
        expected.append((doc["doc_id"], len(token_bytes) // 4, *digests))

    assert rows(queries.bpe_round_trip(spark, corpus_dir)) == sort_rows(expected)


def test_shared_passage_is_detected_at_any_offset_and_not_reencoded(
    spark, bpe, monkeypatch
):
    rng = random.Random(0)
    passage = generate_text(rng, 2_000)
    texts = [
        generate_text(rng, n) + passage + generate_text(rng, 9) for n in range(1, 9)
    ]
    docs_df = documents(spark, texts)

    chunks = find_shared_chunks(docs_df, 128, 1_000).toArrow()["chunk"].combine_chunks()

    assert all(chunk.decode() in passage for chunk in chunks.to_pylist())
    assert find_shared_chunks(docs_df, 128, 3).count() == 3
    chunk_table = pa.table({"chunk": chunks, "token_ids": bpe.encode(chunks)})
    input_batch = pa.array(texts[:1])
    encode = bpe.encode
    batch_sizes = []
    monkeypatch.setattr(
        bpe, "encode", lambda batch: batch_sizes.append(batch.nbytes) or encode(batch)
    )
    assert encode_by_chunks(input_batch, bpe, chunk_table, 128) == encode(input_batch)
    assert sum(batch_sizes) < len(passage) / 5


def test_round_trip_preserves_text_and_extra_columns_without_shuffle(odd_docs):
    encoded_df = encode_texts(odd_docs, tokenizer_path(), max_shared_chunks=2)
    decoded_df = decode_texts(encoded_df, tokenizer_path())

    assert "Exchange" not in physical_plan(decoded_df)
    actual = rows(decoded_df.select("text", "decoded", "row"))
    assert actual == [
        (text, text or "", "mine") for (text,) in rows(odd_docs.select("text"))
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(tokenizer_path("word_bpe_49k.json"))
