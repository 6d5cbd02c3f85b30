"""Small test corpora and brute-force reference helpers. All texts are synthetic."""

import re
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from shelfwise.session import create_local_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "Two WORDS",
    "1234 5678 !!! #$%",
    "ÉCOLE İstanbul ẞ ǅ K no break wide\u0085next\x1cfile",
    "same line\nsame line\n\n \nsame line\r\nother line\n",
    "a b c a b c a b c x",
    "nul\x00byte 😀😀 汉字没有空格汉字没有空格 é",
    "it's they'll  'd   <|endoftext|> x <|endoftext|><|endoftext|>  y<|endof",
    "Released UNDER the\nMIT-license; cc by nc cc by nc. Apache License, Version 2.0",
    " ".join(f"w{i * i % 9973}" for i in range(200_000)) + " under the mit license",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row new original node component leader fingerprint id_key content_key size copies target "
    "stratum count nth score predicted labels spans n_words kept verdict rule blocked_alias "
    "token_ids n_tokens lang_pred draw digest rank _salt _draw"
).split()


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows using the named corpus table's schema."""
    return create_local_df(spark, rows, SCHEMAS[name])


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return table(
        spark, "documents", [(i, text, "en", "web", 0) for i, text in enumerate(texts)]
    )


def edge_case_documents() -> list[tuple]:
    """Return edge-case text rows plus a duplicate row, duplicate ID, null IDs and all-null row."""
    rows = [(i, text, "en", "ab"[i % 2], 0) for i, text in enumerate(EDGE_CASE_TEXTS)]
    null_id_rows = [
        (None, text, "en", None, 0) for text in ("word", "nobody named this text")
    ]
    return [
        *rows,
        rows[4],
        (3, "the same id again", "fr", "a", None),
        *null_id_rows,
        (None,) * 5,
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add missing ``CONFLICTING_COLUMN_NAMES`` as string columns, plus a map with a dotted name."""
    extra_columns = {
        name: lit("mine") for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    }
    return df.withColumns(extra_columns | {"a.b": create_map(lit("k"), lit(1))})


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table from a data directory as dicts, without Spark."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = {node: [] for node in nodes}
    component_by_node = {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = start
                stack += neighbours[node]
    return component_by_node


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, with nulls first."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])
