"""Fixtures for the edge-case and empty corpora and the reference tokenizer."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shelfwise.llm.tokenizer import tokenizer_path
from tests.llm.corpus import (
    SCHEMAS,
    edge_case_documents,
    table,
    with_conflicting_columns,
)

# All URLs and credentials are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "HTTP://Sub.EXAMPLE.org/es/a?b#c",
    "http://example.org",
    "http://example.org?x=/es/",
    "http://example.org#/es/",
    "http://notexample.org/es/1",
    "http://example.org/ES/1",
    "http://example.org/en/1",
    "http://example.org/en/21",
    "http://user:secret@example.com:80/de/1",
    "http://ÉXAMPLE.com/fr/\n1",
    "http://com/de/?next=http://org/",
]


def write_corpus(spark, output_dir, **rows_by_table) -> str:
    for name in SCHEMAS:
        arrow_table = table(spark, name, rows_by_table.get(name, [])).toArrow()
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    pages = [(i, url, [None, "", "<p>"][i % 3]) for i, url in enumerate(EDGE_CASE_URLS)]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("odd_corpus"),
        documents=edge_case_documents(),
        labels=[
            (0, 0, 1),
            *[(3, 1, 0)] * 2,
            (4, 0, 0),
            (4, 1, 1),
            (5, None, None),
            (None, 1, 1),
        ],
        pages=[*pages, pages[4], (None, None, None)],
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["small_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request):
    """Parametrize a test over the small, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def odd_docs(spark, odd_corpus_dir):
    """Return the edge-case documents with extra columns to test for name collisions."""
    return with_conflicting_columns(
        spark.read.parquet(f"{odd_corpus_dir}/documents.parquet")
    )


@pytest.fixture(scope="session")
def library():
    return Tokenizer.from_file(tokenizer_path())
