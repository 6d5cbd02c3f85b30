"""Test the suffix automaton, match chaining and license span detection."""

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import queries, queries_sql
from shelfwise.llm.license_templates import NAMES, NOTICES
from shelfwise.llm.licenses import scan_licenses
from shelfwise.llm.suffix_automaton import Chain, Match, SuffixAutomaton, chain_matches
from tests.llm.corpus import documents
from tests.support import assert_matches_sql, physical_plan, rows

MIT = next(template.text for template in NOTICES if template.label == "mit")


def maximal_matches(text, sequence, min_words):
    for start in range(len(text)):
        for offset in range(len(sequence)):
            if start == 0 or offset == 0 or text[start - 1] != sequence[offset - 1]:
                pairs = zip(text[start:] + "$", sequence[offset:] + "#", strict=False)
                length = next(n for n, (a, b) in enumerate(pairs) if a != b)
                if length >= min_words:
                    yield Match(start, start + length, offset)


@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=30))
@settings(max_examples=300, deadline=None, database=None)
def test_automaton_matches_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)

    for stop, (length, _) in enumerate(automaton.matching_statistics(text), 1):
        match_lengths = [
            n
            for n in range(stop + 1)
            if any(text[stop - n : stop] in s for s in sequences)
        ]
        assert length == max(match_lengths, default=0)
    matches = automaton.matches(text, 2)
    for index, sequence in enumerate(sequences):
        assert sorted(matches.get(index, [])) == sorted(
            maximal_matches(text, sequence, 2)
        )


def test_chains_preserve_order_allow_small_gaps_and_count_overlaps_once():
    first_match = Match(0, 5, 10)

    assert chain_matches([first_match, Match(7, 10, 16)], max_gap=2)[-1] == Chain(
        0, 10, 8
    )
    assert chain_matches([first_match, Match(8, 11, 16)], max_gap=2)[-1] == Chain(
        8, 11, 3
    )
    assert chain_matches([first_match, Match(5, 9, 0)], max_gap=2)[-1] == Chain(5, 9, 4)
    assert chain_matches([first_match, Match(5, 9, 13)], max_gap=2)[-1] == Chain(
        0, 9, 7
    )


def test_phrases_match_sql(spark, corpus_dir):
    findings_df = queries.license_findings(spark, corpus_dir)

    assert_matches_sql(
        findings_df.drop("labels", "score"), queries_sql.LICENSE_PHRASES, corpus_dir
    )
    for base_labels, labels, score in rows(
        findings_df.select("base_labels", "labels", "score")
    ):
        assert (
            set(base_labels.split(",")) - {""} <= set(labels.split(","))
            and 0 <= score <= 1
        )


def test_distinguishes_similar_license_templates(spark):
    templates = [*NAMES, *NOTICES]
    texts = [
        f"Some words first. {template.text.upper()} And more." for template in templates
    ]

    actual = rows(
        scan_licenses(documents(spark, texts)).select("doc_id", "labels", "score")
    )

    assert actual == [
        (i, [template.label], 1.0) for i, template in enumerate(templates)
    ]


def test_edited_notice_yields_one_span_and_scattered_fragments_yield_none(spark):
    # Synthetic notices, deliberately corrupted for this test.
    edited = (
        MIT.replace("this\n", "the Acme\n").replace("merge,", "").replace("\n", "\n * ")
    )
    fragments = [" ".join(MIT.split()[i : i + 6]) for i in range(0, 72, 6)]
    texts = [
        f"one two {edited} end",
        " ".join(fragments[::-1]),
        (" filler" * 20 + " ").join(fragments),
    ]

    actual = rows(
        scan_licenses(documents(spark, [*texts, f"{MIT} " * 3])).select(
            "doc_id", "spans"
        )
    )

    n_words = len(MIT.replace("/", " ").split())
    (span,), reversed_spans, scattered_spans, repeated_spans = (
        spans for _, spans in actual
    )
    assert (span["first_word"], span["last_word"], span["label"]) == (
        2,
        1 + n_words,
        "mit",
    )
    assert 0.9 < span["coverage"] < 1 and reversed_spans == scattered_spans == []
    assert [span["first_word"] for span in repeated_spans] == [0, n_words, 2 * n_words]


def test_scan_preserves_extra_columns_without_shuffle(odd_docs):
    scanned_df = scan_licenses(odd_docs)

    assert "Exchange" not in physical_plan(scanned_df)
    assert rows(scanned_df.filter("score > 0").select("doc_id", "labels", "new")) == [
        (11, ["apache-2", "cc-by-nc", "mit"], "mine"),
        (12, ["mit"], "mine"),
    ]
