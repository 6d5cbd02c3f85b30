"""Detect license text in documents, even if it has been rewrapped, truncated or edited.

A single suffix automaton indexes the words of all templates, so each text is scanned once. Long
matches are chained per template, and chains that meet the coverage threshold are reported as spans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    lit,
    sort_array,
)

from shelfwise.llm.batches import make_text_udf, share, sanitize_text
from shelfwise.llm.license_templates import TEMPLATES, LicenseTemplate
from shelfwise.llm.rows import with_struct_fields
from shelfwise.llm.suffix_automaton import Chain, SuffixAutomaton, chain_matches

_FINDINGS_SCHEMA = (
    "n_words bigint, spans array<struct<first_word: bigint, last_word: bigint, label: string, "
    "coverage: double, certain: boolean>>"
)
# Lowercase A-Z and replace non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_match: int = 3,
    max_gap: int = 12,
) -> DataFrame:
    """Scan each full ``text``, adding ``n_words``, ``spans``, ``labels`` and ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. Each span has
    ``first_word``, ``last_word``, its template's ``label`` and ``certain``, and ``coverage``, the
    fraction of the template matched. A span chains matches of at least ``min_match`` words, at most
    ``max_gap`` words apart. ``labels`` is sorted and distinct; ``score`` is the highest coverage.

    Null or empty texts have no words, spans or labels, and score 0. Ties between overlapping
    matches are broken by template order. Returns one row per input row without a shuffle,
    overwriting any existing columns with the same names.
    """
    scanner_bc = share(
        docs.sparkSession, _LicenseScanner(templates, min_match, max_gap)
    )
    scan_udf = make_text_udf(lambda text: scanner_bc.value.scan(text), _FINDINGS_SCHEMA)
    spans = col("spans")
    score = coalesce(array_max(spans["coverage"]), lit(0.0))
    scanned = with_struct_fields(docs, scan_udf(sanitize_text()))
    return scanned.withColumns({"labels": span_labels(spans), "score": score})


def span_labels(spans: Column) -> Column:
    """Return the sorted, distinct labels of an array of spans."""
    return sort_array(array_distinct(spans["label"]))


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class _LicenseScanner:
    def __init__(
        self, templates: Sequence[LicenseTemplate], min_match: int, max_gap: int
    ):
        sequences = [_tokenize(template.text.encode()) for template in templates]
        self._sizes = [len(words) for words in sequences]
        if not 1 <= min_match <= min(self._sizes, default=min_match):
            raise ValueError(
                "min_match must be positive and no longer than the shortest template"
            )
        self._templates = templates
        self._min_match = min_match
        self._max_gap = max_gap
        self._automaton = SuffixAutomaton(sequences)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        words = _tokenize(text)
        spans, is_matched = [], bytearray(len(words))
        for _, template_id, (start, stop, n_covered) in sorted(self._candidates(words)):
            template = self._templates[template_id]
            if not template.certain:
                if any(is_matched[start:stop]):
                    continue
                is_matched[start:stop] = b"\x01" * (stop - start)
            coverage = n_covered / self._sizes[template_id]
            spans.append((start, stop - 1, template.label, coverage, template.certain))
        return len(words), sorted(spans)

    def _candidates(self, words: list[bytes]) -> list[tuple[int, int, Chain]]:
        """Return ``(cost, template_id, chain)`` for each chain that meets its coverage threshold.

        The cost is the number of unmatched template words minus the number matched.
        """
        candidates = []
        for template_id, matches in self._automaton.matches(
            words, self._min_match
        ).items():
            size, min_coverage = (
                self._sizes[template_id],
                self._templates[template_id].min_coverage,
            )
            if min_coverage < 1:
                chains = chain_matches(matches, self._max_gap)
            else:
                chains = [
                    Chain(start, stop, stop - start) for start, stop, _ in matches
                ]
            valid_chains = (
                chain for chain in chains if chain.covered >= min_coverage * size
            )
            candidates += [
                (size - 2 * chain.covered, template_id, chain) for chain in valid_chains
            ]
        return candidates
