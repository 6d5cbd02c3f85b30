"""Quality filtering with two fixed checks and a learned, interpretable list of rejection rules."""

from collections import Counter
from collections.abc import Sequence
from string import ascii_uppercase, digits, punctuation

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, xxhash64

from shelfwise.llm.batches import make_text_udf, sanitize_text
from shelfwise.llm.decision_list import Rule, first_matching_rule, learn_rules
from shelfwise.llm.rows import sample_labelled_texts, alias_columns, with_struct_fields

# The characters counted by each statistic.
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": ascii_uppercase.encode(),
    "n_digits": digits.encode(),
    "n_punctuation": punctuation.encode(),
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)
_REPEAT_WINDOW = 3


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns for the full ``text``; all are 0 if it is null or empty.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_repeat_words`` counts the words covered by a word trigram that occurs more than once. Blank
    lines are ignored, and a line is a duplicate if it equals an earlier line.
    """
    schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    return with_struct_fields(
        docs, make_text_udf(_compute_statistics, schema)(sanitize_text())
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> list[Rule]:
    """Learn rules that reject documents similar to those with ``quality`` 0 in ``labels``.

    Statistics for at most ``max_examples`` labelled documents are collected to the driver. Null and
    conflicting labels are ignored, and duplicate rows count once. Returns no rules unless there are
    both good and bad examples.
    """
    features = _feature_columns()
    stats = with_text_statistics(
        sample_labelled_texts(docs, labels, "quality", max_examples)
    )
    examples = stats.select("doc_id", "label", *alias_columns(features)).distinct()
    table = (
        examples.orderBy(xxhash64("doc_id"), *examples.columns)
        .limit(max_examples)
        .toArrow()
    )
    # Scale the minimum support with the sample size, or rules from a large sample would fit noise.
    min_support = max(2, len(table) // 1_000)
    is_bad = ~table["label"].to_numpy().astype(bool)
    return learn_rules(
        {name: table[name].to_numpy() for name in features}, is_bad, min_support
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the ``STATISTICS``, ``base_failed``, ``rejected_by`` and ``kept``, without a shuffle.

    A text fails the base checks if it is too short (including null or empty) or too repetitive.
    ``rejected_by`` is the first matching rule, or null. ``kept`` is true if the base checks pass
    and no rule matches. Each input row is returned once, and the new columns overwrite existing
    columns of the same name.
    """
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * n_words
    checks = {
        "base_failed": (n_words < min_words) | is_repetitive,
        "rejected_by": first_matching_rule(rules, _feature_columns()),
    }
    evaluated = with_text_statistics(docs).withColumns(checks)
    return evaluated.withColumn(
        "kept", ~col("base_failed") & col("rejected_by").isNull()
    )


def _feature_columns() -> dict[str, Column]:
    """Return the features available to rules, derived from the text statistics."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "n_words": col("n_words").cast("double"),
        "word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
    }


def _compute_statistics(text: bytes) -> dict[str, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_distinct_words": len(set(words)),
        "n_repeat_words": _count_repeat_words(words),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
    } | {
        name: len(text) - len(text.translate(None, chars))
        for name, chars in _CHARACTER_CLASSES.items()
    }


def _count_repeat_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[i:] for i in range(_REPEAT_WINDOW)), strict=False))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, ngrams), np.int64) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(_REPEAT_WINDOW))))
