"""Two interpolated Kneser-Ney trigram models that back off to shared continuation counts.

Each class has its own trigram counts and its own bigram and unigram continuation counts, i.e. the
number of distinct contexts in which each was seen (Chen and Goodman, 1998). The probability mass
discounted at the lowest order goes to a distribution estimated over both classes. An n-gram unseen
in one class therefore still gets a probability there, proportional to how widely it occurs overall.

Symbols are integers below 2**16, and an n-gram packs its symbols into a single integer.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, shiftright, struct

from shelfwise.llm.batches import spread
from shelfwise.llm.rows import alias_columns
from shelfwise.sources.scratch import materialize

ORDER = 3
SYMBOL_BITS = 16
# Symbol 0 is reserved for start-of-text padding.
FIRST_SYMBOL = 1

_SHARED_SYMBOL = 0


@dataclass(frozen=True)
class _Level:
    """Discounted n-gram probabilities and per-context backoff weights for one n-gram order."""

    grams: np.ndarray
    chances: np.ndarray
    contexts: np.ndarray
    left_over: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> "_Level":
        ngrams, probs = (
            entries.sort_by("gram")[name].to_numpy() for name in ("gram", "chance")
        )
        contexts, context_indices = np.unique(
            ngrams >> SYMBOL_BITS, return_inverse=True
        )
        return cls(ngrams, probs, contexts, 1 - np.bincount(context_indices, probs))

    def interpolate(
        self, ngrams: np.ndarray, backoff_probs: np.ndarray | float
    ) -> np.ndarray:
        weights = _lookup_sorted(
            self.contexts, self.left_over, ngrams >> SYMBOL_BITS, 1.0
        )
        return (
            _lookup_sorted(self.grams, self.chances, ngrams, 0.0)
            + weights * backoff_probs
        )


@dataclass(frozen=True)
class KneserNeyPair:
    """Positive and negative class models. ``levels`` is keyed by label and n-gram order."""

    n_symbols: int
    shared: _Level
    levels: dict[tuple[bool, int], _Level]

    def probabilities(self, label: bool, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last symbol | first two) for each trigram under the model for ``label``."""
        probs = self.shared.interpolate(_ngram_suffix(ngrams, 1), 1 / self.n_symbols)
        for n in range(1, ORDER + 1):
            probs = self.levels[label, n].interpolate(_ngram_suffix(ngrams, n), probs)
        return probs


def estimate(
    counts: DataFrame,
    n_symbols: int,
    discount: float = 0.75,
    max_ngrams: int = 1_000_000,
) -> KneserNeyPair:
    """Fit both models from ``label``, trigram ``gram`` and ``count``, summing duplicate keys.

    The models are pruned to the ``max_ngrams`` most frequent entries. Totals are computed before
    pruning, and the pruned mass goes to the next lower order, so each distribution still sums to 1.
    """
    label, gram = col("label"), col("gram")
    counts = materialize(counts.groupBy(label, gram).agg(F.sum("count").alias("count")))

    def build_context(label_col: Column, order: int) -> Column:
        suffix, extended = (
            _ngram_suffix(gram, max(order, 1) + extra) for extra in (0, 1)
        )
        return struct(
            *alias_columns(
                {"label": label_col, "n": lit(order), "gram": suffix, "in": extended}
            )
        )

    contexts = [
        build_context(lit(False), _SHARED_SYMBOL),
        *(build_context(label, n) for n in range(1, ORDER)),
    ]
    distinct_contexts = counts.select(inline(array(*contexts))).distinct()
    continuation_counts = distinct_contexts.groupBy(label, "n", gram).count()
    entries = continuation_counts.unionByName(counts.withColumn("n", lit(ORDER)))
    # Window partitions are bounded: a context has at most one row per symbol.
    total = F.sum("count").over(
        Window.partitionBy(label, "n", shiftright(gram, SYMBOL_BITS))
    )
    entries = entries.withColumn("chance", (col("count") - discount) / total)
    top_ngrams = (
        entries.orderBy(desc("count"), "n", label, gram).limit(max_ngrams).toArrow()
    )

    def build_level(class_label: bool, n: int) -> _Level:
        return _Level.of(
            top_ngrams.filter((pc.field("label") == class_label) & (pc.field("n") == n))
        )

    levels = {
        (c, n): build_level(c, n) for c in (False, True) for n in range(1, ORDER + 1)
    }
    return KneserNeyPair(n_symbols, build_level(False, _SHARED_SYMBOL), levels)


def extract_trigrams(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the packed trigram ending at each symbol of concatenated texts of ``lengths``."""
    positions = spread(0, lengths)
    ngrams = symbols.astype(np.int64)
    for lag in range(1, ORDER):
        ngrams[lag:] += (symbols[:-lag] * (positions[lag:] >= lag)) << (
            SYMBOL_BITS * lag
        )
    return ngrams


def _ngram_suffix(ngrams: np.ndarray | Column, n: int) -> np.ndarray | Column:
    """Return the last ``n`` symbols of each packed n-gram in an array or column."""
    return ngrams % (1 << SYMBOL_BITS * n)


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    if len(keys) == 0:
        return np.full(len(query_keys), default)
    indices = keys.searchsorted(query_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)
