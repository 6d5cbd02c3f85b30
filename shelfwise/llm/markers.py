"""Select marker words, stems and phrases that indicate a document class, and use them to encode text.

Most words in a toxic text are neutral, so full-vocabulary models would differ mostly by sampling
noise. All non-marker words are therefore mapped to a single symbol, whose internal distribution is
the same in both classes and cancels out (as in Schwarm and Ostendorf, ACL 2005).

There are so many rare words and phrases that some occur in positive texts by chance. Each therefore
has a false discovery rate (FDR), stored in ``doubts``, which is used to weight its evidence.

The ``marked`` and ``plain`` columns hold positive and negative class counts. A ``family`` is a
cluster of near-duplicate documents.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from shelfwise.llm.batches import map_slices, make_slice_udf, share
from shelfwise.llm.components import connected_components
from shelfwise.llm.kneser_ney import FIRST_SYMBOL, ORDER, SYMBOL_BITS
from shelfwise.llm.rows import can_broadcast_ids, join_by_id
from shelfwise.operators.joins import join_lookup
from shelfwise.sources.scratch import materialize

OTHER_WORD = FIRST_SYMBOL
MAX_MARKERS = (1 << SYMBOL_BITS) - OTHER_WORD - 1

# Whole words end with a space to distinguish them from stems of longer words.
_STEM_LENGTHS = range(3, 9)
_MAX_WORD_LENGTH = 64
_MIN_RATE_RATIO = 10
_MIN_FAMILIES = 2
_COUNT_SLICE_BYTES = 2 << 20
_FILTER_SLOTS = 1 << 22
# Two texts collide in some band 98% of the time at 80% word trigram overlap, and 1% at 20% overlap.
_BANDS, _HASHES_PER_BAND = 8, 4


@dataclass(frozen=True)
class MarkerVocabulary:
    """Marker words, word prefixes and phrase hashes, assigned symbols after ``OTHER_WORD``.

    ``doubts`` holds the FDRs of the last symbols. Earlier markers are confirmed and have FDR 0.
    """

    stems: pa.StringArray
    phrases: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    doubts: np.ndarray = field(default_factory=lambda: np.empty(0))

    @property
    def n_symbols(self) -> int:
        """The vocabulary size, including ``OTHER_WORD``."""
        return len(self.stems) + len(self.phrases) + 1

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol, from its longest matching marker, and its text index."""
        words, text_ids = _tokenize(texts)
        symbols = self.symbols_of(words)
        if len(self.phrases):
            for ends, hashes in _hash_phrases(
                words, text_ids, np.ones(len(words), bool)
            ):
                indices = (
                    pc.index_in(hashes, pa.array(self.phrases)).fill_null(-1).to_numpy()
                )
                symbols[ends[indices >= 0]] = (
                    indices[indices >= 0] + len(self.stems) + OTHER_WORD + 1
                )
        return symbols, text_ids

    def doubts_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability that all of a trigram's markers are spurious; 0 if it has none."""
        fdrs = np.zeros(OTHER_WORD + self.n_symbols)
        fdrs[: OTHER_WORD + 1], fdrs[len(fdrs) - len(self.doubts) :] = 1, self.doubts
        symbols = (ngrams[:, None] >> SYMBOL_BITS * np.arange(ORDER)) % (
            1 << SYMBOL_BITS
        )
        return fdrs[symbols].prod(axis=1) * (symbols > OTHER_WORD).any(axis=1)

    def symbols_of(self, words: pa.DictionaryArray) -> np.ndarray:
        """Map already tokenized words to their symbols."""
        terms = _append_word_terminator(words.dictionary)
        stems = [
            terms,
            *(pc.utf8_slice_codeunits(terms, 0, n) for n in _STEM_LENGTHS[::-1]),
        ]
        indices = (
            pc.index_in(pa.chunked_array(stems), self.stems).fill_null(-1).to_numpy()
        )
        indices = indices.reshape(len(stems), -1).astype(np.int64)
        longest_match = indices[(indices >= 0).argmax(axis=0), np.arange(len(terms))]
        return (longest_match + OTHER_WORD + 1)[words.indices.to_numpy()]


def select_markers(examples: DataFrame, max_markers: int) -> MarkerVocabulary:
    """Select positive-class markers from materialized, non-null ``doc_id``, ``label`` and ``text``.

    Duplicates of a positive text would make all its rare words look significant, so each
    near-duplicate cluster is counted once per class.
    """
    if max_markers > MAX_MARKERS:
        raise ValueError(f"at most {MAX_MARKERS} markers can be told apart")
    families = _find_duplicate_families(examples)
    examples = join_by_id(examples, families, "left")
    if not can_broadcast_ids(families):
        # Materialize the join to avoid reshuffling the texts on every pass below.
        examples = materialize(examples)
    schema = "word string, family long, marked long, plain long"
    partial_counts = map_slices(
        examples, _count_texts_with_word, schema, _COUNT_SLICE_BYTES
    )
    word_counts = materialize(_sum_deduplicated_counts(partial_counts, "word"))
    totals = _CorpusTotals(
        *word_counts.agg(F.count("*"), F.sum("marked"), F.sum("plain")).first()
    )
    if not (totals.marked and totals.plain):
        return MarkerVocabulary(pa.array([], pa.string()))

    confirmed = _confirm_markers(
        examples,
        MarkerVocabulary(_find_significant_stems(word_counts, totals, max_markers)),
    )
    n_remaining = max_markers - len(confirmed.stems)
    phrases, phrase_fdrs = _find_marker_phrases(
        examples, confirmed, totals, n_remaining
    )
    rare_words, rare_fdrs = _find_rare_marker_words(
        word_counts, confirmed, totals, n_remaining - len(phrases)
    )
    stems = pa.concat_arrays([confirmed.stems, rare_words])
    return MarkerVocabulary(stems, phrases, np.concatenate([rare_fdrs, phrase_fdrs]))


@dataclass(frozen=True)
class _CorpusTotals:
    """Distinct word count and per-class count totals, the baseline for significance tests."""

    n_words: int
    marked: int
    plain: int

    @property
    def marked_share(self) -> float:
        return self.marked / (self.marked + self.plain)

    def is_far_commoner(self) -> Column:
        return (
            col("marked") / self.marked >= _MIN_RATE_RATIO * col("plain") / self.plain
        )

    def g(self) -> Column:
        n_positive = col("marked")
        n_negative = col("plain")
        pooled_rate = (n_positive + n_negative) / (self.marked + self.plain)
        return 2 * sum(
            count * F.log(greatest(count, lit(1)) / total / pooled_rate)
            for count, total in ((n_positive, self.marked), (n_negative, self.plain))
        )


def _confirm_markers(
    examples: DataFrame, candidates: MarkerVocabulary
) -> MarkerVocabulary:
    """Keep candidates that meet the rate ratio when words count only toward their longest match."""
    vocab_bc = share(examples.sparkSession, candidates)
    examples = examples.withColumn("family", coalesce("family", xxhash64("doc_id")))
    class_sizes = examples.groupBy("label").agg(count_distinct("family"))
    n_families = defaultdict(int, class_sizes.collect())
    schema = "place long, label boolean, family long, n long"
    marker_counts = map_slices(
        examples, lambda rows: _count_markers(vocab_bc.value, rows), schema
    )
    family_counts = marker_counts.groupBy("place", "label", "family").agg(
        F.max("n").alias("n")
    )
    positive_rate, negative_rate = (
        F.sum(col("n") * (col("label") == label).cast("int"))
        / max(n_families[label], 1)
        for label in (True, False)
    )
    is_marker = F.max("label") & (positive_rate >= _MIN_RATE_RATIO * negative_rate)
    confirmed = (
        family_counts.groupBy("place")
        .agg(is_marker.alias("stays"))
        .filter("stays")
        .toArrow()
    )
    return MarkerVocabulary(
        candidates.stems.take(np.sort(confirmed["place"].to_numpy()))
    )


def _find_duplicate_families(examples: DataFrame) -> DataFrame:
    """Return each ``doc_id`` that has a near duplicate, with its component's ``family`` id."""
    band = explode(make_slice_udf(_minhash_bands, "array<long>")("text")).alias("band")
    bands = materialize(examples.select("doc_id", band))
    buckets = bands.groupBy("band").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    edges = join_lookup(bands, buckets.filter("n > 1"), "band").select(
        "doc_id", "first"
    )
    edges = materialize(edges.distinct())
    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    members = edges.select("doc_id").distinct().join(components, "doc_id", "left")
    family_id = xxhash64(coalesce("component", "doc_id"))
    return materialize(members.select("doc_id", family_id.alias("family")))


def _find_significant_stems(
    word_counts: DataFrame, totals: _CorpusTotals, limit: int
) -> pa.StringArray:
    """Find stems overrepresented in positive texts.

    Uses Dunning's G-test with a correction for multiple comparisons.
    """
    stems = array_distinct(
        array("word", *(left("word", lit(n)) for n in _STEM_LENGTHS))
    )
    g_stat = totals.g()
    significant = (
        word_counts.withColumn("stem", explode(stems))
        .filter(length("stem") <= _MAX_WORD_LENGTH)
        .groupBy("stem")
        .agg(*(F.sum(name).alias(name) for name in ("marked", "plain")))
        .filter(totals.is_far_commoner() & (g_stat > 2 * log(totals.n_words)))
    )
    return (
        significant.orderBy(g_stat.desc(), "stem")
        .limit(limit)
        .toArrow()["stem"]
        .combine_chunks()
    )


def _find_rare_marker_words(
    word_counts: DataFrame,
    confirmed: MarkerVocabulary,
    totals: _CorpusTotals,
    limit: int,
) -> tuple[pa.StringArray, np.ndarray]:
    """Return additional words that recur in positive families but rarely elsewhere, with FDRs.

    This is Efron's local false discovery rate: among words with the same pair of class counts,
    the fraction expected by chance alone.
    """
    vocab_bc = share(word_counts.sparkSession, confirmed)

    def is_non_marker(terms: pa.Array) -> pa.BooleanArray:
        trimmed = pc.utf8_rtrim(terms.cast(pa.string()), " ").dictionary_encode()
        return pa.array(vocab_bc.value.symbols_of(trimmed) == OTHER_WORD)

    def estimate_fdr(marked: int, plain: int, n_alike: int, n_as_common: int) -> float:
        log_binom = lgamma(marked + plain + 1) - lgamma(marked + 1) - lgamma(plain + 1)
        log_prob = marked * log(totals.marked_share) + plain * log(
            1 - totals.marked_share
        )
        return min(1.0, n_as_common * exp(log_binom + log_prob) / n_alike)

    word_counts = word_counts.withColumn("n", col("marked") + col("plain"))
    candidates = word_counts.filter(
        (col("marked") >= _MIN_FAMILIES) & totals.is_far_commoner()
    )
    count_histogram = candidates.groupBy("marked", "plain").agg(
        F.count("*").alias("n_alike")
    )
    selected = (
        candidates.filter(length("word") <= _MAX_WORD_LENGTH)
        .filter(make_slice_udf(is_non_marker, "boolean")("word"))
        .join(count_histogram, ["marked", "plain"])
        .join(word_counts.groupBy("n").agg(F.count("*").alias("n_as_common")), "n")
        .orderBy(totals.g().desc(), "word")
        .limit(limit)
        .toArrow()
    )
    fdrs = [
        estimate_fdr(**counts)
        for counts in selected.drop_columns(["word", "n"]).to_pylist()
    ]
    return selected["word"].combine_chunks(), np.array(fdrs)


def _find_marker_phrases(
    examples: DataFrame, confirmed: MarkerVocabulary, totals: _CorpusTotals, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return phrases of non-marker words that are overrepresented in positive texts, with FDRs.

    The FDR estimate is an upper bound on the number of phrases expected to be as skewed by chance.
    Positive texts are counted first, so negative texts only need to emit phrases whose estimate
    could end up below 1.
    """

    def count_phrases(texts: DataFrame, hash_filter: np.ndarray) -> DataFrame:
        args_bc = share(texts.sparkSession, (confirmed, hash_filter))
        schema = "phrase long, family long, marked long, plain long"
        counts = map_slices(
            texts, lambda r: _count_texts_with_phrase(*args_bc.value, r), schema
        )
        return _sum_deduplicated_counts(counts, "phrase")

    positive_counts = materialize(
        count_phrases(examples.filter("label"), np.ones(1, bool))
    )
    n_phrases = positive_counts.count() / totals.marked_share
    fdr = n_phrases * F.exp(-totals.g() / 2)
    candidates = positive_counts.filter(fdr < 1).drop("plain")
    slots = candidates.select(pmod("phrase", lit(_FILTER_SLOTS))).distinct().toArrow()
    hash_filter = np.zeros(_FILTER_SLOTS, bool)
    hash_filter[slots[0].to_numpy()] = True
    negative_counts = count_phrases(examples.filter("NOT label"), hash_filter).drop(
        "marked"
    )
    selected = (
        candidates.join(negative_counts, "phrase", "left")
        .fillna(0, "plain")
        .filter(totals.is_far_commoner() & (fdr < 1))
        .select("phrase", fdr.alias("doubt"))
        .orderBy("doubt", "phrase")
        .limit(limit)
        .toArrow()
    )
    return selected["phrase"].to_numpy(), selected["doubt"].to_numpy()


def _sum_deduplicated_counts(counts: DataFrame, key: str) -> DataFrame:
    """Sum ``marked`` and ``plain`` by ``key``, counting each ``family`` at most once per class.

    Texts with a null ``family`` are counted individually.
    """
    count_cols = ("marked", "plain")
    cap = when(col("family").isNotNull(), 1)
    family_counts = counts.groupBy(key, "family").agg(
        *(F.sum(c).alias(c) for c in count_cols)
    )
    return family_counts.groupBy(key).agg(
        *(F.sum(least(c, cap)).alias(c) for c in count_cols)
    )


def _minhash_bands(texts: pa.Array) -> pa.ListArray:
    """Compute MinHash bands for each text with words; near duplicates very likely share one."""
    words, text_ids = _tokenize(texts)
    shingle_hashes = _hash_words(words)
    for _ in range(2):
        shingle_hashes[1:] += 3 * shingle_hashes[:-1] * (text_ids[1:] == text_ids[:-1])
    starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
    bands = np.zeros((len(starts), _BANDS), np.uint64)
    for i in range(_BANDS * _HASHES_PER_BAND):
        multiplier = np.uint64(xxh3_64_intdigest(b"", i) | 1)
        bands[:, i % _BANDS] += np.minimum.reduceat(shingle_hashes * multiplier, starts)
    offsets = _BANDS * text_ids[starts].searchsorted(np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets, bands.view(np.int64).ravel())


def _count_markers(markers: MarkerVocabulary, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Count the occurrences of each marker in each text."""
    symbols, text_ids = markers.symbols(rows["text"])
    keys = ((text_ids << SYMBOL_BITS) + symbols)[symbols != OTHER_WORD]
    unique_keys, counts = np.unique(keys, return_counts=True)
    text_idx, symbol = np.divmod(unique_keys, 1 << SYMBOL_BITS)
    columns = {
        "place": symbol - OTHER_WORD - 1,
        "label": rows["label"].take(text_idx),
        "family": rows["family"].take(text_idx),
        "n": counts,
    }
    return pa.record_batch(columns)


def _count_texts_with_word(rows: pa.RecordBatch) -> pa.RecordBatch:
    words, text_ids = _tokenize(rows["text"])
    word_idx, counts = _count_texts(rows, words.indices.to_numpy(), text_ids)
    return pa.record_batch(
        {"word": _append_word_terminator(words.dictionary).take(word_idx), **counts}
    )


def _count_texts_with_phrase(
    markers: MarkerVocabulary, hash_filter: np.ndarray, rows: pa.RecordBatch
) -> pa.RecordBatch:
    words, text_ids = _tokenize(rows["text"])
    phrases_by_length = _hash_phrases(
        words, text_ids, markers.symbols_of(words) == OTHER_WORD
    )
    ends, hashes = map(np.concatenate, zip(*phrases_by_length, strict=True))
    is_candidate = hash_filter[hashes % len(hash_filter)]
    phrases, phrase_ids = np.unique(hashes[is_candidate], return_inverse=True)
    phrase_idx, counts = _count_texts(rows, phrase_ids, text_ids[ends[is_candidate]])
    return pa.record_batch({"phrase": phrases[phrase_idx], **counts})


def _count_texts(
    rows: pa.RecordBatch, term_ids: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, dict]:
    """Compute ``marked`` and ``plain`` document frequencies per term id and ``family``."""
    text_keys = np.sort((text_ids << 32) + term_ids)
    text_idx, term_idx = np.divmod(
        text_keys[np.diff(text_keys, prepend=-1) != 0], 1 << 32
    )
    families = rows["family"].dictionary_encode("encode")
    family_keys = (
        families.indices.to_numpy().astype(np.int64)[text_idx] << 32
    ) + term_idx
    unique_keys, inverse = np.unique(family_keys, return_inverse=True)
    family_idx, term_idx = np.divmod(unique_keys, 1 << 32)
    is_positive = rows["label"].to_numpy(False)[text_idx]
    n_positive, n_negative = (
        np.bincount(inverse[mask], minlength=len(unique_keys))
        for mask in (is_positive, ~is_positive)
    )
    return term_idx, {
        "family": families.dictionary.take(family_idx),
        "marked": n_positive,
        "plain": n_negative,
    }


def _hash_phrases(
    words: pa.DictionaryArray, text_ids: np.ndarray, is_eligible: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield end positions and hashes for the bigrams, then the trigrams, of eligible words."""
    word_hashes = _hash_words(words)
    hashes, is_valid = word_hashes, is_eligible
    can_extend = is_eligible & (np.diff(text_ids, prepend=-1) == 0)
    for _ in range(1, ORDER):
        hashes = word_hashes + 3 * np.roll(hashes, 1)
        is_valid = can_extend & np.roll(is_valid, 1)
        yield np.flatnonzero(is_valid), hashes[is_valid].view(np.int64)


def _hash_words(words: pa.DictionaryArray) -> np.ndarray:
    word_bytes = words.dictionary.cast(pa.binary()).to_numpy(False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64)[
        words.indices.to_numpy()
    ]


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return lowercase alphanumeric tokens and the index of the text each one came from."""
    cleaned = pc.replace_substring_regex(
        texts.cast(pa.string()), r"[^\p{L}\p{M}\p{N} \n]+", " "
    )
    tokens = pc.ascii_split_whitespace(pc.utf8_lower(cleaned))
    is_word = pc.not_equal(tokens.flatten(), "")
    text_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return tokens.flatten().filter(is_word).dictionary_encode(), text_ids


def _append_word_terminator(words: pa.StringArray) -> pa.StringArray:
    return pc.binary_join_element_wise(words, "", " ")
