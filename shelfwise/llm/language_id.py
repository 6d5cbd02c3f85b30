"""Document-level language identification using a byte-level convolutional network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    greatest,
    length,
    lit,
    struct,
    substring,
)

from shelfwise.llm.batches import (
    make_slice_udf,
    share,
    spread,
    unpack_binary,
    sanitize_text,
)
from shelfwise.llm.byte_cnn import PAD_BYTE, ByteCnn, NetworkSettings, softmax
from shelfwise.llm.rows import hash_uniform, bottom_k_prefilter, with_struct_fields
from shelfwise.operators.ordering import top_k_per_group

UNDETERMINED = "und"
DEFAULT_SETTINGS = NetworkSettings()

_EXCERPT_BYTES = 1_024
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels; None and empty if there was no training data."""

    languages: list[str]
    network: ByteCnn | None
    settings: NetworkSettings


def train_language_model(
    docs: DataFrame,
    per_language: int = 1_000,
    max_examples: int = 50_000,
    settings: NetworkSettings = DEFAULT_SETTINGS,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Documents are sampled by hash, up to ``per_language`` for each language and ``max_examples`` in
    total. A 1 KiB excerpt of each, at a hash-derived offset, is collected for training.
    """
    labelled = docs.select("doc_id", "text", "lang").dropna(subset="lang")
    lang_counts = labelled.groupBy("lang").agg(
        approx_count_distinct("doc_id").alias("n_docs")
    )
    lang_counts = lang_counts.orderBy(desc("n_docs"), "lang").limit(max_examples)
    text_bytes = sanitize_text().cast("binary")
    sample_key = hash_uniform("doc_id", "text")
    start = 1 + hash_uniform("text") * greatest(
        length(text_bytes) - _EXCERPT_BYTES, lit(0)
    )
    excerpt = substring(text_bytes, start.cast("int"), _EXCERPT_BYTES)
    excerpts = (
        labelled.join(broadcast(lang_counts), "lang")
        .filter(bottom_k_prefilter(sample_key, per_language, col("n_docs")))
        .filter(col("text").rlike(_LETTER_PATTERN))
        .select("lang", sample_key.alias("draw"), excerpt.alias("excerpt"))
    )
    ranked = top_k_per_group(excerpts, "lang", ["draw"], per_language)
    sample = ranked.orderBy("rank", "lang").limit(max_examples).toArrow()
    if not sample:
        return LanguageModel([], None, settings)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    texts = [b" %b " % excerpt.lower() for excerpt in sample["excerpt"].to_pylist()]
    return LanguageModel(
        languages.tolist(), ByteCnn.train(texts, labels, settings), settings
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using only ``text`` and no shuffle.

    The full text is split into overlapping windows, whose logits are averaged, weighted by length.
    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    is untrained. Ties are broken by language name. Returns one row per input row, overwriting any
    existing columns with the same names.
    """
    return with_struct_fields(docs, _prediction_column(docs, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` and scores at least ``min_score``.

    Rows are returned unchanged. ``wanted`` defaults to all of the model's languages. An untrained
    model only drops texts with no letters.
    """
    if model.network is None:
        return docs.filter(col("text").rlike(_LETTER_PATTERN))
    prediction = _prediction_column(docs, model)
    is_target_lang = prediction["lang_pred"].isin(
        model.languages if wanted is None else wanted
    )
    return docs.filter(is_target_lang & (prediction["score"] >= min_score))


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    if model.network is None:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    model_bc = share(docs.sparkSession, model)
    schema = "lang_pred string, score double"
    return make_slice_udf(lambda texts: _predict_batch(model_bc.value, texts), schema)(
        sanitize_text()
    )


def _predict_batch(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    windows, weights, window_offsets = _split_into_windows(texts, model.settings)
    logit_sums = np.add.reduceat(
        model.network.logits(windows) * weights[:, None], window_offsets
    )
    probs = softmax(logit_sums / np.add.reduceat(weights, window_offsets)[:, None])
    has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
    top_language = pc.take(model.languages, probs.argmax(axis=1))
    language = pc.if_else(has_letter, top_language, UNDETERMINED)
    score = pc.if_else(has_letter, probs.max(axis=1), 0.0)
    return pa.StructArray.from_arrays([language, score], ["lang_pred", "score"])


def _split_into_windows(
    texts: pa.Array, settings: NetworkSettings
) -> tuple[np.ndarray, ...]:
    """Split texts into windows that overlap enough for the filters to cover every position.

    Returns the windows, their byte counts excluding overlap, and each text's first window index.
    """
    window = settings.window
    stride = settings.window - max(settings.widths) + 1
    space_prefixed = pc.binary_join_element_wise(
        "", pc.ascii_lower(texts.cast(pa.string())), " "
    )
    data, offsets = unpack_binary(space_prefixed)
    n_windows = -(-np.diff(offsets) // stride)
    starts = offsets[:-1].repeat(n_windows) + stride * spread(0, n_windows)
    n_remaining = offsets[1:].repeat(n_windows) - starts
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, window)), window
    )[starts]
    windows[np.arange(window) >= n_remaining[:, None]] = PAD_BYTE
    return (
        windows,
        n_remaining.clip(max=stride).astype(np.float64),
        n_windows.cumsum() - n_windows,
    )
