"""Score toxicity by comparing language models trained on toxic and non-toxic texts.

The evidence is the per-word log-likelihood ratio. Platt scaling, fitted on the training texts,
calibrates it into a score. All counting runs in Spark; only the models are collected to the driver.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, coalesce, col, exp, lit

from shelfwise.llm.batches import map_slices, make_slice_udf, share, sanitize_text
from shelfwise.llm.kneser_ney import KneserNeyPair, estimate, extract_trigrams
from shelfwise.llm.markers import MarkerVocabulary, select_markers
from shelfwise.llm.rows import get_consistent_labels, join_by_id
from shelfwise.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.5

# Above this many nats per word, evidence grows logarithmically, so that a few very short texts
# cannot skew the calibration.
_LINEAR_EVIDENCE = 0.05
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A marker vocabulary, its two language models, and the score calibration parameters."""

    markers: MarkerVocabulary
    language_models: KneserNeyPair
    slope: float = 1.0
    intercept: float = 0.0


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_markers: int = 50_000,
    max_ngrams: int = 1_000_000,
) -> ToxicityModel:
    """Train on the full ``text`` of every document that has a ``toxic`` label in ``labels``.

    Both size limits apply after all texts are counted and keep the model small enough to broadcast.
    Pruned entries are handled by backoff rather than skipped. Null and conflicting labels are
    ignored. If no word or phrase distinguishes the toxic examples from the rest, the model
    classifies every text as non-toxic.
    """
    with scratch_scope(docs.sparkSession):
        valid_labels = materialize(get_consistent_labels(labels, "toxic"))
        labelled = join_by_id(docs.select("doc_id", "text"), valid_labels)
        examples = materialize(
            labelled.select("doc_id", "label", sanitize_text().alias("text"))
        )
        markers = select_markers(examples, max_markers)
        counts = _count_trigrams(examples, markers)
        model = ToxicityModel(
            markers, estimate(counts, markers.n_symbols, max_ngrams=max_ngrams)
        )
        # Rounding limits the evidence to a few thousand distinct values.
        evidence = F.round(_evidence_column(examples, model), 2).alias("evidence")
        histogram = examples.groupBy(evidence, "label").count().toArrow()
    slope, intercept = (
        _fit_platt_scaling(histogram) if markers.n_symbols > 1 else (0.0, -np.inf)
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted``, based only on the full ``text``, without a shuffle.

    Text that is null or has no words scores 0, and a score of exactly 0.5 predicts 1. Each input
    row is returned once, and existing columns with the same names are overwritten.
    """
    scored = docs.withColumn("score", _score_column(docs, model))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows for which ``score_toxicity`` predicts 0, unchanged."""
    return docs.filter(_score_column(docs, model) < THRESHOLD)


def log_likelihood_ratios(model: ToxicityModel, texts: pa.Array) -> pa.DoubleArray:
    """Return each text's per-word toxic/non-toxic log-likelihood ratio; null if it has no words."""
    symbols, text_indices = model.markers.symbols(texts)
    lengths = np.bincount(text_indices, minlength=len(texts))
    grams = pa.array(extract_trigrams(symbols, lengths)).dictionary_encode()
    unique_grams = grams.dictionary.to_numpy()
    p_toxic, p_nontoxic = (
        model.language_models.probabilities(c, unique_grams) for c in (True, False)
    )
    # A marker selected by chance (a false discovery) is equally likely in both classes.
    p_nontoxic += model.markers.doubts_of(unique_grams) * (p_toxic - p_nontoxic)
    sums = np.bincount(
        text_indices, np.log(p_toxic / p_nontoxic)[grams.indices.to_numpy()], len(texts)
    )
    return pa.array(sums / lengths.clip(min=1), pa.float64(), mask=lengths == 0)


def _evidence_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = share(docs.sparkSession, model)
    ratio_udf = make_slice_udf(
        lambda texts: log_likelihood_ratios(broadcast_model.value, texts), "double"
    )
    return asinh(ratio_udf(sanitize_text()) / _LINEAR_EVIDENCE)


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    logit = _evidence_column(docs, model) * model.slope + model.intercept
    return coalesce(1 / (1 + exp(-logit)), lit(0.0))


def _count_trigrams(examples: DataFrame, markers: MarkerVocabulary) -> DataFrame:
    broadcast_markers = share(examples.sparkSession, markers)

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        symbols, text_indices = broadcast_markers.value.symbols(batch["text"])
        grams = extract_trigrams(symbols, np.bincount(text_indices))
        is_toxic = batch["label"].to_numpy(False)[text_indices]
        keys, counts = np.unique(2 * grams + is_toxic, return_counts=True)
        return pa.record_batch(
            {"label": keys % 2 == 1, "gram": keys // 2, "count": counts}
        )

    return map_slices(examples, count_batch, "label boolean, gram long, count long")


def _fit_platt_scaling(histogram: pa.Table) -> tuple[float, float]:
    """Fit the slope and intercept by Platt scaling. Smoothed targets keep both finite."""
    bins = histogram.drop_null().sort_by(
        [("evidence", "ascending"), ("label", "ascending")]
    )
    evidence, is_toxic, count = (column.to_numpy() for column in bins.columns)
    n_toxic = count[is_toxic].sum()
    n_nontoxic = count[~is_toxic].sum()
    target = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_nontoxic + 2))
    features = np.column_stack([evidence, np.ones(len(bins))])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        score = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = features.T * (count * score * (1 - score)) @ features + 1e-3 * np.eye(
            2
        )
        coefs -= np.linalg.solve(hessian, features.T @ (count * (score - target))).clip(
            -2, 2
        )
    return float(coefs[0]), float(coefs[1])
