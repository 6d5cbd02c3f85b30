"""Run each operator with its production settings on the full tables in a data folder.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label) as Parquet.

Jobs that train a model accept ``model_dir``. The first run saves the model there; later runs load
it and need neither labels nor ``lang``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
)

from shelfwise.llm.batches import limit_arrow_batch_size
from shelfwise.llm.bpe import encode_texts
from shelfwise.llm.decision_list import Rule
from shelfwise.llm.embedding_dedup import find_near_duplicate_vectors
from shelfwise.llm.language_id import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from shelfwise.llm.licenses import scan_licenses, span_labels
from shelfwise.llm.mixing import assign_copies, assign_cyclic_weights
from shelfwise.llm.model_files import load_or_train
from shelfwise.llm.quality import apply_quality_rules, learn_quality_rules
from shelfwise.llm.rows import in_fold
from shelfwise.llm.simhash import find_near_duplicate_groups
from shelfwise.llm.token_store import TokenStore
from shelfwise.llm.tokenizer import tokenizer_path
from shelfwise.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from shelfwise.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from shelfwise.session import repartition_small_input
from shelfwise.sources.outputs import Workspace
from shelfwise.sources.tables import table_path

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIN_COSINE = 0.93
SOURCE_WEIGHTS = (1, 2, 3)
END_ID = 2
# The fold held out from each model's training data, as (remainder, number of folds).
LANGUAGE_HOLDOUT = (1, 3)
TOXICITY_HOLDOUT = (0, 5)


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    redirect_log: str | None = None,
    blocklist: str | None = None,
) -> DataFrame:
    """Allow or block each page by its matching rule, falling back to the rules for its aliases.

    ``redirect_log`` is the path to a Parquet table of ``url`` and ``location``. ``blocklist`` is
    the path to text files with one domain per line; setting it adds ``listed_domain`` to the result.
    """
    redirects = spark.read.parquet(redirect_log) if redirect_log else None
    domains = spark.read.text(blocklist).toDF("domain") if blocklist else None
    verdicts = filter_urls(
        _table(spark, data_dir, "pages"), URL_RULES, redirects, domains
    )
    reasons = ["blocked_alias", "listed_domain"] if blocklist else ["blocked_alias"]
    return verdicts.select("page_id", "host", "path", "rule", "verdict", *reasons)


def quality_verdicts(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Keep or reject each document using the base checks and rules learned from the labels."""
    statistics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts = apply_quality_rules(
        _read_documents(spark, data_dir), quality_rules(spark, data_dir, model_dir)
    )
    return verdicts.select("doc_id", *statistics, "base_failed", "kept", "rejected_by")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label near-duplicate count, its group, and whether it is kept."""
    return find_near_duplicate_vectors(
        _table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses in each document. The base columns cover only spans marked ``certain``."""
    base_spans = F.filter("spans", lambda span: span["certain"])
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("bigint").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        array_join(span_labels(base_spans), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    docs = _table(spark, data_dir, "documents")
    assigned = assign_copies(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    n_sampled = (col("size") * col("copies")).alias("taken")
    return assigned.select(
        "doc_id", "size", "source_size", "target", n_sampled, "source", "copies"
    )


def language_predictions(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Predict each document's language with a network trained on two thirds of the documents."""
    held_out = in_fold(*LANGUAGE_HOLDOUT).alias("held_out")
    model = language_model(spark, data_dir, model_dir)
    predictions = identify_language(_read_documents(spark, data_dir), model)
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def token_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Publish all token ids to the ``tokens`` store and read back a checksum for each document."""
    stored = _publish_token_store(spark, data_dir, out_dir, tokenizer_file).documents()
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def token_frequencies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Publish the ``tokens`` store and return each token id's frequency and first occurrence.

    Tokens that are rare in the corpus will be undertrained, and missing ones not trained at all.
    """
    return _publish_token_store(spark, data_dir, out_dir, tokenizer_file).frequencies()


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Score each document's toxicity with models trained on four fifths of the labels."""
    held_out = in_fold(*TOXICITY_HOLDOUT).alias("held_out")
    scored = score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir, model_dir)
    )
    return scored.select("doc_id", held_out, "score", "predicted")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    docs = _read_documents(spark, data_dir)
    tokenizer_file = tokenizer_file or tokenizer_path()
    encoded = encode_texts(docs, tokenizer_file, round_trip=True)
    return encoded.select("doc_id", "n_tokens", *round_trip_digests())


def quality_rules(
    spark: SparkSession, folder: str, model_dir: str | None = None
) -> list[Rule]:
    """Load the saved rules, or learn them from the labels in ``folder``."""

    def train() -> list[Rule]:
        return learn_quality_rules(
            _read_documents(spark, folder), _table(spark, folder, "labels")
        )

    return load_or_train(spark, model_dir, "quality_rules", list[Rule], train)


def language_model(
    spark: SparkSession, folder: str, model_dir: str | None = None
) -> LanguageModel:
    """Load the saved model, or train one on the documents outside ``LANGUAGE_HOLDOUT``."""

    def train() -> LanguageModel:
        docs = _table(spark, folder, "documents")
        return train_language_model(docs.filter(~in_fold(*LANGUAGE_HOLDOUT)))

    return load_or_train(spark, model_dir, "language_model", LanguageModel, train)


def toxicity_model(
    spark: SparkSession, folder: str, model_dir: str | None = None
) -> ToxicityModel:
    """Load the saved model, or train one on the labels outside ``TOXICITY_HOLDOUT``."""

    def train() -> ToxicityModel:
        labels = _table(spark, folder, "labels").filter(~in_fold(*TOXICITY_HOLDOUT))
        return train_toxicity_model(_read_documents(spark, folder), labels)

    return load_or_train(spark, model_dir, "toxicity_model", ToxicityModel, train)


def round_trip_digests() -> list[Column]:
    """Return SHA-256 digest columns for ``token_ids`` and ``decoded``."""
    return [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _publish_token_store(
    spark: SparkSession, data_dir: str, out_dir: str | None, tokenizer_file: str | None
) -> TokenStore:
    docs = _table(spark, data_dir, "documents")
    tokenizer_file = tokenizer_file or tokenizer_path()
    write = partial(
        TokenStore.write, docs, tokenizer_file=tokenizer_file, end_id=END_ID
    )
    return TokenStore.open(spark, Workspace(spark, out_dir).publish("tokens", write))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(_table(spark, data_dir, "documents"))
