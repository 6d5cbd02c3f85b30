"""Build a filtered, deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes the session, the previous stage's output and the data directory. The directory is
only used to train the two classifiers on its labelled rows.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import queries
from shelfwise.llm.batches import limit_arrow_batch_size
from shelfwise.llm.bpe import encode_texts
from shelfwise.llm.language_id import filter_by_language
from shelfwise.llm.mixing import assign_cyclic_weights, mix_sources
from shelfwise.llm.simhash import drop_near_duplicates
from shelfwise.llm.tokenizer import tokenizer_path
from shelfwise.llm.toxicity import drop_toxic
from shelfwise.session import repartition_small_input
from shelfwise.sources.outputs import Workspace
from shelfwise.sources.scratch import scratch_scope
from shelfwise.sources.tables import fingerprint, table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    return drop_toxic(
        repartition_small_input(docs), queries.toxicity_model(spark, sf_dir)
    )


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or score below 0.5 for every known language."""
    return filter_by_language(docs, queries.language_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id from each group of exact or near duplicates."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row 0 to 3 times to match the source weights. Null counts as a source."""
    return mix_sources(docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids per row (empty for null text), with digests of the ids and decoded text."""
    limit_arrow_batch_size(spark)
    encoded = encode_texts(docs, tokenizer_path(), round_trip=True)
    columns = ["doc_id", "lang", "source", "n_tokens", "token_ids"]
    return encoded.select(*columns, *queries.round_trip_digests())


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unknown_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    training_dir: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet.

    For an unlabelled corpus, ``training_dir`` points to separate training data. The
    ``rows_by_stage`` report records each stage's output row count. A rerun with unchanged input
    and the same ``out_dir`` skips completed stages.
    """
    workspace = Workspace(spark, out_dir)
    folder = table_path(sf_dir, "documents")
    training_dir, docs = training_dir or sf_dir, spark.read.parquet(folder)
    training_paths = (
        table_path(training_dir, table) for table in ("documents", "labels")
    )
    input_version = fingerprint(spark, folder, *training_paths)
    n_rows = {"documents": docs.count()}
    for name, stage in STAGES:
        write = partial(_write_stage, stage, docs, training_dir)
        docs = spark.read.parquet(workspace.stage(name, [input_version], write))
        input_version, n_rows[name] = workspace.version(name), docs.count()
    workspace.report("rows_by_stage", **n_rows)
    return docs


def _write_stage(stage: Callable, docs: DataFrame, sf_dir: str, folder: str) -> None:
    with scratch_scope(docs.sparkSession):
        stage(docs.sparkSession, docs, sf_dir).write.parquet(folder)
