"""Multi-stage workflows that chain jobs and pass intermediate results through files.

Each stage is committed atomically. When rerun with the same ``out_dir``, a workflow skips stages
whose inputs and settings are unchanged and recomputes the rest.
"""

from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfwise.models.factors import FINAL_SETTINGS, FactorModel
from shelfwise.operators.cleaning import (
    DEFAULT_COUNTRY,
    SiteTables,
    complete_cases,
    deduplicate_by_key,
)
from shelfwise.operators.ratings import explicit_ratings, reading_history
from shelfwise.operators.splits import inner_rating_holdout
from shelfwise.plans.cleaning import (
    read_clean_tables,
    write_clean_dump,
    write_clean_tables,
)
from shelfwise.plans.factors import MODEL_OUTPUT, train_resumably, tune_resumably
from shelfwise.plans.ingest import modelling_table_from_csv
from shelfwise.plans.inputs import CATALOGUE_COLUMNS, read_site_tables
from shelfwise.plans.regression import rating_model_errors
from shelfwise.session import run_concurrently
from shelfwise.sources import files
from shelfwise.sources.csv_files import read_csv, write_csv
from shelfwise.sources.deliveries import delivery_path
from shelfwise.sources.layouts import DUMP_LAYOUTS
from shelfwise.sources.outputs import Workspace
from shelfwise.sources.scratch import scratch_scope
from shelfwise.sources.tables import fingerprint, read_table, table_path

RECOMMENDATIONS_SCHEMA = (
    "user_id bigint, rank int, isbn string, score double, title string, url_m string"
)


def clean_train_recommend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    country: str = DEFAULT_COUNTRY,
    k: int = 5,
) -> DataFrame:
    """Clean the tables, train the factor model and recommend books to the requested users.

    Outputs: ``clean``, ``factor_model``, ``recommendations`` (returned) and ``reading_history``.
    """
    workspace = Workspace(spark, out_dir)
    raw_fingerprint = fingerprint(
        spark, *(table_path(data_dir, name) for name in SiteTables._fields)
    )
    clean_dir = workspace.stage(
        "clean",
        [raw_fingerprint, country],
        partial(write_clean_tables, read_site_tables(spark, data_dir), country),
    )
    clean_tables = read_clean_tables(spark, clean_dir)
    clean_version = workspace.version("clean")
    ratings = explicit_ratings(clean_tables.ratings)
    books = clean_tables.books.select(CATALOGUE_COLUMNS)
    model_dir = train_resumably(workspace, ratings, clean_version, FINAL_SETTINGS)

    requested_users = read_table(spark, data_dir, "chosen_users")
    request_fingerprint = fingerprint(spark, table_path(data_dir, "chosen_users"))
    _csv_stage(
        workspace,
        "reading_history",
        [clean_version, request_fingerprint],
        lambda: reading_history(ratings, books, requested_users),
    )
    recommendations_dir = _csv_stage(
        workspace,
        "recommendations",
        [workspace.version(MODEL_OUTPUT), request_fingerprint, k],
        lambda: FactorModel.load(spark, model_dir).recommend(
            books, ratings, k, requested_users
        ),
    )
    return read_csv(spark, recommendations_dir, RECOMMENDATIONS_SCHEMA)


def clean_dump_to_modelling_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Clean a raw delivery to CSV, then build the table of complete cases from those files.

    Outputs: those of ``clean_dump_to_csv``, plus the parsed clean CSV lines under ``modelling``.
    """
    workspace = Workspace(spark, out_dir)
    clean_dir = _clean_dump_stage(workspace, data_dir, country)
    return modelling_table_from_csv(
        spark, clean_dir, files.child(workspace.root, "modelling")
    )


def run_book_jobs_from_dump(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    country: str = DEFAULT_COUNTRY,
    k: int = 5,
) -> DataFrame:
    """Clean a raw delivery, tune and compare models, and recommend books to all users with ratings.

    Outputs: those of ``clean_dump_to_csv``; ``trials`` of the stepwise search; ``model_comparison``
    of book means, the tuned factor model, random forest and boosted trees; ``factor_model``,
    refitted on all clean ratings; and its ``recommendations``, which are returned.
    """
    workspace = Workspace(spark, out_dir)
    clean_dir = _clean_dump_stage(workspace, data_dir, country)
    clean_tables = read_clean_tables(spark, clean_dir)
    clean_version = workspace.version("clean")
    # Deduplicate users and books so that joins do not fan out ratings or recommendations.
    users = deduplicate_by_key(clean_tables.users, "user_id")
    books = deduplicate_by_key(clean_tables.books, "isbn")
    ratings = explicit_ratings(clean_tables.ratings)
    catalogue = books.select(CATALOGUE_COLUMNS)

    # Exclude the model comparison's test rows from hyperparameter tuning to avoid leakage.
    trials, settings = tune_resumably(
        workspace, inner_rating_holdout(ratings), clean_version
    )
    _csv_stage(workspace, "trials", [clean_version], lambda: trials)

    def compare_models() -> str:
        return _csv_stage(
            workspace,
            "model_comparison",
            [clean_version, asdict(settings)],
            lambda: rating_model_errors(
                complete_cases(users, books, ratings), settings
            ),
        )

    def train_and_recommend() -> str:
        model_dir = train_resumably(workspace, ratings, clean_version, settings)
        return _csv_stage(
            workspace,
            "recommendations",
            [workspace.version(MODEL_OUTPUT), k],
            lambda: FactorModel.load(spark, model_dir).recommend(catalogue, ratings, k),
        )

    _, recommendations_dir = run_concurrently(
        spark, [compare_models, train_and_recommend]
    )
    return read_csv(spark, recommendations_dir, RECOMMENDATIONS_SCHEMA)


def _clean_dump_stage(workspace: Workspace, data_dir: str, country: str) -> str:
    spark = workspace.spark
    write = partial(write_clean_dump, workspace, data_dir, country)
    raw_fingerprint = fingerprint(
        spark, *{delivery_path(spark, data_dir, layout) for layout in DUMP_LAYOUTS}
    )
    return workspace.stage("clean", [raw_fingerprint, country], write)


def _csv_stage(
    workspace: Workspace,
    name: str,
    dependencies: list,
    compute: Callable[[], DataFrame],
) -> str:
    def write(folder: str) -> None:
        with scratch_scope(workspace.spark):
            write_csv(compute(), folder)

    return workspace.stage(name, dependencies, write)
