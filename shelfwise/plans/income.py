"""Jobs that predict a person's income class from age, education, gender and race.

Label 0 is the most frequent income class in the training set; all other classes get label 1. Rows
with a missing feature, or with a gender or race unseen during training, are not scored.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from shelfwise.models.classifiers import (
    CLASSIFIERS,
    ClassificationData,
    Classifier,
    OneHotEncoder,
)
from shelfwise.models.features import INCOME_FEATURES, FeatureSet
from shelfwise.operators.categories import (
    join_category_codes,
    index_categories,
    find_unseen_values,
)
from shelfwise.operators.joins import join_lookup
from shelfwise.operators.metrics import approximate_roc_auc, roc_auc
from shelfwise.operators.splits import (
    census_holdout,
    materialize_train_test,
    get_train_test,
)
from shelfwise.operators.star import Star
from shelfwise.plans.profiling import CENSUS_NUMERIC_COLUMNS
from shelfwise.session import run_concurrently, create_local_df
from shelfwise.sources.delimited import ACCEPTED
from shelfwise.sources.deliveries import (
    load_with_quarantine,
    parse_delivery,
    store_parsed_lines,
)
from shelfwise.sources.layouts import CSV_CENSUS
from shelfwise.sources.outputs import Workspace
from shelfwise.sources.scratch import materialize, scratch_scope
from shelfwise.sources.tables import read_table

SCORE_COLUMNS = ["person_id", "probability", "prediction"]


def income_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode census rows as the label and feature vector that all income classifiers share."""
    people = _split_people(spark, data_dir)
    train, _ = get_train_test(people)
    encoder = OneHotEncoder.fit(train, INCOME_FEATURES)
    return encoder.encode(people).select(
        "person_id", "split", encoder.label(), "features"
    )


def income_logistic_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict income classes for the holdout set with logistic regression."""
    return _holdout_scores(Workspace(spark, out_dir), data_dir, "logistic")


def income_tree_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict income classes for the holdout set with a single decision tree."""
    return _holdout_scores(Workspace(spark, out_dir), data_dir, "tree")


def income_forest_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict income classes for the holdout set with a random forest."""
    return _holdout_scores(Workspace(spark, out_dir), data_dir, "forest")


def income_boosted_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict income classes for the holdout set with gradient-boosted trees."""
    return _holdout_scores(Workspace(spark, out_dir), data_dir, "boosted")


def income_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression to convergence and return its coefficients for unscaled features."""
    train, _ = get_train_test(_split_people(spark, data_dir))
    with scratch_scope(spark):
        classifier = ClassificationData(train, INCOME_FEATURES).fit("logistic")
    rows = []
    if classifier.model is not None:
        terms = [("intercept", None), *classifier.encoder.slots]
        weights = [classifier.model.intercept, *classifier.model.coefficients.toArray()]
        rows = [
            (position, *term, weights[position]) for position, term in enumerate(terms)
        ]
    schema = "position int, feature string, category string, coefficient double"
    return create_local_df(spark, rows, schema)


def compare_income_classifiers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    score: str = "probability",
) -> DataFrame:
    """Train the four classifiers on the same split of the census CSV files and compare ROC AUC.

    ``score`` is the column to rank by: ``probability`` or ``raw_score``. Rejected lines are
    quarantined under ``out_dir``.
    """
    layout = CSV_CENSUS.only(*INCOME_FEATURES.columns)
    people = load_with_quarantine(Workspace(spark, out_dir), data_dir, layout).dropna()
    with scratch_scope(spark):
        train, test = materialize_train_test(census_holdout(people, "line_id"))
        data = ClassificationData(train, INCOME_FEATURES)

        def evaluate(kind: str) -> tuple[str, int, int, float | None]:
            return (
                kind,
                data.n_rows,
                *_count_and_auc(_score_with_labels(data.fit(kind), test), score),
            )

        rows = run_concurrently(
            spark, [partial(evaluate, kind) for kind in CLASSIFIERS]
        )
    return create_local_df(
        spark, rows, "model string, n_train bigint, n_test bigint, auc double"
    )


def admit_census_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    numbering_dir: str | None = None,
    on_unseen: str = "refuse",
) -> DataFrame:
    """Index gender, race and income in census files, rejecting files with unseen categories.

    The category index is loaded from ``numbering_dir`` if given; otherwise it is built from the
    census table and saved as ``category_numbers``. Rows from accepted files are stored as
    ``admitted_rows``, and the unseen categories in rejected files are exported as
    ``refused_files``. With ``on_unseen="raise"``, an unseen category raises an error and no rows
    are stored. The result has every valid, complete line, with a ``file_accepted`` flag.
    """
    if on_unseen not in ("refuse", "raise"):
        raise ValueError(f"on_unseen must be 'refuse' or 'raise', not {on_unseen!r}")
    workspace = Workspace(spark, out_dir)
    layout = CSV_CENSUS.only(*INCOME_FEATURES.columns)
    column_map = {"gender": "gender_index", "race": "race_index", "income": "label"}
    if numbering_dir is None:
        census = read_table(spark, data_dir, "census").dropna(
            subset=INCOME_FEATURES.columns
        )
        category_index = workspace.store(
            "category_numbers", index_categories(Star(census), list(column_map))
        )
    else:
        category_index = spark.read.parquet(numbering_dir)

    parsed = materialize(parse_delivery(spark, data_dir, layout))
    lines = parsed.filter(col("status") == ACCEPTED).dropna(subset=layout.columns)
    unseen = materialize(
        find_unseen_values(lines, category_index, list(column_map), "file_name")
    )
    if on_unseen == "raise" and (row := unseen.orderBy(unseen.columns).first()):
        raise ValueError(
            f"{row.file_name} has the unseen {row.feature} {row.category!r}"
        )
    store_parsed_lines(workspace, parsed, layout)
    workspace.export_csv("refused_files", unseen)

    rejected_files = unseen.select(
        "file_name", lit(False).alias("file_accepted")
    ).distinct()
    encoded = join_category_codes(
        Star(lines), category_index, list(column_map), "category_index", "left"
    )
    flagged = join_lookup(encoded, rejected_files, "file_name", "left").select(
        "line_id",
        "file_name",
        *(
            col(f"{name}_code").alias(output_name)
            for name, output_name in column_map.items()
        ),
        col("file_accepted").isNull().alias("file_accepted"),
        *INCOME_FEATURES.numeric,
    )
    workspace.store(
        "admitted_rows", flagged.filter("file_accepted").drop("file_accepted")
    )
    return flagged.drop(*INCOME_FEATURES.numeric)


def score_with_saved_income_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    on_unseen: str = "skip",
) -> DataFrame:
    """Use a saved classifier to score census rows whose income is null.

    Without ``model_dir``, gradient-boosted trees are first fitted on the labelled rows and saved.
    ``on_unseen`` controls how an unseen gender or race is handled: ``skip`` the row or ``raise``.
    """
    census = read_table(spark, data_dir, "census")
    if model_dir is None:
        write = partial(write_income_model, census, "boosted")
        model_dir = Workspace(spark, out_dir).publish("income_model", write)
    unlabelled = census.filter(col("income").isNull())
    return (
        Classifier.load(spark, model_dir)
        .score(unlabelled, on_unseen)
        .select(SCORE_COLUMNS)
    )


def auc_per_score_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each numeric census column as a standalone income predictor."""
    people = read_table(spark, data_dir, "census").dropna(subset="income")
    label = OneHotEncoder.fit(
        people, FeatureSet((), CENSUS_NUMERIC_COLUMNS, "income")
    ).label()
    scores = people.select(label, *CENSUS_NUMERIC_COLUMNS).unpivot(
        "label", None, "score_column", "score"
    )
    column_names = create_local_df(
        spark, [(name,) for name in CENSUS_NUMERIC_COLUMNS], "score_column string"
    )
    aucs = column_names.join(
        roc_auc(scores, "score", ["score_column"]), "score_column", "left"
    )
    return aucs.fillna(0, ["n_positive", "n_negative"])


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the holdout ROC AUC to within 0.0022, without ranking the scores.

    A row's score is the positive rate among training rows with the same feature values.
    """
    train, test = get_train_test(_split_people(spark, data_dir))
    label = OneHotEncoder.fit(train, INCOME_FEATURES).label()
    positive_rates = train.groupBy(INCOME_FEATURES.inputs).agg(
        avg(label).alias("score")
    )
    scored = join_lookup(test, positive_rates, INCOME_FEATURES.inputs)
    return approximate_roc_auc(scored.select(label, "score"), "score")


def write_income_model(census: DataFrame, kind: str, folder: str) -> None:
    """Fit the given classifier type on all complete census rows and save it with its encoder."""
    with scratch_scope(census.sparkSession):
        classifier = ClassificationData(census, INCOME_FEATURES).fit(kind)
    classifier.save(census.sparkSession, folder)


def _split_people(spark: SparkSession, data_dir: str) -> DataFrame:
    people = read_table(spark, data_dir, "census").select(
        "person_id", *INCOME_FEATURES.columns
    )
    return census_holdout(people.dropna(), "person_id")


def _holdout_scores(workspace: Workspace, data_dir: str, kind: str) -> DataFrame:
    train, test = get_train_test(_split_people(workspace.spark, data_dir))
    with scratch_scope(workspace.spark):
        classifier = ClassificationData(train, INCOME_FEATURES).fit(kind)
        scores = _score_with_labels(classifier, test)
        stored_scores = workspace.store(
            f"{kind}_scores",
            scores.select("person_id", "label", "probability", "prediction"),
        )
        n_test, auc = _count_and_auc(stored_scores, "probability")
    workspace.report(f"{kind}_auc", n_test=n_test, auc=auc)
    return stored_scores


def _score_with_labels(classifier: Classifier, people: DataFrame) -> DataFrame:
    return classifier.score(people.select("*", classifier.encoder.label()))


def _count_and_auc(scored: DataFrame, score: str) -> tuple[int, float | None]:
    n_positive, n_negative, auc = roc_auc(scored, score).first()
    return n_positive + n_negative, auc
