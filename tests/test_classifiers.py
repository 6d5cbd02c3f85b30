"""Tests for the income classifiers."""

from collections import defaultdict
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import concat, lit

from shelfwise.models import classifiers
from shelfwise.models.classifiers import (
    CLASSIFIERS,
    ClassificationData,
    Classifier,
    OneHotEncoder,
)
from shelfwise.models.features import INCOME_FEATURES, FeatureSet
from shelfwise.plans import income
from shelfwise.plans.income_sql import FEATURE_VECTORS
from shelfwise.plans.ingest_sql import PARSED_CSV_CTES
from shelfwise.plans.inputs_sql import bucket, whole
from shelfwise.sources.layouts import CSV_CENSUS
from shelfwise.sources.outputs import Workspace
from shelfwise.sources.tables import read_table
from tests.support import reference_auc, rows, sql_rows

JOBS = {
    "logistic": income.income_logistic_scores,
    "tree": income.income_tree_scores,
    "forest": income.income_forest_scores,
    "boosted": income.income_boosted_scores,
}


def build_design_matrix(data_dir, split):
    """Return the labels and design matrix (intercept column first) for a census split."""
    encoded = [row for row in sql_rows(FEATURE_VECTORS, data_dir) if row[1] == split]
    return np.array([row[2] for row in encoded]), np.array(
        [[1, *row[3]] for row in encoded]
    )


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


@pytest.mark.parametrize("kind", JOBS)
def test_classifier_scores_encodable_test_rows(spark, data_dir, out_dir, kind):
    actual = rows(JOBS[kind](spark, data_dir, out_dir))

    sql = f"SELECT person_id, label FROM ({FEATURE_VECTORS}) WHERE split = 'test'"
    assert [row[:2] for row in actual] == sql_rows(sql, data_dir)
    assert all(
        0 <= prob <= 1 and prediction == (prob > 0.5)
        for _, _, prob, prediction in actual
    )
    auc = reference_auc([row[1:3] for row in actual]) if actual else None
    report = Workspace(spark, out_dir).read_report(f"{kind}_auc")
    assert report == pytest.approx({"n_test": len(actual), "auc": auc})
    if len(actual) > 1_000:
        assert auc > 0.82


def test_logistic_regression_matches_maximum_likelihood_estimate(spark, sample_dir):
    labels, x = build_design_matrix(sample_dir, "train")
    mle_weights = np.zeros(x.shape[1])
    for _ in range(30):
        probs = sigmoid(x @ mle_weights)
        mle_weights += np.linalg.solve(
            x.T * (probs * (1 - probs)) @ x, x.T @ (labels - probs)
        )

    coefficients = rows(income.income_logistic_coefficients(spark, sample_dir))
    scores = rows(income.income_logistic_scores(spark, sample_dir))

    names = ["intercept", "gender", *["race"] * 4, "age", "education_years"]
    assert [row[:2] for row in coefficients] == list(enumerate(names))
    assert [row[2] is None for row in coefficients] == [True, *[False] * 5, True, True]
    assert [row[3] for row in coefficients] == pytest.approx(mle_weights, abs=1e-3)
    expected = sigmoid(build_design_matrix(sample_dir, "test")[1] @ mle_weights)
    assert [row[2] for row in scores] == pytest.approx(expected, abs=1e-4)


def test_tree_probability_equals_leaf_positive_rate(spark, sample_dir):
    census_df = read_table(spark, sample_dir, "census").dropna(
        subset=INCOME_FEATURES.columns
    )
    tree = ClassificationData(census_df, INCOME_FEATURES).fit("tree")

    leaves = defaultdict(list)
    for prob, label in rows(
        tree.score(census_df).select("probability", tree.encoder.label())
    ):
        leaves[prob].append(label)

    assert 2 < len(leaves) <= 32
    assert [np.mean(labels) for labels in leaves.values()] == pytest.approx(
        list(leaves)
    )


@pytest.mark.parametrize("kind", CLASSIFIERS)
def test_save_and_load_preserves_scores(spark, awkward_dir, out_dir, kind):
    census_df = read_table(spark, awkward_dir, "census")
    classifier = ClassificationData(census_df, INCOME_FEATURES).fit(kind)

    classifier.save(spark, out_dir)

    scored_rows = rows(classifier.score(census_df))
    assert rows(Classifier.load(spark, out_dir).score(census_df)) == scored_rows
    assert [row[0] for row in scored_rows] == [*range(1, 69), 74, 75]


def test_training_on_single_class_predicts_that_class(spark, awkward_dir, out_dir):
    census_df = read_table(spark, awkward_dir, "census").filter("income = ' lo'")
    ClassificationData(census_df, INCOME_FEATURES).fit("logistic").save(spark, out_dir)

    scored_df = Classifier.load(spark, out_dir).score(census_df)

    assert rows(scored_df.select("probability", "prediction").distinct()) == [(0.0, 0)]


def test_forest_bootstraps_duplicate_rows_independently(spark):
    df = spark.range(40_000).selectExpr(
        "id % 8 div 4 AS age", "string(id % 8 < 3) AS income"
    )
    data = ClassificationData(df, FeatureSet((), ("age",), "income"))

    forest = data.fit("forest", numTrees=20)

    # With per-row sampling, a leaf's positive rate varies by about 0.003. Sampling duplicates
    # as a group would make it vary far more.
    probs = [
        tree.predictProbability(Vectors.dense(0))[1] for tree in forest.model.trees
    ]
    assert probs == pytest.approx([0.75] * 20, abs=0.02) and len(set(probs)) > 1


def test_unseen_category_raises_when_configured(spark, awkward_dir):
    census_df = read_table(spark, awkward_dir, "census").dropna(
        subset=INCOME_FEATURES.columns
    )
    encoder = OneHotEncoder.fit(census_df, INCOME_FEATURES)
    unseen_df = census_df.withColumn("race", concat("race", lit("?")))

    assert encoder.encode(census_df, "raise").count() == census_df.count()
    assert encoder.encode(unseen_df).isEmpty()
    with pytest.raises(SparkRuntimeException, match="never saw the race"):
        encoder.encode(unseen_df, "raise").count()


def test_unseen_category_rejects_entire_file(spark, awkward_dir, tmp_path, out_dir):
    valid_row = (
        read_table(spark, awkward_dir, "census")
        .dropna(subset=INCOME_FEATURES.columns)
        .first()
    )
    line = f"30,,,9,,,,{{}},{valid_row.gender},,,,,{valid_row.income}\n"
    for name, races in (
        ("census_a.csv", [valid_row.race] * 2),
        ("census_b.csv", [valid_row.race, "new"]),
    ):
        (tmp_path / name).write_text(
            f"{CSV_CENSUS.header}\n" + "".join(map(line.format, races))
        )
    previous_workspace = Workspace(spark)
    workspace = Workspace(spark, out_dir)
    income.admit_census_files(spark, awkward_dir, previous_workspace.root)
    index_dir = previous_workspace.current("category_numbers")
    run_job = partial(
        income.admit_census_files,
        spark,
        str(tmp_path),
        out_dir,
        numbering_dir=index_dir,
    )

    with pytest.raises(ValueError, match="census_b.csv has the unseen race 'new'"):
        run_job(on_unseen="raise")
    assert not Path(out_dir).exists()

    assert [row[-1] for row in rows(run_job())] == [True, True, False, False]
    accepted_df = spark.read.parquet(workspace.current("admitted_rows"))
    assert rows(accepted_df.select("file_name")) == [("census_a.csv",)] * 2
    rejected_df = spark.read.csv(workspace.current("refused_files"), header=True)
    assert rows(rejected_df) == [("census_b.csv", "race", "new", "1")]


def test_returns_no_coefficients_without_both_classes(spark, empty_dir):
    assert rows(income.income_logistic_coefficients(spark, empty_dir)) == []


def test_too_many_categories_raises_instead_of_truncating(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(classifiers, "MAX_CATEGORIES", 5)

    with pytest.raises(ValueError, match="too many"):
        OneHotEncoder.fit(read_table(spark, awkward_dir, "census"), INCOME_FEATURES)


def test_unlabelled_rows_get_plausible_scores(spark, sample_dir, out_dir):
    actual = rows(income.score_with_saved_income_model(spark, sample_dir, out_dir))

    is_complete = "age + education_years IS NOT NULL AND gender || race IS NOT NULL"
    sql = f"SELECT person_id, age, education_years FROM census WHERE income IS NULL AND {is_complete}"
    ids, ages, education_years = zip(*sql_rows(sql, sample_dir), strict=True)
    [(positive_rate,)] = sql_rows(
        "SELECT avg((income = ' upper')::INT) FROM census", sample_dir
    )
    scored_ids, probs, _ = zip(*actual, strict=True)
    assert scored_ids == ids
    assert np.corrcoef([probs, ages, education_years])[0, 1:].min() > 0.3
    assert np.mean(probs) == pytest.approx(positive_rate, abs=0.05)
    model_dir = Workspace(spark, out_dir).current("income_model")
    rescored_df = income.score_with_saved_income_model(
        spark, sample_dir, model_dir=model_dir
    )
    assert rows(rescored_df) == actual


def test_classifiers_are_compared_on_same_train_test_split(spark, data_dir):
    actual = rows(income.compare_income_classifiers(spark, data_dir))

    sql = f"""WITH {PARSED_CSV_CTES},
        people AS (
            SELECT f[8] AS race, f[9] AS gender, {bucket("1", "line_id")} < 7000 AS trains
            FROM well_formed
            WHERE kind = 'census' AND f[8] || f[9] || f[14] IS NOT NULL
              AND {whole("f[1]", "INT")} + {whole("f[4]", "INT")} IS NOT NULL
        )
        SELECT count(*) FILTER (trains), count(*) FILTER (NOT trains)
        FROM people
        WHERE race IN (SELECT race FROM people WHERE trains)
          AND gender IN (SELECT gender FROM people WHERE trains)"""
    [(n_train, n_test)] = sql_rows(sql, data_dir)
    assert [row[:3] for row in actual] == [
        (kind, n_train, n_test) for kind in sorted(CLASSIFIERS)
    ]
    if n_test > 500:
        assert all(0.8 < auc < 0.95 for *_, auc in actual)


def test_raw_scores_rank_like_probabilities_for_logistic_regression(spark, small_dir):
    def compute_auc_by_model(score_col):
        comparison_df = income.compare_income_classifiers(
            spark, small_dir, score=score_col
        )
        return dict(rows(comparison_df.select("model", "auc")))

    prob_auc = compute_auc_by_model("probability")
    raw_score_auc = compute_auc_by_model("raw_score")

    assert raw_score_auc["logistic"] == pytest.approx(prob_auc["logistic"])
    assert raw_score_auc["tree"] != pytest.approx(prob_auc["tree"])
