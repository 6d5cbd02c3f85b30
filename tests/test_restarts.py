"""Tests for rerunning batch jobs after a completed or interrupted run."""

from pathlib import Path

import pytest

from shelfwise.models.factors import FactorModel
from shelfwise.plans import cleaning, cleaning_sql, updates, workflows
from shelfwise.plans.inputs import usable_ratings
from shelfwise.sources.outputs import Output, Workspace
from shelfwise.sources.tables import read_table
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    brute_force_recommendations,
    rows,
    sql_rows,
    vectors_by_key,
    write_tables,
)


@pytest.fixture
def stop_before_commit_of(monkeypatch):
    """Return a runner that interrupts a job between writing and committing the named output."""

    def run(name, job):
        original_commit = Output.commit

        def commit_or_interrupt(output, folder_names, **metadata):
            if Path(output.root).name == name:
                raise InterruptedError
            original_commit(output, folder_names, **metadata)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Output, "commit", commit_or_interrupt)
            job()

    return run


def count_versions(out_dir):
    """Return the number of committed versions of each output."""
    commits = [path.parents[1].name for path in Path(out_dir).glob("*/_commits/*.json")]
    return {name: commits.count(name) for name in commits}


def read_export(workspace, name):
    export_dir = workspace.current(name)
    return workspace.spark.read.csv(export_dir, header=True, multiLine=True, escape='"')


def recommendations_from_saved_stages(workspace, k):
    model = FactorModel.load(workspace.spark, workspace.current("factor_model"))
    clean_tables = cleaning.read_clean_tables(
        workspace.spark, workspace.current("clean")
    )
    reads = rows(clean_tables.ratings.dropna().drop("rating"))
    return brute_force_recommendations(
        vectors_by_key(model.users), vectors_by_key(model.books), reads, k
    )


def test_clean_dump_rerun_succeeds_after_interruption(
    spark, awkward_dir, out_dir, stop_before_commit_of
):
    input_before = {path: path.read_bytes() for path in Path(awkward_dir).iterdir()}
    stop_before_commit_of(
        "clean", lambda: cleaning.clean_dump_to_csv(spark, awkward_dir, out_dir)
    )

    result = cleaning.clean_dump_to_csv(spark, awkward_dir, out_dir)

    assert_matches_sql(result, cleaning_sql.CLEAN_DUMP, awkward_dir)
    assert {
        path: path.read_bytes() for path in Path(awkward_dir).iterdir()
    } == input_before
    expected_counts = {"null_counts": 14, "distinct_keys": 4, "rating_distribution": 6}
    workspace = Workspace(spark, out_dir)
    assert {
        name: read_export(workspace, name).count() for name in expected_counts
    } == expected_counts


def test_rerun_with_different_country_replaces_clean_users(spark, awkward_dir, out_dir):
    cleaning.clean_users(spark, awkward_dir, out_dir)

    cleaning.clean_users(spark, awkward_dir, out_dir, country="canada")

    actual = rows(read_export(Workspace(spark, out_dir), "clean_users"))
    assert actual == [("25", "+40", "thorn", "north", "canada")]


def test_interrupted_merge_leaves_table_unchanged(
    spark, awkward_dir, out_dir, stop_before_commit_of
):
    current_ratings = updates.CurrentRatings(Workspace(spark, out_dir))
    current_ratings.start_from(usable_ratings(spark, awkward_dir))
    before = rows(current_ratings.read())

    feed_df = read_table(spark, awkward_dir, "rating_feed")
    stop_before_commit_of("current_ratings", lambda: current_ratings.merge(feed_df))

    assert rows(current_ratings.read()) == before


def test_workflow_reruns_only_incomplete_or_stale_stages(
    spark, tmp_path, out_dir, stop_before_commit_of
):
    data_dir = write_tables(tmp_path / "in", **awkward.TABLES)
    workspace = Workspace(spark, out_dir)

    def run(**options):
        return rows(
            workflows.clean_train_recommend(spark, data_dir, out_dir, **options)
        )

    stop_before_commit_of("factor_model", run)
    assert count_versions(out_dir) == {"clean": 1}

    recs = run()
    expected_versions = {
        "clean": 1,
        "factor_model": 1,
        "reading_history": 1,
        "recommendations": 1,
    }
    assert run() == recs and count_versions(out_dir) == expected_versions
    all_user_recs = recommendations_from_saved_stages(workspace, 5)
    expected_recs = [row for row in all_user_recs if row[:1] in awkward.CHOSEN_USERS]
    assert recs
    assert_same_rows([row[:4] for row in recs], expected_recs)
    sql = f"FROM ({cleaning_sql.CLEAN_RATINGS}) SEMI JOIN chosen_users USING (user_id)"
    assert read_export(workspace, "reading_history").count() == len(
        sql_rows(sql, data_dir)
    )

    assert run(k=1) == [row for row in recs if row[1] == 1]
    assert count_versions(out_dir) == expected_versions | {"recommendations": 2}

    write_tables(tmp_path / "in", **(awkward.TABLES | {"ratings": []}))
    assert run() == []


def test_end_to_end_workflow_resumes_and_is_idempotent(
    spark, small_dir, out_dir, stop_before_commit_of
):
    workspace = Workspace(spark, out_dir)

    def run():
        return rows(workflows.run_book_jobs_from_dump(spark, small_dir, out_dir))

    stop_before_commit_of("recommendations", run)
    recs = run()

    assert recs and run() == recs and set(count_versions(out_dir).values()) == {1}
    assert_same_rows(
        [row[:4] for row in recs], recommendations_from_saved_stages(workspace, 5)
    )
    assert read_export(workspace, "trials").count() == 19
    compared_models = rows(
        read_export(workspace, "model_comparison").dropna().select("model")
    )
    assert compared_models == [("als",), ("book_mean",), ("boosted",), ("forest",)]


def test_workflow_handles_empty_input(spark, empty_dir):
    assert rows(workflows.run_book_jobs_from_dump(spark, empty_dir)) == []
