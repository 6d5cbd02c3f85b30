"""Tests for job scans, shuffles and recovery from executor data loss."""

import re

import pytest
from shelfwise.plans import baseline, factors, income, preparation, profiling
from shelfwise.session import run_concurrently, repartition_small_input
from shelfwise.sources import files, layouts, scratch
from shelfwise.sources.deliveries import parse_delivery
from tests.support import physical_plan, rows


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        (preparation.holdout_split, 0),
        (preparation.nested_sample_split, 0),
        (profiling.null_profile, 0),
        (profiling.approx_key_cardinalities, 0),
        (profiling.approx_quartiles, 0),
        (profiling.ratings_head_and_tail, 0),
        (profiling.top_raters, 1),
        (baseline.book_mean_ratings, 1),
        (baseline.baseline_error_summary, 1),
    ],
)
def test_job_has_expected_shuffle_count(spark, sample_dir, job, n_shuffles):
    plan = physical_plan(job(spark, sample_dir))

    assert len(re.findall(r"Exchange (?!SinglePartition)", plan)) == n_shuffles


def test_filters_do_not_duplicate_line_parsing(spark, sample_dir):
    census_df = (
        parse_delivery(spark, sample_dir, layouts.CSV_CENSUS)
        .dropna()
        .filter("age > 30")
    )

    assert physical_plan(census_df).count("regexp_extract_all") == 1


def test_repartition_small_input_skips_tiny_and_large_inputs(spark):
    tiny_df, medium_df, large_df = (spark.range(n) for n in (100, 300_000, 10**11))

    assert (
        repartition_small_input(tiny_df) is tiny_df
        and repartition_small_input(large_df) is large_df
    )
    is_repartitioned = "RoundRobin" in physical_plan(repartition_small_input(medium_df))
    assert is_repartitioned == (spark.sparkContext.defaultParallelism > 2)


def test_run_concurrently_preserves_order_and_propagates_job_group_and_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        steps = [lambda: sc.getLocalProperty("spark.jobGroup.id"), spark.range(3).count]
        assert run_concurrently(spark, steps) == ["nightly", 3]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


@pytest.mark.parametrize(
    "job",
    [
        factors.als_holdout_predictions,
        income.compare_income_classifiers,
    ],
)
def test_job_with_persisted_or_small_result_cleans_up_scratch_tables(
    spark, awkward_dir, job
):
    checkpoint_dir = scratch.get_checkpoint_dir(spark)
    before = set(files.list_names(spark, checkpoint_dir))

    result = job(spark, awkward_dir)

    assert not [
        name
        for name in set(files.list_names(spark, checkpoint_dir)) - before
        if "scratch" in name
    ]
    assert rows(result)


def simulate_executor_loss(spark):
    """Drop all cached RDDs and shuffle map outputs to simulate losing every executor."""
    for cached_rdd in list(spark._jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
