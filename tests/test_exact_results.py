"""Compare every job that has an exact result with its reference SQL query, run in DuckDB."""

import pytest

from shelfwise.plans import (
    baseline,
    baseline_sql,
    cleaning,
    cleaning_sql,
    income,
    income_sql,
    ingest,
    ingest_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    updates,
    updates_sql,
    workflows,
)
from shelfwise.streaming import baseline as baseline_streams
from shelfwise.streaming import baseline_sql as baseline_streams_sql
from shelfwise.streaming import ratings as rating_streams
from shelfwise.streaming import ratings_sql as rating_streams_sql
from shelfwise.streaming import recommendations as recommendation_streams
from shelfwise.streaming import recommendations_sql as recommendation_streams_sql
from tests.support import assert_matches_sql

JOBS_AND_SQL = [
    (ingest.read_users_dump, ingest_sql.DUMP_USERS),
    (ingest.read_books_dump, ingest_sql.DUMP_BOOKS),
    (ingest.read_ratings_dump, ingest_sql.DUMP_RATINGS),
    (ingest.dump_line_audit, ingest_sql.DUMP_LINES_BY_STATUS),
    (ingest.load_ratings_csv, ingest_sql.CSV_RATINGS),
    (ingest.load_catalogue_csv, ingest_sql.CSV_CATALOGUE),
    (ingest.read_census_csv, ingest_sql.CSV_CENSUS),
    (ingest.infer_csv_column_types, ingest_sql.CSV_COLUMN_TYPES),
    (ingest.modelling_table_from_csv, ingest_sql.CSV_COMPLETE_CASES),
    (ingest.import_csv_by_header, ingest_sql.CSV_TYPED_VALUES),
    (workflows.clean_dump_to_modelling_table, ingest_sql.DUMP_COMPLETE_CASES),
    (income.admit_census_files, income_sql.INDEXED_CSV_CENSUS),
    (ingest.books_csv_round_trip, ingest_sql.ALL_BOOKS),
    (cleaning.clean_users, cleaning_sql.CLEAN_USERS),
    (cleaning.clean_books, cleaning_sql.CLEAN_BOOKS),
    (cleaning.clean_ratings, cleaning_sql.CLEAN_RATINGS),
    (cleaning.cleaning_funnel, cleaning_sql.ROW_COUNTS_BY_STEP),
    (cleaning.parse_user_fields, cleaning_sql.USER_FIELDS),
    (cleaning.clean_dump_to_csv, cleaning_sql.CLEAN_DUMP),
    (profiling.null_profile, profiling_sql.MISSING_VALUES),
    (profiling.nan_profile, profiling_sql.NAN_VALUES),
    (profiling.key_cardinalities, profiling_sql.DISTINCT_KEYS),
    (profiling.orphan_rating_keys, profiling_sql.ORPHAN_KEYS),
    (profiling.location_defect_counts, profiling_sql.LOCATION_DEFECTS),
    (profiling.ratings_per_user, profiling_sql.USER_ACTIVITY),
    (profiling.top_raters, profiling_sql.MOST_ACTIVE_USERS),
    (profiling.rating_distribution, profiling_sql.RATING_SHARES),
    (profiling.rating_density, profiling_sql.RATING_DENSITY),
    (profiling.ratings_head_and_tail, profiling_sql.FIRST_AND_LAST_RATINGS),
    (preparation.dense_id_dictionary, preparation_sql.DENSE_IDS),
    (preparation.hashed_isbn_collisions, preparation_sql.ITEM_ID_COLLISIONS),
    (preparation.holdout_split, preparation_sql.HOLDOUT_SPLIT),
    (preparation.nested_sample_split, preparation_sql.NESTED_SAMPLE),
    (preparation.cold_start_coverage, preparation_sql.COLD_START_GROUPS),
    (baseline.book_mean_ratings, baseline_sql.BOOK_MEANS),
    (baseline.baseline_predictions, baseline_sql.BOOK_MEAN_PREDICTIONS),
    (baseline.baseline_error_per_book, baseline_sql.ERROR_PER_BOOK),
    (baseline.baseline_error_summary, baseline_sql.ERROR_SUMMARY),
    (baseline.user_book_offset_baseline, baseline_sql.OFFSET_PREDICTIONS),
    (income.income_feature_vectors, income_sql.FEATURE_VECTORS),
    (income.auc_per_score_column, income_sql.AUC_PER_COLUMN),
    (updates.upsert_ratings, updates_sql.CURRENT_RATINGS),
    (rating_streams.stream_ingest_feed, rating_streams_sql.EVENTS_WITH_STATUS),
    (rating_streams.stream_latest_ratings, rating_streams_sql.LATEST_RATINGS),
    (rating_streams.stream_clean_ratings, rating_streams_sql.ENRICHED_CLEAN_RATINGS),
    (baseline_streams.stream_book_means, baseline_streams_sql.UPDATED_BOOK_MEANS),
    (baseline_streams.stream_daily_baseline_error, baseline_streams_sql.DAILY_ERROR),
    (
        recommendation_streams.stream_refresh_recommendations,
        recommendation_streams_sql.REFRESHED_RECOMMENDATIONS,
    ),
]

parametrize_jobs = pytest.mark.parametrize(
    ("job", "sql"), JOBS_AND_SQL, ids=[job.__name__ for job, _ in JOBS_AND_SQL]
)


@parametrize_jobs
def test_job_matches_sql_on_sample_tables(spark, sample_dir, job, sql):
    assert_matches_sql(job(spark, sample_dir), sql, sample_dir)


@parametrize_jobs
def test_job_matches_sql_on_empty_tables(spark, empty_dir, job, sql):
    assert_matches_sql(job(spark, empty_dir), sql, empty_dir)
