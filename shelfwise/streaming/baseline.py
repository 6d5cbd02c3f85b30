"""Streaming jobs that maintain and monitor the book-mean baseline.

Events are deduplicated. Each micro-batch is aggregated and added to stored running totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    nvl2,
    sqrt,
    try_divide,
    unix_seconds,
)

from shelfwise.functions.scoring import squared_error
from shelfwise.models.baseline import book_means
from shelfwise.operators import feed
from shelfwise.plans.inputs import usable_ratings
from shelfwise.sources.change_table import ChangeTable
from shelfwise.sources.outputs import Output, Workspace
from shelfwise.sources.tables import FILES_PER_BATCH, stream_table
from shelfwise.streaming.runner import StreamRun, deduplicate_events

_SECONDS_PER_DAY = 86_400


def stream_book_means(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
) -> DataFrame:
    """Incrementally update each book's mean rating, initialized from historical ratings."""
    workspace = Workspace(spark, out_dir)
    name = "book_totals"
    schema = "isbn string, n_ratings bigint, n_new bigint, total bigint"
    totals = _create_sum_table(workspace.output(name), schema, "isbn")
    if not totals.exists():
        totals.apply(_as_book_totals(usable_ratings(spark, data_dir), is_new=False))

    raw_events = stream_table(spark, data_dir, "rating_feed", files_per_batch)
    events = deduplicate_events(
        feed.opinions(raw_events).select("event_id", "isbn", "rating")
    )
    increments = _as_book_totals(events, is_new=True)
    StreamRun(workspace, name, poll_every).for_each_batch(increments, totals.apply)
    mean = col("total") / col("n_ratings")
    return totals.read().select("isbn", "n_ratings", "n_new", mean.alias("mean_rating"))


def stream_daily_baseline_error(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
) -> DataFrame:
    """Track the book-mean baseline's RMSE and coverage on new ratings by UTC day.

    The means are computed on the first run only. Late events count towards their ``rated_at`` day.
    """
    workspace = Workspace(spark, out_dir)
    name = "daily_error"
    means = workspace.store_once(
        "book_means", lambda: book_means(usable_ratings(spark, data_dir))
    )
    schema = "day date, n_events bigint, n_scored bigint, squared_error double"
    totals = _create_sum_table(workspace.output(name), schema, "day")

    def accumulate_errors(batch: DataFrame, batch_id: int) -> None:
        utc_day = floor(unix_seconds("rated_at") / _SECONDS_PER_DAY).cast("int")
        day = date_from_unix_date(utc_day).alias("day")
        # Pre-aggregate to avoid join skew: each book then has at most ten rows per day.
        scored = (
            batch.groupBy(day, "isbn", "rating").count().join(means, "isbn", "left")
        )
        errors = scored.select(
            "day",
            col("count").alias("n_events"),
            nvl2("mean_rating", "count", lit(0)).alias("n_scored"),
            (col("count") * squared_error(predicted="mean_rating")).alias(
                "squared_error"
            ),
        )
        totals.apply(errors, batch_id)

    raw_events = stream_table(spark, data_dir, "rating_feed", files_per_batch)
    events = deduplicate_events(feed.opinions(raw_events).drop("user_id"))
    StreamRun(workspace, name, poll_every).for_each_batch(events, accumulate_errors)
    rmse = sqrt(try_divide("squared_error", "n_scored"))
    return totals.read().select("day", "n_events", "n_scored", rmse.alias("rmse"))


def _create_sum_table(output: Output, schema: str, key: str) -> ChangeTable:
    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(key).agg(
            *(F.sum(name).alias(name) for name in df.drop(key).columns)
        )

    return ChangeTable(output, schema, [key], sum_by_key)


def _as_book_totals(ratings: DataFrame, is_new: bool) -> DataFrame:
    return ratings.select(
        "isbn",
        lit(1).alias("n_ratings"),
        lit(int(is_new)).alias("n_new"),
        col("rating").alias("total"),
    )
