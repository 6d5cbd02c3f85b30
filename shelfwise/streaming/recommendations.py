"""Streaming job that refreshes stored recommendations to exclude newly read books."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_list,
    flatten,
    inline,
    lit,
    max_by,
    size,
    struct,
)

from shelfwise.operators import feed
from shelfwise.operators.joins import distinct_keys
from shelfwise.operators.ratings import RATING_KEY
from shelfwise.operators.unread import first_unread_for, front_page_reads
from shelfwise.plans.inputs import read_catalogue, usable_ratings
from shelfwise.plans.recommendations import rank_by_mean
from shelfwise.sources.change_table import ChangeTable
from shelfwise.sources.outputs import Workspace
from shelfwise.sources.scratch import materialize
from shelfwise.sources.tables import FILES_PER_BATCH, stream_table
from shelfwise.streaming.runner import StreamRun

_READS_SCHEMA = "user_id bigint, read array<bigint>"
_RECOMMENDATIONS_SCHEMA = (
    "user_id bigint, batch_id bigint, "
    "books array<struct<rank: int, isbn: string, score: double, title: string, url_m: string>>"
)


def stream_refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
    k: int = 5,
) -> DataFrame:
    """Refresh a user's top ``k`` unread books, ranked by mean rating, whenever they rate a book.

    The ranking is computed on the first run only. A small table tracks each user's reads from the
    first page of the ranking; their full history is read only once that page is exhausted. Both
    tables are bucketed by user, and each micro-batch looks up only the users it contains.
    """
    workspace = Workspace(spark, out_dir)
    name = "recommendation_lists"
    ratings = usable_ratings(spark, data_dir)
    books = read_catalogue(spark, data_dir)
    ranking = workspace.store_once("ranking", lambda: rank_by_mean(ratings, books))
    recs = ChangeTable(
        workspace.output(name),
        _RECOMMENDATIONS_SCHEMA,
        ["user_id"],
        _get_latest_recommendations,
    )
    history = ChangeTable(
        workspace.output("reads"),
        "user_id bigint, isbn string",
        ["user_id"],
        DataFrame.distinct,
    )
    first_page_history = ChangeTable(
        workspace.output("front_page_reads"),
        _READS_SCHEMA,
        ["user_id"],
        _merge_read_history,
    )

    def get_first_page_reads(reads: DataFrame) -> DataFrame:
        return front_page_reads(reads, ranking).filter(size("read") > 0)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        history.apply(batch, batch_id)
        first_page_history.apply(get_first_page_reads(batch), batch_id)
        batch_users = distinct_keys(batch, "user_id")
        user_reads = batch_users.join(
            first_page_history.read_keys(batch_users), "user_id", "left"
        )
        user_reads = user_reads.withColumn("read", coalesce("read", array()))
        top_unread = first_unread_for(user_reads, ranking, history.read_keys, k)
        book_struct = struct(*top_unread.drop("user_id").columns)
        new_recs = top_unread.groupBy("user_id").agg(
            collect_list(book_struct).alias("books")
        )
        # Users with no unread books get a null list, which overwrites their old recommendations.
        users_to_update = batch_users.withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )
        recs.apply(users_to_update.join(new_recs, "user_id", "left"), batch_id)

    if not history.exists():
        history.apply(ratings.select(*RATING_KEY))
    if not first_page_history.exists():
        first_page_history.apply(get_first_page_reads(ratings))
    events = feed.opinions(
        stream_table(spark, data_dir, "rating_feed", files_per_batch)
    )
    StreamRun(workspace, name, poll_every).for_each_batch(
        events.select(*RATING_KEY), refresh
    )
    return recs.read().select("user_id", inline("books"))


def _get_latest_recommendations(lists: DataFrame) -> DataFrame:
    return lists.groupBy("user_id").agg(
        F.max("batch_id").alias("batch_id"), max_by("books", "batch_id").alias("books")
    )


def _merge_read_history(reads: DataFrame) -> DataFrame:
    # collect_list is bounded: one row per user per stored folder, with at most a page of positions.
    read_positions = array_distinct(flatten(collect_list("read")))
    return reads.groupBy("user_id").agg(read_positions.alias("read"))
