"""Streaming jobs that ingest ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfwise.operators import feed
from shelfwise.operators.cleaning import DEFAULT_COUNTRY, SiteTables, filter_eligible
from shelfwise.operators.joins import join_lookups
from shelfwise.operators.ratings import RATING_KEY
from shelfwise.sources.change_table import ChangeTable
from shelfwise.sources.outputs import Workspace
from shelfwise.sources.tables import FILES_PER_BATCH, read_tables, stream_table
from shelfwise.streaming.runner import StreamRun, deduplicate_events


def stream_ingest_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
) -> DataFrame:
    """Deduplicate and validate feed events, storing valid events and quarantining the rest.

    Both are written to ``events`` in one commit, with raw values, partitioned by ``status``.
    """
    raw_events = stream_table(spark, data_dir, "rating_feed", files_per_batch)
    events = deduplicate_events(raw_events)
    status = feed.event_status()
    events_with_status = events.withColumns(
        {
            "rating": when(status == feed.ACCEPTED, col("rating").try_cast("int")),
            "raw_rating": col("rating"),
            "status": status,
        }
    )
    run = StreamRun(Workspace(spark, out_dir), "events", poll_every)
    stored_events = run.append_to_files(events_with_status, "status")
    return stored_events.select("event_id", "status", *RATING_KEY, "rating", "rated_at")


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
) -> DataFrame:
    """Upsert the latest rating for each user and book, handling arbitrarily late events."""
    workspace = Workspace(spark, out_dir)
    name = "latest_ratings"
    table = ChangeTable(
        workspace.output(name), feed.EVENT_SCHEMA, RATING_KEY, feed.latest_per_pair
    )
    events = feed.valid_events(
        stream_table(spark, data_dir, "rating_feed", files_per_batch)
    )
    StreamRun(workspace, name, poll_every).for_each_batch(events, table.apply)
    return table.read()


def stream_clean_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Clean incoming ratings, enrich them with city, state and title, and store the result."""
    workspace = Workspace(spark, out_dir)
    name = "enriched_ratings"
    schema = "user_id bigint, isbn string, rating int, city string, state string, title string"
    table = ChangeTable(workspace.output(name), schema)
    ratings_stream = stream_table(spark, data_dir, "ratings", files_per_batch)
    users, books = read_tables(spark, data_dir, "users", "books")
    eligible = filter_eligible(SiteTables(users, books, ratings_stream), country)
    lookups = [
        (eligible.users.select("user_id", "city", "state"), "user_id"),
        (eligible.books.select("isbn", "title"), "isbn"),
    ]

    # Join per micro-batch rather than in the streaming plan, so skewed keys can be redistributed.
    def enrich_and_append(batch: DataFrame, batch_id: int) -> None:
        joined = join_lookups(batch, lookups)
        table.apply(
            joined.select(*RATING_KEY, "rating", "city", "state", "title"), batch_id
        )

    StreamRun(workspace, name, poll_every).for_each_batch(
        eligible.ratings, enrich_and_append
    )
    return table.read()
