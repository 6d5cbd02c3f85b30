"""Incrementally update the current ratings table from batches of feed events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwise.operators import feed
from shelfwise.operators.ratings import RATING_KEY
from shelfwise.plans.inputs import usable_ratings
from shelfwise.sources.change_table import ChangeTable
from shelfwise.sources.outputs import Workspace
from shelfwise.sources.tables import SCHEMAS, read_table


def upsert_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert valid feed events into the current ratings table.

    The first run initializes the table from the input ratings. The merge is idempotent.
    """
    current_ratings = CurrentRatings(Workspace(spark, out_dir))
    current_ratings.start_from(usable_ratings(spark, data_dir))
    current_ratings.merge(read_table(spark, data_dir, "rating_feed"))
    return current_ratings.read()


class CurrentRatings:
    """The latest rating per user and book. A latest rating of 0 deletes the pair.

    Deletes are kept as tombstones so that an older, late-arriving event cannot undo them.
    """

    def __init__(self, workspace: Workspace):
        self._table = ChangeTable(
            workspace.output("current_ratings"),
            feed.EVENT_SCHEMA,
            RATING_KEY,
            feed.latest_per_pair,
        )
        self._quarantine = ChangeTable(
            workspace.output("invalid_events"),
            f"{SCHEMAS['rating_feed']}, status string",
            ["event_id"],
            lambda events: events.distinct(),
        )

    def start_from(self, ratings: DataFrame) -> None:
        """Initialize the table if it does not exist, keeping the highest rating per pair."""
        if not self._table.exists():
            self._table.apply(feed.as_undated_events(ratings))

    def merge(self, events: DataFrame) -> None:
        """Quarantine invalid events, then apply inserts, updates and deletes in one commit."""
        self._quarantine.apply(feed.invalid_events(events))
        self._table.apply(feed.valid_events(events))

    def read(self) -> DataFrame:
        """Return the current ratings, each with its source ``event_id``, if any."""
        return (
            self._table.read()
            .filter(col("rating") != 0)
            .select(*RATING_KEY, "rating", "event_id")
        )

    def quarantined(self) -> DataFrame:
        """Return the deduplicated invalid events with their raw values and ``status``."""
        return self._quarantine.read()
