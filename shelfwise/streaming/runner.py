"""Run streaming queries with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.sources import files
from shelfwise.sources.outputs import Workspace
from shelfwise.sources.scratch import scratch_scope

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``event_id``.

    State is kept on disk indefinitely, so late events are never duplicated or dropped. Duplicates
    are identical, so filter and project first to keep irrelevant data out of the state store.
    """

    # Streaming deduplication has no map-side step, so a burst of retries would all go to one task.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["event_id"], return_index=True)[1])

    return events.mapInArrow(deduplicate_batches, events.schema).dropDuplicates(
        ["event_id"]
    )


@dataclass(frozen=True)
class StreamRun:
    """A named streaming query that stores its checkpoint in a workspace.

    By default, it stops after processing all available data. With ``poll_every``, such as
    ``"1 minute"``, it polls for new files until stopped.
    """

    workspace: Workspace
    name: str
    poll_every: str | None = None

    def append_to_files(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Append the stream to the Parquet table ``self.name`` and return the full table."""
        folder = files.child(self.workspace.root, self.name)
        writer = df.writeStream.format("parquet").option("path", folder)
        self._run(writer.partitionBy(*partition_by))
        return self.workspace.spark.read.schema(df.schema).parquet(folder)

    def for_each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass each micro-batch and its id to ``handler``. The last is replayed after a failure."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.workspace.spark):
                handler(batch, batch_id)

        self._run(df.writeStream.foreachBatch(process_batch))

    def _run(self, writer: DataStreamWriter) -> None:
        checkpoint_dir = files.child(self.workspace.root, "stream_progress", self.name)
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        with _use_rocksdb_state_store(self.workspace.spark):
            query = (
                writer.option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this block, unless a state store is already configured.

    The default provider keeps all state on the executor heap. Queries copy the session config at
    startup, so it is safe to restore the config on exit.
    """
    if spark.conf.get(_STATE_STORE_CONF, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_CONF, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_CONF)
