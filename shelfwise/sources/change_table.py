"""A merge-on-read table that applies batches of changes without a full rewrite per batch."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from shelfwise.session import (
    estimated_bytes,
    fits_broadcast,
    shuffle_partitions,
    create_local_df,
)
from shelfwise.sources.buckets import read_buckets, write_buckets
from shelfwise.sources.outputs import Output

# Number of same-generation Parquet folders compacted into one folder of the next generation.
# This keeps rewrites per row and folders per read logarithmic in the number of batches.
MERGE_WIDTH = 8

# Lookups of up to this many keys use a scan filter; larger lookups use a semi join.
_MAX_FILTER_KEYS = 1_000
_BUCKET_BYTES = 32 << 20
_MIN_BUCKETS = 8


class ChangeTable:
    """A table of Parquet batches, reduced by ``fold`` on read and during compaction.

    ``fold`` reduces the rows for each ``key`` (never null) to rows of the same schema, such as the
    latest record or a sum. Its result must not depend on how often it is applied or how rows are
    batched. Without it, the table is append-only. Each batch is committed atomically, so an
    interrupted run leaves either the old table or the new one.

    Large folders are bucketed by key. Changed keys are broadcast or repartitioned to match the
    buckets, so unchanged rows are never shuffled.
    """

    def __init__(
        self,
        output: Output,
        schema: str,
        key: Sequence[str] = (),
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._output = output
        self._schema = schema
        self._key = list(key)
        self._fold = fold

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._output.folders())

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        last_commit = self._output.last_commit()
        return self._merged(last_commit["folders"], last_commit.get("buckets", {}))

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the distinct keys in ``keys_df``.

        Requires a single-column key. Small lookups use bucket pruning.
        """
        [key], last_commit = self._key, self._output.last_commit()
        parts = self._parts(last_commit["folders"], last_commit.get("buckets", {}))
        key_values = [
            row[key] for row in keys_df.select(key).take(_MAX_FILTER_KEYS + 1)
        ]
        if len(key_values) <= _MAX_FILTER_KEYS:
            parts = [part.filter(col(key).isin(key_values)) for part in parts]
        else:
            parts = [
                part.join(keys_df, key, "left_semi").select(part.columns)
                for part in parts
            ]
        return self._fold(reduce(DataFrame.union, parts))

    def apply(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Commit a batch of changes, unless ``batch_id`` marks it as a replay of the last batch."""
        last_commit = self._output.last_commit()
        last_batch_id = last_commit.get("batch_id", -1)
        if batch_id is not None and batch_id < last_batch_id:
            raise ValueError(
                f"{self._output.root} is at batch {last_batch_id} but was given batch {batch_id}; "
                "has the stream lost its progress folder?"
            )
        if batch_id == last_batch_id:
            # A stateful stream must fully process a replayed batch to rebuild its state.
            changes.write.format("noop").mode("append").save()
            return
        bucket_counts = last_commit.get("buckets", {})
        folder_names = [
            *last_commit["folders"],
            self._write(self._fold(changes), bucket_counts),
        ]
        generations = [*last_commit.get("generations", []), 0]
        while generations[-MERGE_WIDTH:] == [generations[-1]] * MERGE_WIDTH:
            compacted = self._merged(folder_names[-MERGE_WIDTH:], bucket_counts)
            folder_names[-MERGE_WIDTH:] = [self._write(compacted, bucket_counts)]
            generations[-MERGE_WIDTH:] = [generations[-1] + 1]
        self._output.commit(
            folder_names,
            generations=generations,
            buckets={
                name: bucket_counts[name]
                for name in folder_names
                if name in bucket_counts
            },
            batch_id=last_batch_id if batch_id is None else batch_id,
        )

    def _write(self, df: DataFrame, bucket_counts: dict[str, int]) -> str:
        """Write a new folder and return its name, updating ``bucket_counts`` if it is bucketed."""
        # A key's hash depends on its type, so cast to the read schema before bucketing.
        df = df.to(StructType.fromDDL(self._schema))
        if not self._key or fits_broadcast(df):
            return self._output.write_folder(df.write.parquet)
        n_buckets_by_size = max(_MIN_BUCKETS, estimated_bytes(df) // _BUCKET_BYTES)
        n_buckets = min(n_buckets_by_size, shuffle_partitions(df.sparkSession))
        name = self._output.write_folder(
            partial(write_buckets, df, self._key, n_buckets)
        )
        bucket_counts[name] = n_buckets
        return name

    def _parts(
        self, folder_names: Sequence[str], bucket_counts: Mapping[str, int]
    ) -> list[DataFrame]:
        """Return one DataFrame per folder, oldest first, or one empty DataFrame if none exist."""
        spark = self._output.spark

        def read_folder(name: str) -> DataFrame:
            folder = self._output.path(name)
            if name in bucket_counts:
                return read_buckets(
                    spark, self._schema, self._key, bucket_counts[name], folder
                )
            return spark.read.schema(self._schema).parquet(folder)

        return [read_folder(name) for name in folder_names] or [
            create_local_df(spark, [], self._schema)
        ]

    def _merged(
        self, folder_names: Sequence[str], bucket_counts: Mapping[str, int]
    ) -> DataFrame:
        parts = self._parts(folder_names, bucket_counts)
        if len(parts) == 1 or not self._key:
            return reduce(DataFrame.union, parts)
        base = parts[0]
        changes = reduce(DataFrame.union, parts[1:])
        if fits_broadcast(base):
            return self._fold(base.union(changes))
        changed_keys = changes.select(self._key)
        if fits_broadcast(changed_keys):
            changed_keys = broadcast(changed_keys)
        elif folder_names[0] in bucket_counts:
            changed_keys = changed_keys.repartition(
                bucket_counts[folder_names[0]], *self._key
            )
        matched, unmatched = (
            base.join(changed_keys, self._key, join_type).select(base.columns)
            for join_type in ("left_semi", "left_anti")
        )
        return unmatched.union(self._fold(matched.union(changes)))
