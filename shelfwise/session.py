"""Spark session utilities."""

import gc
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from math import ceil
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Both thresholds are in bytes of compressed input.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10


def build_session(app_name: str = "shelfwise") -> SparkSession:
    """Build the CLI session. The master, resources and directories come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent steps in a thread pool to improve core utilization.

    Steps inherit the caller's job group and tags. Results are returned in input order.
    Steps must not share a DataFrame that applies lambda functions to a local relation, because
    Spark evaluates those during planning, and that evaluation is not thread-safe.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from input file sizes."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether the size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = frame.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(frame) <= sql_conf.autoBroadcastJoinThreshold()


def comes_straight_from_files(frame: DataFrame) -> bool:
    """Return whether the plan only scans, filters and projects, so row order is deterministic."""
    plan = frame._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input whose files are too small to split, ahead of expensive per-row work.

    Input that is already large enough for one task per core is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    n_read_tasks = ceil(size_bytes / _MIN_SPLIT_BYTES)
    n_target_tasks = min(n_cores, size_bytes // _MIN_BYTES_PER_TASK)
    should_repartition = n_target_tasks >= max(2 * n_read_tasks, 3)
    return df.repartition(n_target_tasks) if should_repartition else df


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's ``spark.sql.shuffle.partitions``."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(
    spark: SparkSession, n_rows: int, *, least: int, most: int
) -> int:
    """Choose one partition per core, adjusted to give each ``least`` to ``most`` rows."""
    n_target_partitions = min(spark.sparkContext.defaultParallelism, n_rows // least)
    return max(1, n_target_partitions, ceil(n_rows / most))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame that can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_to_local_df(df: DataFrame) -> DataFrame:
    """Collect a small, bounded result into a local DataFrame so its inputs can be released."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def collect_and_release(df: DataFrame) -> list[Row]:
    """Collect a small result and free its shuffle files without waiting for garbage collection."""
    rdd = df.rdd
    rows = rdd.collect()
    rdd.cleanShuffleDependencies(blocking=True)
    return rows


def release_finished_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark frees the shuffle files of completed writes.

    Shuffles still referenced by a DataFrame or an RDD are unaffected.
    """
    gc.collect()
    spark._jvm.System.gc()
