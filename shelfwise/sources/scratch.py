"""Intermediate tables stored in the shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from urllib.parse import unquote
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources import files

_scope_folders: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)
_folder_by_table: WeakKeyDictionary[DataFrame | RDD, tuple[SparkSession, str]] = (
    WeakKeyDictionary()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, setting it on the context for Spark's solvers if needed.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted on application exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="shelfwise-")
        _remove_at_exit(spark, folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return files.child(get_checkpoint_dir(spark), f"shelfwise-{purpose}-{uuid4().hex}")


def materialize(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, truncating its lineage.

    Unlike a checkpoint, the table has size statistics for broadcast join planning and supports
    column pruning. It is deleted on application exit, or earlier by ``discard`` or an enclosing
    ``scratch_scope``.
    """
    spark = frame.sparkSession
    folder = new_scratch_path(spark, "scratch")
    frame.write.parquet(folder, partitionBy=partition_by)
    table = spark.read.schema(frame.schema).parquet(folder)
    _register(spark, table, folder)
    return table


def materialize_and_release(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and free its shuffle files without waiting for garbage collection."""
    # Only RDDs expose shuffle cleanup. Use the JVM RDD so the rows never pass through Python.
    spark = frame.sparkSession
    jvm_rdd = frame._jdf.rdd()
    jvm_df = spark._jsparkSession.createDataFrame(jvm_rdd, frame._jdf.schema())
    table = materialize(DataFrame(jvm_df, spark))
    jvm_rdd.cleanShuffleDependencies(True)
    return table


def materialize_in_turn(
    spark: SparkSession, parts: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Materialize ``parts`` as one table, appending each part before requesting the next."""
    folder = new_scratch_path(spark, "scratch")
    for part in parts:
        part.write.parquet(folder, mode="append")
    table = spark.read.schema(schema).parquet(folder)
    _register(spark, table, folder)
    return table


def materialize_preserving_partitions(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame so that each task reads at most one of its original partitions.

    Spark bin-packs files by compressed size, but only when a scan has more files than cores. To
    avoid this, union multiple scans of one file per core. The files must be of similar size.
    """
    spark = frame.sparkSession
    table = materialize(frame)
    paths = sorted(table.inputFiles())
    n_cores = spark.sparkContext.defaultParallelism
    if len(paths) <= n_cores:
        return table
    batches = (
        map(unquote, paths[i : i + n_cores]) for i in range(0, len(paths), n_cores)
    )
    return reduce(
        DataFrame.union, (spark.read.schema(table.schema).parquet(*b) for b in batches)
    )


def checkpoint(spark: SparkSession, rows: RDD) -> RDD:
    """Eagerly checkpoint a new RDD to truncate its lineage. Cleanup works as in ``materialize``."""
    get_checkpoint_dir(spark)
    rows.checkpoint()
    # Checkpoints are written after a job. Run an empty one to avoid computing the RDD twice.
    spark.sparkContext.runJob(rows, list, partitions=[])
    _register(spark, rows, rows.getCheckpointFile())
    return rows


def discard(*tables: DataFrame | RDD) -> None:
    """Delete results of ``materialize`` or ``checkpoint``. They must not be read afterwards."""
    for table in tables:
        _remove(*_folder_by_table.pop(table))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """On exit, delete the tables created by ``materialize`` and ``checkpoint`` in this block.

    Yields a function that excludes tables from cleanup and moves them to the parent scope, if any.
    """
    folders: list[str] = []
    parent_folders = _scope_folders.get()

    def keep(*tables: DataFrame) -> None:
        for table in tables:
            _, folder = _folder_by_table[table]
            folders.remove(folder)
            if parent_folders is not None:
                parent_folders.append(folder)

    token = _scope_folders.set(folders)
    try:
        yield keep
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            _remove(spark, folder)


def _register(spark: SparkSession, table: DataFrame | RDD, folder: str) -> None:
    _remove_at_exit(spark, folder)
    if (folders := _scope_folders.get()) is not None:
        folders.append(folder)
    _folder_by_table[table] = spark, folder


def _remove_at_exit(spark: SparkSession, folder: str) -> None:
    fs, path = files.get_fs_and_path(spark, folder)
    fs.deleteOnExit(path)


def _remove(spark: SparkSession, folder: str) -> None:
    fs, path = files.get_fs_and_path(spark, folder)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)
