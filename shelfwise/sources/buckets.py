"""Hash-bucketed Parquet folders, which Spark joins and groups by bucket key without a shuffle.

Spark reads bucketing metadata only from its catalog, so each folder is temporarily registered as an
external table while it is written or opened. Dropping the table does not delete the files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources import files


def write_buckets(
    rows: DataFrame, key: Sequence[str], n_buckets: int, folder: str
) -> None:
    """Write one sorted file per bucket to a new folder."""
    writer = (
        rows.repartition(n_buckets, *key).write.bucketBy(n_buckets, *key).sortBy(*key)
    )
    with _temporary_table_name(rows.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=_absolute_path(rows.sparkSession, folder)
        )


def read_buckets(
    spark: SparkSession, schema: str, key: Sequence[str], n_buckets: int, folder: str
) -> DataFrame:
    """Read the output of ``write_buckets``. The key, key types and bucket count must match."""
    location = _absolute_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({', '.join(key)}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


def _absolute_path(spark: SparkSession, folder: str) -> str:
    """Qualify the path so that the catalog does not resolve it against the warehouse directory."""
    fs, hadoop_path = files.get_fs_and_path(spark, folder)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"shelfwise_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
