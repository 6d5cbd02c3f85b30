"""Small-file I/O through the Hadoop FileSystem API, supporting any URI that Spark can read."""

import json
import posixpath
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def child(folder: str, *names: str) -> str:
    """Join path components onto a local folder or a URI."""
    return posixpath.join(folder, *names)


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not exist, but its parent folder must."""
    (fs, src), (_, dst) = get_fs_and_path(spark, path), get_fs_and_path(spark, new_path)
    if fs.exists(dst) or not fs.rename(src, dst):
        raise FileExistsError(
            f"{new_path} exists already; is another run writing there?"
        )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically write a small JSON file, failing if it already exists."""
    temp_path = child(posixpath.dirname(path), f".{uuid4().hex}.draft")
    fs, hadoop_path = get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(value, indent=2).encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)
