"""Versioned job outputs with atomic commits.

Spark's overwrite mode deletes the old files before writing new ones, so a failure can lose both.
Instead, each run writes a new version to a staging folder, records it in a small commit file, and
then swaps it in with two renames::

    <out_dir>/recommendations/current/part-*.csv          the published version
    <out_dir>/recommendations/_commits/000002.json
    <out_dir>/_versions/recommendations/v000001-5f1c09aa  the previous version

Readers never see partial or duplicated results. Nothing is deleted; ``Output.unused_folders``
lists what a retention job may remove. Concurrent writes to the same output are not supported.
"""

import hashlib
import json
import logging
import re
from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources import files, scratch
from shelfwise.sources.csv_files import read_csv, write_csv

log = logging.getLogger(__name__)

Writer = Callable[[str], None]

_COMMITS = "_commits"
_VERSION_NAME = re.compile(r"v\d{6,}-[0-9a-f]{8}")
_REPORT_FILE = "report.json"


def digest(*values: Any) -> str:
    """Return a short, deterministic hash of JSON-serializable values."""
    return hashlib.sha256(json.dumps(values, sort_keys=True).encode()).hexdigest()[:16]


class Output:
    """A named output with a commit log. Version folders are under ``store`` (default: ``root``)."""

    def __init__(self, spark: SparkSession, root: str, store: str | None = None):
        self.spark = spark
        self.root = root
        self._store = store or root

    def last_commit(self) -> dict[str, Any]:
        """Return the latest commit: the names of the current ``folders`` and writer metadata."""
        number = self._last_number()
        return (
            files.read_json(self.spark, self._commit_path(number))
            if number
            else {"folders": []}
        )

    def folders(self) -> list[str]:
        """Return the current data paths, or an empty list before the first commit."""
        return [self.path(name) for name in self.last_commit()["folders"]]

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded versions and uncommitted writes."""
        in_use = self.last_commit()["folders"]
        names = filter(
            _VERSION_NAME.fullmatch, files.list_names(self.spark, self._store)
        )
        return [self.path(name) for name in names if name not in in_use]

    def path(self, folder_name: str) -> str:
        """Return the path of a version folder."""
        return files.child(self._store, folder_name)

    def write_folder(self, write: Writer) -> str:
        """Call ``write`` on a new folder and return its name. It is not visible until committed."""
        name = f"v{self._last_number() + 1:06d}-{uuid4().hex[:8]}"
        write(self.path(name))
        return name

    def commit(self, folder_names: Sequence[str], **metadata: Any) -> None:
        """Atomically commit the given folders as the current version."""
        entry = {"folders": list(folder_names), **metadata}
        files.write_json(self.spark, self._commit_path(self._last_number() + 1), entry)

    def _commit_path(self, number: int) -> str:
        return files.child(self.root, _COMMITS, f"{number:06d}.json")

    def _last_number(self) -> int:
        # Commit numbers are contiguous, so use exponential search to avoid listing a long history.
        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._commit_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


class Export(Output):
    """An output with a single active version, published in the ``current`` folder."""

    def folders(self) -> list[str]:
        """Return the committed version's location: its staging path if the swap was interrupted."""
        paths = super().folders()
        return [
            path if files.exists(self.spark, path) else self._current for path in paths
        ]

    def replace(self, write: Writer, **metadata: Any) -> None:
        """Write, commit and swap in a new version."""
        self.finish_swap()
        previous_folders = self.last_commit()["folders"]
        if not previous_folders and files.exists(self.spark, self._current):
            raise FileExistsError(f"{self._current} was not written by this output")
        self.commit([self.write_folder(write)], replaces=previous_folders, **metadata)
        self.finish_swap()

    def finish_swap(self) -> None:
        """Move the committed version to ``current``, resuming any interrupted swap."""
        commit = self.last_commit()
        for staged_path in map(self.path, commit["folders"]):
            if files.exists(self.spark, staged_path):
                if files.exists(self.spark, self._current):
                    files.rename(
                        self.spark, self._current, self.path(*commit["replaces"])
                    )
                files.rename(self.spark, staged_path, self._current)

    @property
    def _current(self) -> str:
        return files.child(self.root, "current")


class Workspace:
    """A job's output folder. ``root`` defaults to a new path in the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or scratch.new_scratch_path(spark, "output")

    def output(self, name: str) -> Output:
        """Return a handle to an incrementally written output, which may not exist yet."""
        return Output(self.spark, files.child(self.root, name))

    def export(self, name: str) -> Export:
        """Return a handle to a full-refresh output, which may not exist yet."""
        versions_dir = files.child(self.root, "_versions", name)
        return Export(self.spark, files.child(self.root, name), versions_dir)

    def current(self, name: str) -> str:
        """Return the path of a published output's current version."""
        folders = self.export(name).folders()
        if not folders:
            raise FileNotFoundError(f"{self.root} has no finished output {name!r}")
        return folders[0]

    def version(self, name: str) -> str:
        """Return a version hash that changes whenever the output is republished."""
        return digest(self.export(name).last_commit()["folders"])

    def publish(self, name: str, write: Writer, **metadata: Any) -> str:
        """Replace an output with the files written by ``write`` and return the published path."""
        self.export(name).replace(write, **metadata)
        folder = self.current(name)
        log.info("wrote %s", folder)
        return folder

    def stage(self, name: str, dependencies: Sequence[Any], write: Writer) -> str:
        """Like ``publish``, but skip the write if the dependencies are unchanged.

        ``dependencies`` lists settings, input fingerprints and the ``version`` of upstream stages,
        so rerunning a stage invalidates everything downstream.
        """
        export = self.export(name)
        dependency_hash = digest(*dependencies)
        if export.last_commit().get("made_from") != dependency_hash:
            return self.publish(name, write, made_from=dependency_hash)
        log.info("%s is up to date", name)
        export.finish_swap()
        return self.current(name)

    def export_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a DataFrame as CSV and read it back."""
        folder = self.publish(name, partial(write_csv, df))
        return read_csv(self.spark, folder, df.schema)

    def store(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Publish a DataFrame as Parquet and read it back."""
        folder = self.publish(name, partial(df.write.parquet, partitionBy=partition_by))
        return self.spark.read.schema(df.schema).parquet(folder)

    def store_once(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read a Parquet output, computing and publishing it on the first run only."""
        folder = self.stage(name, [], lambda path: compute().write.parquet(path))
        return self.spark.read.parquet(folder)

    def report(self, name: str, **metrics: Any) -> None:
        """Log metrics and publish them as ``report.json``."""

        def write(folder: str) -> None:
            files.write_json(self.spark, files.child(folder, _REPORT_FILE), metrics)

        log.info("%s: %s", name, metrics)
        self.publish(name, write)

    def read_report(self, name: str) -> dict[str, Any]:
        """Return the latest metrics published under ``name``."""
        return files.read_json(
            self.spark, files.child(self.current(name), _REPORT_FILE)
        )
