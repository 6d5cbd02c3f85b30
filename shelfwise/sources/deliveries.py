"""Load a delivery of delimited files.

A delivery is a folder containing either a table of previously ingested lines
(``dump_lines.parquet``, ``csv_lines.parquet``) or the raw files, optionally compressed:
``users*.csv`` or a ``users`` folder, and likewise for the other kinds. All files of a kind must
start with the same header: either the layout's header or the one written by the cleaning job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    replace,
    when,
)

from shelfwise.operators.joins import join_lookup
from shelfwise.operators.ordering import with_running_total
from shelfwise.sources import files
from shelfwise.sources.csv_files import read_csv
from shelfwise.sources.delimited import ACCEPTED, HEADER, Dialect, Layout, parse_lines
from shelfwise.sources.outputs import Workspace
from shelfwise.sources.scratch import materialize
from shelfwise.sources.tables import read_table, table_path

QUARANTINED = "quarantined"


def delivery_path(spark: SparkSession, folder: str, layout: Layout) -> str:
    """Return the path of the lines table if it exists, otherwise a glob for the layout's files."""
    lines_table_path = table_path(folder, layout.dialect.lines_table)
    if files.exists(spark, lines_table_path):
        return lines_table_path
    return files.child(folder, "{" + f"{layout.kind},{layout.kind}*.csv*" + "}")


def open_delivery(
    spark: SparkSession, folder: str, layout: Layout
) -> tuple[DataFrame, Layout]:
    """Return ``line_id``, ``file_name`` and ``line`` for one kind of file, along with its layout.

    The layout is detected from the file header. An unrecognized header raises an error.
    """
    path = delivery_path(spark, folder, layout)
    if path == table_path(folder, layout.dialect.lines_table):
        lines = read_table(spark, folder, layout.dialect.lines_table)
        return lines.filter(col("kind") == layout.kind).drop("kind"), layout
    if (
        layout.clean_columns
        and _sample_header(spark, path) == layout.as_cleaned().header.encode()
    ):
        return (
            _read_numbered_clean_records(spark, path, layout.clean_columns),
            layout.as_cleaned(),
        )
    lines = read_numbered_lines(spark, path)
    unknown_headers = file_headers(lines).filter(col("header") != layout.header)
    for name, header in unknown_headers.select(
        "file_name", make_valid_utf8("header")
    ).take(1):
        raise ValueError(
            f"{name} has the unknown header {header!r}; expected {layout.header!r}"
        )
    return lines, layout


def read_all_lines(spark: SparkSession, folder: str, dialect: Dialect) -> DataFrame:
    """Read the whole lines table if it exists, else all files under the folder, named by path."""
    if files.exists(spark, table_path(folder, dialect.lines_table)):
        return read_table(spark, folder, dialect.lines_table).drop("kind")
    return read_numbered_lines(spark, folder, named_by="file_path")


def file_headers(lines: DataFrame) -> DataFrame:
    """Return each ``file_name`` with its ``header``, the first non-empty line."""
    non_empty_lines = lines.filter(col("line") != "")
    return non_empty_lines.groupBy("file_name").agg(
        min_by("line", "line_id").alias("header")
    )


def read_numbered_lines(
    spark: SparkSession, path: str, named_by: str = "file_name"
) -> DataFrame:
    """Read text files as ``line_id``, ``file_name`` and ``line``, preserving the raw bytes.

    IDs start at 1 and follow path and position order regardless of input splits, so a train/test
    split by ID is reproducible. Only the per-block line counts are sorted, not the lines.
    """
    return _assign_line_ids(
        spark.read.text(path, recursiveFileLookup=True), col("value"), named_by
    )


def parse_delivery(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    """Parse all lines for one kind of file, adding a ``status`` and typed fields."""
    return parse_lines(*open_delivery(spark, folder, layout))


def load_with_quarantine(
    workspace: Workspace, folder: str, layout: Layout
) -> DataFrame:
    """Parse one kind of file once, store the results and return the accepted rows."""
    return store_parsed_lines(
        workspace, parse_delivery(workspace.spark, folder, layout), layout
    )


def store_parsed_lines(
    workspace: Workspace, parsed: DataFrame, layout: Layout
) -> DataFrame:
    """Store parsed lines, report rejection counts by status, and return the accepted rows.

    The ``<kind>_lines`` output is partitioned by ``outcome``. The ``outcome=quarantined`` partition
    holds each raw rejected line with its file name, line ID and status. The report is named
    ``<kind>_rejected``.
    """
    status = col("status")
    outcome = col("outcome")
    classified = parsed.select(
        "line_id",
        "file_name",
        "status",
        when(status != ACCEPTED, col("line").cast("binary")).alias("line"),
        *[when(status == ACCEPTED, col(name)).alias(name) for name in layout.columns],
        when(status.isin(ACCEPTED, HEADER), status)
        .otherwise(QUARANTINED)
        .alias("outcome"),
    )
    stored = workspace.store(f"{layout.kind}_lines", classified, partition_by="outcome")
    rejected_counts = stored.filter(outcome == QUARANTINED).groupBy(status).count()
    workspace.report(f"{layout.kind}_rejected", **dict(rejected_counts.collect()))
    return stored.filter(outcome == ACCEPTED).select("line_id", *layout.columns)


def _sample_header(spark: SparkSession, path: str) -> bytes | None:
    """Return the first line of an arbitrary file at the path."""
    lines = spark.read.text(path, recursiveFileLookup=True).filter(
        "_metadata.file_block_start = 0"
    )
    return next(
        (row[0] for row in lines.select(col("value").cast("binary")).take(1)), None
    )


def _read_numbered_clean_records(
    spark: SparkSession, path: str, column_names: Sequence[str]
) -> DataFrame:
    """Like ``read_numbered_lines``, but for this library's CSV, whose records may span lines."""
    records = read_csv(
        spark, path, ", ".join(f"{name} string" for name in column_names)
    )
    escaped = (
        replace(coalesce(name, lit("")), lit('"'), lit('""')) for name in column_names
    )
    line = concat(lit('"'), concat_ws('","', *escaped), lit('"'))
    return _assign_line_ids(records, line, "file_name")


def _assign_line_ids(source_df: DataFrame, line: Column, named_by: str) -> DataFrame:
    raw_lines = materialize(
        source_df.select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            col(f"_metadata.{named_by}").alias("file_name"),
            monotonically_increasing_id().alias("arrival"),
            line.cast("binary").alias("line"),
        )
    )
    block_key = ["file_path", "file_block_start"]
    block_stats = raw_lines.groupBy(*block_key).agg(
        count("*").alias("n_lines"), F.min("arrival").alias("first_arrival")
    )
    block_stats = with_running_total(block_stats, block_key, "n_lines", "lines_before")
    line_id = col("lines_before") + col("arrival") - col("first_arrival") + 1
    return join_lookup(raw_lines, block_stats, block_key).select(
        line_id.alias("line_id"), "file_name", col("line").cast("string")
    )
