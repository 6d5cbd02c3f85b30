"""Group CSV files with unknown schemas by header and write them as typed tables.

<folder>/tables/<header hash>/              one Parquet table per header, line id first
<folder>/quarantine/                        rejected lines, with file name and status
<folder>/headers.json                       each table's header and column names
"""

from collections.abc import Collection, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, is_valid_utf8, left, lit, sha2, when

from shelfwise.operators.joins import join_lookup
from shelfwise.session import run_concurrently
from shelfwise.sources import files
from shelfwise.sources.delimited import (
    ACCEPTED,
    HEADER,
    Layout,
    parse_lines,
    split_fields,
)
from shelfwise.sources.deliveries import file_headers
from shelfwise.sources.inference import to_string_layout, with_inferred_types
from shelfwise.sources.layouts import CSV
from shelfwise.sources.scratch import materialize, scratch_scope

MAX_TABLES = 1_000

_HEADERS_FILE = "headers.json"
_BAD_HEADER = "bad_header"


def write_by_header(
    lines: DataFrame, text_columns: Collection[str], folder: str
) -> None:
    """Parse rows of ``line_id``, ``file_name`` and ``line``; write one table per distinct header.

    A file's header is its first non-empty line. If its quoting is malformed, the whole file is
    rejected. Each line is parsed once. Raises ``ValueError`` for more than ``MAX_TABLES`` headers.
    """
    spark = lines.sparkSession
    with scratch_scope(spark):
        names = split_fields(col("header"), CSV)
        digest = left(sha2("header", 256), lit(32))
        table = when(is_valid_utf8("header") & names.isNotNull(), digest).otherwise(
            _BAD_HEADER
        )
        headers = materialize(file_headers(lines).withColumn("table", table))
        valid = (
            headers.filter(col("table") != _BAD_HEADER)
            .select("table", "header")
            .distinct()
        )
        layouts = [
            Layout(name, CSV, header, ()) for name, header in valid.take(MAX_TABLES + 1)
        ]
        if len(layouts) > MAX_TABLES:
            raise ValueError(
                f"found over {MAX_TABLES} headers; does every file start with one?"
            )
        non_empty = lines.filter(col("line") != "")
        assigned = materialize(
            join_lookup(non_empty, headers.drop("header"), "file_name"), "table"
        )

        def get_lines(name: str) -> DataFrame:
            return assigned.filter(col("table") == name)

        rejected = get_lines(_BAD_HEADER).withColumn("status", lit(_BAD_HEADER))
        tasks = [
            partial(_write_table, get_lines(t.kind), t, text_columns, folder)
            for t in layouts
        ]
        run_concurrently(
            spark, [*tasks, partial(_quarantine, rejected, folder, _BAD_HEADER)]
        )
    metadata = {
        t.kind: {"header": t.header, "columns": t.header_names} for t in layouts
    }
    files.write_json(spark, files.child(folder, _HEADERS_FILE), metadata)


def read_by_header(
    spark: SparkSession, folder: str
) -> Iterator[tuple[list[str], DataFrame]]:
    """Yield the header column names and DataFrame of each table written by ``write_by_header``."""
    for name, metadata in files.read_json(
        spark, files.child(folder, _HEADERS_FILE)
    ).items():
        yield metadata["columns"], spark.read.parquet(
            files.child(folder, "tables", name)
        )


def _write_table(
    lines: DataFrame, layout: Layout, text_columns: Collection[str], folder: str
) -> None:
    status = col("status")
    parsed = parse_lines(lines, to_string_layout(layout))
    parsed = materialize(
        parsed.withColumn("line", when(status != ACCEPTED, col("line")))
    )
    typed = with_inferred_types(parsed.filter(status == ACCEPTED), layout, text_columns)
    typed.write.parquet(files.child(folder, "tables", layout.kind))
    _quarantine(parsed.filter(~status.isin(ACCEPTED, HEADER)), folder, layout.kind)


def _quarantine(rejected: DataFrame, folder: str, table: str) -> None:
    quarantined = rejected.select(
        "line_id", "file_name", "status", col("line").cast("binary")
    )
    quarantined.write.parquet(files.child(folder, "quarantine", f"table={table}"))
