"""File ingestion jobs. Rejected lines are quarantined under ``out_dir``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from shelfwise.functions.hashing import hashed_item_id
from shelfwise.operators.cleaning import CASE_COLUMNS, complete_cases
from shelfwise.operators.ordering import union_all
from shelfwise.session import run_concurrently, create_local_df
from shelfwise.sources import layouts
from shelfwise.sources.delimited import Layout
from shelfwise.sources.deliveries import (
    delivery_path,
    load_with_quarantine,
    open_delivery,
    parse_delivery,
    read_all_lines,
)
from shelfwise.sources.inference import infer_column_types, read_any_csv, read_inferred
from shelfwise.sources.mixed_csv import read_by_header, write_by_header
from shelfwise.sources.outputs import Workspace
from shelfwise.sources.tables import read_table, table_path

_CELLS_SCHEMA = (
    "line_id bigint, position int, column_name string, column_type string, "
    "whole_value bigint, double_value double, text_value string"
)
_VALUE_TYPES = {"whole": ("int", "bigint"), "double": ("double",), "text": ("string",)}


def read_users_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the raw Latin-1 user files into typed rows."""
    return load_with_quarantine(Workspace(spark, out_dir), data_dir, layouts.DUMP_USERS)


def read_books_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the raw Latin-1 catalogue files, preserving quotes, semicolons and accents in titles."""
    return load_with_quarantine(Workspace(spark, out_dir), data_dir, layouts.DUMP_BOOKS)


def read_ratings_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the raw Latin-1 rating files into typed rows."""
    return load_with_quarantine(
        Workspace(spark, out_dir), data_dir, layouts.DUMP_RATINGS
    )


def dump_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all lines in a raw dump by file and parse status before loading it."""
    line_statuses = union_all(
        parse_delivery(spark, data_dir, layout).select(
            lit(layout.kind).alias("kind"), "file_name", "status", "line_id"
        )
        for layout in layouts.DUMP_LAYOUTS
    )
    return line_statuses.groupBy("kind", "file_name", "status").agg(
        count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    )


def load_ratings_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load rating CSV files for the recommender, with a hashed integer ID for each book."""
    ratings = load_with_quarantine(
        Workspace(spark, out_dir), data_dir, layouts.RECOMMENDER_RATINGS
    )
    item_id = hashed_item_id(col("isbn")).alias("item_id")
    return ratings.select("line_id", "user_id", "isbn", item_id, "rating")


def load_catalogue_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load catalogue CSV files for the recommender, handling embedded commas in titles."""
    layout = layouts.RECOMMENDER_CATALOGUE
    books = load_with_quarantine(Workspace(spark, out_dir), data_dir, layout)
    return books.select(
        "line_id", hashed_item_id(col("isbn")).alias("item_id"), *layout.columns
    )


def read_census_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the census CSV files into their fourteen typed columns."""
    return load_with_quarantine(Workspace(spark, out_dir), data_dir, layouts.CSV_CENSUS)


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each CSV dataset from all of its values."""
    return union_all(
        infer_column_types(*open_delivery(spark, data_dir, layout)).select(
            lit(layout.kind).alias("kind"), "*"
        )
        for layout in layouts.CSV_LAYOUTS
    )


def read_csv_inferred(
    spark: SparkSession, data_dir: str, *, kind: str = "books"
) -> DataFrame:
    """Read the CSV files for ``kind``, taking column names from the header and inferring types."""
    layout = Layout(kind, layouts.CSV, header="", fields=())
    path = delivery_path(spark, data_dir, layout)
    if path != table_path(data_dir, layout.dialect.lines_table):
        return read_any_csv(spark, path)
    lines, _ = open_delivery(spark, data_dir, layout)
    return read_inferred(lines)


def import_csv_by_header(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    text_columns: str = "ISBN",
) -> DataFrame:
    """Write mixed-schema CSV files to the ``imported`` output as one typed table per header.

    ``text_columns`` is a comma-separated list of columns that are always read as strings. The
    result has one row per non-empty stored value, with its line ID, column and type.
    """
    lines = read_all_lines(spark, data_dir, layouts.CSV)
    write = partial(write_by_header, lines, text_columns.split(","))
    tables = read_by_header(spark, Workspace(spark, out_dir).publish("imported", write))
    return union_all(
        [
            create_local_df(spark, [], _CELLS_SCHEMA),
            *(_unpivot_values(*table) for table in tables),
        ]
    )


def modelling_table_from_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join raw or cleaned user, book and rating CSV files into complete cases."""
    workspace = Workspace(spark, out_dir)
    csv_layouts = (layouts.CSV_USERS, layouts.CSV_BOOKS, layouts.CSV_RATINGS)
    loaders = [
        partial(load_with_quarantine, workspace, data_dir, layout)
        for layout in csv_layouts
    ]
    return (
        complete_cases(*run_concurrently(spark, loaders)).joined().select(CASE_COLUMNS)
    )


def books_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the catalogue to CSV and read it back with every value unchanged."""
    return Workspace(spark, out_dir).export_csv(
        "books", read_table(spark, data_dir, "books")
    )


def _unpivot_values(columns: list[str], df: DataFrame) -> DataFrame:
    """Unpivot an imported table to one row per non-null value, in the value column for its type."""
    df = df.toDF("line_id", *(f"field_{i}" for i in range(len(columns))))
    cells = []
    for position, (field, data_type) in enumerate(df.dtypes[1:]):
        metadata = {
            "position": position,
            "column_name": columns[position],
            "column_type": data_type,
        }
        values = {
            f"{kind}_value": lit(col(field) if data_type in types else None).cast(
                types[-1]
            )
            for kind, types in _VALUE_TYPES.items()
        }
        struct_fields = (
            lit(value).alias(name) for name, value in (metadata | values).items()
        )
        cells.append(struct(*struct_fields))
    unpivoted = df.select("line_id", inline(array(*cells)))
    return unpivoted.dropna("all", subset=[f"{kind}_value" for kind in _VALUE_TYPES])
