"""Input table schemas and readers. Each table is a ``<data_dir>/<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from shelfwise.sources import files

FILES_PER_BATCH = 2_000

SCHEMAS = {
    "users": "user_id bigint, location string, age string",
    "books": (
        "isbn string, title string, author string, pub_year string, publisher string, "
        "url_s string, url_m string, url_l string"
    ),
    "ratings": "user_id bigint, isbn string, rating int",
    "chosen_users": "user_id bigint",
    "rating_feed": (
        "event_id bigint, user_id bigint, isbn string, rating double, "
        "rated_at timestamp_ltz, received_at timestamp_ltz"
    ),
    "census": (
        "person_id bigint, age int, workclass string, education string, education_years int, "
        "marital_status string, occupation string, relationship string, race string, "
        "gender string, capital_gain int, capital_loss int, hours_per_week int, "
        "country string, income string"
    ),
    "dump_lines": "line_id bigint, kind string, file_name string, line binary",
    "csv_lines": "line_id bigint, kind string, file_name string, line string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return files.child(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # By default, the file source ignores files over a week older than the newest one it has seen.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(SCHEMAS[name]).options(**options)
    # The file source rejects a single-file path, but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes when a file under ``paths`` is added, removed or rewritten.

    Uses only file paths, sizes and modification times; file contents are not read.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    n_files, hex_digest = listing.agg(count("*"), F.hex(digest)).first()
    return f"{n_files}-{hex_digest}"
