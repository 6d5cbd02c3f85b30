"""Input readers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.cleaning import SiteTables
from shelfwise.operators.ratings import explicit_ratings
from shelfwise.operators.splits import rating_holdout
from shelfwise.sources.tables import read_table, read_tables

# Book columns included in recommendations: ISBN, title and medium cover image URL.
CATALOGUE_COLUMNS = ["isbn", "title", "url_m"]


def read_site_tables(spark: SparkSession, data_dir: str) -> SiteTables:
    """Read the raw users, books and ratings tables."""
    return SiteTables(*read_tables(spark, data_dir, *SiteTables._fields))


def usable_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the explicit (non-zero) ratings that have a user ID and an ISBN."""
    return explicit_ratings(read_table(spark, data_dir, "ratings"))


def read_split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the explicit ratings with their ``bucket`` and ``split`` in the shared holdout."""
    return rating_holdout(usable_ratings(spark, data_dir))


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the book columns included in recommendations."""
    return read_table(spark, data_dir, "books").select(CATALOGUE_COLUMNS)
