"""Jobs that clean the book site's tables.

Eligible users have a non-null age, the selected country and a city that starts with a letter.
Eligible books have a non-null publisher. A rating is dropped if it is 0 or its user or book is not
eligible. Users and books are retained only if they have at least one remaining rating.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfwise.functions.numbers import parse_truncated_int
from shelfwise.operators import cleaning
from shelfwise.operators.cleaning import DEFAULT_COUNTRY, SiteTables
from shelfwise.plans import profiling
from shelfwise.plans.inputs import read_site_tables
from shelfwise.session import run_concurrently
from shelfwise.sources import files
from shelfwise.sources.csv_files import read_csv, write_csv
from shelfwise.sources.deliveries import load_with_quarantine
from shelfwise.sources.layouts import DUMP_LAYOUTS
from shelfwise.sources.outputs import Workspace
from shelfwise.sources.scratch import materialize, scratch_scope
from shelfwise.sources.tables import SCHEMAS, read_table

CLEAN_SCHEMAS = {
    "users": "user_id bigint, age string, city string, state string, country string",
    "books": SCHEMAS["books"],
    "ratings": SCHEMAS["ratings"],
}


def clean_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Write the cleaned users as CSV, with their location split into city, state and country."""
    eligible = cleaning.filter_eligible(read_site_tables(spark, data_dir), country)
    users = cleaning.semi_join(
        eligible.users, cleaning.matched_ratings(eligible), "user_id"
    )
    return Workspace(spark, out_dir).export_csv("clean_users", users)


def clean_books(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Write the cleaned catalogue as CSV: books with a publisher, rated by an eligible user."""
    eligible = cleaning.filter_eligible(read_site_tables(spark, data_dir), country)
    books = cleaning.semi_join(
        eligible.books, cleaning.matched_ratings(eligible), "isbn"
    )
    return Workspace(spark, out_dir).export_csv("clean_books", books)


def clean_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Write the cleaned ratings as CSV, excluding zero ratings and ineligible users and books."""
    eligible = cleaning.filter_eligible(read_site_tables(spark, data_dir), country)
    return Workspace(spark, out_dir).export_csv(
        "clean_ratings", cleaning.matched_ratings(eligible)
    )


def cleaning_funnel(
    spark: SparkSession, data_dir: str, *, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Count the users, books and ratings remaining after each cleaning step."""
    return cleaning.compute_funnel_counts(read_site_tables(spark, data_dir), country)


def parse_user_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each user's free-text location into city, state and country, and age into an int."""
    users = cleaning.split_location(read_table(spark, data_dir, "users"))
    return users.select(
        "user_id",
        *cleaning.LOCATION_COLUMNS,
        parse_truncated_int(col("age")).alias("age"),
    )


def clean_dump_to_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Profile and clean a raw dump into three consistent CSV tables, quarantining bad records.

    The ``users``, ``books`` and ``ratings`` directories are published together as the ``clean``
    output. Returns the union of their rows, with the source table in ``kind`` and nulls in the
    columns that table does not have.
    """
    workspace = Workspace(spark, out_dir)
    folder = workspace.publish(
        "clean", partial(write_clean_dump, workspace, data_dir, country)
    )
    users, books, ratings = (
        table.select(lit(name).alias("kind"), "*")
        for name, table in read_clean_tables(spark, folder)._asdict().items()
    )
    return users.unionByName(books, allowMissingColumns=True).unionByName(
        ratings, allowMissingColumns=True
    )


def write_clean_dump(
    workspace: Workspace, data_dir: str, country: str, folder: str
) -> None:
    """Load and profile a raw dump in the workspace and write the cleaned tables to ``folder``."""
    spark = workspace.spark
    loads = [
        partial(load_with_quarantine, workspace, data_dir, layout)
        for layout in DUMP_LAYOUTS
    ]
    site = SiteTables(
        *(table.drop("line_id") for table in run_concurrently(spark, loads))
    )

    def export_profile() -> None:
        workspace.export_csv(
            "null_counts", profiling.count_missing_by_table(site._asdict())
        )
        workspace.export_csv("distinct_keys", profiling.key_counts(site))

    def export_rating_distribution() -> None:
        workspace.export_csv(
            "rating_distribution", profiling.rating_shares(site.ratings)
        )

    write_tables = partial(write_clean_tables, site, country, folder)
    run_concurrently(spark, [write_tables, export_profile, export_rating_distribution])


def write_clean_tables(site: SiteTables, country: str, folder: str) -> None:
    """Clean the three tables and write each as CSV under the new directory ``folder``."""
    spark = site.ratings.sparkSession
    with scratch_scope(spark):
        eligible = cleaning.filter_eligible(site, country)
        cleaned = cleaning.restrict_to_ratings(
            eligible, materialize(cleaning.matched_ratings(eligible))
        )
        writes = [
            partial(write_csv, table, files.child(folder, name))
            for name, table in cleaned._asdict().items()
        ]
        run_concurrently(spark, writes)


def read_clean_tables(spark: SparkSession, folder: str) -> SiteTables:
    """Read the CSV tables written by ``write_clean_tables``."""
    tables = {
        name: read_csv(spark, files.child(folder, name), schema)
        for name, schema in CLEAN_SCHEMAS.items()
    }
    return SiteTables(**tables)
