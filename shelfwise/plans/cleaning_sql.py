"""DuckDB reference queries for the cleaning jobs."""

from shelfwise.plans.ingest_sql import PARSED_DUMP_CTES
from shelfwise.plans.inputs_sql import IS_USA_LOCATION, LOCATION_COLUMNS, numeric


def build_cleaning_ctes(
    users: str = "users", books: str = "books", ratings: str = "ratings"
) -> str:
    """Build the ``kept_users``, ``kept_books`` and ``kept_ratings`` CTEs over the given tables."""
    return f"""good_users AS (
    SELECT user_id, age, {LOCATION_COLUMNS} FROM {users} WHERE age IS NOT NULL AND {IS_USA_LOCATION}
),
good_books AS (SELECT * FROM {books} WHERE publisher IS NOT NULL),
kept_ratings AS (
    SELECT user_id, isbn, rating FROM {ratings}
    WHERE rating IS DISTINCT FROM 0
      AND user_id IN (SELECT user_id FROM good_users) AND isbn IN (SELECT isbn FROM good_books)
),
kept_users AS (SELECT * FROM good_users WHERE user_id IN (SELECT user_id FROM kept_ratings)),
kept_books AS (SELECT * FROM good_books WHERE isbn IN (SELECT isbn FROM kept_ratings))"""


CLEAN_USERS = f"WITH {build_cleaning_ctes()} SELECT * FROM kept_users"

CLEAN_BOOKS = f"WITH {build_cleaning_ctes()} SELECT * FROM kept_books"

CLEAN_RATINGS = f"WITH {build_cleaning_ctes()} SELECT * FROM kept_ratings"

CLEAN_DUMP = f"""
WITH {PARSED_DUMP_CTES}, {build_cleaning_ctes("dump_users", "dump_books", "dump_ratings")}
SELECT 'users' AS kind, * FROM kept_users
UNION ALL BY NAME SELECT 'books' AS kind, * EXCLUDE (line_id) FROM kept_books
UNION ALL BY NAME SELECT 'ratings' AS kind, * FROM kept_ratings
"""

ROW_COUNTS_BY_STEP = f"""
WITH u1 AS (SELECT * FROM users WHERE location IS NOT NULL AND age IS NOT NULL),
b1 AS (SELECT * FROM books WHERE publisher IS NOT NULL),
r2 AS (SELECT * FROM ratings WHERE rating IS DISTINCT FROM 0),
b3 AS (SELECT * FROM b1 WHERE isbn IN (SELECT isbn FROM r2)),
r3 AS (SELECT * FROM r2 WHERE isbn IN (SELECT isbn FROM b3)),
u3 AS (SELECT * FROM u1 WHERE user_id IN (SELECT user_id FROM r3)),
u4 AS (SELECT user_id, {LOCATION_COLUMNS} FROM u3 WHERE {IS_USA_LOCATION}),
r5 AS (SELECT * FROM r3 WHERE user_id IN (SELECT user_id FROM u4)),
b5 AS (SELECT * FROM b3 WHERE isbn IN (SELECT isbn FROM r5))
""" + " UNION ALL ".join(
    f"""SELECT {step} AS step, '{stage}' AS stage, (SELECT count(*) FROM {users}) AS n_users,
       (SELECT count(*) FROM {books}) AS n_books, (SELECT count(*) FROM {ratings}) AS n_ratings"""
    for step, stage, users, books, ratings in (
        (0, "raw", "users", "books", "ratings"),
        (1, "complete", "u1", "b1", "ratings"),
        (2, "explicit", "u1", "b1", "r2"),
        (3, "matched", "u3", "b3", "r3"),
        (4, "located", "u4", "b3", "r3"),
        (5, "final", "u4", "b5", "r5"),
    )
)

USER_FIELDS = f"SELECT user_id, {LOCATION_COLUMNS}, {numeric('age')} AS age FROM users"
