"""DuckDB reference queries for the preparation jobs."""

from shelfwise.plans.inputs_sql import (
    HOLDOUT_CTES,
    EXPLICIT_RATINGS_CTE,
    bucket,
    item_id,
)

DENSE_IDS = f"""
WITH {EXPLICIT_RATINGS_CTE}
SELECT 'user' AS side, user_id::VARCHAR AS entity,
       (row_number() OVER (ORDER BY user_id) - 1)::INT AS dense_id
FROM usable GROUP BY user_id
UNION ALL
SELECT 'book', isbn, (row_number() OVER (ORDER BY isbn) - 1)::INT FROM usable GROUP BY isbn
"""

ITEM_ID_COLLISIONS = f"""
WITH codes AS (SELECT isbn FROM books UNION SELECT isbn FROM ratings),
hashed AS (SELECT isbn, {item_id("isbn")} AS item_id FROM codes WHERE isbn IS NOT NULL)
SELECT *, count(*) OVER (PARTITION BY item_id) AS n_sharing FROM hashed
"""

HOLDOUT_SPLIT = f"""
WITH {EXPLICIT_RATINGS_CTE}
SELECT *, {bucket("1", "user_id", "isbn")} AS bucket, if(bucket < 2000, 'test', 'train') AS split
FROM usable
"""

NESTED_SAMPLE = f"""
WITH {EXPLICIT_RATINGS_CTE}
SELECT *, if({bucket("1/inner", "user_id", "isbn")} < 8000, 'train', 'test') AS split
FROM usable WHERE {bucket("1", "user_id", "isbn")} >= 8000
"""

COLD_START_GROUPS = f"""
WITH {HOLDOUT_CTES},
marked AS (
    SELECT *, user_id IN (SELECT user_id FROM train) AS user_known,
           isbn IN (SELECT isbn FROM train) AS book_known
    FROM test
)
SELECT user_known, book_known, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT isbn) AS n_books, count(*) / (SELECT count(*) FROM test) AS share
FROM marked GROUP BY user_known, book_known
"""
