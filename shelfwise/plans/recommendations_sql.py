"""DuckDB reference queries for the recommendation jobs that do not require a fitted model."""

from shelfwise.plans.inputs_sql import EXPLICIT_RATINGS_CTE

# Must follow the ``usable`` and ``reads`` CTEs. Recommends books for every user in ``reads``.
TOP_FIVE_UNREAD = """ranking AS (
    SELECT isbn, avg(rating) AS score, title, url_m,
           row_number() OVER (ORDER BY avg(rating) DESC, isbn) AS place
    FROM usable JOIN books USING (isbn) GROUP BY isbn, title, url_m
),
within_reach AS (
    SELECT user_id, unnest(generate_series(1, count(*) + 5)) AS place FROM reads GROUP BY user_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INT AS rank,
       isbn, score, title, url_m
FROM within_reach JOIN ranking USING (place) ANTI JOIN reads USING (user_id, isbn)
QUALIFY rank <= 5
"""

TOP_UNREAD_FOR_ALL_USERS = (
    f"WITH {EXPLICIT_RATINGS_CTE}, reads AS (SELECT * FROM usable), {TOP_FIVE_UNREAD}"
)

TOP_UNREAD_FOR_CHOSEN_USERS = f"""
WITH {EXPLICIT_RATINGS_CTE},
reads AS (SELECT * FROM usable SEMI JOIN chosen_users USING (user_id)),
{TOP_FIVE_UNREAD}
"""

READING_HISTORY = f"""
WITH {EXPLICIT_RATINGS_CTE}
SELECT user_id, rating, isbn, title
FROM usable JOIN books USING (isbn) SEMI JOIN chosen_users USING (user_id)
"""

UNREAD_BOOKS = f"""
WITH {EXPLICIT_RATINGS_CTE},
offers AS (
    SELECT unnest((SELECT list_distinct(list(user_id)) FROM chosen_users)) AS user_id, isbn, title
    FROM books
)
SELECT * FROM offers ANTI JOIN usable USING (user_id, isbn)
"""

TOP_RATED_BOOKS_PER_USER = f"""
WITH {EXPLICIT_RATINGS_CTE}
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY max(rating) DESC, isbn)::INT AS rank,
       isbn, max(rating) AS rating, title
FROM usable JOIN books USING (isbn) GROUP BY user_id, isbn, title QUALIFY rank <= 5
"""
