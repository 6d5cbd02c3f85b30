"""DuckDB reference queries for the baseline jobs."""

from shelfwise.plans.inputs_sql import HOLDOUT_CTES, EXPLICIT_RATINGS_CTE

_SCORED_CTES = f"""{HOLDOUT_CTES},
means AS (SELECT isbn, count(*) AS n_train, avg(rating) AS prediction FROM train GROUP BY isbn),
scored AS (
    SELECT *, pow(rating - prediction, 2) AS squared_error FROM test JOIN means USING (isbn)
),
per_book AS (
    SELECT isbn, n_train, count(*) AS n_test, prediction AS train_mean, avg(squared_error) AS mse
    FROM scored GROUP BY ALL
)"""

BOOK_MEANS = f"""
WITH {EXPLICIT_RATINGS_CTE}
SELECT isbn, count(*) AS n_ratings, avg(rating) AS mean_rating FROM usable GROUP BY isbn
"""

BOOK_MEAN_PREDICTIONS = f"""
WITH {_SCORED_CTES} SELECT user_id, isbn, rating, prediction, squared_error FROM scored
"""

ERROR_PER_BOOK = f"WITH {_SCORED_CTES} SELECT * FROM per_book"

ERROR_SUMMARY = f"""
WITH {_SCORED_CTES}
SELECT (SELECT count(*) FROM test) AS n_test, (SELECT count(*) FROM scored) AS n_scored,
       count(*) AS n_books, count(*) FILTER (mse = 0) AS n_zero_error_books, avg(mse) AS macro_mse,
       (SELECT sqrt(avg(squared_error)) FROM scored) AS rmse
FROM per_book
"""

_BIAS_ITERATION_CTES = ", ".join(f"""books_{i} AS MATERIALIZED (
    SELECT isbn, avg(centred - shift) / 1.1 AS shift
    FROM residuals JOIN users_{i - 1} USING (user_id) GROUP BY isbn
),
users_{i} AS MATERIALIZED (
    SELECT user_id, avg(centred - shift) / 1.1 AS shift
    FROM residuals JOIN books_{i} USING (isbn) GROUP BY user_id
)""" for i in range(1, 11))

OFFSET_PREDICTIONS = f"""
WITH {HOLDOUT_CTES},
residuals AS MATERIALIZED (SELECT *, rating - avg(rating) OVER () AS centred FROM train),
users_0 AS (SELECT DISTINCT user_id, 0 AS shift FROM train),
{_BIAS_ITERATION_CTES}
SELECT user_id, isbn, rating,
       (SELECT avg(rating) FROM train) + coalesce(u.shift, 0) + coalesce(b.shift, 0) AS prediction
FROM test LEFT JOIN users_10 u USING (user_id) LEFT JOIN books_10 b USING (isbn)
WHERE EXISTS (SELECT * FROM train)
"""
