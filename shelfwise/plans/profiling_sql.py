"""DuckDB reference queries for the exact profiling jobs."""

from shelfwise.plans.inputs_sql import LOCATION_COLUMNS, EXPLICIT_RATINGS_CTE
from shelfwise.sources.tables import SCHEMAS

MISSING_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
       count(*) - count({column}) AS n_null, count(*) FILTER ({column}::VARCHAR = '') AS n_empty
    FROM {table}"""
    for table in ("users", "books", "ratings", "census")
    for column, _ in map(str.split, SCHEMAS[table].split(","))
)

NAN_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
       count(*) FILTER (isnan({column}::DOUBLE)) AS n_nan, count(*) - count({column}) AS n_null,
       count(*) FILTER (NOT isnan({column}::DOUBLE)) AS n_other
    FROM {table}"""
    for table, column in (
        ("ratings", "user_id"),
        ("ratings", "rating"),
        ("rating_feed", "event_id"),
        ("rating_feed", "user_id"),
        ("rating_feed", "rating"),
    )
)

DISTINCT_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
       count(DISTINCT [{column}]) AS n_distinct
    FROM {table} WHERE {predicate}"""
    for table, column, predicate in (
        ("users", "user_id", "location IS NOT NULL AND age IS NOT NULL"),
        ("books", "isbn", "publisher IS NOT NULL"),
        ("ratings", "user_id", "rating IS DISTINCT FROM 0"),
        ("ratings", "isbn", "rating IS DISTINCT FROM 0"),
    )
)

ORPHAN_KEYS = """
SELECT 'user' AS side, user_id::VARCHAR AS entity, count(*) AS n_ratings
FROM ratings ANTI JOIN users USING (user_id) WHERE user_id IS NOT NULL GROUP BY user_id
UNION ALL
SELECT 'book', isbn, count(*)
FROM ratings ANTI JOIN books USING (isbn) WHERE isbn IS NOT NULL GROUP BY isbn
"""

LOCATION_DEFECTS = f"""
SELECT count(*) AS n_users,
       count(*) FILTER (location IS NULL) AS n_null,
       count(*) FILTER (len(string_split(location, ',')) < 3) AS n_too_few,
       count(*) FILTER (len(string_split(location, ',')) > 3) AS n_too_many,
       count(*) FILTER (city = '') AS n_empty_city,
       count(*) FILTER (state = '') AS n_empty_state,
       count(*) FILTER (country = '') AS n_empty_country,
       count(*) FILTER (regexp_matches(city, '^[^A-Za-z]')) AS n_odd_city
FROM (SELECT location, {LOCATION_COLUMNS} FROM users)
"""

USER_ACTIVITY = """
SELECT user_id, count(*) AS n_rows, count(isbn) FILTER (rating <> 0) AS n_ratings,
       count(DISTINCT isbn) FILTER (rating <> 0) AS n_books
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
"""

MOST_ACTIVE_USERS = f"""
WITH {EXPLICIT_RATINGS_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS rank, user_id,
       count(*) AS n_ratings
FROM usable GROUP BY user_id QUALIFY rank <= 5
"""

RATING_SHARES = """
SELECT rating, count(*) AS n_ratings, count(*) / (SELECT count(rating) FROM ratings) AS share,
       (SELECT quantile_cont(rating::DOUBLE, 0.25) FROM ratings) AS q1,
       (SELECT quantile_cont(rating::DOUBLE, 0.5) FROM ratings) AS median,
       (SELECT quantile_cont(rating::DOUBLE, 0.75) FROM ratings) AS q3
FROM ratings WHERE rating IS NOT NULL GROUP BY rating
"""

RATING_DENSITY = """
WITH spread AS (
    SELECT stddev_samp(rating) * pow(count(rating), -0.2) AS h, min(rating) - 2 * h AS low,
           max(rating) + 2 * h AS high, list(rating) AS all_ratings
    FROM ratings WHERE rating IS NOT NULL HAVING count(DISTINCT rating) > 1
),
grid AS (SELECT *, unnest(range(100))::INT AS point FROM spread),
placed AS (SELECT *, low + point * (high - low) / 99 AS x FROM grid),
smoothed AS (
    SELECT point, x,
           list_avg([exp(-pow((x - r) / h, 2) / 2) FOR r IN all_ratings]) / h / sqrt(2 * pi()) AS d
    FROM placed
)
SELECT point, x, if(d < 1e-300, 0, d) AS density FROM smoothed
"""

FIRST_AND_LAST_RATINGS = """
WITH edges AS (
    (SELECT 'head' AS edge, * FROM ratings ORDER BY ALL ASC NULLS LAST LIMIT 5)
    UNION ALL
    (SELECT 'tail' AS edge, * FROM ratings ORDER BY ALL DESC NULLS FIRST LIMIT 5)
)
SELECT edge, row_number() OVER (PARTITION BY edge ORDER BY user_id, isbn, rating)::INT AS position,
       user_id, isbn, rating
FROM edges
"""
