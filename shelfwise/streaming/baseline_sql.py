"""DuckDB reference queries for the baseline streams' output after all input is processed."""

from shelfwise.plans.inputs_sql import EXPLICIT_RATINGS_CTE, VALID_EVENTS_CTE

UPDATED_BOOK_MEANS = f"""
WITH {EXPLICIT_RATINGS_CTE}, {VALID_EVENTS_CTE},
counted AS (
    SELECT isbn, rating, NULL AS event_id FROM usable
    UNION ALL
    SELECT isbn, rating, event_id FROM valid_events WHERE rating <> 0
)
SELECT isbn, count(*) AS n_ratings, count(event_id) AS n_new, avg(rating) AS mean_rating
FROM counted GROUP BY isbn
"""

DAILY_ERROR = f"""
WITH {EXPLICIT_RATINGS_CTE}, {VALID_EVENTS_CTE},
means AS (SELECT isbn, avg(rating) AS prediction FROM usable GROUP BY isbn)
SELECT make_timestamp(epoch_us(rated_at))::DATE AS day, count(*) AS n_events,
       count(prediction) AS n_scored, sqrt(avg(pow(rating - prediction, 2))) AS rmse
FROM valid_events LEFT JOIN means USING (isbn) WHERE rating <> 0 GROUP BY day
"""
