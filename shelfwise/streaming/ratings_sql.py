"""DuckDB reference queries for the rating streams' output after all input is processed."""

from shelfwise.plans.cleaning_sql import build_cleaning_ctes
from shelfwise.plans.inputs_sql import LATEST_EVENTS_CTES

EVENTS_WITH_STATUS = """
WITH checked AS (
    SELECT DISTINCT *, CASE
        WHEN user_id IS NULL OR isbn IS NULL THEN 'missing_key'
        WHEN rated_at IS NULL THEN 'missing_time'
        WHEN rating IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10) THEN 'accepted'
        ELSE 'bad_rating' END AS status
    FROM rating_feed
)
SELECT event_id, status, user_id, isbn, if(status = 'accepted', rating, NULL)::INT AS rating,
       rated_at
FROM checked
"""

LATEST_RATINGS = f"""
WITH {LATEST_EVENTS_CTES} SELECT user_id, isbn, rating, rated_at, event_id FROM latest_events
"""

ENRICHED_CLEAN_RATINGS = f"""
WITH {build_cleaning_ctes()}
SELECT user_id, isbn, rating, city, state, title
FROM kept_ratings JOIN kept_users USING (user_id) JOIN kept_books USING (isbn)
"""
