"""DuckDB SQL for the current ratings table after merging feed events."""

from shelfwise.plans.inputs_sql import LATEST_EVENTS_CTES, EXPLICIT_RATINGS_CTE

CURRENT_RATINGS = f"""
WITH {EXPLICIT_RATINGS_CTE}, {LATEST_EVENTS_CTES}
SELECT user_id, isbn, rating, event_id FROM latest_events WHERE rating <> 0
UNION ALL
SELECT user_id, isbn, max(rating), NULL
FROM usable ANTI JOIN latest_events USING (user_id, isbn) GROUP BY user_id, isbn
"""
