"""DuckDB reference query for the stored recommendations after the entire feed is processed."""

from shelfwise.plans.inputs_sql import EXPLICIT_RATINGS_CTE, VALID_EVENTS_CTE
from shelfwise.plans.recommendations_sql import TOP_FIVE_UNREAD

REFRESHED_RECOMMENDATIONS = f"""
WITH {EXPLICIT_RATINGS_CTE}, {VALID_EVENTS_CTE},
new_reads AS (SELECT user_id, isbn FROM valid_events WHERE rating <> 0),
reads AS (
    SELECT user_id, isbn FROM usable SEMI JOIN new_reads USING (user_id)
    UNION ALL
    SELECT user_id, isbn FROM new_reads
),
{TOP_FIVE_UNREAD}
"""
