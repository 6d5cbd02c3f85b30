"""DuckDB SQL for the input tables and feature encodings of the rating regression models."""

from shelfwise.plans.inputs_sql import (
    IS_USA_LOCATION,
    LOCATION_COLUMNS,
    bucket,
    numeric,
)

_MODELLING_CTES = f"""readers AS (SELECT user_id, {LOCATION_COLUMNS}, {numeric("age")} AS age FROM users),
cases AS (
    SELECT user_id, isbn, rating, author, title, publisher, city, state, country,
           {numeric("pub_year")} AS year, age
    FROM ratings JOIN readers USING (user_id) JOIN books USING (isbn)
    WHERE rating <> 0 AND {IS_USA_LOCATION} AND year IS NOT NULL AND age IS NOT NULL
      AND state <> '' AND title <> '' AND author <> '' AND publisher <> ''
),
split_cases AS MATERIALIZED (
    SELECT *, row_number() OVER () AS case_id,
           if({bucket("1", "user_id", "isbn")} < 2000, 'test', 'train') AS split
    FROM cases
),
cells AS (
    SELECT case_id, split, feature, category
    FROM split_cases UNPIVOT (category FOR feature IN (author, title, publisher, city, state))
),
vocabulary AS (
    SELECT feature, category, count(*) AS n_rows,
           (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INT
               AS category_index
    FROM cells WHERE split = 'train' GROUP BY feature, category
)"""

_FEATURES = "['author', 'title', 'publisher', 'city', 'state']"

MODELLING_TABLE = f"WITH {_MODELLING_CTES} SELECT * FROM cases"

CATEGORY_INDEXES = f"WITH {_MODELLING_CTES} SELECT * FROM vocabulary"

RATING_LABELS = f"""
WITH {_MODELLING_CTES},
counts AS (
    SELECT rating, count(*) FILTER (split = 'train') AS n_train,
           count(*) FILTER (split = 'test') AS n_test
    FROM split_cases GROUP BY rating
)
SELECT rating,
       if(n_train > 0, row_number() OVER (ORDER BY n_train DESC, rating::VARCHAR) - 1, NULL)::INT
           AS label,
       n_train, n_test
FROM counts
"""

SPARSE_VECTORS = f"""
WITH {_MODELLING_CTES},
slots AS (
    SELECT feature, category,
           row_number() OVER (ORDER BY list_position({_FEATURES}, feature), category_index) - 1
               AS slot
    FROM (
        SELECT * FROM vocabulary
        QUALIFY category_index < max(category_index) OVER (PARTITION BY feature)
    )
),
ones AS (
    SELECT case_id, coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot,
           (SELECT count(*) FROM slots) AS n_slots
    FROM cells JOIN vocabulary USING (feature, category) LEFT JOIN slots USING (feature, category)
    GROUP BY case_id HAVING count(*) = 5
)
SELECT user_id, isbn, rating, split, (n_slots + 2)::INT AS size,
       (hot || if(year = 0, [], [n_slots]) || if(age = 0, [], [n_slots + 1]))::INT[] AS slots,
       ([1 FOR slot IN hot] || [value FOR value IN [year, age] IF value <> 0])::DOUBLE[]
           AS slot_values
FROM split_cases JOIN ones USING (case_id)
"""

UNSEEN_CATEGORIES = f"""
WITH {_MODELLING_CTES},
unseen AS (SELECT * FROM cells ANTI JOIN vocabulary USING (feature, category))
SELECT name AS feature,
       (SELECT count(*) FROM vocabulary v WHERE name IN (v.feature, 'any')) AS n_categories,
       (SELECT count(*) FROM split_cases WHERE split = 'test') AS n_test,
       (SELECT count(DISTINCT case_id) FROM unseen u WHERE name IN (u.feature, 'any')) AS n_unseen
FROM unnest({_FEATURES} || ['any']) AS names(name)
"""
