"""DuckDB reference queries for the census jobs that do not require a fitted model."""

from shelfwise.plans.ingest_sql import PARSED_CSV_CTES
from shelfwise.plans.inputs_sql import bucket, whole

LABELLED_PEOPLE_CTES = f"""people AS (
    SELECT person_id, age, education_years, gender, race, income,
           if({bucket("1", "person_id")} < 7000, 'train', 'test') AS split
    FROM census
    WHERE age NOTNULL AND education_years NOTNULL AND gender NOTNULL AND race NOTNULL
      AND income NOTNULL
),
labelled AS (
    SELECT *, (income IS DISTINCT FROM (
        SELECT income FROM people WHERE split = 'train'
        GROUP BY income ORDER BY count(*) DESC, income LIMIT 1
    ))::INT AS label
    FROM people
)"""

FEATURE_VECTORS = f"""
WITH {LABELLED_PEOPLE_CTES},
genders AS (
    SELECT gender, row_number() OVER (ORDER BY count(*) DESC, gender) AS place,
           count(*) OVER () AS n
    FROM people WHERE split = 'train' GROUP BY gender
),
races AS (
    SELECT race, row_number() OVER (ORDER BY count(*) DESC, race) AS place,
           count(*) OVER () AS n
    FROM people WHERE split = 'train' GROUP BY race
)
SELECT person_id, split, label,
       ([(slot = g.place)::INT FOR slot IN range(1, g.n)]
        || [(slot = r.place)::INT FOR slot IN range(1, r.n)]
        || [age, education_years])::DOUBLE[] AS features
FROM labelled JOIN genders g USING (gender) JOIN races r USING (race)
"""

AUC_PER_COLUMN = """
WITH labelled AS (
    SELECT *, income <> (
        SELECT income FROM census WHERE income IS NOT NULL
        GROUP BY income ORDER BY count(*) DESC, income LIMIT 1
    ) AS positive
    FROM census WHERE income IS NOT NULL
)
""" + " UNION ALL ".join(
    f"""SELECT '{column}' AS score_column, count(*) FILTER (positive) AS n_positive,
       count(*) FILTER (NOT positive) AS n_negative,
       (sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
    FROM (
        SELECT positive,
               rank() OVER (ORDER BY {column}) + (count(*) OVER (PARTITION BY {column}) - 1) / 2
                   AS mid_rank
        FROM labelled WHERE {column} IS NOT NULL
    )"""
    for column in (
        "age",
        "education_years",
        "capital_gain",
        "capital_loss",
        "hours_per_week",
    )
)

INDEXED_CSV_CENSUS = f"""
WITH {PARSED_CSV_CTES}, {LABELLED_PEOPLE_CTES},
numbers AS (
    SELECT name, value,
           (row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) - 1)::INT AS number
    FROM people UNPIVOT (value FOR name IN (gender, race, income))
    GROUP BY name, value
)
SELECT line_id, file_name, g.number AS gender_index, r.number AS race_index, i.number AS label,
       bool_and(g.number + r.number + i.number NOTNULL) OVER (PARTITION BY file_name)
           AS file_accepted
FROM well_formed
LEFT JOIN numbers g ON g.name = 'gender' AND g.value = f[9]
LEFT JOIN numbers r ON r.name = 'race' AND r.value = f[8]
LEFT JOIN numbers i ON i.name = 'income' AND i.value = f[14]
WHERE kind = 'census' AND {whole("f[1]", "INT")} NOTNULL AND {whole("f[4]", "INT")} NOTNULL
  AND f[8] || f[9] || f[14] NOTNULL
"""
