"""DuckDB reference queries for the ingestion jobs."""

from shelfwise.plans.inputs_sql import (
    DECIMAL_PATTERN,
    IS_USA_LOCATION,
    LOCATION_COLUMNS,
    item_id,
    numeric,
    whole,
)
from shelfwise.sources.delimited import Layout
from shelfwise.sources.layouts import CSV_LAYOUTS, DUMP_LAYOUTS

_DUMP_FIELD = r'("(?:[^"\\]|\\.)*"|[^;"]*)'
_CSV_FIELD = r'("(?:[^"]|"")*"|[^,"]*)'


def _header_values_sql(layouts: tuple[Layout, ...]) -> str:
    rows = ", ".join(f"('{layout.kind}', '{layout.header}')" for layout in layouts)
    return f"(VALUES {rows}) AS headers(kind, header)"


PARSED_DUMP_CTES = rf"""dump_text AS (
    SELECT line_id, kind, file_name, header,
           coalesce(array_to_string(
               [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(line), '..')], ''
           ), '') AS text
    FROM dump_lines JOIN {_header_values_sql(DUMP_LAYOUTS)} USING (kind)
),
dump_fields AS (
    SELECT *, [
        if(value IN ('', 'NULL', 'N/A'), NULL, value)
        FOR value IN [
            if(token[1] = '"', regexp_replace(token[2:-2], '\\(["\\])', '\1', 'g'), token)
            FOR token IN regexp_extract_all(text || ';', '(?s){_DUMP_FIELD};', 1)
        ]
    ] AS f
    FROM dump_text
),
dump AS (
    SELECT *, CASE
        WHEN text = '' THEN 'blank'
        WHEN text = header THEN 'header'
        WHEN NOT regexp_full_match(text || ';', '(?s)({_DUMP_FIELD};)+') THEN 'bad_quoting'
        WHEN len(f) <> len(string_split(header, ';')) THEN 'field_count'
        WHEN kind <> 'books' AND f[1] NOTNULL AND {whole("f[1]", "BIGINT")} ISNULL THEN 'bad_number'
        WHEN kind = 'ratings' AND f[3] NOTNULL AND {whole("f[3]", "INT")} ISNULL THEN 'bad_number'
        ELSE 'accepted' END AS status
    FROM dump_fields
),
dump_users AS (
    SELECT line_id, {whole("f[1]", "BIGINT")} AS user_id, f[2] AS location, f[3] AS age
    FROM dump WHERE kind = 'users' AND status = 'accepted'
),
dump_books AS (
    SELECT line_id, f[1] AS isbn, f[2] AS title, f[3] AS author, f[4] AS pub_year,
           f[5] AS publisher, f[6] AS url_s, f[7] AS url_m, f[8] AS url_l
    FROM dump WHERE kind = 'books' AND status = 'accepted'
),
dump_ratings AS (
    SELECT line_id, {whole("f[1]", "BIGINT")} AS user_id, f[2] AS isbn,
           {whole("f[3]", "INT")} AS rating
    FROM dump WHERE kind = 'ratings' AND status = 'accepted'
)"""

_CSV_FIELDS = f"""[
    nullif(if(token[1] = '"', replace(token[2:-2], '""', '"'), token), '')
    FOR token IN regexp_extract_all(line || ',', '{_CSV_FIELD},', 1)
]"""
_HAS_VALID_QUOTING = f"regexp_full_match(line || ',', '({_CSV_FIELD},)+')"
_INFERRED_TYPE = f"""CASE
    WHEN name = 'ISBN' OR count(value) = 0 THEN 'string'
    WHEN count({whole("value", "INT")}) = count(value) THEN 'int'
    WHEN count({whole("value", "BIGINT")}) = count(value) THEN 'bigint'
    WHEN bool_and(regexp_full_match(value, '{DECIMAL_PATTERN}')) THEN 'double'
    ELSE 'string' END"""

PARSED_CSV_CTES = f"""quoted_well AS (
    SELECT line_id, kind, file_name, string_split(header, ',') AS names, {_CSV_FIELDS} AS f
    FROM csv_lines JOIN {_header_values_sql(CSV_LAYOUTS)} USING (kind)
    WHERE line <> header AND {_HAS_VALID_QUOTING}
),
well_formed AS (SELECT * FROM quoted_well WHERE len(f) = len(names))"""

DUMP_USERS = f"WITH {PARSED_DUMP_CTES} SELECT * FROM dump_users"

DUMP_BOOKS = f"WITH {PARSED_DUMP_CTES} SELECT * FROM dump_books"

DUMP_RATINGS = f"WITH {PARSED_DUMP_CTES} SELECT * FROM dump_ratings"

DUMP_LINES_BY_STATUS = f"""
WITH {PARSED_DUMP_CTES}
SELECT kind, file_name, status, count(*) AS n_lines, min(line_id) AS first_line_id
FROM dump GROUP BY ALL
"""

CSV_RATINGS = f"""
WITH {PARSED_CSV_CTES}
SELECT line_id, {whole("f[1]", "BIGINT")} AS user_id, f[2] AS isbn, {item_id("f[2]")} AS item_id,
       {whole("f[3]", "INT")} AS rating
FROM quoted_well
WHERE kind = 'ratings' AND user_id IS NOT NULL AND isbn IS NOT NULL AND rating IS NOT NULL
"""

CSV_CATALOGUE = f"""
WITH {PARSED_CSV_CTES}
SELECT line_id, {item_id("f[1]")} AS item_id, f[1] AS isbn, f[2] AS title, f[3] AS author,
       f[4] AS pub_year, f[5] AS publisher, f[7] AS url_m
FROM quoted_well WHERE kind = 'books' AND len(f) >= 7 AND f[1] IS NOT NULL
"""

CSV_CENSUS = f"""
WITH {PARSED_CSV_CTES}
SELECT line_id, {whole("f[1]", "INT")} AS age, f[2] AS workclass, f[3] AS education,
       {whole("f[4]", "INT")} AS education_years, f[5] AS marital_status, f[6] AS occupation,
       f[7] AS relationship, f[8] AS race, f[9] AS gender,
       {whole("f[10]", "INT")} AS capital_gain, {whole("f[11]", "INT")} AS capital_loss,
       {whole("f[12]", "INT")} AS hours_per_week, f[13] AS country, f[14] AS income
FROM well_formed
WHERE kind = 'census'
  AND list_count([age, education_years, capital_gain, capital_loss, hours_per_week])
      = list_count([f[1], f[4], f[10], f[11], f[12]])
"""

CSV_COLUMN_TYPES = f"""
WITH {PARSED_CSV_CTES},
header_fields AS (
    SELECT kind, unnest(string_split(header, ',')) AS name,
           generate_subscripts(string_split(header, ','), 1) AS place
    FROM {_header_values_sql(CSV_LAYOUTS)}
),
cells AS (SELECT kind, unnest(f) AS value, generate_subscripts(f, 1) AS place FROM well_formed)
SELECT kind, (place - 1)::INT AS position, if(name = '', '_c0', name) AS column_name,
       {_INFERRED_TYPE} AS inferred_type,
       count(value) AS n_values
FROM header_fields LEFT JOIN cells USING (kind, place)
GROUP BY kind, place, name
"""

CSV_COMPLETE_CASES = f"""
WITH {PARSED_CSV_CTES},
joined AS (
    SELECT {whole("r.f[1]", "BIGINT")} AS user_id, r.f[2] AS isbn,
           {whole("r.f[3]", "INT")} AS rating, b.f[3] AS author, b.f[2] AS title,
           b.f[5] AS publisher, u.f[4] AS city, u.f[5] AS state, u.f[6] AS country,
           {numeric("b.f[4]")} AS year, {numeric("u.f[3]")} AS age
    FROM well_formed r
    JOIN well_formed b ON b.kind = 'books' AND b.f[1] = r.f[2]
    JOIN well_formed u
      ON u.kind = 'users' AND {whole("u.f[2]", "BIGINT")} = {whole("r.f[1]", "BIGINT")}
    WHERE r.kind = 'ratings'
)
SELECT * FROM joined WHERE COLUMNS(*) IS NOT NULL
"""

DUMP_COMPLETE_CASES = f"""
WITH {PARSED_DUMP_CTES},
joined AS (
    SELECT user_id, isbn, rating, author, title, publisher, {LOCATION_COLUMNS},
           {numeric("pub_year")} AS year, {numeric("dump_users.age")} AS age
    FROM dump_ratings JOIN dump_users USING (user_id) JOIN dump_books USING (isbn)
)
SELECT * FROM joined WHERE COLUMNS(*) IS NOT NULL AND rating <> 0 AND state <> '' AND {IS_USA_LOCATION}
"""

CSV_TYPED_VALUES = f"""
WITH lines AS (
    SELECT line_id, line, {_CSV_FIELDS} AS f, {_HAS_VALID_QUOTING} AS is_quoted_well,
           first_value(line) OVER (PARTITION BY file_name ORDER BY line_id) AS header
    FROM csv_lines WHERE line <> ''
),
headers AS (
    SELECT DISTINCT header, [
        if(list_position([lower(name) FOR name IN f], lower(f[i + 1])) > i AND f[i + 1] NOTNULL,
           f[i + 1], '_c' || i)
        FOR i IN range(len(f))
    ] AS names
    FROM lines WHERE line = header AND is_quoted_well
),
cells AS (
    SELECT line_id, header, generate_subscripts(f, 1) AS place, unnest(names) AS name,
           unnest(f) AS value
    FROM lines JOIN headers USING (header)
    WHERE line <> header AND is_quoted_well AND len(f) = len(names)
),
types AS (
    SELECT header, place, {_INFERRED_TYPE} AS column_type FROM cells GROUP BY header, place, name
)
SELECT line_id, (place - 1)::INT AS position, name AS column_name, column_type,
       try_cast(if(column_type IN ('int', 'bigint'), value, NULL) AS BIGINT) AS whole_value,
       try_cast(if(column_type = 'double', value, NULL) AS DOUBLE) AS double_value,
       if(column_type = 'string', value, NULL) AS text_value
FROM cells JOIN types USING (header, place)
WHERE value IS NOT NULL
"""

ALL_BOOKS = "SELECT * FROM books"
