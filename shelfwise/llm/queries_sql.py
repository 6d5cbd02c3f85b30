"""DuckDB SQL for the purely rule-based parts of the corpus queries."""

_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

MATCHING_URL_RULES = f"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT page_id,
           coalesce({_ASCII_LOWER_SQL.format("regexp_extract(url, '://([^/?#]*)', 1)")}, '') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT p.*, fitting.*
FROM parts p LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict
    FROM rules r
    WHERE (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
    ORDER BY length(rule) DESC LIMIT 1
) fitting ON true
"""

LICENSE_PHRASES = rf"""
WITH phrases(label, phrase) AS (
    VALUES ('mit', 'under the mit license'), ('apache-2', 'apache license version 2'),
           ('cc-by-nc', 'cc by nc')
), texts AS MATERIALIZED (
    SELECT row_number() OVER () AS nth, doc_id,
           regexp_extract_all(
               {_ASCII_LOWER_SQL.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM documents
), runs AS (
    SELECT nth, place,
           concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w)
               AS run
    FROM (SELECT nth, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW w AS (PARTITION BY nth ORDER BY place)
), places AS (
    SELECT nth, place, label FROM runs JOIN phrases ON starts_with(run || ' ', phrase || ' ')
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (nth)
GROUP BY nth, doc_id, n_words
"""
