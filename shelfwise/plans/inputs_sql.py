"""CTEs and expressions shared by the DuckDB reference queries."""

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def bucket(salt: str, *keys: str) -> str:
    """Return SQL that hashes the salt and keys to a row's split bucket."""
    return f"(('0x' || md5(concat_ws(':', '{salt}', {', '.join(keys)}))[:8])::BIGINT % 10000)::INT"


def item_id(isbn: str) -> str:
    """Return SQL that hashes an ISBN to an integer item ID."""
    return f"(('0x' || md5({isbn})[:15])::BIGINT % 100000000)::INT"


def whole(expr: str, sql_type: str) -> str:
    """Return SQL that parses a string as an integer, yielding null if invalid."""
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS {sql_type}), NULL)"


def numeric(expr: str) -> str:
    """Return SQL that parses a decimal and truncates it toward zero, yielding null if invalid."""
    without_fraction = rf"regexp_replace({expr}, '\.[0-9]* *$', '.0')"
    value = f"try_cast(trunc(try_cast({without_fraction} AS DOUBLE)) AS INT)"
    return f"if(regexp_full_match({expr}, ' *{DECIMAL_PATTERN} *'), {value}, NULL)"


LOCATION_COLUMNS = """
    string_split(location, ',')[1] AS city,
    trim(string_split(location, ',')[2], ' ') AS state,
    trim(string_split(location, ',')[3], ' ') AS country"""

IS_USA_LOCATION = "country = 'usa' AND regexp_matches(city, '^[A-Za-z]')"

EXPLICIT_RATINGS_CTE = """usable AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND rating <> 0
)"""

HOLDOUT_CTES = f"""{EXPLICIT_RATINGS_CTE},
train AS (SELECT * FROM usable WHERE {bucket("1", "user_id", "isbn")} >= 2000),
test AS (SELECT * FROM usable WHERE {bucket("1", "user_id", "isbn")} < 2000)"""

VALID_EVENTS_CTE = """valid_events AS (
    SELECT DISTINCT event_id, user_id, isbn, rating::INT AS rating, rated_at
    FROM rating_feed
    WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND rated_at IS NOT NULL
      AND rating IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10)
)"""

LATEST_EVENTS_CTES = f"""{VALID_EVENTS_CTE},
latest_events AS (
    SELECT * FROM valid_events
    QUALIFY row_number() OVER (PARTITION BY user_id, isbn ORDER BY rated_at DESC, event_id DESC) = 1
)"""
