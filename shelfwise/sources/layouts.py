"""Input file layouts: CSV dialects, expected headers and field definitions."""

from dataclasses import replace

from shelfwise.sources.delimited import Dialect, Field, Layout

# Raw book site dump: Latin-1, semicolon-delimited, with \" and \\ escapes in quoted fields.
DUMP = Dialect(
    lines_table="dump_lines",
    separator=";",
    quoted_text=r'(?:[^"\\]++|\\.)*+',
    escape=r'\\(["\\])',
    null_texts=("", "NULL", "N/A"),
    charset="ISO-8859-1",
)

# Modelling job inputs: UTF-8, comma-delimited, with embedded quotes escaped by doubling.
CSV = Dialect(
    lines_table="csv_lines",
    separator=",",
    quoted_text=r'(?:[^"]++|"")*+',
    escape=r'"(")',
)

_BOOK_FIELDS = (
    Field("isbn"),
    Field("title"),
    Field("author"),
    Field("pub_year"),
    Field("publisher"),
    Field("url_s"),
    Field("url_m"),
    Field("url_l"),
)
_RATING_FIELDS = (Field("user_id", "bigint"), Field("isbn"), Field("rating", "int"))

DUMP_USERS = Layout(
    "users",
    DUMP,
    '"User-ID";"Location";"Age"',
    (Field("user_id", "bigint"), Field("location"), Field("age")),
)
DUMP_BOOKS = Layout(
    "books",
    DUMP,
    '"ISBN";"Book-Title";"Book-Author";"Year-Of-Publication";"Publisher";'
    '"Image-URL-S";"Image-URL-M";"Image-URL-L"',
    _BOOK_FIELDS,
)
DUMP_RATINGS = Layout("ratings", DUMP, '"User-ID";"ISBN";"Book-Rating"', _RATING_FIELDS)
DUMP_LAYOUTS = (DUMP_USERS, DUMP_BOOKS, DUMP_RATINGS)

CSV_USERS = Layout(
    "users",
    CSV,
    ",User-ID,Age,city,state,country",
    (
        None,
        Field("user_id", "bigint"),
        Field("age"),
        Field("city"),
        Field("state"),
        Field("country"),
    ),
    clean_columns=("user_id", "age", "city", "state", "country"),
)
CSV_BOOKS = Layout(
    "books",
    CSV,
    "ISBN,Book-Title,Book-Author,Year-Of-Publication,Publisher,Image-URL-S,Image-URL-M,Image-URL-L",
    _BOOK_FIELDS,
    clean_columns=tuple(field.name for field in _BOOK_FIELDS),
)
CSV_RATINGS = Layout(
    "ratings",
    CSV,
    "User-ID,ISBN,Book-Rating",
    _RATING_FIELDS,
    clean_columns=tuple(field.name for field in _RATING_FIELDS),
)
CSV_CENSUS = Layout(
    "census",
    CSV,
    "age,workclass,education,education_years,marital_status,Occupation,relationship,race,gender,"
    "capital_gain,capital_loss,hours_per_week,country,income",
    (
        Field("age", "int"),
        Field("workclass"),
        Field("education"),
        Field("education_years", "int"),
        Field("marital_status"),
        Field("occupation"),
        Field("relationship"),
        Field("race"),
        Field("gender"),
        Field("capital_gain", "int"),
        Field("capital_loss", "int"),
        Field("hours_per_week", "int"),
        Field("country"),
        Field("income"),
    ),
)
CSV_LAYOUTS = (CSV_USERS, CSV_BOOKS, CSV_RATINGS, CSV_CENSUS)

# The recommender requires keys and ratings, but ignores extra trailing fields.
RECOMMENDER_RATINGS = replace(
    CSV_RATINGS,
    fields=tuple(replace(field, required=True) for field in _RATING_FIELDS),
    extra_fields_allowed=True,
)
RECOMMENDER_CATALOGUE = replace(
    CSV_BOOKS,
    fields=(
        Field("isbn", required=True),
        Field("title"),
        Field("author"),
        Field("pub_year"),
        Field("publisher"),
        None,
        Field("url_m"),
    ),
    extra_fields_allowed=True,
)
