"""Column expressions for free text."""

from pyspark.sql import Column
from pyspark.sql.functions import get, split, trim


def split_location_parts(location: Column) -> Column:
    """Split a location on commas, keeping empty parts."""
    return split(location, ",")


def parse_location_fields(parts: Column) -> list[Column]:
    """Extract ``city``, ``state`` and ``country`` from the output of ``split_location_parts``.

    State and country are trimmed of spaces, but not other whitespace; the city is left unchanged.
    Missing parts are null and parts after the third are ignored.
    """
    return [
        get(parts, 0).alias("city"),
        trim(get(parts, 1)).alias("state"),
        trim(get(parts, 2)).alias("country"),
    ]


def starts_with_letter(text: Column) -> Column:
    """Check whether the first character is an ASCII letter."""
    return text.rlike(r"\A[A-Za-z]")


def is_non_empty(text: Column) -> Column:
    """Check whether the text is non-empty. Nulls propagate, so a filter drops them too."""
    return text != ""
