"""Numeric expressions. The parsers return null for invalid input, regardless of ANSI mode.

Spark's casts alone are too lenient for validation: they ignore tabs and accept "NaN" or "34d".
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, length, regexp_replace, when

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
# Captures the first 14 or 15 significant digits as group 1, then matches extra fractional digits.
_EXCESS_DIGITS_PATTERN = r"\A(?=[^.]*+\.)([ +-]*+[0.]*+[0-9.]{15})[0-9]++(?!\.)"


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse optionally signed ASCII digits as ``data_type``; null if invalid or out of range."""
    return when(text.rlike(rf"\A{_INTEGER_PATTERN}\z"), text.try_cast(data_type))


def is_decimal(text: Column) -> Column:
    """Check whether the entire string is a number with optional sign, fraction and exponent."""
    return text.rlike(rf"\A{_DECIMAL_PATTERN}\z")


def parse_truncated_int(text: Column) -> Column:
    """Parse an optionally space-padded decimal, truncating toward zero; null on 32-bit overflow."""
    # Casting to double rounds, so first drop fractional digits that could carry into the integer.
    truncated = regexp_replace(text, _EXCESS_DIGITS_PATTERN, "$1").try_cast("double")
    value = when(length(text) > 15, truncated).otherwise(text.try_cast("double"))
    return when(text.rlike(rf"\A *+{_DECIMAL_PATTERN} *+\z"), value.try_cast("int"))


def numeric_array_literal(values: Iterable[float]) -> Column:
    """Build an array literal in a single JVM call; ``lit`` makes one call per element."""
    literals = (
        f"{value!r}D" if isinstance(value, float) else f"{value}L" for value in values
    )
    return expr(f"array({', '.join(literals)})")
