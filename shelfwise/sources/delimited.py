"""Strict, line-by-line parsing of delimited text.

Spark's CSV reader silently repairs malformed quoting and cannot report why a line is invalid. This
module validates each line with built-in string functions, so a malformed line never affects others.
"""

import csv
import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    decode,
    explode,
    get,
    is_valid_utf8,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    transform,
    when,
)

from shelfwise.functions.numbers import parse_integer

ACCEPTED = "accepted"
HEADER = "header"


@dataclass(frozen=True)
class Dialect:
    """Formatting rules for delimited files. Fields are either unquoted or double-quoted."""

    lines_table: str
    separator: str
    quoted_text: str
    """Regex for the contents of a quoted field."""
    escape: str
    """Regex for an escape sequence inside quotes; its only group captures the escaped character."""
    null_texts: tuple[str, ...] = ("",)
    charset: str | None = None
    """Encoding of lines supplied as bytes, or ``None`` if they are UTF-8 text."""


@dataclass(frozen=True)
class Field:
    """A named field of type ``string``, ``int`` or ``bigint``."""

    name: str
    data_type: str = "string"
    required: bool = False


@dataclass(frozen=True)
class Layout:
    """The schema of one kind of file. ``fields`` are positional, and ``None`` skips a field.

    ``clean_columns`` names the trailing fields in the cleaning job's output for this kind, if any.
    """

    kind: str
    dialect: Dialect
    header: str
    fields: tuple[Field | None, ...]
    extra_fields_allowed: bool = False
    clean_columns: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The names of the fields that are read."""
        return [field.name for field in self.fields if field]

    @cached_property
    def header_names(self) -> list[str]:
        """The header's column names, with ``_c<position>`` replacing empty or duplicate names."""
        names = next(csv.reader([self.header], delimiter=self.dialect.separator))
        lower_names = [name.lower() for name in names]
        return [
            f"_c{i}" if lower_names[i] in ("", *lower_names[:i]) else n
            for i, n in enumerate(names)
        ]

    def as_cleaned(self) -> "Layout":
        """Return the layout of the cleaning job's output for this kind of file."""
        n_dropped = len(self.header_names) - len(self.clean_columns)
        return replace(
            self, header=",".join(self.clean_columns), fields=self.fields[n_dropped:]
        )

    def only(self, *names: str) -> "Layout":
        """Return a copy of the layout that reads and validates only the named fields."""
        selected_fields = tuple(
            field if field and field.name in names else None for field in self.fields
        )
        return replace(self, fields=selected_fields)


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse the ``line`` column, adding a ``status`` and the layout's typed fields.

    The status is the first match among ``blank``, ``header`` (anywhere in the file),
    ``bad_encoding``, ``bad_quoting``, ``field_count``, ``bad_number``, ``missing_value`` (a
    required field is null) and ``accepted``. Field values are valid only for accepted lines.
    """
    dialect = layout.dialect
    fields = {position: field for position, field in enumerate(layout.fields) if field}
    # The explode blocks predicate pushdown, which would re-evaluate the split in later filters.
    tokenized = lines.withColumn(
        "_text", _decode_line(col("line"), dialect)
    ).withColumn("_values", explode(array(split_fields(col("_text"), dialect))))
    raw_values = {field: get("_values", position) for position, field in fields.items()}
    presence_flags = {
        field: ~text.isin(*dialect.null_texts) for field, text in raw_values.items()
    }
    typed = tokenized.withColumns(
        {
            field.name: when(presence_flags[field], _cast_field(text, field))
            for field, text in raw_values.items()
        }
    )
    return typed.select(
        *lines.columns,
        _parse_status(layout, presence_flags).alias("status"),
        *layout.columns,
    )


def accepted_rows(parsed: DataFrame, layout: Layout) -> DataFrame:
    """Return the ``line_id`` and fields of the lines that ``parse_lines`` accepted."""
    return parsed.filter(col("status") == ACCEPTED).select("line_id", *layout.columns)


def split_fields(text: Column, dialect: Dialect) -> Column:
    """Split a line into unquoted, unescaped fields. Return null if its quoting is malformed."""
    separator = re.escape(dialect.separator)
    terminated = concat(text, lit(dialect.separator))

    def build_field_pattern(quoted_pattern: str) -> str:
        return f'(?s)("{quoted_pattern}"|[^"{separator}]*+){separator}'

    def all_fields_match(pattern: str) -> Column:
        return terminated.rlike(rf"\A(?:{pattern})*+\z")

    def unquote(token: Column) -> Column:
        unescaped = regexp_replace(
            substring(token, 2, length(token) - 2), dialect.escape, "$1"
        )
        return when(token.startswith('"'), unescaped).otherwise(token)

    # Fast path: most lines have no quoted separators or escapes, and a plain split is much faster.
    is_plain = ~text.contains('"') | all_fields_match(
        build_field_pattern(rf'[^"\\{separator}]*+')
    )
    field_pattern = build_field_pattern(dialect.quoted_text)
    tokens = regexp_extract_all(terminated, lit(field_pattern), 1)
    return when(is_plain, split(F.replace(text, lit('"')), separator)).when(
        all_fields_match(field_pattern), transform(tokens, unquote)
    )


def _decode_line(line: Column, dialect: Dialect) -> Column:
    return decode(line.cast("binary"), dialect.charset) if dialect.charset else line


def _cast_field(text: Column, field: Field) -> Column:
    return text if field.data_type == "string" else parse_integer(text, field.data_type)


def _parse_status(layout: Layout, presence_flags: Mapping[Field, Column]) -> Column:
    text = col("_text")
    n_fields = array_size("_values")
    n_expected = len(layout.fields)
    has_bad_field_count = (
        n_fields < n_expected if layout.extra_fields_allowed else n_fields != n_expected
    )
    status = (
        when(text == "", "blank")
        .when(text == layout.header, HEADER)
        .when(~is_valid_utf8(text), "bad_encoding")
        .when(n_fields.isNull(), "bad_quoting")
        .when(has_bad_field_count, "field_count")
    )
    for field, is_present in presence_flags.items():
        if field.data_type != "string":
            status = status.when(is_present & col(field.name).isNull(), "bad_number")
    for field, is_present in presence_flags.items():
        if field.required:
            status = status.when(~is_present, "missing_value")
    return status.otherwise(ACCEPTED)
