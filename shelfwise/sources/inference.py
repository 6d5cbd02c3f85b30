"""Infer column types of delimited files from a full scan rather than a sample."""

from collections.abc import Collection, Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    struct,
    when,
)

from shelfwise.functions.numbers import is_decimal
from shelfwise.sources.delimited import Field, Layout, accepted_rows, parse_lines
from shelfwise.sources.deliveries import file_headers, read_numbered_lines
from shelfwise.sources.layouts import CSV

# Ordered from narrowest to widest: each type covers the range of the preceding types.
TYPES = ("int", "bigint", "double", "string")

# Identifier columns stay strings even when all digits, to preserve leading zeros.
IDENTIFIER_COLUMNS = ("ISBN", "isbn")


def infer_column_types(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return ``position``, ``column_name``, ``inferred_type`` and ``n_values`` per header field.

    The inferred type is the narrowest that fits every non-empty value in the well-formed lines.
    Columns with no values default to ``string``.
    """
    return _infer_types(_parse_as_strings(lines, layout), layout, IDENTIFIER_COLUMNS)


def read_inferred(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines with inferred types, naming columns from the files' shared header."""
    headers = [
        header for (header,) in file_headers(lines).select("header").distinct().take(2)
    ]
    if len(headers) > 1:
        raise ValueError(f"the files have different headers, such as {sorted(headers)}")
    if not headers:
        return lines.select("line_id").limit(0)
    layout = Layout("any", CSV, headers[0], fields=())
    return with_inferred_types(
        _parse_as_strings(lines, layout), layout, IDENTIFIER_COLUMNS
    )


def read_any_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at a path, inferring the schema with ``read_inferred``."""
    return read_inferred(read_numbered_lines(spark, path))


def to_string_layout(layout: Layout) -> Layout:
    """Return a copy of the layout that reads every header field as a string."""
    fields = tuple(
        Field(f"field_{position}") for position in range(len(layout.header_names))
    )
    return replace(layout, fields=fields, extra_fields_allowed=False)


def with_inferred_types(
    raw_df: DataFrame, layout: Layout, string_columns: Collection[str]
) -> DataFrame:
    """Cast ``to_string_layout`` rows to inferred types and apply header names, keeping line IDs."""
    types = [
        row.inferred_type
        for row in _infer_types(raw_df, layout, string_columns).collect()
    ]
    fields = zip(to_string_layout(layout).columns, types, strict=True)
    *names, line_id = _deduplicate_names([*layout.header_names, "line_id"])
    return raw_df.select(
        "line_id", *(col(field).cast(dtype) for field, dtype in fields)
    ).toDF(line_id, *names)


def _parse_as_strings(lines: DataFrame, layout: Layout) -> DataFrame:
    return accepted_rows(
        parse_lines(lines, to_string_layout(layout)), to_string_layout(layout)
    )


def _infer_types(
    raw_df: DataFrame, layout: Layout, string_columns: Collection[str]
) -> DataFrame:
    column_stats = []
    for position, field_name in enumerate(to_string_layout(layout).columns):
        name = layout.header_names[position]
        widest_type = get(lit(list(TYPES)), F.max(_narrowest_type(col(field_name))))
        inferred_type = (
            lit("string")
            if name in string_columns
            else coalesce(widest_type, lit("string"))
        )
        column_stats.append(
            struct(
                lit(position).alias("position"),
                lit(name).alias("column_name"),
                inferred_type.alias("inferred_type"),
                count(field_name).alias("n_values"),
            )
        )
    return raw_df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def _deduplicate_names(names: Iterable[str]) -> list[str]:
    """Append underscores to duplicate names until all are unique, ignoring case."""
    seen = {}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())


def _narrowest_type(text: Column) -> Column:
    """Return the ``TYPES`` index of the narrowest type that fits the value, or null for null."""
    return (
        when(~is_decimal(text), TYPES.index("string"))
        .when(text.rlike("[.eE]"), TYPES.index("double"))
        .when(text.try_cast("int").isNotNull(), TYPES.index("int"))
        .when(text.try_cast("bigint").isNotNull(), TYPES.index("bigint"))
        .when(text.isNotNull(), TYPES.index("double"))
    )
