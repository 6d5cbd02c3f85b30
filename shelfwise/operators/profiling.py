"""Exact data profiling: missing values, distinct counts, data quality checks and distributions."""

from collections.abc import Mapping
from fractions import Fraction
from math import ceil, floor, pi, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    inline,
    isnan,
    lit,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from shelfwise.functions.text import (
    is_non_empty,
    parse_location_fields,
    split_location_parts,
    starts_with_letter,
)
from shelfwise.operators.ordering import with_running_total
from shelfwise.session import create_local_df

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Densities below this are reported as 0 because doubles lose precision near underflow.
_MIN_DENSITY = 1e-300


def compute_named_aggregates(
    table: DataFrame, label_col: str, aggregates: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute sets of aggregates in one scan, returning one row per set, named in ``label_col``."""
    structs = [
        struct(
            lit(name).alias(label_col),
            *(expr.alias(key) for key, expr in exprs.items()),
        )
        for name, exprs in aggregates.items()
    ]
    return table.agg(array(*structs).alias("rows")).select(inline("rows"))


def missing_counts(table: DataFrame) -> DataFrame:
    """Count rows, nulls and empty strings for each column."""
    aggregates = {}
    for field in table.schema:
        column = table[field.name]
        is_empty = (
            column == "" if isinstance(field.dataType, StringType) else lit(False)
        )
        aggregates[field.name] = {
            "n_rows": count("*"),
            "n_null": count_if(column.isNull()),
            "n_empty": count_if(is_empty),
        }
    return compute_named_aggregates(table, "column_name", aggregates)


def nan_counts(table: DataFrame) -> DataFrame:
    """Count NaN, null and other values for each numeric column."""
    aggregates = {}
    for field in table.schema:
        if isinstance(field.dataType, NumericType):
            column = table[field.name]
            is_float = isinstance(field.dataType, FloatType | DoubleType)
            n_nan = count_if(isnan(column) if is_float else lit(False))
            aggregates[field.name] = {
                "n_nan": n_nan,
                "n_null": count_if(column.isNull()),
                "n_other": count(column) - n_nan,
            }
    return compute_named_aggregates(table, "column_name", aggregates)


def distinct_counts(table: DataFrame) -> DataFrame:
    """Count rows and distinct values for each column, treating null as one distinct value."""
    aggregates = {}
    for name in table.columns:
        has_null = (count(name) < count("*")).cast("int")
        aggregates[name] = {
            "n_rows": count("*"),
            "n_distinct": count_distinct(name) + has_null,
        }
    return compute_named_aggregates(table, "column_name", aggregates)


def find_orphan_keys(ratings: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return non-null keys in ``ratings`` that are missing from ``table``, with ``n_ratings``."""
    counts = ratings.dropna(subset=key).groupBy(key).agg(count("*").alias("n_ratings"))
    return counts.join(table.select(key), key, "left_anti")


def count_location_defects(users: DataFrame) -> DataFrame:
    """Return one row of user counts by type of location defect. A user may have several defects."""
    location = col("location")
    n_parts = array_size(split_location_parts(location))
    locations = users.select(
        n_parts.alias("n_pieces"),
        *parse_location_fields(split_location_parts(location)),
    )
    city = col("city")
    return locations.agg(
        count("*").alias("n_users"),
        count_if(col("n_pieces").isNull()).alias("n_null"),
        count_if(col("n_pieces") < 3).alias("n_too_few"),
        count_if(col("n_pieces") > 3).alias("n_too_many"),
        count_if(city == "").alias("n_empty_city"),
        count_if(col("state") == "").alias("n_empty_state"),
        count_if(col("country") == "").alias("n_empty_country"),
        count_if(is_non_empty(city) & ~starts_with_letter(city)).alias("n_odd_city"),
    )


def value_counts(table: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-null value of a column with its ``count``."""
    return table.dropna(subset=column).groupBy(column).count()


def value_distribution(table: DataFrame, column: str) -> DataFrame:
    """Return each value's ``count`` and ``share``, with exact interpolated quartiles on every row.

    Quartiles are derived from the cumulative counts, so the input rows are never sorted.
    """
    counts = with_running_total(
        value_counts(table, column), [column], "count", "n_below"
    )
    n = counts.agg(F.sum("count")).first()[0] or 0

    def value_at(position: int) -> Column:
        return F.max(when(col("n_below") <= position, col(column).cast("double")))

    def quantile(p: float) -> Column:
        position = Fraction(p) * (n - 1)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * float(position % 1)

    quartiles = counts.agg(
        *(quantile(p).alias(name) for name, p in QUARTILES.items())
    ).first()
    return counts.select(
        column,
        "count",
        try_divide("count", lit(n)).alias("share"),
        *(lit(quartiles[name]).cast("double").alias(name) for name in QUARTILES),
    )


def kernel_density(table: DataFrame, column: str, n_points: int = 100) -> DataFrame:
    """Compute a Gaussian KDE on a uniform grid, returning ``point``, ``x`` and ``density``.

    The bandwidth follows Scott's rule and the grid extends two bandwidths beyond the min and max.
    The result is empty if the column has fewer than two distinct values.
    """
    non_null = table.dropna(subset=column)
    n, stddev, min_value, max_value = non_null.agg(
        count("*"), stddev_samp(column), F.min(column), F.max(column)
    ).first()
    if min_value == max_value:
        return create_local_df(
            table.sparkSession, [], "point int, x double, density double"
        )
    bandwidth = stddev * n**-0.2
    start = min_value - 2 * bandwidth
    end = max_value + 2 * bandwidth
    x = start + col("point") * ((end - start) / (n_points - 1))
    z = (x - col(column)) / bandwidth
    kernel_sum = F.sum(col("count") * exp(-z * z / 2))
    density = kernel_sum / (n * bandwidth * sqrt(2 * pi))
    return (
        value_counts(non_null, column)
        .withColumn("point", explode(sequence(lit(0), lit(n_points - 1))))
        .groupBy("point")
        .agg(when(density >= _MIN_DENSITY, density).otherwise(0.0).alias("density"))
        .select("point", x.alias("x"), "density")
    )
