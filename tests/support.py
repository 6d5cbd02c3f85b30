"""Helpers for building input tables and comparing results."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice
from math import isclose, isnan, sqrt
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.sources.tables import SCHEMAS


def arrow_table(name: str, rows) -> pa.Table:
    """Convert tuples to an Arrow table using the schema of the named input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **rows_by_table) -> str:
    """Write all input tables to ``data_dir`` as Parquet; unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of ``run_sql`` as sorted tuples."""
    return _sorted_rows(run_sql(sql, data_dir))


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return _sorted_rows(df.toArrow())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, within float tolerance."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(_sorted_rows(actual), _sorted_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert row-by-row equality, within float tolerance."""
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def rmse(pairs) -> float:
    """Compute the root mean squared error of (actual, predicted) pairs."""
    squared_errors = [(actual - predicted) ** 2 for actual, predicted in pairs]
    return sqrt(sum(squared_errors) / len(squared_errors))


def reference_auc(scored_rows) -> float:
    """Return the fraction of correctly ranked positive-negative pairs in (label, score) rows."""
    negatives = sorted(score for label, score in scored_rows if label == 0)
    concordant_counts = [
        (bisect_left(negatives, score) + bisect_right(negatives, score)) / 2
        for label, score in scored_rows
        if label == 1
    ]
    return sum(concordant_counts) / (len(concordant_counts) * len(negatives))


def vectors_by_key(factors_df: DataFrame) -> dict:
    """Collect a model's user or item factors into a dictionary."""
    return {key: factors for key, _, factors in rows(factors_df)}


def brute_force_recommendations(
    users: dict, books: dict, interactions, k: int
) -> list[tuple]:
    """Score all pairs and return (user, rank, isbn, score) for each user's top-k unread books."""
    isbns = sorted(books)
    seen = set(interactions)
    recs = []
    book_vectors = np.array([books[isbn] for isbn in isbns])
    for user in sorted(users):
        scores = (book_vectors * users[user]).cumsum(axis=1)[:, -1]
        unread = (
            i
            for i in np.argsort(-scores, kind="stable")
            if (user, isbns[i]) not in seen
        )
        recs += [
            (user, rank, isbns[i], scores[i])
            for rank, i in enumerate(islice(unread, k), 1)
        ]
    return recs


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    # Sort by float columns last so rounding cannot reorder rows that differ in other columns.
    is_float = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    column_order = sorted(range(table.num_columns), key=is_float.__getitem__)

    def sort_key(row: tuple) -> list:
        return [(row[i] is not None, row[i]) for i in column_order]

    return sorted(
        zip(*(col.to_pylist() for col in table.columns), strict=True), key=sort_key
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return isclose(got, wanted, rel_tol=1e-9) or (isnan(got) and isnan(wanted))
    return got == wanted
