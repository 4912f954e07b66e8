"""Helpers for comparing Spark results with each other, with expected rows and with DuckDB."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(
        _to_hashable(row) for row in (df.select(*columns) if columns else df).collect()
    )


def values(df: DataFrame, column: str) -> Counter:
    """Collect the values of one column as a multiset."""
    return Counter(row[0] for row in df.select(column).collect())


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def _normalize_type(column_type: pa.DataType) -> str:
    if pa.types.is_list(column_type) or pa.types.is_large_list(column_type):
        return f"list of {_normalize_type(column_type.value_type)}"
    return (
        "timestamp"
        if pa.types.is_timestamp(column_type)
        else str(column_type).removeprefix("large_")
    )


def _split_exact_and_float_values(table: pa.Table) -> list[tuple[tuple, tuple]]:
    """Split each row into its exactly comparable values and its floating-point values."""
    float_columns = {
        field.name for field in table.schema if pa.types.is_floating(field.type)
    }
    return [
        (
            tuple(_to_hashable(row[name]) for name in row if name not in float_columns),
            tuple(row[name] for name in sorted(float_columns)),
        )
        for row in table.to_pylist()
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Rows with floats must be unique on their other columns."""
    actual_columns, expected_columns = (
        [(f.name, _normalize_type(f.type)) for f in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_columns == expected_columns
    ), f"columns {actual_columns}, expected {expected_columns}"
    actual_rows = _split_exact_and_float_values(actual)
    expected_rows = _split_exact_and_float_values(expected)
    actual_counts, expected_counts = (
        Counter(key for key, _ in split_rows)
        for split_rows in (actual_rows, expected_rows)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not (
        extra or missing
    ), f"{len(extra)} surplus rows {extra[:2]}, {len(missing)} lacking {missing[:2]}"
    expected_floats = dict(expected_rows)
    for key, floats in actual_rows:
        pairs = zip(floats, expected_floats[key])
        assert all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in pairs
        ), f"{key}: {floats}"


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the Spark result matches DuckDB's result for the SQL statement."""
    assert_same_table(result.toArrow(), run_sql(statement, data_dir))
