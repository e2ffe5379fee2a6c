"""Helpers for order-insensitive row comparison with a floating-point tolerance."""

import math
from pathlib import Path

import duckdb

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def run_sql(query, data_dir):
    """Run a DuckDB query with each Parquet file in ``data_dir`` registered as a view; return its dtypes and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(query)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        math.inf if math.isnan(value) else round(value, 7)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11) or repr(
            actual
        ) == repr(expected)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that both collections contain the same rows, ignoring order."""
    actual, expected = [
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, query, data_dir):
    """Assert that the DataFrame is non-empty and has the same columns, types and rows as the DuckDB query result."""
    expected_dtypes, expected = run_sql(query, data_dir)
    assert df.dtypes == expected_dtypes
    assert expected
    assert_same_rows(df.collect(), expected)
