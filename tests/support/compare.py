"""Helpers for comparing results with DuckDB and with each other, ignoring row order."""

import math
from pathlib import Path

import duckdb

from almoner.catalog import load_reference_sql

# Map DuckDB type names to Spark's where they differ. DuckDB returns HUGEINT for integer sums.
_SPARK_TYPES = {
    "VARCHAR": ["string"],
    "INTEGER": ["int"],
    "HUGEINT": ["bigint"],
    "TIMESTAMP": ["timestamp_ntz"],
}


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection


def collect_rows(df):
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def _sort_rows(rows):
    return sorted(
        rows, key=lambda row: [(v is None, v) for v in row if not isinstance(v, float)]
    )


def _values_match(left, right):
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right


def assert_same_rows(actual, expected):
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df, job, data_dir):
    expected = connect_duckdb(data_dir).sql(load_reference_sql(job))
    assert result_df.columns == list(expected.columns)
    for (name, dtype), duckdb_type in zip(
        result_df.dtypes, map(str, expected.types), strict=True
    ):
        assert dtype in _SPARK_TYPES.get(
            duckdb_type, [duckdb_type.lower()]
        ), f"{name}: {dtype}, not {duckdb_type}"
    assert_same_rows(collect_rows(result_df), expected.fetchall())
