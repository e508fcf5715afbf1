"""Helpers to build test tables from partial rows and collect results as Python values."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StringType, TimestampNTZType

from almoner import Tables
from almoner.schema import ALL_TABLES

DEFAULT_RECEIVED_AT = dt.datetime(2025, 2, 1, 12, 0)


def _resolve_field_value(field, row, row_number, is_key):
    if field.name not in row:
        if is_key:
            return row_number
        if not field.required:
            return None
        return {StringType(): "x", TimestampNTZType(): DEFAULT_RECEIVED_AT}.get(
            field.dtype, 1
        )
    value = row[field.name]
    if value is not None and isinstance(field.dtype, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and field.dtype == TimestampNTZType():
        return dt.datetime.fromisoformat(value)
    return value


def make_arrow_table(table_name, rows):
    """Build an Arrow table from partial rows, filling omitted columns with defaults.

    The primary key defaults to the 1-based row number, and required foreign keys default to 1.
    """
    table = ALL_TABLES[table_name]
    assert all(
        set(row) <= set(table.columns) for row in rows
    ), f"unknown column for {table_name}"
    filled_rows = [
        {
            f.name: _resolve_field_value(f, row, row_number, f.name == table.key)
            for f in table.fields
        }
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(filled_rows, to_arrow_schema(table.struct))


def make_tables(spark, **records):
    """Build `Tables` from partial rows keyed by table name. Omitted tables are empty."""
    return Tables(
        lambda name: spark.createDataFrame(
            make_arrow_table(name, records.get(name, [])), ALL_TABLES[name].struct
        )
    )


def write_data_folder(folder, **records):
    """Write one Parquet file per table. Omitted tables are empty; those set to None are skipped."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in ALL_TABLES:
        if (rows := records.get(name, [])) is not None:
            pq.write_table(
                make_arrow_table(name, rows), Path(folder) / f"{name}.parquet"
            )
    return str(folder)


def read_data_folder(folder):
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in ALL_TABLES
    }


def make_amount_rows(*amounts, **common_fields):
    """Return one row per amount, each including `common_fields`."""
    return [{"amount": amount, **common_fields} for amount in amounts]


def make_posts(entity, *rows, kind="INSERT"):
    """Build form requests for one table. Individual rows can override `kind`."""
    return [{"kind": kind, "entity": entity, **row} for row in rows]


def values(df, *columns, by=None):
    """Collect `columns` as a list of tuples, or a list of scalars for a single column.

    Rows are sorted on the `by` column if given. Decimals are converted to strings.
    """
    rows = (df.orderBy(by) if by else df).select(*columns).collect()
    tuples = [
        tuple(str(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    ]
    return tuples if len(columns) > 1 else [row[0] for row in tuples]


def get_file_mtimes(folder):
    """Map each file under `folder` to its modification time, to check nothing was rewritten."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
