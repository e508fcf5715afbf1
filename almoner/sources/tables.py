"""Load a data folder as a collection of DataFrames with declared schemas."""

from __future__ import annotations

import contextvars
import functools
import os
import threading
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from almoner.schema import ALL_TABLES
from almoner.session import apply_scale_settings
from almoner.sources.files import Location
from almoner.sources.increments import read_current
from almoner.sources.scratch import materialize
from almoner.sources.versions import VersionedFolder

# One or more folders. If several contain the same table, the last one takes precedence.
DataDir = str | os.PathLike | Sequence[str | os.PathLike]


class Tables:
    """DataFrames accessed by table name, as `tables.donation` or `tables["donation"]`.

    Tables are loaded lazily, so only the ones a job reads need to exist.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open_table = functools.cache(load_table)

    def summary(self, build: Callable[[Tables], DataFrame]) -> DataFrame:
        """Build an aggregate used by several reports. `SharedTables` caches the result."""
        return build(self)

    @classmethod
    def of(cls, **dataframes: DataFrame) -> Tables:
        """Create a `Tables` from DataFrames of any source, such as a catalog or JDBC."""
        return cls(dataframes.__getitem__)

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a new `Tables` with the given tables overridden."""
        return Tables(lambda name: overrides[name] if name in overrides else self[name])

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def __contains__(self, name: str) -> bool:
        try:
            self[name]
        except (KeyError, FileNotFoundError):
            return False
        return True

    def __getattr__(self, name: str) -> DataFrame:
        if name not in ALL_TABLES:
            raise AttributeError(name)
        return self[name]


class SharedTables(Tables):
    """A thread-safe `Tables` that materializes each `summary` once for reuse across reports."""

    def __init__(self, tables: Tables):
        super().__init__(tables.__getitem__)
        self._scope = contextvars.copy_context()
        self._locks, self._stored = {}, {}

    def summary(self, build: Callable[[Tables], DataFrame]) -> DataFrame:
        with self._locks.setdefault(build, threading.Lock()):
            if build not in self._stored:
                self._stored[build] = self._scope.copy().run(materialize, build(self))
        return self._stored[build]


def shareable(build: Callable[[Tables], DataFrame]) -> Callable[[Tables], DataFrame]:
    """Decorate `build` to run through `Tables.summary`, so `SharedTables` can cache its result."""
    return functools.wraps(build)(lambda tables: tables.summary(build))


def read_tables(spark: SparkSession, data_dir: DataDir | Tables) -> Tables:
    """Load a folder's Parquet tables with their declared schemas.

    A table is either `<name>.parquet` (a file or a folder) or a versioned job output `<name>`,
    so one job's output folder can be the next job's input. Also applies the scale settings to
    the session. If `data_dir` is already a `Tables`, it is returned unchanged.
    """
    if isinstance(data_dir, Tables):
        return data_dir
    apply_scale_settings(spark)

    def load_table(name: str) -> DataFrame:
        location = require_table(spark, data_dir, name)
        schema = ALL_TABLES[name].struct
        if location.path.endswith(".parquet"):
            return spark.read.schema(schema).parquet(location.path)
        return read_current(location, schema)

    return Tables(load_table)


def resolve_data_folders(spark: SparkSession, data_dir: DataDir) -> list[Location]:
    paths = [data_dir] if isinstance(data_dir, str | os.PathLike) else data_dir
    folders = [Location(spark, path) for path in paths]
    for folder in folders:
        if not folder.exists():
            raise FileNotFoundError(f"There is no data folder {folder.path}")
    return folders


def find_table(spark: SparkSession, data_dir: DataDir, name: str) -> Location | None:
    """Return the table's location, or None if no data folder contains it."""
    for folder in reversed(resolve_data_folders(spark, data_dir)):
        if (parquet_location := folder / f"{name}.parquet").exists():
            return parquet_location
        if VersionedFolder(folder / name).latest():
            return folder / name
    return None


def require_table(spark: SparkSession, data_dir: DataDir, name: str) -> Location:
    """Return the table's location, or raise `FileNotFoundError` if it is missing."""
    location = find_table(spark, data_dir, name)
    if location is None:
        raise FileNotFoundError(f"No table {name!r} in {data_dir}")
    return location


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid a Python task on read."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows, strict=True)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table([pa.array(c) for c in columns], struct.names), struct
    )
