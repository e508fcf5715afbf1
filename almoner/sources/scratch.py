"""Intermediate tables in the cluster's shared checkpoint folder.

Results that are reused by several steps or across loop iterations are written there as Parquet.
This truncates lineage, survives executor loss, and gives the optimizer accurate size
statistics, so that only small tables are broadcast.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from almoner.sources.files import Location, TemporaryFolder

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar("scratch", default=None)
_application_folders: dict[str, TemporaryFolder] = {}
_application_folders_lock = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="almoner-"))
        folder = context.getCheckpointDir()
    return Location(spark, folder)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to shared storage and return a DataFrame that reads them back.

    The files are kept until the application ends or the enclosing `scratch_scope` exits.
    """
    return _materialize_to_folder(
        _get_current_folder(rows.sparkSession), rows, partition_by
    )


class IterationCheckpoint:
    """A checkpoint for iterative algorithms that retains only the latest iteration's result."""

    def __init__(self):
        self._folder: TemporaryFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete the previous checkpoint, which they may depend on."""
        previous_folder = self._folder
        self._folder = TemporaryFolder(
            _get_current_folder(rows.sparkSession), uuid.uuid4().hex
        )
        checkpointed_df = _materialize_to_folder(self._folder, rows)
        if previous_folder:
            previous_folder.remove()
        return checkpointed_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Location]:
    """Delete the tables materialized inside this block on exit."""
    folder = _create_scratch_folder(spark)
    token = _scoped_folder.set(folder)
    try:
        yield folder
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def _materialize_to_folder(
    folder: Location, rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    path = f"{folder.path}/{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    return _scoped_folder.get() or _get_application_folder(spark)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    with _application_folders_lock:
        if app_id not in _application_folders:
            _application_folders[app_id] = _create_scratch_folder(spark)
        return _application_folders[app_id]


def _create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(
        get_checkpoint_folder(spark), f"almoner-scratch-{uuid.uuid4().hex}"
    )
