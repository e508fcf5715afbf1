"""Output folder management that makes batch jobs idempotent and resumable."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from almoner.schema import FORM_REQUESTS, STORED_TABLES
from almoner.session import concurrent_map
from almoner.sources.files import Location
from almoner.sources.increments import read_current
from almoner.sources.scratch import scratch_scope, get_checkpoint_folder
from almoner.sources.tables import DataDir, resolve_data_folders, find_table
from almoner.sources.versions import VersionKind, Version, VersionedFolder

log = logging.getLogger(__name__)


class JobOutput:
    """A job's named results, each tagged with a fingerprint of its inputs (`stamp`).

    A rerun on the same inputs reuses committed results and writes only the missing ones.
    A run on changed inputs publishes new versions, which supersede the old ones for readers.
    """

    def __init__(self, folder: Location, stamp: str):
        self.folder = folder
        self.stamp = stamp

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` unless it is already published, and return the published data."""
        path = self.publish_with(name, df.write.partitionBy(*partition_by).parquet)
        return self.folder.spark.read.schema(df.schema).parquet(path)

    def publish_with(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write a result with `write_fn` unless it is already published, and return its path."""
        target = VersionedFolder(self.folder / name)
        return (
            self._finished(target) or target.add(VersionKind.FULL, self.stamp, write_fn)
        ).path

    def publish_all(self, **results: DataFrame) -> dict[str, DataFrame]:
        """Publish several independent results concurrently."""
        published_dfs = concurrent_map(
            self.folder.spark, lambda n: self.publish(n, results[n]), results
        )
        return dict(zip(results, published_dfs, strict=True))

    def resume(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Like `publish`, but skip the expensive `build_fn` if the result is already published.

        Intermediate tables created by `build_fn` are deleted once the result is written.
        """
        return self.resume_all([name], lambda: {name: build_fn()})[name]

    def resume_all(
        self, names: Sequence[str], build_fn: Callable[[], dict[str, DataFrame]]
    ) -> dict[str, DataFrame]:
        """Like `resume`, for multiple results produced by a single `build_fn`."""
        targets = {name: VersionedFolder(self.folder / name) for name in names}
        versions = {name: self._finished(target) for name, target in targets.items()}
        if all(versions.values()):
            return {
                name: targets[name].read(version) for name, version in versions.items()
            }
        with scratch_scope(self.folder.spark):
            return self.publish_all(**build_fn())

    def _finished(self, target: VersionedFolder) -> Version | None:
        latest = target.latest()
        return latest if latest and latest.stamp == self.stamp else None


def open_output(
    spark: SparkSession,
    job_name: str,
    data_dir: DataDir,
    output_dir: str | None,
    *parameters: object,
    reads: Iterable[str] = (*STORED_TABLES, FORM_REQUESTS.name),
) -> JobOutput:
    """Open a job's output, fingerprinted by its name, `parameters` and current input files.

    `reads` names the input tables. If none of them exist, everything in the data folder is
    treated as input.
    """
    inputs = [
        table_location
        for name in reads
        if (table_location := find_table(spark, data_dir, name))
    ]
    if not inputs:
        inputs = [
            root / name
            for root in resolve_data_folders(spark, data_dir)
            for name in root.children()
        ]
    signatures = [location.signature() for location in inputs]
    digest = hashlib.sha256(
        repr((job_name, signatures, parameters)).encode()
    ).hexdigest()
    return JobOutput(
        resolve_output_folder(spark, job_name, data_dir, output_dir), digest[:12]
    )


def resolve_output_folder(
    spark: SparkSession, job_name: str, data_dir: DataDir, output_dir: str | None
) -> Location:
    """Return the location of `output_dir`, defaulting to a new folder on shared storage."""
    if output_dir is None:
        folder = (
            get_checkpoint_folder(spark)
            / f"almoner-output/{job_name}-{uuid.uuid4().hex}"
        )
        log.info("%s writes to %s", job_name, folder.path)
        return folder
    folder = Location(spark, output_dir)
    for source in resolve_data_folders(spark, data_dir):
        if f"{folder.uri()}/".startswith(f"{source.uri()}/"):
            raise ValueError(
                f"{output_dir} lies in the input folder, so a rerun would read its own results."
            )
    return folder


def read_published(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the current state of a result from a batch or streaming job's output folder."""
    return read_current(Location(spark, output_dir) / name)
