"""Incremental outputs: append-only logs and keyed upsert tables.

Writes are idempotent: each is tagged with its batch's stamp (an idempotency key) and skipped if
that stamp is already committed. Reading `before` a stamp gives a retried batch the same state
that its first attempt saw.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from almoner.sources.files import Location
from almoner.sources.versions import VersionKind, Version, VersionedFolder

UPSERTS_PER_SNAPSHOT = 20

# Key columns are tagged in the stored schema metadata, so readers need only the table's location.
_KEY_METADATA = {"key": True}


def _get_versions_before(
    versions: Sequence[Version], stamp: str | None
) -> list[Version]:
    return list(
        itertools.takewhile(
            lambda v: v.kind == VersionKind.FULL or v.stamp != stamp, versions
        )
    )


def _get_versions_from_last(
    versions: Sequence[Version], *kinds: VersionKind
) -> Sequence[Version]:
    start_indices = [
        index for index, version in enumerate(versions) if version.kind in kinds
    ]
    return versions[start_indices[-1] :] if start_indices else []


class BatchLog:
    """An append-only log, written one batch at a time."""

    def __init__(self, location: Location):
        self._folder = VersionedFolder(location)

    def append(self, rows: DataFrame, stamp: str) -> None:
        if all(version.stamp != stamp for version in self._folder.versions()):
            self._folder.add(VersionKind.APPEND, stamp, rows.write.parquet)

    def read(self, before: str | None = None) -> DataFrame | None:
        """Return all rows appended so far, or None if there are no batches."""
        versions = _get_versions_before(self._folder.versions(), before)
        return self._folder.read(*versions) if versions else None


class UpsertTable:
    """A keyed merge-on-read table, stored as a base snapshot plus subsequent deltas.

    Each batch writes only its changed rows. Every `UPSERTS_PER_SNAPSHOT` batches, the deltas are
    compacted into a new snapshot to keep reads cheap.
    """

    def __init__(self, location: Location, schema: StructType | None = None):
        self._folder = VersionedFolder(location)
        self._schema = schema or self._folder.read(self._history()[0]).schema
        self._keys = [
            field.name for field in self._schema if field.metadata == _KEY_METADATA
        ]

    @classmethod
    def start(
        cls, location: Location, rows: DataFrame, keys: Sequence[str], stamp: str
    ) -> UpsertTable:
        """Initialize the table with `rows`, unless it was last initialized with this stamp."""
        for key in keys:
            rows = rows.withMetadata(key, _KEY_METADATA)
        table = cls(location, rows.schema)
        history = table._history()
        if not history or history[0].stamp != stamp:
            table._folder.add(VersionKind.FULL, stamp, rows.write.parquet)
        return table

    def upsert(self, rows: DataFrame, stamp: str) -> None:
        """Insert or replace one row per key. Rows where `deleted` is true act as tombstones."""
        history = self._history()
        if any(version.stamp == stamp for version in history[1:]):
            return
        versioned_df = rows.withColumn("upsert_number", F.lit(history[-1].number))
        self._folder.add(VersionKind.UPSERT, stamp, versioned_df.write.parquet)
        if (
            len(
                _get_versions_from_last(history, VersionKind.FULL, VersionKind.SNAPSHOT)
            )
            >= UPSERTS_PER_SNAPSHOT
        ):
            self._folder.add(VersionKind.SNAPSHOT, stamp, self.read().write.parquet)

    def add(self, increments_df: DataFrame, stamp: str) -> None:
        """Increment the non-key columns of the given keys, inserting any new keys."""
        keys_df = increments_df.select(*self._keys).distinct()
        existing_df = self.read(before=stamp).join(keys_df, self._keys, "left_semi")
        measures = [field for field in self._schema if field.name not in self._keys]
        totals_df = (
            existing_df.unionByName(increments_df)
            .groupBy(*self._keys)
            .agg(*(F.sum(f.name).cast(f.dataType).alias(f.name) for f in measures))
        )
        self.upsert(totals_df, stamp)

    def read(self, before: str | None = None) -> DataFrame:
        base_version, *upsert_versions = _get_versions_from_last(
            _get_versions_before(self._history(), before),
            VersionKind.FULL,
            VersionKind.SNAPSHOT,
        )
        base_df = self._folder.read(base_version, schema=self._schema)
        if not upsert_versions:
            return base_df
        metadata_fields = [
            StructField("deleted", BooleanType()),
            StructField("upsert_number", IntegerType()),
        ]
        changes_df = self._folder.read(
            *upsert_versions, schema=StructType([*self._schema, *metadata_fields])
        )
        unchanged_df = base_df.join(changes_df, self._keys, "left_anti").select(
            *base_df.columns
        )
        if len(upsert_versions) > 1:
            latest_record = F.max_by(
                F.struct(*changes_df.columns), "upsert_number"
            ).alias("latest")
            changes_df = (
                changes_df.groupBy(*self._keys).agg(latest_record).select("latest.*")
            )
        upserted_df = changes_df.where(~F.col("deleted").eqNullSafe(True))
        return unchanged_df.unionByName(upserted_df.select(*base_df.columns))

    def _history(self) -> Sequence[Version]:
        return _get_versions_from_last(self._folder.versions(), VersionKind.FULL)


def read_current(location: Location, schema: StructType | None = None) -> DataFrame:
    """Read an output's current state, whether it is a full write, append log or upsert table."""
    folder = VersionedFolder(location)
    latest = folder.latest()
    if latest is None:
        raise FileNotFoundError(f"Nothing is published in {location.path}")
    if latest.kind == VersionKind.APPEND:
        return BatchLog(location).read()
    if latest.kind == VersionKind.UPSERT:
        return UpsertTable(location).read()
    return folder.read(latest, schema=schema)
