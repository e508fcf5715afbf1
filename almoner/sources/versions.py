"""Versioned Parquet outputs with atomic commits and immutable versions.

Each write goes to a new subfolder, `v<number>-<kind>-<stamp>`, and is committed once the
`_SUCCESS` marker exists, so readers never see a partial write. The stamp identifies the run or
batch that wrote the version, which lets a restarted job skip completed work.
Versions are never deleted; retention is left to the folder's owner.
"""

from __future__ import annotations

import enum
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from almoner.sources.files import Location


class VersionKind(enum.StrEnum):
    """The type of write that a version represents."""

    FULL = "full"  # all rows, superseding earlier versions
    APPEND = "append"  # rows appended to a log
    UPSERT = "upsert"  # the changed rows of a keyed table
    SNAPSHOT = "snapshot"  # all rows of a keyed table, with earlier upserts compacted


_VERSION_NAME = re.compile(rf"v(\d+)-({'|'.join(VersionKind)})-(.+)")
_SUCCESS_MARKER = "_SUCCESS"


class Version(NamedTuple):
    number: int
    kind: VersionKind
    stamp: str
    path: str


class VersionedFolder:
    """The version history of one output. Assumes a single writer at a time."""

    def __init__(self, location: Location):
        self.location = location

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return self._parse(self.location.children_holding(_SUCCESS_MARKER))

    def latest(self) -> Version | None:
        return max(self.versions(), default=None)

    def add(
        self, kind: VersionKind, stamp: str, write: Callable[[str], None]
    ) -> Version:
        """Call `write` with the path of a new version, then commit that version."""
        all_versions = self._parse(self.location.children())
        number = all_versions[-1].number + 1 if all_versions else 1
        folder = self.location / f"v{number:06d}-{kind}-{stamp}"
        write(folder.path)
        (folder / _SUCCESS_MARKER).create_empty_file()
        return Version(number, kind, stamp, folder.path)

    def read(self, *versions: Version, schema: StructType | None = None) -> DataFrame:
        reader = self.location.spark.read
        return (reader.schema(schema) if schema else reader).parquet(
            *(v.path for v in versions)
        )

    def _parse(self, names: Sequence[str]) -> list[Version]:
        return sorted(
            Version(
                int(match[1]),
                VersionKind(match[2]),
                match[3],
                f"{self.location.path}/{match[0]}",
            )
            for match in filter(None, map(_VERSION_NAME.fullmatch, names))
        )
