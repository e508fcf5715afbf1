"""An append-only key set with bucket pruning, so a batch reads only buckets it could match."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.sources.files import Location
from almoner.sources.versions import VersionKind, Version, VersionedFolder

KEYS_PER_BUCKET = 250_000
_BUCKET_PREFIX = "bucket="


class KeySet:
    """The initial keys plus those added by each batch, stored as hash-bucketed Parquet folders.

    Batches are compacted as in a Fenwick tree: batch n writes the keys of the last k batches,
    including its own, where k is the largest power of two dividing n. All batches so far are thus
    covered by O(log n) folders. Each folder's bucket count scales with its size.
    """

    def __init__(self, location: Location, initial_keys_df: DataFrame):
        """Write the initial keys, unless a previous run already did."""
        self._folder = VersionedFolder(location)
        self._schema = initial_keys_df.schema
        if not self._folder.versions():
            self._write(VersionKind.FULL, initial_keys_df, "opening")

    def near(self, batch_df: DataFrame, before: str) -> DataFrame:
        """Return the keys added `before` this stamp that share a bucket with a key in the batch."""
        spark = batch_df.sparkSession
        versions = list(
            itertools.takewhile(lambda v: v.stamp != before, self._folder.versions())
        )
        bucket_paths = [
            (int(name.removeprefix(_BUCKET_PREFIX)), f"{version.path}/{name}")
            for version in [versions[0], *_get_covering_versions(versions, after=0)]
            for name in Location(spark, version.path).children()
            if name.startswith(_BUCKET_PREFIX)
        ]
        if bucket_counts := {
            1 << (bucket.bit_length() - 1) for bucket, _ in bucket_paths
        } - {1}:
            batch_buckets_df = batch_df.select(
                F.explode(F.array(*map(self._bucket, bucket_counts)))
            ).distinct()
            required_buckets = {1, *(row[0] for row in batch_buckets_df.collect())}
            bucket_paths = [
                (bucket, path)
                for bucket, path in bucket_paths
                if bucket in required_buckets
            ]
        return spark.read.schema(self._schema).parquet(
            *(path for _, path in bucket_paths)
        )

    def add(self, rows: DataFrame, stamp: str) -> None:
        """Add the keys in `rows`. No-op if this stamp is already committed."""
        versions = self._folder.versions()
        if any(version.stamp == stamp for version in versions):
            return
        keys = rows.select(*self._schema.names)
        batch_number = len(versions)
        for version in _get_covering_versions(
            versions, after=batch_number & (batch_number - 1)
        ):
            keys = keys.union(
                self._folder.read(version, schema=self._schema).drop("bucket")
            )
        self._write(VersionKind.APPEND, keys, stamp)

    def _write(self, kind: VersionKind, keys: DataFrame, stamp: str) -> None:
        num_buckets = (
            1 << max(math.ceil(keys.count() / KEYS_PER_BUCKET) - 1, 0).bit_length()
        )
        bucketed_df = keys.withColumn("bucket", self._bucket(num_buckets))
        if num_buckets > 1:
            bucketed_df = bucketed_df.hint("rebalance", "bucket")
        self._folder.add(kind, stamp, bucketed_df.write.partitionBy("bucket").parquet)

    def _bucket(self, num_buckets: int) -> Column:
        """Return a bucket ID in [num_buckets, 2 * num_buckets), so it encodes the bucket count."""
        return num_buckets + F.pmod(F.xxhash64(*self._schema.names), F.lit(num_buckets))


def _get_covering_versions(versions: Sequence[Version], after: int) -> list[Version]:
    """Return the non-overlapping versions that cover all batches numbered above `after`."""
    covering_versions = []
    batch_number = len(versions) - 1
    while batch_number > after:
        covering_versions.append(versions[batch_number])
        batch_number &= batch_number - 1
    return covering_versions
