"""Exact deduplication using a sharded cuckoo-filter index.

Two texts are duplicates if they are identical after removing ASCII whitespace. Only digests are
shuffled to the filters. A document whose digest has no filter hit is unique and needs no further
work. For hits, the stored content is read from the matching buckets and compared byte for byte.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from almoner.llm.arrays import slice_text_batches
from almoner.llm.cuckoo import DIGEST_BYTES, CuckooFilter, DigestShard
from almoner.llm.frames import broadcast_if_small, select_texts_with_id, shard_count
from almoner.operators.joins import join_summary
from almoner.sources.scratch import materialize
from almoner.sources.tables import create_local_dataframe

WHITE_SPACE = b" \t\n\v\f\r"
DIGESTS_PER_SHARD = 250_000

_CONTENT_SCHEMA = (
    "doc_id long, n_chars int, digest binary, content binary, probes boolean"
)
_FILTERS_SCHEMA = "shard long, slots binary, digests binary"


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Index all documents and return the deduplication results (see `DigestIndex.insert`)."""
    index = DigestIndex.empty(documents.sparkSession, documents.count())
    return index.insert(documents)[1]


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of the texts in a corpus. Inserts and deletes return a new index.

    `filters` has one row per shard. `content` has one row per indexed document and is
    hash-partitioned by digest into `buckets` directories.
    """

    shards: int
    buckets: int
    filters: DataFrame
    content: DataFrame

    @classmethod
    def empty(
        cls, spark: SparkSession, expected_documents: int, buckets: int = 8
    ) -> DigestIndex:
        """Create an empty index.

        `expected_documents` only sets the number of shards; each filter grows as needed.
        """
        return cls(
            shard_count(spark, expected_documents, DIGESTS_PER_SHARD),
            buckets,
            create_local_dataframe(spark, [], _FILTERS_SCHEMA),
            create_local_dataframe(spark, [], f"{_CONTENT_SCHEMA}, bucket int"),
        )

    def insert(self, documents: DataFrame) -> tuple[DigestIndex, DataFrame]:
        """Insert documents and return the new index with a deduplication result for each one.

        Each document is compared against the whole index. Among duplicates, the text with the
        most code points is kept, with ties broken by lowest id. The result has `doc_id`,
        `keep_id`, `group_size`, `kept` and the SHA-256 `digest` of the normalised text.

        Null, empty and blank texts are all treated as equal. Rows with a null id are dropped. A
        duplicate row counts again in `group_size` and repeats the same output row.
        """
        new_content = materialize(self._content_of(documents), ["bucket"])
        filters, hits = self._change(new_content, DigestShard.insert)
        index = replace(
            self, filters=filters, content=self.content.unionByName(new_content)
        )
        best_id = F.min(F.struct(-F.col("n_chars"), "doc_id"))["doc_id"]
        groups = (
            index._stored(hits)
            .groupBy("digest", "content")
            .agg(F.count("*").alias("size"), best_id.alias("best_id"))
            .drop("content")
        )
        keep_id = F.coalesce("best_id", "doc_id")
        return index, join_summary(
            new_content.select("doc_id", "digest"), groups, ["digest"]
        ).select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
            "digest",
        )

    def delete(self, documents: DataFrame) -> DigestIndex:
        """Return a new index without any document matching these texts. Unknown texts are ignored."""
        filters, deleted = self._change(self._content_of(documents), DigestShard.delete)
        content = self.content.join(
            broadcast_if_small(deleted, DIGEST_BYTES), "digest", "left_anti"
        )
        return replace(self, filters=filters, content=content)

    def known(self, documents: DataFrame) -> DataFrame:
        """Return the `doc_id` of each document whose text is already indexed, without inserting."""

        def probe_shard(incoming: pa.Table, stored: pa.Table) -> pa.Table:
            cuckoo_filter = CuckooFilter(*stored["slots"].to_pylist())
            hits = {
                digest
                for digest in incoming["digest"].to_pylist()
                if digest in cuckoo_filter
            }
            return pa.table({"digest": pa.array(hits, pa.binary())})

        query_df = materialize(self._content_of(documents))
        filters = self.filters.select("shard", "slots").groupBy("shard")
        hits = (
            self._by_shard(query_df)
            .cogroup(filters)
            .applyInArrow(probe_shard, "digest binary")
        )
        indexed_df = (
            self._stored(materialize(hits)).select("digest", "content").distinct()
        )
        return join_summary(
            query_df, indexed_df, ["digest", "content"], "left_semi"
        ).select("doc_id")

    def _content_of(self, documents: DataFrame) -> DataFrame:
        return self._with_bucket(
            select_texts_with_id(documents).mapInArrow(_digest_batches, _CONTENT_SCHEMA)
        )

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "bucket", F.pmod(F.crc32("digest"), F.lit(self.buckets)).cast("int")
        )

    def _by_shard(self, content: DataFrame) -> GroupedData:
        shard = F.pmod(F.xxhash64("digest"), F.lit(self.shards)).alias("shard")
        return content.where("probes").select(shard, "digest").groupBy("shard")

    def _change(
        self, content: DataFrame, operation: Callable[[DigestShard, bytes], bool]
    ) -> tuple[DataFrame, DataFrame]:
        """Apply `operation` to each digest in its shard; return the new filters and the hits."""

        def update_shard(key: tuple, incoming: pa.Table, stored: pa.Table) -> pa.Table:
            shard = DigestShard(
                *stored["slots"].to_pylist(), *stored["digests"].to_pylist()
            )
            hits = {
                digest
                for digest in incoming["digest"].to_pylist()
                if operation(shard, digest)
            }
            state = pa.Table.from_pylist([{"shard": key[0].as_py(), **shard.state()}])
            return state.append_column(
                "hits", pa.array([list(hits)], pa.list_(pa.binary()))
            )

        cogrouped = self._by_shard(content).cogroup(self.filters.groupBy("shard"))
        updated = materialize(
            cogrouped.applyInArrow(
                update_shard, f"{_FILTERS_SCHEMA}, hits array<binary>"
            )
        )
        return updated.drop("hits"), updated.select(F.explode("hits").alias("digest"))

    def _stored(self, hits: DataFrame) -> DataFrame:
        """Return the indexed documents with these digests, using partition pruning on `bucket`."""
        buckets = [
            row[0]
            for row in self._with_bucket(hits).select("bucket").distinct().collect()
        ]
        pruned_df = self.content.where(F.col("bucket").isin(buckets))
        return pruned_df.join(
            broadcast_if_small(hits, DIGEST_BYTES), "digest", "left_semi"
        )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Normalise and hash each text.

    Only the first two occurrences of a digest in each batch probe the filter. That is enough to
    register a hit, and it limits shard skew from heavily duplicated texts.
    """
    for batch in batches:
        digest_counts = Counter()
        for chunk in slice_text_batches([batch], 4 << 20):
            texts = chunk["text"].cast(pa.binary()).to_pylist()
            contents = [text.translate(None, WHITE_SPACE) for text in texts]
            digests = [hashlib.sha256(content).digest() for content in contents]
            should_probe = []
            for digest in digests:
                digest_counts[digest] += 1
                should_probe.append(digest_counts[digest] <= 2)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_chars": pc.utf8_length(chunk["text"]),
                    "digest": digests,
                    "content": contents,
                    "probes": should_probe,
                }
            )
