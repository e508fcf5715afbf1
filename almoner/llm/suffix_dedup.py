"""Exact substring deduplication across documents, using log-structured suffix arrays.

A shuffle partitions the text windows into shards by seed (see `fragments`). Each shard processes
its fragments in batches of ascending `doc_id`. Each batch gets a suffix array, is scanned against
the shard's levels for long matches, and is merged with levels of the same size (see
`suffix_levels`). Matches are compared byte for byte; hashes only choose seeds and shards.

Fragments overlap, so even compressed they are about twice as large as the text. The shards are
therefore processed in several passes, each of which frees its shuffle files before the next.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm import arrays
from almoner.llm.fragments import (
    SPAN_DTYPE,
    FragmentLayout,
    as_byte_strings,
    hash_rows,
    merge_spans,
)
from almoner.llm.frames import (
    left_join_by_doc_id,
    broadcast_if_small,
    hash_uniform,
    select_texts_with_id,
    shard_count,
    switched_on,
    total_text_bytes,
    workspace,
)
from almoner.llm.suffix_levels import SuffixArray, SuffixLevels
from almoner.operators.joins import union_all
from almoner.sources.tables import create_local_dataframe

MATCH_BYTES = 50
FRAGMENTS_PER_SHARD = 160_000
BATCHES_PER_SHARD = 4
PASSES = 2
BUFFERED_FRAGMENTS = 200_000
# A higher fan-out makes blocks too small to compress, so more shards require more shuffle stages.
MAX_FAN_OUT = 16_000
# A seed is hot if it has at least this many distinct fragments in a sample sized to match.
HOT_SEED_THRESHOLD = 32
MAX_HOT_SEEDS = 1_000_000

# A task's blocks depend on its input row order. If it is retried after an executor loss and
# produces different blocks, all shards must read the new output.
_CONSISTENT_RETRY_CONFIGS = (
    "spark.sql.shuffle.orderIndependentChecksum.enabled",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch",
)

# Each row is a block holding new fragments, a stored level, or already known duplicate spans.
_FRAGMENT_BATCH_SCHEMA = (
    "shard long, level int, places binary, text binary, spans binary"
)
_FRAGMENT_BATCH_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int64(), "level": pa.int32()}
    | dict.fromkeys(["places", "text", "spans"], pa.binary())
)
_RESULTS_SCHEMA = (
    "doc_id long, start int, end int, shard long, level int, places binary, text binary"
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ShardPlan:
    """Partitioning plan that assigns each window to a pass and a shard by its seed.

    To avoid skew, windows with a hot seed (listed in `crowded`) are partitioned within their pass
    by their full content instead. Each shuffle stage routes a block to a contiguous range of
    shards; `strides` holds the range length for each stage, ending with 1.
    """

    geometry: FragmentLayout
    passes: int
    shards: int
    strides: tuple[int, ...]
    batch_fragments: int
    crowded: np.ndarray

    def route(
        self, pass_idx: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split texts into one pass's fragments and pack them for the first shuffle stage."""
        parts = (
            part
            for batch in batches
            for part in self.geometry.cut(batch, pass_idx, self.passes)
        )
        for fragments in _buffer_arrays(parts):
            yield self._parcels(fragments, pass_idx, self.strides[0], [])

    def forward(
        self, pass_idx: int, stride: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Repack blocks for the next shuffle stage. The input must be sorted by shard."""
        known_spans = []

        def unpack_blocks(blocks: Iterator[tuple]) -> Iterator[np.ndarray]:
            for *_, positions, text, spans in blocks:
                known_spans.append(np.frombuffer(spans or b"", SPAN_DTYPE))
                yield self.geometry.unpack(positions, text)

        for _, blocks in arrays.iter_row_groups(batches, keys=1):
            for fragments in _buffer_arrays(unpack_blocks(blocks)):
                yield self._parcels(fragments, pass_idx, stride, known_spans)
                known_spans.clear()

    def _parcels(
        self,
        fragments: np.ndarray,
        pass_idx: int,
        stride: int,
        known_spans: list[np.ndarray],
    ) -> pa.RecordBatch:
        """Deduplicate fragments map-side and pack the rest into one block per `stride` shards."""
        fragments, spans = self._combine(fragments)
        keys = hash_rows(self.geometry.seeds(fragments))
        if (is_hot := np.isin(keys, self.crowded)).any():
            windows, hot_spans = self._combine(
                self.geometry.single_windows(fragments[is_hot])
            )
            fragments = np.concatenate([fragments.compress(~is_hot), windows])
            keys = np.concatenate([keys[~is_hot], hash_rows(windows["context"])])
            spans = np.concatenate([spans, hot_spans])
        buckets = (keys % self.shards // stride).astype(np.min_scalar_type(self.shards))
        order = np.argsort(buckets, kind="stable")
        blocks = []
        for indices in np.split(order, arrays.run_offsets(buckets[order])[1:-1]):
            positions, text = self.geometry.pack(fragments.take(indices))
            shard = pass_idx * self.shards + int(buckets[indices[0]]) * stride
            blocks.append({"shard": shard, "places": positions, "text": text})
        spans = merge_spans(np.concatenate([spans, *known_spans]))
        blocks[len(spans) % len(blocks)]["spans"] = spans.tobytes()
        return pa.RecordBatch.from_pylist(blocks, _FRAGMENT_BATCH_ARROW_SCHEMA)

    def _combine(self, fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate identical fragments, keeping those with the lowest `doc_id`.

        Return the remaining fragments and the spans of the duplicates. In periodic text, a fragment
        between two identical, overlapping fragments is redundant and is dropped too.
        """
        hashes = hash_rows(self.geometry.contents(fragments))
        order = np.argsort(hashes)
        sizes = np.diff(arrays.run_offsets(hashes[order]))
        order = order[np.repeat(sizes > 1, sizes)]
        order = order[np.lexsort((order, hashes[order]))]
        candidates = fragments.take(order)
        runs = arrays.run_offsets(as_byte_strings(self.geometry.contents(candidates)))
        groups = arrays.offsets_to_row_indices(runs)
        is_dup = (
            candidates["doc_id"]
            > np.minimum.reduceat(candidates["doc_id"], runs[:-1])[groups]
        )

        origin_bins = candidates["origin"] // self.geometry.match_bytes
        bin_offsets = arrays.run_offsets(groups, candidates["doc_id"], origin_bins)
        is_interior = np.ones(len(candidates), bool)
        is_interior[bin_offsets[:-1]] = is_interior[bin_offsets[1:] - 1] = False
        keep_mask = np.ones(len(fragments), bool)
        keep_mask[order[is_dup | is_interior]] = False
        return fragments.compress(keep_mask), self.geometry.spans(
            candidates.compress(is_dup)
        )

    def match(self, blocks: pa.Table) -> tuple[SuffixLevels, np.ndarray]:
        """Index a shard's new fragments and return its updated levels and the duplicate spans."""
        layout = self.geometry
        index = SuffixLevels(layout)
        buffer = bytearray()
        spans = []
        for block in blocks.to_pylist():
            fragments = layout.unpack(block["places"], block["text"])
            spans.append(np.frombuffer(block["spans"] or b"", SPAN_DTYPE))
            if block["level"] is None:
                buffer += fragments.view(np.uint8).data
            else:
                index.levels[block["level"]] = SuffixArray.of(layout, fragments)
        fragments = np.frombuffer(buffer, layout.dtype)
        order = np.argsort(fragments["doc_id"], kind="stable")
        for start in range(0, len(order), self.batch_fragments):
            spans.append(
                index.add(fragments.take(order[start : start + self.batch_fragments]))
            )
        return index, np.concatenate(spans)


def _plan_shards(
    texts: DataFrame, layout: FragmentLayout, size: int, capacity: int, passes: int
) -> ShardPlan:
    """Build a shard plan for `size` bytes of text. Sampling only affects load balancing."""

    def hash_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fragments in (part for batch in batches for part in layout.cut(batch)):
            parts = layout.seeds(fragments), layout.contents(fragments)
            yield pa.record_batch(
                [hash_rows(p).view(np.int64) for p in parts], ["seed", "kind"]
            )

    hot_seeds_df = (
        texts.where(hash_uniform("doc_id") < 2 * HOT_SEED_THRESHOLD / capacity)
        .mapInArrow(hash_fragments, "seed long, kind long")
        .groupBy("seed")
        .agg(F.count_distinct("kind").alias("kinds"))
        .where(F.col("kinds") >= HOT_SEED_THRESHOLD)
        .orderBy(F.desc("kinds"), "seed")
        .limit(MAX_HOT_SEEDS)
    )
    hot_seeds = hot_seeds_df.toArrow()["seed"].to_numpy().view(np.uint64)
    shards = shard_count(texts.sparkSession, size * layout.density / passes, capacity)
    stages = max(math.ceil(math.log(shards, MAX_FAN_OUT)), 1)
    strides = tuple(
        math.ceil(shards ** (1 / stages)) ** i for i in reversed(range(stages))
    )
    return ShardPlan(
        layout,
        passes,
        shards,
        strides,
        max(capacity // BATCHES_PER_SHARD, 1),
        hot_seeds,
    )


def _buffer_arrays(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = bytearray()
    for part in parts:
        buffer += part.view(np.uint8).data
        if len(buffer) >= BUFFERED_FRAGMENTS * part.itemsize:
            yield np.frombuffer(buffer, part.dtype)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, part.dtype)


@dataclass(frozen=True)
class SuffixIndex:
    """Suffix arrays of all documents added so far. `levels` has one row per shard and level."""

    sharding: ShardPlan
    levels: DataFrame

    @classmethod
    def empty(
        cls,
        documents: DataFrame,
        match_bytes: int = MATCH_BYTES,
        expected_bytes: int | None = None,
        shard_fragments: int = FRAGMENTS_PER_SHARD,
        passes: int = PASSES,
    ) -> SuffixIndex:
        """Create an empty index sized for `expected_bytes` of text similar to `documents`.

        `expected_bytes` defaults to the total text size of `documents`.
        """
        texts = select_texts_with_id(documents)
        size = total_text_bytes(texts) if expected_bytes is None else expected_bytes
        plan = _plan_shards(
            texts, FragmentLayout(match_bytes), size, shard_fragments, passes
        )
        return cls(
            plan,
            create_local_dataframe(documents.sparkSession, [], _FRAGMENT_BATCH_SCHEMA),
        )

    def add(self, documents: DataFrame) -> tuple[SuffixIndex, DataFrame]:
        """Return the updated index and the `repeated_spans` of `documents`.

        Later calls must add documents with higher ids.
        """
        results = self._match(documents, store=True)
        levels = results.where("level is not null").withColumn(
            "spans", F.lit(None).cast("binary")
        )
        index = replace(self, levels=levels.select(*self.levels.columns))
        return index, _spans_by_document(results.where("level is null"))

    def repeated_spans(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and `spans` for each document that repeats text from a lower `doc_id`.

        The earlier document may be in the index or in `documents`. A span is a maximal UTF-8 byte
        range [`start`, `end`) covered by `match_bytes`-long substrings that also occur in an
        earlier document. Unlike `add`, this doesn't store the updated levels.
        """
        return _spans_by_document(self._match(documents, store=False))

    def _match(self, documents: DataFrame, store: bool) -> DataFrame:
        plan = self.sharding

        def match_shard(key: tuple, blocks: pa.Table) -> pa.Table:
            index, spans = plan.match(blocks)
            rows = []
            for level, suffix_array in index.levels.items() if store else ():
                positions, text = plan.geometry.pack(suffix_array.fragments)
                rows.append(
                    {"shard": key[0], "level": level, "places": positions, "text": text}
                )
            levels = pa.Table.from_pylist(
                rows, _FRAGMENT_BATCH_ARROW_SCHEMA
            ).drop_columns("spans")
            matches = pa.table({name: spans[name] for name in SPAN_DTYPE.names})
            return pa.concat_tables([matches, levels], promote_options="default")

        def run_pass(pass_idx: int) -> DataFrame:
            route = functools.partial(plan.route, pass_idx)
            levels = self.levels.where(
                F.floor(F.col("shard") / plan.shards) == pass_idx
            )
            blocks = select_texts_with_id(documents).mapInArrow(
                route, _FRAGMENT_BATCH_SCHEMA
            )
            for stride in plan.strides[1:]:
                forward = functools.partial(plan.forward, pass_idx, stride)
                shuffled = blocks.hint("rebalance", "shard").sortWithinPartitions(
                    "shard"
                )
                blocks = shuffled.mapInArrow(forward, _FRAGMENT_BATCH_SCHEMA)
            return (
                blocks.unionByName(levels)
                .groupBy("shard")
                .applyInArrow(match_shard, _RESULTS_SCHEMA)
            )

        spark = documents.sparkSession
        with workspace(spark) as persist, switched_on(
            spark, *_CONSISTENT_RETRY_CONFIGS
        ):
            return union_all(
                [persist(run_pass(pass_idx)) for pass_idx in range(plan.passes)]
            )


def _spans_by_document(matches: DataFrame) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = np.empty(0, SPAN_DTYPE)
        for batch in batches:
            incoming = np.rec.fromarrays(
                [batch[name].to_numpy() for name in SPAN_DTYPE.names], SPAN_DTYPE
            )
            spans = merge_spans(np.concatenate([pending, incoming]))
            last_doc_start = np.searchsorted(spans["doc_id"], spans["doc_id"][-1])
            yield _to_span_list_batch(spans[:last_doc_start])
            pending = spans[last_doc_start:]
        yield _to_span_list_batch(pending)

    sorted_df = (
        matches.select(*SPAN_DTYPE.names)
        .repartition("doc_id")
        .sortWithinPartitions("doc_id")
    )
    return sorted_df.mapInArrow(merge_partition, f"doc_id long, spans {_SPANS_TYPE}")


def _to_span_list_batch(spans: np.ndarray) -> pa.RecordBatch:
    runs = arrays.run_offsets(spans["doc_id"])
    pairs = pa.StructArray.from_arrays([spans["start"], spans["end"]], ["start", "end"])
    return pa.record_batch(
        {
            "doc_id": spans["doc_id"][runs[:-1]],
            "spans": arrays.to_list_array(pairs, runs),
        }
    )


def remove_repeated_passages(
    documents: DataFrame, match_bytes: int = MATCH_BYTES, whole_characters: bool = True
) -> DataFrame:
    """Remove passages that also occur in a document with a lower `doc_id`.

    Return all input rows and columns, plus the duplicate `spans` and the remaining bytes as `kept`.

    Matches never cross document boundaries, and repeats within one document are retained. A span
    may begin or end inside a multi-byte character; `whole_characters` drops the partial character,
    so `kept` is valid UTF-8. Null text is treated as empty. Rows with a null id are excluded from
    matching and keep their full text. Rows that share an id are treated as one document: they don't
    match each other, and all get the same spans.
    """

    @F.arrow_udf("binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        def strip_spans(text: bytes, spans: list[dict]) -> bytes:
            bounds = [
                0,
                *(bound for span in spans for bound in span.values()),
                len(text),
            ]
            parts = (
                text[start:end]
                for start, end in zip(bounds[::2], bounds[1::2], strict=True)
            )
            if whole_characters:
                parts = (part.decode(errors="ignore").encode() for part in parts)
            return b"".join(parts)

        rows = zip(texts, spans, strict=True)
        stripped = (
            strip_spans(text.as_py(), s.as_py()) if s.is_valid else None
            for text, s in rows
        )
        return pa.array(stripped, pa.binary())

    with workspace(documents.sparkSession) as persist:
        matches = persist(
            SuffixIndex.empty(documents, match_bytes).repeated_spans(documents)
        )
    joined, spans_col = left_join_by_doc_id(
        documents, broadcast_if_small(matches, 40 + 32 * F.size("spans"))
    )
    spans = F.col(spans_col)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on its result.
    deduped = remove_spans.asNondeterministic()(F.when(spans.isNotNull(), text), spans)
    return joined.withColumns(
        {
            "spans": F.coalesce(spans, F.array().cast(_SPANS_TYPE)),
            "kept": F.coalesce(deduped, text),
        }
    ).drop(spans_col)
