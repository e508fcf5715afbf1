"""Exact Jaccard similarity self-join on word shingles, returning groups of near duplicates.

Implements the partition-based join of Deng, Li, Wen and Feng (2015). Similar sets differ in at
most d shingles. Each set allocates a budget of d + 1 units across its segments (see `segments`):
one unit finds the sets that match on a segment exactly, and two units also find those that differ
on it by one shingle. By the pigeonhole principle, any allocation finds every similar set.

1. Prune sets with d + 1 unshared segment subsets, since they have a zero-cost allocation that
   yields no candidates. Deduplicate identical sets, keeping one representative of each.
2. Index the segment subsets and one-deletion neighbourhoods of the remaining sets, and allocate
   each set's budget to the cheapest inverted lists.
3. Verify candidates in blocks of bounded size. Pairs are never materialized: a block emits one
   edge per document, and blocks that are already connected are not compared with each other.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.llm import arrays
from almoner.llm.frames import (
    left_join_by_doc_id,
    broadcast_if_small,
    select_texts_with_id,
    shard_count,
    star_components,
    total_text_bytes,
    workspace,
)
from almoner.llm.segments import JaccardSimilarity
from almoner.operators.joins import join_summary
from almoner.session import get_shuffle_partitions
from almoner.sources.scratch import materialize

TEXT_BYTES_PER_SHARD = 16 << 20
# The index has an entry for every few bytes of text, and each task aggregates its entries in memory.
INDEXED_BYTES_PER_TASK = 2 << 20
BLOCK_SHINGLES = 200_000
BLOCK_DOCUMENTS = 500

_SETS_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, owner long, slack long"
)
_SIGNATURE_BATCH_SCHEMA = "shard long, signatures binary, owners binary"
_OWNER_BATCH_SCHEMA = "shard long, owners binary"
_INDEX_ENTRY_SCHEMA = "doc_id long, band int, visiting boolean, spare int, segment int, signature long, whole boolean"
_CELL_KEYS = ["band", "cell"]
# Sentinel owner for a signature that occurs more than once within a batch.
_MULTIPLE_OWNERS = np.iinfo(np.int64).min


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (its group's lowest id).

    Text is split on ASCII whitespace, with A to Z lowercased. A text with too few words forms a
    single shingle. Documents match at a similarity of at least `threshold`, and groups are the
    connected components of those matches. Set sizes and set equality rely on 64-bit shingle
    hashes; all other matches are verified against the words. Null, empty or blank texts never
    match. Rows with a null id are dropped, and duplicate rows each get the same result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1."
        )
    similarity = JaccardSimilarity(
        shingle_words, Fraction(threshold).limit_denominator(10_000)
    )
    texts = select_texts_with_id(documents)
    with workspace(documents.sparkSession) as materialize_result:
        sets = _prefilter_documents(texts, similarity)
        candidate_ids = sets.where("is_open and doc_id = original").select("doc_id")
        candidates = texts.join(
            broadcast_if_small(candidate_ids, 16), "doc_id", "left_semi"
        )
        candidates = materialize(
            candidates.groupBy("doc_id").agg(F.max("text").alias("text"))
        )
        cells = _candidate_cells(candidates, similarity, block_documents)
        components = _find_components(cells, candidates, similarity).toDF(
            "original", "component"
        )
        return materialize_result(
            join_summary(sets, components, ["original"]).select(
                "doc_id",
                "n_shingles",
                F.coalesce("component", "original").alias("component_id"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep all rows and columns of the lowest id in each group from `near_duplicate_groups`.

    Rows with a null id or no words are always kept.
    """
    groups = near_duplicate_groups(documents, shingle_words, threshold)
    duplicates = (
        groups.where("doc_id != component_id")
        .select("doc_id", "component_id")
        .distinct()
    )
    joined, component_col = left_join_by_doc_id(
        documents, broadcast_if_small(duplicates, 24)
    )
    return joined.where(F.col(component_col).isNull()).drop(component_col)


def _prefilter_documents(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each row's `n_shingles`, the lowest id with an equal set, and whether it may match."""
    spark = texts.sparkSession
    with workspace(spark) as materialize_result:
        shards = shard_count(spark, total_text_bytes(texts), TEXT_BYTES_PER_SHARD)
        signature_fn = functools.partial(_compute_signatures, similarity, shards)
        signatures = materialize(
            texts.mapInArrow(signature_fn, f"{_SETS_SCHEMA}, {_SIGNATURE_BATCH_SCHEMA}")
        )
        shared_counts = (
            signatures.where("shard is not null")
            .select("shard", "signatures", "owners")
            .groupBy("shard")
            .applyInArrow(
                lambda table: _find_shared_signatures(table, shards),
                _OWNER_BATCH_SCHEMA,
            )
            .groupBy("shard")
            .applyInArrow(_count_shared_signatures, "owner long, shared long")
        )
        sets = signatures.where("shard is null")
        is_candidate = F.coalesce("shared", F.lit(0)) > F.col("slack")
        representatives = (
            join_summary(sets.where("n_shingles > 0"), shared_counts, ["owner"])
            .where(is_candidate)
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("lowest"))
        )
        return materialize_result(
            join_summary(
                sets.where("owner % 2 = 0"), representatives, ["fingerprint"]
            ).select(
                "doc_id",
                "n_shingles",
                F.coalesce("lowest", "doc_id").alias("original"),
                F.col("lowest").isNotNull().alias("is_open"),
            )
        )


def _compute_signatures(
    similarity: JaccardSimilarity, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per set and band, plus the signatures of non-empty segments packed by shard.

    `owner` identifies the set in its own band (even) or the band below (odd). `slack` is how many
    more of its segments can be shared before it becomes a candidate. A signature that repeats
    within a batch is counted locally and emitted once, so frequent signatures do not cause skew.
    """
    for batch in arrays.slice_text_batches(
        batches, TEXT_BYTES_PER_SHARD, max_rows=1 << 16
    ):
        tables = [
            table
            for chunk in arrays.slice_text_batches([batch])
            for table in _build_set_tables(similarity, chunk)
        ]
        sets = pa.concat_tables(tables).combine_chunks()
        signatures, offsets = arrays.list_view(sets["segments"])
        set_indices = arrays.offsets_to_row_indices(offsets)
        distinct, first_indices, counts = np.unique(
            signatures, return_index=True, return_counts=True
        )
        unshared_counts = np.bincount(
            set_indices[first_indices[counts == 1]], minlength=len(sets)
        )
        slack = pa.array(unshared_counts - sets["differences"].to_numpy() - 1)
        sets = sets.drop_columns(["segments", "differences"]).append_column(
            "slack", slack
        )

        owners = np.where(
            counts == 1,
            sets["owner"].to_numpy()[set_indices[first_indices]],
            _MULTIPLE_OWNERS,
        )
        packed = _parcels(
            distinct % np.uint64(shards),
            first_indices,
            signatures=distinct,
            owners=owners,
        )
        yield from pa.concat_tables(
            [sets, packed], promote_options="default"
        ).to_batches()


def _build_set_tables(
    similarity: JaccardSimilarity, batch: pa.RecordBatch
) -> Iterator[pa.Table]:
    shingles, offsets = similarity.hashed_sets(batch["text"])
    sizes = np.diff(offsets)
    doc_ids = batch["doc_id"].to_numpy()
    fingerprints = pa.array(
        map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
    )

    def build_table(
        row_indices, is_lower_band, max_differences, signatures, signature_offsets
    ) -> pa.Table:
        return pa.table(
            {
                "doc_id": doc_ids[row_indices],
                "n_shingles": sizes[row_indices],
                "fingerprint": fingerprints.take(row_indices),
                "owner": np.maximum(doc_ids[row_indices] << 1, _MULTIPLE_OWNERS + 2)
                | is_lower_band,
                "differences": max_differences,
                "segments": arrays.to_list_array(signatures, signature_offsets),
            }
        )

    empty_rows = np.flatnonzero(sizes == 0)
    yield build_table(
        empty_rows,
        0,
        sizes[empty_rows],
        shingles[:0],
        arrays.counts_to_offsets(sizes[empty_rows]),
    )
    for is_lower_band, part in enumerate(similarity.partitions(shingles, offsets)):
        non_empty = np.flatnonzero(part.sizes)
        signature_offsets = np.searchsorted(non_empty, part.offsets)
        yield build_table(
            part.rows,
            is_lower_band,
            part.differences,
            part.signatures[non_empty],
            signature_offsets,
        )


def _parcels(
    shards: np.ndarray, positions: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Pack each column into one binary value per shard, with the values ordered by `positions`."""
    order = np.argsort(shards.view(np.int64) << 32 | positions)
    runs = arrays.run_offsets(shards[order])
    packed = {
        name: arrays.to_binary_array(values[order], runs)
        for name, values in columns.items()
    }
    return pa.table({"shard": shards[order[runs[:-1]]].view(np.int64), **packed})


def _find_shared_signatures(table: pa.Table, shards: int) -> pa.Table:
    """Return the owners of signatures that occur more than once, packed by the owner's shard."""
    signatures, owners = (
        np.frombuffer(b"".join(table[name].to_pylist()), np.int64)
        for name in ("signatures", "owners")
    )
    order = np.argsort(signatures)
    counts = np.diff(arrays.run_offsets(signatures[order]))
    shared_owners = owners[order[np.repeat(counts > 1, counts)]]
    shared_owners = np.sort(shared_owners[shared_owners != _MULTIPLE_OWNERS])
    owner_shards = arrays.mix64(shared_owners) % np.uint64(shards)
    return _parcels(owner_shards, np.arange(len(shared_owners)), owners=shared_owners)


def _count_shared_signatures(replies: pa.Table) -> pa.Table:
    owners = np.frombuffer(b"".join(replies["owners"].to_pylist()), np.int64)
    return pa.table(list(np.unique(owners, return_counts=True)), ["owner", "shared"])


def _build_index_entries(
    similarity: JaccardSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield an index entry for each segment subset (`whole`) and each of its one-deletion variants.

    A set has two units available per segment; `spare` is how many it can leave unallocated.
    """
    for batch in arrays.slice_text_batches(batches):
        sets = similarity.hashed_sets(batch["text"])
        for is_lower_band, part in enumerate(similarity.partitions(*sets)):
            segment_counts = np.diff(part.offsets)
            subsets = np.arange(len(part.signatures))
            deletions = np.repeat(subsets, part.sizes)
            signatures = np.concatenate(
                [part.signatures, part.signatures[deletions] - part.terms]
            )
            segments = np.concatenate([subsets, deletions])
            set_indices = arrays.offsets_to_row_indices(part.offsets)[segments]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(part.rows[set_indices]),
                    "band": part.bands.astype(np.int32)[set_indices],
                    "visiting": np.full(len(set_indices), is_lower_band, bool),
                    "spare": (2 * segment_counts - part.differences - 1).astype(
                        np.int32
                    )[set_indices],
                    "segment": arrays.ragged_arange(segment_counts).astype(np.int32)[
                        segments
                    ],
                    "signature": signatures.view(np.int64),
                    "whole": np.arange(len(segments)) < len(subsets),
                }
            )


def _candidate_cells(
    texts: DataFrame, similarity: JaccardSimilarity, block_documents: int
) -> DataFrame:
    """Assign each candidate pair to a common cell, with `probes` set on at least one of the two.

    A cell is a union of probed inverted lists, keyed by the lowest id in one of them. `block` is
    the number of its documents that a task can compare at once, and `size` is its total number
    of documents.
    """
    with workspace(texts.sparkSession) as materialize_result:
        num_partitions = shard_count(
            texts.sparkSession, total_text_bytes(texts), INDEXED_BYTES_PER_TASK
        )
        index_fn = functools.partial(_build_index_entries, similarity)
        entries = texts.repartition(num_partitions, "doc_id").mapInArrow(
            index_fn, _INDEX_ENTRY_SCHEMA
        )
        whole_id, reduced_id = (
            F.when(F.col("whole") == is_whole, F.col("doc_id"))
            for is_whole in (True, False)
        )
        list_stats = entries.groupBy("signature").agg(
            F.count(whole_id).alias("n_whole"),
            F.min(whole_id).alias("first_whole"),
            F.count(reduced_id).alias("n_reduced"),
            F.min(reduced_id).alias("first_reduced"),
            F.min("visiting").alias("only_visitors"),
        )
        list_stats = list_stats.where(
            "n_whole > 0 and n_whole + n_reduced > 1 and not only_visitors"
        )
        postings = materialize(
            join_summary(entries, list_stats, ["signature"], "inner")
        )
        probes = materialize(_select_probe_lists(postings))

        probed_lists = probes.select("signature", "whole", "cell").distinct()
        matches = join_summary(postings, probed_lists, ["signature", "whole"], "inner")
        probe_docs = probes.select(*_CELL_KEYS, "doc_id", F.lit(True).alias("probes"))
        members = _merge_cells(
            probe_docs.union(matches.select(*_CELL_KEYS, "doc_id", F.lit(False)))
        )
        block_sizes = [
            max(min(BLOCK_SHINGLES // n, block_documents), 1)
            for n in similarity.band_tops()
        ]
        cell_sizes = members.groupBy(*_CELL_KEYS).agg(F.count("*").alias("size"))
        members_with_size = join_summary(members, cell_sizes, _CELL_KEYS)
        return materialize_result(
            members_with_size.withColumn(
                "block", F.get(F.lit(block_sizes), F.col("band"))
            )
        )


def _merge_cells(memberships: DataFrame) -> DataFrame:
    """Merge each cell into the cell where its lowest member appears most often.

    A group of near duplicates then shares a single cell instead of one per segment variant.
    """
    any_probes = F.max("probes").alias("probes")
    list_count = F.count("*").alias("lists")
    members = materialize(
        memberships.groupBy(*_CELL_KEYS, "doc_id").agg(any_probes, list_count)
    )
    target_cells = members.groupBy("band", "doc_id").agg(
        F.min(F.struct(-F.col("lists"), "cell"))["cell"]
    )
    reassigned = join_summary(
        members, target_cells.toDF(*_CELL_KEYS, "home"), _CELL_KEYS
    )
    return materialize(
        reassigned.groupBy("band", F.col("home").alias("cell"), "doc_id").agg(
            any_probes
        )
    )


def _select_probe_lists(postings: DataFrame) -> DataFrame:
    """Select the inverted lists that each set probes, skipping its most expensive units.

    A segment's first unit probes the list of identical subsets. Its second unit adds the lists of
    subsets that are one shingle larger or smaller. A list's cost is the square root of its
    length, because its members are compared in blocks. Units with no list cost nothing.
    """

    def build_lookup(unit: int, is_whole: bool, num_candidates: Column) -> Column:
        cell = F.col("first_whole" if is_whole else "first_reduced")
        fields = {
            "unit": F.lit(unit),
            "whole": F.lit(is_whole),
            "others": num_candidates,
            "cell": cell,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    lookups = F.when(
        F.col("whole"),
        F.array(
            build_lookup(1, True, F.col("n_whole") - 1),
            build_lookup(2, False, F.col("n_reduced")),
        ),
    ).otherwise(F.array(build_lookup(2, True, F.col("n_whole"))))
    cumulative_window = Window.partitionBy("doc_id", "band", "segment").orderBy("unit")
    set_window = Window.partitionBy("doc_id", "band")
    cost_desc_window = set_window.orderBy(F.desc("cost"), "segment", F.desc("unit"))
    return (
        postings.repartition("doc_id", "band")
        .select("doc_id", "band", "spare", "segment", "signature", F.inline(lookups))
        .withColumn("cost", F.sum(F.ceil(F.sqrt("others"))).over(cumulative_window))
        .withColumn("rank", F.dense_rank().over(cost_desc_window))
        .where("rank > spare and others > 0")
        .select("doc_id", *_CELL_KEYS, "signature", "whole")
    )


def _find_components(
    cells: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Verify the candidates in each cell and map each matched `node` to its `component`.

    Large cells are hash-partitioned into blocks twice with different seeds, which connects a
    group of near duplicates in linear time. Documents left outside the cell's largest component
    are then compared exhaustively.
    """
    n_blocks = F.ceil(F.col("size") / F.col("block"))
    block_ids = F.array_distinct(
        F.array(*(_assign_block(seed, n_blocks) for seed in range(2)))
    )
    blocks = cells.withColumn("tile", F.explode(block_ids)).withColumn(
        "listed", F.lit(True)
    )
    components = star_components(_verify_tiles(blocks, texts, similarity))

    tiles = materialize(
        _tiles_across_components(cells.where("size > block"), components)
    )
    if tiles.isEmpty():
        return components
    edges = _verify_tiles(tiles, texts, similarity)
    return components if edges.isEmpty() else star_components(components.union(edges))


def _assign_block(seed: int, n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "cell", "doc_id"), n_blocks)


def _tiles_across_components(cells: DataFrame, components: DataFrame) -> DataFrame:
    """Build tiles of probe-side by index-side documents covering every pair not yet connected.

    Grid 0 pairs the probe documents outside a cell's largest component with all cell members.
    Grid 1 pairs the probe documents inside that component with the members outside it.
    """
    labelled = cells.join(components.toDF("doc_id", "component"), "doc_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    component_counts = labelled.groupBy(*_CELL_KEYS, "component").agg(
        F.count("*").alias("members"), F.count_if("probes").alias("probers")
    )
    cell_stats = component_counts.groupBy(*_CELL_KEYS).agg(
        F.max(F.struct("members", "probers", "component")).alias("main"),
        F.sum("probers").alias("probers"),
    )
    in_largest = F.col("component") == F.col("main.component")
    is_first_grid = F.col("grid") == 0
    n_probes = F.when(is_first_grid, F.expr("probers - main.probers")).otherwise(
        F.col("main.probers")
    )
    n_members = F.when(is_first_grid, F.col("size")).otherwise(
        F.expr("size - main.members")
    )
    n_rows = F.ceil(n_probes / F.col("block"))
    n_columns = F.ceil(n_members / F.col("block"))
    grids = (
        join_summary(labelled, cell_stats, _CELL_KEYS)
        .withColumn("grid", F.explode(F.lit([0, 1])))
        .withColumn("listed", F.explode(F.lit([False, True])))
        .where((n_rows > 0) & (n_columns > 0))
        .where(
            F.when(F.col("listed"), is_first_grid | ~in_largest).otherwise(
                F.col("probes") & (in_largest != is_first_grid)
            )
        )
    )
    n_replicas = F.when(F.col("listed"), n_rows).otherwise(n_columns)
    row = F.when(F.col("listed"), F.col("step")).otherwise(_assign_block(0, n_rows))
    column = F.when(F.col("listed"), _assign_block(0, n_columns)).otherwise(
        F.col("step")
    )
    return grids.withColumn(
        "step", F.explode(F.sequence(F.lit(0), n_replicas - 1))
    ).select(
        *_CELL_KEYS,
        (2 * (row * n_columns + column) + F.col("grid")).alias("tile"),
        "doc_id",
        (~F.col("listed")).alias("probes"),
        "listed",
    )


def _verify_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Compare each tile's probe and index sides; link each document to its lowest connected id."""

    def find_edges(rows: Iterator[tuple]) -> np.ndarray:
        *_, doc_ids, is_probe, is_indexed, tile_texts = zip(*rows, strict=True)
        pairs = similarity.similar_pairs(
            tile_texts, np.flatnonzero(is_probe), np.flatnonzero(is_indexed)
        )
        edges = np.array(
            [doc_ids, np.take(doc_ids, arrays.label_components(len(doc_ids), *pairs))]
        )
        return edges[:, edges[0] != edges[1]]

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_edges = (
            find_edges(rows) for _, rows in arrays.iter_row_groups(batches, keys=3)
        )
        while chunk := list(itertools.islice(tile_edges, arrays.SLICE_ROWS)):
            yield pa.record_batch(list(np.hstack(chunk)), ["doc_id", "lowest"])

    # Assign a cell's tiles to partitions round-robin; hashing would give some partitions several.
    tile_keys = [*_CELL_KEYS, "tile"]
    num_partitions = get_shuffle_partitions(tiles.sparkSession)
    return materialize(
        tiles.join(texts, "doc_id")
        .select(*tile_keys, "doc_id", "probes", "listed", "text")
        .repartitionById(
            num_partitions,
            F.pmod(F.hash(*_CELL_KEYS) + F.col("tile"), F.lit(num_partitions)).cast(
                "int"
            ),
        )
        .sortWithinPartitions(*tile_keys, "doc_id")
        .mapInArrow(verify_partition, "doc_id long, lowest long")
    )
