"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Identical vectors are collapsed into one node. Each label's nodes are hash-partitioned into shards
of bounded size, and a graph is built per shard (see `small_world`). For each pair of shards in a
label, one task queries each graph with the other shard's vectors. The task emits a neighbour
count and a single edge per vector rather than every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from almoner.llm import arrays
from almoner.llm.frames import star_components, workspace
from almoner.llm.small_world import BATCH_SIZE, HnswIndex
from almoner.operators.joins import join_summary
from almoner.session import get_shuffle_partitions
from almoner.sources.scratch import materialize

INITIAL_BEAM_WIDTH = 16
RECALL_SAMPLE_QUERIES = 256
# Graph search uses single precision, so it may underestimate cosine similarity by this much.
_ROUNDING_TOLERANCE = 1e-4
_VECTOR_SPACE_KEYS = ["label", "dimensions"]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    shard_size: int = 8_000,
) -> DataFrame:
    """Link rows with the same `label` whose `embedding` cosine similarity is at least `threshold`.

    Returns `vec_id`, `n_links` (the neighbour count), `component_id` (the lowest id in the
    connected component) and `kept` (whether the row has that id). Every link is verified in double
    precision, and the beam width is increased until the sampled recall reaches `recall`.

    A vector has no links if it is null, empty or zero, has a null or non-finite element, or has
    a null label. Vectors of different dimensions are never linked. Rows with a null id are
    dropped. A duplicate row counts as another linked vector and repeats the same output row.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    with workspace(embeddings.sparkSession) as persist_result:
        keyed_df = _add_dedup_key(embeddings)
        nodes = materialize(
            keyed_df.where("identity is not null")
            .groupBy("identity", "label", "vector")
            .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
            .withColumn("dimensions", F.size("vector"))
        )
        matches = materialize(
            _query_shards(_build_graphs(nodes, shard_size), threshold, recall)
        )
        components = star_components(
            matches.where("node != lowest").select("node", "lowest")
        )
        node_stats = (
            nodes.select("identity", "node", "copies")
            .join(
                matches.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .join(components, "node", "left")
        )
        component_id = F.coalesce("component", "node", "vec_id")
        return persist_result(
            join_summary(
                keyed_df.select("vec_id", "identity"), node_stats, ["identity"]
            ).select(
                "vec_id",
                F.expr("coalesce(links, 0) + coalesce(copies, 1) - 1").alias("n_links"),
                component_id.alias("component_id"),
                (component_id == F.col("vec_id")).alias("kept"),
            )
        )


def _add_dedup_key(embeddings: DataFrame) -> DataFrame:
    """Add `identity`, a hash of the label and vector that is null if either is invalid."""
    vector = F.col("embedding").cast("array<double>")
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    is_valid = (
        F.col("label").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    dedup_key = F.struct(
        *(F.xxhash64(F.lit(seed), "label", vector) for seed in range(2))
    )
    return embeddings.where(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").alias("label"),
        vector.alias("vector"),
        F.when(is_valid, dedup_key).alias("identity"),
    )


def _build_graphs(nodes: DataFrame, shard_size: int) -> DataFrame:
    """Build a graph per shard, adding `shard`, `turn` (insertion order key) and `neighbours`."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        adjacency = HnswIndex.build(_unit_vectors(shard)).as_lists()
        return shard.append_column("neighbours", pa.array(adjacency))

    shard_counts = nodes.groupBy(*_VECTOR_SPACE_KEYS).agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )
    sharded_df = (
        join_summary(nodes, shard_counts, _VECTOR_SPACE_KEYS)
        .withColumn("turn", F.xxhash64("identity"))
        .withColumn("shard", F.pmod("turn", "shards"))
        .drop("identity")
    )
    schema = StructType(list(sharded_df.schema)).add(
        "neighbours", ArrayType(IntegerType())
    )
    return materialize(
        _group_without_coalescing(sharded_df, "shard").applyInArrow(
            build_shard_graph, schema
        )
    )


def _query_shards(graphs: DataFrame, threshold: float, recall: float) -> DataFrame:
    shard_pairs = graphs.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    shard_pairs = shard_pairs.withColumns(
        {"low": F.least("shard", "other"), "high": F.greatest("shard", "other")}
    )
    return _group_without_coalescing(shard_pairs, "low", "high").applyInArrow(
        lambda table: _link_shards(table, threshold, recall),
        "node long, links long, lowest long",
    )


def _group_without_coalescing(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count so AQE doesn't coalesce small, CPU-heavy partitions."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartition(num_partitions, *_VECTOR_SPACE_KEYS, *keys).groupBy(
        *_VECTOR_SPACE_KEYS, *keys
    )


def _unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = arrays.list_view(table["vector"])[0].reshape(len(table), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class ShardSearcher:
    """Searches a shard's graph and verifies candidates against its double-precision vectors."""

    graph: HnswIndex
    vectors: np.ndarray
    threshold: float

    def neighbours(
        self, queries: np.ndarray, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, node indices) for pairs that meet the threshold.

        A beam saturated with hits may have missed further matches, so its query falls back to a
        brute-force scan of the shard.
        """
        batch_size = int(np.clip(BATCH_SIZE * 64 // beam_width, 1, 2 * BATCH_SIZE))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            candidates, similarities = self.graph.search(batch, beam_width)
            hits = similarities >= self.threshold - _ROUNDING_TOLERANCE
            saturated = (hits | (candidates < 0)).all(axis=1)

            query_idx, beam_idx = np.nonzero(hits & ~saturated[:, None])
            node_idx = candidates[query_idx, beam_idx]
            verified = (
                np.vecdot(batch[query_idx], self.vectors[node_idx]) >= self.threshold
            )
            yield start + query_idx[verified], node_idx[verified]

            if saturated.any():
                query_idx, node_idx = np.nonzero(
                    batch[saturated] @ self.vectors.T >= self.threshold
                )
                yield start + np.flatnonzero(saturated)[query_idx], node_idx

    def audited_beam(self, queries: np.ndarray, target_recall: float) -> int:
        """Double the beam width until two evaluation sets reach `target_recall` against brute force.

        The first set is a sample of the queries. Since those may have no neighbours, the second
        uses synthetic probes whose similarity to a sampled node is just above the threshold.
        """
        rng = np.random.default_rng(0)
        query_sample, targets = (
            rng.permutation(v)[:RECALL_SAMPLE_QUERIES] for v in (queries, self.vectors)
        )
        eval_sets, width = [query_sample, self._probes(targets)], INITIAL_BEAM_WIDTH
        while width < len(self.vectors) and any(
            self.recall(s, width) < target_recall for s in eval_sets
        ):
            width *= 2
        return width

    def recall(self, queries: np.ndarray, beam_width: int) -> float:
        """Return the mean recall over queries with true neighbours, or 1.0 if there are none."""
        expected = (queries @ self.vectors.T >= self.threshold).sum(axis=1)
        query_idx = np.concatenate(
            [idx for idx, _ in self.neighbours(queries, beam_width)]
        )
        retrieved = np.bincount(query_idx, minlength=len(queries))
        return (
            (retrieved[expected > 0] / expected[expected > 0]).mean()
            if expected.any()
            else 1.0
        )

    def _probes(self, targets: np.ndarray) -> np.ndarray:
        orthogonal = np.random.default_rng(0).standard_normal(targets.shape)
        orthogonal -= np.vecdot(orthogonal, targets)[:, None] * targets
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9
        )
        cosine = min(self.threshold + _ROUNDING_TOLERANCE, 1)
        return cosine * targets + np.sqrt(1 - cosine**2) * orthogonal


def _link_shards(table: pa.Table, threshold: float, recall: float) -> pa.Table:
    """Find matches within one shard or between two, and merge them into connected components."""
    table = table.sort_by([("shard", "ascending"), ("turn", "ascending")])
    vectors = _unit_vectors(table)
    node_ids = table["node"].to_numpy()
    is_high = pc.not_equal(table["shard"], table["low"]).to_numpy()
    is_self_join = table["low"][0] == table["high"][0]

    roots = np.arange(len(table))
    for shard_mask in (is_high == flag for flag in np.unique(is_high)):
        graph_rows = np.flatnonzero(shard_mask)
        query_rows = np.flatnonzero(shard_mask == is_self_join)
        if not len(query_rows):
            continue
        adjacency = arrays.list_view(table["neighbours"].take(graph_rows))
        graph = HnswIndex.of_lists(vectors[graph_rows], *adjacency)
        searcher = ShardSearcher(graph, vectors[graph_rows], threshold)
        beam_width = searcher.audited_beam(vectors[query_rows], recall)
        for src, dst in searcher.neighbours(vectors[query_rows], beam_width):
            merged = arrays.label_components(
                len(table), roots[query_rows[src]], roots[graph_rows[dst]]
            )
            roots = merged[roots]

    # Approximate search may find a pair twice or miss it, so count links exactly per component.
    link_counts = np.zeros(len(table), np.int64)
    min_node_ids = node_ids.copy()
    copies = table["copies"].to_numpy()
    for root in np.flatnonzero(np.bincount(roots) > 1):
        group = np.flatnonzero(roots == root)
        min_node_ids[group] = node_ids[group].min()
        left, right = (
            (group, group)
            if is_self_join
            else (group[~is_high[group]], group[is_high[group]])
        )
        for batch in np.split(left, range(BATCH_SIZE, len(left), BATCH_SIZE)):
            linked = (vectors[batch] @ vectors[right].T >= threshold) & (
                batch[:, None] < right
            )
            link_counts[batch] += linked @ copies[right]
            link_counts[right] += copies[batch] @ linked
    return pa.table(
        {"node": node_ids, "links": link_counts, "lowest": min_node_ids}
    ).filter(link_counts > 0)
