import math

import numpy as np
import pytest

from almoner.llm.embedding_dedup import (
    INITIAL_BEAM_WIDTH,
    ShardSearcher,
    find_near_duplicate_vectors,
)
from almoner.llm.small_world import HnswIndex
from almoner.sources.tables import create_local_dataframe
from tests.llm.corpora import find_connected_components
from tests.support.compare import assert_same_rows, collect_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label long"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(vectors, labels):
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels == labels[:, None])
    components = find_connected_components(
        range(len(labels)), np.argwhere(np.triu(adjacency, 1))
    )
    return [
        (n, adjacency[n].sum() - 1, min_id, n == min_id)
        for n, min_id in components.items()
    ]


@pytest.mark.parametrize("shard_size", [8_000, 300])
def test_near_duplicates_match_brute_force_with_dense_cluster(spark, shard_size):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((700, 32))
    borderline = base_vectors[:200] + 0.38 * rng.standard_normal((200, 32))
    cluster = base_vectors[0] + 0.1 * rng.standard_normal((400, 32))
    vectors = np.vstack(
        [
            base_vectors,
            borderline,
            cluster,
            [base_vectors[1]] * 100,
            3 * base_vectors[:20],
        ]
    )
    labels = np.arange(len(vectors)) % 4 // 3
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    result_df = find_near_duplicate_vectors(
        create_local_dataframe(spark, rows, EMBEDDING_SCHEMA), shard_size=shard_size
    )
    assert_same_rows(collect_rows(result_df), brute_force_dedup(vectors, labels))


def make_adjacent_clusters(size):
    """Return two clusters with cosine similarity of about 0.999 within each and 0.95 between them."""
    centroids = np.zeros((2, 64))
    centroids[:, :2] = [[1, 0], [0.95, math.sqrt(1 - 0.95**2)]]
    noise = 0.004 * np.random.default_rng(3).standard_normal((2 * size, 64))
    return unit(np.repeat(centroids, size, axis=0) + noise)


@pytest.mark.parametrize("shard_size", [8_000, 300])
def test_adjacent_dense_clusters_form_one_component(spark, shard_size):
    rows = [
        (n, vector, 1) for n, vector in enumerate(make_adjacent_clusters(500).tolist())
    ]
    result_df = find_near_duplicate_vectors(
        create_local_dataframe(spark, rows, EMBEDDING_SCHEMA), shard_size=shard_size
    )
    assert_same_rows(
        collect_rows(result_df), [(n, 999, 0, n == 0) for n in range(1_000)]
    )


def test_recall_counts_neighbours_beyond_beam_width(monkeypatch):
    vectors = make_adjacent_clusters(100)
    searcher = ShardSearcher(HnswIndex.build(vectors), vectors, 0.93)
    assert searcher.recall(vectors, INITIAL_BEAM_WIDTH) == 1

    truncated_neighbours = np.zeros(INITIAL_BEAM_WIDTH, int), np.arange(
        INITIAL_BEAM_WIDTH
    )
    monkeypatch.setattr(ShardSearcher, "neighbours", lambda *_: [truncated_neighbours])
    assert searcher.recall(vectors[:1], INITIAL_BEAM_WIDTH) == INITIAL_BEAM_WIDTH / 200


def test_tuned_beam_width_maintains_recall_on_unseen_queries():
    rng = np.random.default_rng(2)
    vectors = unit(rng.standard_normal((4_000, 64)))
    queries = unit(vectors[:1_000] + 0.042 * rng.standard_normal((1_000, 64)))
    graph = HnswIndex.build(vectors)
    assert [len(layer) for layer in graph.layers] == [4_000, 250, 15]

    searcher = ShardSearcher(graph, vectors, 0.93)
    beam_width = searcher.audited_beam(vectors, 0.99)
    assert beam_width <= 128 and searcher.recall(queries, beam_width) >= 0.97

    graph.layers[0][:, 8:] = -1
    retuned_width = searcher.audited_beam(vectors, 0.99)
    assert searcher.recall(queries, INITIAL_BEAM_WIDTH) < 0.9
    assert (
        retuned_width > beam_width and searcher.recall(queries, retuned_width) >= 0.97
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None)]
    rows += [(22, [1.0, 0.0, 0.0], 1), (23, [1.0], 1)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (None, [1.0, 0.0], 1),
        (30, [1e300, 0.0], 1),
        *[(31, [1e-300, 0.0], 1)] * 2,
    ]
    result_df = find_near_duplicate_vectors(
        create_local_dataframe(spark, rows, EMBEDDING_SCHEMA)
    )
    assert_same_rows(
        collect_rows(result_df),
        singletons + [(30, 2, 30, True), *[(31, 2, 30, False)] * 2],
    )


def test_handles_empty_input_with_conflicting_column_names(spark):
    empty_df = create_local_dataframe(
        spark, [], f"{EMBEDDING_SCHEMA}, vector string, node long, n_links long"
    )
    assert find_near_duplicate_vectors(empty_df).collect() == []
