import hashlib
import random
from collections import defaultdict

import duckdb

from almoner.catalog import load_reference_sql
from almoner.llm import jobs
from almoner.llm.cuckoo import DigestShard
from almoner.llm.exact_dedup import DigestIndex, find_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
)
from tests.support.compare import assert_same_rows, collect_rows


def digest(number):
    return hashlib.sha256(str(number).encode()).digest()


def test_cuckoo_filter_resizes_from_stored_keys_and_supports_deletes():
    shard = DigestShard()
    initial_size = len(shard.filter.slots)
    assert sum(shard.insert(digest(n)) for n in range(5000)) < 10
    assert len(shard.filter.slots) > 5000 > initial_size

    shard = DigestShard(**shard.state())
    assert all(shard.delete(digest(n)) for n in range(0, 5000, 2))
    assert all(digest(n) in shard.filter for n in range(1, 5000, 2))
    assert sum(digest(n) in shard.filter for n in range(0, 5000, 2)) < 10


def test_delete_preserves_digests_with_colliding_fingerprints():
    first, colliding, never_inserted = (
        digest(0)[:8] + bytes([n]) * 24 for n in range(3)
    )
    shard = DigestShard()
    assert [shard.insert(first), shard.insert(colliding)] == [False, True]
    assert not shard.delete(never_inserted)
    assert shard.delete(first) and colliding in shard.filter


def test_duplicates_match_brute_force_with_hot_key(spark):
    rng = random.Random(1)
    texts = [random_text(rng, 8) for _ in range(150)] + [random_text(rng, 200_000)]
    texts += [
        text.replace(" ", rng.choice(["", "\t", " \r\n"])) for text in texts[100:]
    ]
    texts += ["the same"] * 120 + EDGE_CASE_TEXTS + ["the\xa0same", "é é", "éé\v"]
    rng.shuffle(texts)
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id)
        )
    expected = [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(key).digest(),
        )
        for key, group in groups.items()
        for _, doc_id in group
    ]
    assert_same_rows(
        collect_rows(find_exact_duplicates(make_documents_df(spark, enumerate(texts)))),
        expected,
    )


def test_index_supports_incremental_inserts_and_deletes(spark):
    index, _ = DigestIndex.empty(spark, 10).insert(
        make_documents_df(spark, [(1, "a b"), (2, "c")])
    )
    next_batch_df = make_documents_df(spark, [(3, "ab"), (4, "c "), (5, "new")])
    assert set(collect_by_id(index.known(next_batch_df))) == {3, 4}

    index = index.delete(make_documents_df(spark, [(9, " c"), (10, "never stored")]))
    assert set(collect_by_id(index.known(next_batch_df))) == {3}
    _, result_df = index.insert(next_batch_df)
    assert_same_rows(
        [row[:3] for row in collect_rows(result_df)], [(3, 1, 2), (4, 4, 1), (5, 5, 1)]
    )


def test_excludes_null_ids_and_counts_duplicate_rows(spark):
    result_df = find_exact_duplicates(
        make_documents_df(spark, [(None, "a  "), (7, "a"), (7, "a")])
    )
    assert [row[:4] for row in collect_rows(result_df)] == [(7, 7, 2, True)] * 2


def test_job_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
    expected = connection.sql(load_reference_sql(jobs.exact_dedup))
    result_df = jobs.exact_dedup(spark, sample_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(collect_rows(result_df), expected.fetchall())
