import itertools
import random
from fractions import Fraction

import pytest

from almoner.llm.frames import star_components
from almoner.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from almoner.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    find_connected_components,
    random_text,
)
from tests.support.compare import assert_same_rows, collect_rows


def brute_force_dedup(rows, ngram_size, threshold):
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - ngram_size + 1, bool(tokens)))
        shingles[doc_id] = {
            b" ".join(tokens[start : start + ngram_size]) for start in starts
        }
    edges = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(shingles.items(), 2)
        if left & right
        and len(left & right) >= Fraction(str(threshold)) * len(left | right)
    ]
    components = find_connected_components(shingles, edges)
    return [(doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id in shingles]


def assign_random_ids(rng, texts):
    return list(zip(rng.sample(range(-999, 9999), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("length", "threshold"), [(4, 0.85), (5, 0.8), (1, 0.5), (2, 1.0)]
)
def test_groups_match_brute_force_near_threshold(spark, length, threshold):
    rng, texts = random.Random(length), []
    for size in [*range(1, 60), *range(60, 400, 4)]:
        text = random_text(rng, size)
        truncated = " ".join(
            text.split()[: round(size * rng.uniform(threshold - 0.03, 0.95))]
        )
        texts += [
            text,
            rng.choice([truncated, apply_random_edits(rng, text, round(size / 40))]),
        ]
    rows = assign_random_ids(rng, texts + EDGE_CASE_TEXTS * 2 + ["ONE\tTwo", "É", "é"])
    groups_df = near_duplicate_groups(make_documents_df(spark, rows), length, threshold)
    assert_same_rows(
        collect_rows(groups_df), brute_force_dedup(rows, length, threshold)
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"w{size}x{overlap}x{n}" for n in range(count))
        for size in range(20, 420, 20)
        for overlap in (size * 17 // 20, size * 17 // 20 - 1)
        for count in (size, overlap)
    ]
    groups = near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), 1, 0.85
    ).collect()
    duplicate_ids = {row.doc_id for row in groups if row.component_id != row.doc_id}
    assert duplicate_ids == set(range(1, len(texts), 4))


def test_large_sparse_groups_match_brute_force_with_small_blocks(spark):
    rng = random.Random(6)
    base = random_text(rng, 120)
    chain = [random_text(rng, 100)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    variants = [apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(250)]
    variants += [apply_random_edits(rng, text, 2) for text in variants[:80]]
    rows = assign_random_ids(
        rng, [text for text in variants if text != base] + chain + [chain[0]] * 150
    )
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), 4, 0.85, block_documents=6
    )
    assert_same_rows(collect_rows(groups_df), brute_force_dedup(rows, 4, 0.85))


def test_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(7)
    prefix, suffix, other_suffix = (random_text(rng, 40_000) for _ in range(3))
    texts = [
        f"{prefix} {suffix}",
        apply_random_edits(rng, f"{prefix} {suffix}", 300),
        f"{prefix} {other_suffix}",
    ]
    deduped_df = drop_near_duplicates(make_documents_df(spark, enumerate(texts)))
    assert sorted(row.doc_id for row in deduped_df.select("doc_id").collect()) == [0, 2]


def test_handles_null_ids_and_duplicate_rows(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (2, "A b"),
        (3, None),
        (4, None),
    ]
    deduped_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert_same_rows(collect_rows(deduped_df), [row for row in rows if row[0] != 2])


def test_star_components_finds_connected_components(spark):
    rng = random.Random(8)
    edges = [tuple(rng.sample(range(120), 2)) for _ in range(70)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert (
        dict(
            collect_rows(
                star_components(create_local_dataframe(spark, edges, "a long, b long"))
            )
        )
        == expected
    )
