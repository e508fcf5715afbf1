import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from almoner.llm import suffix_dedup
from almoner.llm.fragments import FragmentLayout
from almoner.llm.suffix_dedup import SuffixIndex, remove_repeated_passages
from almoner.llm.suffix_levels import SuffixLevels
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    random_text,
)
from tests.support.compare import assert_same_rows, collect_rows


def brute_force_spans(rows, length=50):
    seen, spans = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [
            data[offset : offset + length] for offset in range(len(data) - length + 1)
        ]
        covered = np.zeros(len(data) + 2, bool)
        for offset, window in enumerate(windows):
            if window in seen:
                covered[offset + 1 : offset + 1 + length] = True
        seen.update(windows)
        if covered.any():
            spans[doc_id] = np.flatnonzero(np.diff(covered)).reshape(-1, 2).tolist()
    return spans


def collect_spans(df):
    return {
        doc_id: list(map(list, row.spans))
        for doc_id, row in collect_by_id(df).items()
        if row.spans
    }


def make_corpus(seed):
    rng = random.Random(seed)
    texts = [random_text(rng, rng.randrange(150)) for _ in range(60)]
    texts += [
        apply_random_edits(rng, rng.choice(texts), rng.randrange(6)) for _ in range(60)
    ]
    texts += [
        f"{random_text(rng, 9)}{texts[0][:n]}|{random_text(rng, 9)}"
        for n in range(35, 60)
    ]
    texts += [
        "".join(rng.choices(["a" * 9, "ab", "\x00" * 20], k=30)) for _ in range(30)
    ]
    texts += [
        "z" * 49,
        "z" * 50,
        "z" * 51,
        "z" * 400,
        "to " * 99,
        "to " * 200,
    ] + EDGE_CASE_TEXTS
    return list(zip(rng.sample(range(-500, 10**12), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("length", "fan_out", "hops"), [(11, 100, 1), (50, 100, 1), (50, 2, 3)]
)
def test_spans_match_brute_force_across_multiple_levels(
    spark, monkeypatch, length, fan_out, hops
):
    monkeypatch.setattr(suffix_dedup, "MAX_FAN_OUT", fan_out)
    rows = make_corpus(length)
    docs_df = make_documents_df(spark, rows, partitions=7)
    index = SuffixIndex.empty(docs_df, length, expected_bytes=0, shard_fragments=400)
    assert len(index.sharding.strides) == hops
    assert collect_spans(index.repeated_spans(docs_df)) == brute_force_spans(
        rows, length
    )


def test_incremental_batches_are_matched_against_stored_levels(spark):
    rows, actual_spans = sorted(make_corpus(1)), {}
    index = SuffixIndex.empty(make_documents_df(spark, rows))
    for start in range(0, len(rows), 70):
        index, spans_df = index.add(make_documents_df(spark, rows[start : start + 70]))
        actual_spans |= collect_spans(spans_df)
    assert actual_spans == brute_force_spans(rows)
    assert {row.level for row in index.levels.collect()} == {0, 1}


def test_levels_merge_like_a_binary_counter_and_stay_sorted():
    rng, layout = random.Random(2), FragmentLayout(50)
    suffix_levels = SuffixLevels(layout)
    for count in range(1, 12):
        (batch,) = layout.cut(
            pa.record_batch({"doc_id": [count], "text": [random_text(rng, 80)]})
        )
        suffix_levels.add(batch)
        assert sum(1 << level for level in suffix_levels.levels) == count
    suffixes = [
        bytes(row[layout.reach :])
        for row in suffix_levels.levels[3].fragments["context"]
    ]
    assert suffixes == sorted(suffixes)


def test_common_phrase_does_not_skew_shards(spark):
    rng = random.Random(3)
    phrase = "a phrase of a little under fifty bytes in all"
    rows = [
        (n, f"{random_text(rng, 4)} {phrase} {random_text(rng, 4)}")
        for n in range(1500)
    ]
    index = SuffixIndex.empty(make_documents_df(spark, rows), shard_fragments=300)
    assert collect_spans(
        index.repeated_spans(make_documents_df(spark, rows))
    ) == brute_force_spans(rows)

    sharding = index.sharding
    batches = make_documents_df(spark, rows).toArrow().combine_chunks().to_batches()
    for pass_index in range(sharding.passes):
        (payloads,) = sharding.route(pass_index, batches)
        sizes = [
            len(sharding.geometry.unpack(p["places"], p["text"]))
            for p in payloads.to_pylist()
        ]
        assert len(sharding.crowded) and max(sizes) < 2 * np.mean(sizes)


def test_long_texts_are_matched_without_truncation(spark):
    rng = random.Random(4)
    long_text = random_text(rng, 60_000)
    rows = [
        (1, long_text),
        (2, apply_random_edits(rng, long_text, 40)),
        (3, "ha" * 150_000),
        (4, "ha" * 150_000),
    ]
    assert collect_spans(
        remove_repeated_passages(make_documents_df(spark, rows))
    ) == brute_force_spans(rows)


def test_matches_do_not_cross_document_boundaries(spark):
    text = random_text(random.Random(5), 40)
    chunks = [
        text[start:end] for start, end in itertools.pairwise(range(0, len(text), 20))
    ]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, enumerate([*chunks, text]), partitions=1)
    )
    assert collect_spans(deduped_df) == {}


@pytest.mark.parametrize(("whole", "kept"), [(True, b"!"), (False, b"\xa8!")])
def test_handles_span_ending_inside_multibyte_character(spark, whole, kept):
    rows = [(1, "x" * 49 + "é"), (2, "x" * 49 + "è!")]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows), whole_characters=whole
    )
    assert collect_by_id(deduped_df)[2].kept == kept


def test_handles_null_ids_and_duplicate_rows(spark):
    text = "y" * 60
    rows = [(None, text), (1, text), (1, text), (2, text), (2, text), (3, None)]
    actual = collect_rows(
        remove_repeated_passages(make_documents_df(spark, rows)).select(
            "doc_id", "kept"
        )
    )
    text_bytes = text.encode()
    assert_same_rows(
        actual,
        [
            (None, text_bytes),
            (1, text_bytes),
            (1, text_bytes),
            (2, b""),
            (2, b""),
            (3, b""),
        ],
    )
