import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from almoner.llm.packing import (
    tokenize_into_pieces,
    fill_bins,
    assemble_sequences,
    pack_pieces,
    plan_bins,
)
from almoner.llm.word_cache import read_tokenizer_file
from almoner.sources.tables import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=9))
def test_each_bin_is_maximally_filled_from_remaining_pieces(lengths):
    remaining = Counter(lengths)
    for combination, num_bins in fill_bins(remaining, 20):
        for _ in range(num_bins):
            pieces = list(remaining.elements())
            subsets = (c for n in range(10) for c in itertools.combinations(pieces, n))
            max_fill = max(total for total in map(sum, subsets) if total <= 20)
            assert (
                sum(length * count for length, count in combination.items()) == max_fill
            )
            assert Counter(combination) <= remaining
            remaining -= Counter(combination)
    assert not remaining


def test_bin_count_is_near_optimal_with_long_pieces():
    rng = random.Random(3)
    lengths = [int(rng.lognormvariate(7, 1)) % 2048 + 1 for _ in range(1000)]
    total_bins = sum(num_bins for _, num_bins in plan_bins(Counter(lengths), 2048))
    assert total_bins <= 1.01 * sum(lengths) / 2048


def test_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(4)
    counts = {length: rng.randrange(10**12 // length) for length in range(1, 257)}
    plan = list(plan_bins(counts, 256))
    assert len(plan) < 3 * 256
    assert (
        sum(num_bins for _, num_bins in plan)
        < 1.001 * sum(k * n for k, n in counts.items()) / 256
    )


def test_packed_sequences_match_tokenizer_ids(spark):
    rng = random.Random(5)
    symbols = [" ", "  ", "\n", "\xa0", " ", "　", "\x85", "\x1c", "'s", "é", *"a7…,."]
    texts = [random_text(rng, rng.randrange(40)) for _ in range(200)] + [
        random_text(rng, 50_000)
    ]
    texts += ["".join(rng.choices(symbols, k=30)) for _ in range(200)]
    texts += (
        ["same length"] * 200
        + EDGE_CASE_TEXTS
        + ["a  <|endoftext|> b", " a" * 63, " a" * 64]
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(make_documents_df(spark, enumerate(texts)), capacity=64),
        64,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    ids_by_doc = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        assert row.start == len(ids_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        ids_by_doc[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(None, "byte_bpe_50k.json"))
    for doc_id, text in enumerate(texts):
        assert ids_by_doc[doc_id] == tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids + [0]

    num_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(map(len, sequences.values())) == 4 * num_tokens
    assert max(map(len, sequences.values())) == 4 * 64
    assert sorted(sequences) == list(range(len(sequences)))
    # Two pieces longer than half the capacity cannot share a sequence.
    assert len(sequences) <= 1.01 * max(
        math.ceil(num_tokens / 64), packed_df.where("length > 32").count()
    )


def test_packs_rows_with_null_or_duplicate_ids(spark):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_documents_df(spark, [(None, "a"), (1, "a"), (1, "a")])
        )
    )
    positions = sorted((row.sequence_id, row.offset) for row in packed_df.collect())
    assert positions == [(0, 0), (0, 2), (0, 4)]


def test_rejects_oversized_piece(spark):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_pieces(
            create_local_dataframe(
                spark, [(1, 0, 9)], "doc_id long, piece long, length long"
            ),
            8,
        )
