import functools
import random
from unittest import mock

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from almoner.llm import piece_coding
from almoner.llm.piece_coding import Encoder, decode_documents, encode_documents
from almoner.llm.piece_model import PieceModel
from almoner.llm.word_cache import read_tokenizer_file
from almoner.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
)
from tests.support.compare import assert_same_rows, collect_rows

# Synthetic unigram vocabulary.
PIECE_SCORES = {
    "a": -3,
    "b": -4,
    "ab": -5,
    "ba": -6,
    "aab": -7,
    "bab": -11,
    "abba": -9,
    "aa": -7,
}


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def library():
    model_bytes = read_tokenizer_file(None, "piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(model_proto=model_bytes)


def test_ids_match_sentencepiece_and_round_trip(spark, model, library):
    rng = random.Random(1)
    symbols = [
        " ",
        " " * 7,
        "\n",
        "\t",
        "=",
        "--",
        "the",
        "ing",
        "é",
        "𝔘",
        "語",
        "1",
        "<s>",
        "\r",
    ]
    texts = [random_text(rng, 40) for _ in range(60)] + [
        random_text(rng, 30_000).replace(" ", "")
    ]
    texts += ["".join(rng.choices(symbols, k=60)) for _ in range(300)]
    texts += [
        char * n for char in " a=." for n in (15, 16, 17, 33, 500)
    ] + EDGE_CASE_TEXTS
    encoded_df = encode_documents(
        make_documents_df(spark, enumerate(texts)), model, verify=True
    )
    rows = collect_by_id(encoded_df)
    decoded = collect_by_id(decode_documents(encoded_df, model))
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].ids == library.encode(text or "")
        assert rows[doc_id].round_trip and decoded[doc_id].text == (text or "")


def test_round_trip_preserves_space_marker_and_null_or_duplicate_ids(spark, model):
    rows = [(None, "a▁b ▁"), (1, " x"), (1, " x")]
    decoded_df = decode_documents(
        encode_documents(make_documents_df(spark, rows), model), model
    )
    assert_same_rows(collect_rows(decoded_df), rows)


def test_encoder_streams_ids_from_bounded_window(model):
    text = (
        random_text(random.Random(2), 5_000).replace(" ", "")
        + "a" * 5_000
        + " " * 5_000
    )
    with mock.patch.object(
        piece_coding, "_convergence", wraps=piece_coding._convergence
    ) as spy:
        ids = Encoder(model).encode(text)
        next(ids)
        assert max(spy.call_args.args[0]) < 64
        list(ids)
    assert max(len(call.args[0]) for call in spy.call_args_list) <= 8 * max(
        map(len, model.pieces)
    )


@functools.cache
def best_score(text):
    candidate_scores = (
        s + best_score(text[len(p) :])
        for p, s in PIECE_SCORES.items()
        if text.startswith(p)
    )
    return max(candidate_scores, default=0)


@settings(database=None, deadline=None)
@given(st.text("ab", max_size=120))
def test_unigram_encoding_finds_highest_scoring_path(text):
    pieces = {
        piece: (n, score) for n, (piece, score) in enumerate(PIECE_SCORES.items())
    }
    encoder = Encoder(PieceModel(len(pieces), pieces, (), merges=False))
    path = [list(PIECE_SCORES)[piece_id] for piece_id in encoder.encode(text)]
    assert "".join(path) == text and sum(map(PIECE_SCORES.get, path)) == best_score(
        text
    )


def test_invalid_ids_decode_to_replacement_characters(spark, model):
    word_id = model.pieces[" the"][0]
    rows = [
        (1, None),
        (2, [1, word_id, 2]),
        (3, [-1, None, model.size]),
        (4, [model.byte_ids[0xC3]]),
    ]
    decoded_df = decode_documents(
        create_local_dataframe(spark, rows, "doc_id long, ids array<long>"), model
    )
    assert_same_rows(
        collect_rows(decoded_df), [(1, ""), (2, "the"), (3, "���"), (4, "�")]
    )
