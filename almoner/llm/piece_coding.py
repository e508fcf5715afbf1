"""SentencePiece encoding with streaming Viterbi search, and decoding.

For a unigram model, the best path has the highest total score. BPE scores are not additive, but
the BPE encoding is the unique path on which every pair of adjacent pieces is also the encoding of
its own concatenated text. Allowing only those transitions makes the same search return exactly
the BPE ids.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm import arrays
from almoner.llm.frames import select_texts
from almoner.llm.piece_model import PieceModel
from almoner.llm.word_cache import encode_by_words

MAX_CACHED_STEPS = 1 << 18


def encode_documents(
    documents: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Encode each row's text, returning `doc_id` and the token `ids`.

    With `verify`, a `round_trip` column reports whether the ids decode to the original text.

    The ids match the SentencePiece library's, except that a literal U+2581 (its whitespace marker)
    is encoded with byte fallback and so is preserved. A null or empty text yields no ids. Document
    ids are only passed through, so they may be null or duplicated.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = (
            cls(PieceModel(**broadcast_model.value)) for cls in (Encoder, Decoder)
        )
        for batch, ids, offsets in encode_by_words(
            batches, encoder.word_starts, encoder.encode_all
        ):
            result = {
                "doc_id": batch["doc_id"],
                "ids": arrays.to_list_array(ids, offsets),
            }
            if verify:
                originals = (
                    text.removeprefix(decoder.prefix)
                    for text in batch["text"].to_pylist()
                )
                result["round_trip"] = list(
                    map(str.__eq__, decoder.decode(ids, offsets), originals)
                )
            yield pa.record_batch(result)

    prefixed_text = F.when(
        F.col("text") != "", F.concat(F.lit(model.prefix), "text")
    ).otherwise("")
    schema = "doc_id long, ids array<int>" + (", round_trip boolean" if verify else "")
    return (
        select_texts(documents)
        .withColumn("text", prefixed_text)
        .mapInArrow(encode_partition, schema)
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`.

    A null `ids` array decodes to an empty string, and control ids produce no output. Null or
    out-of-vocabulary ids and invalid UTF-8 bytes are each replaced with U+FFFD.
    """
    decoder = Decoder(model)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), arrays.SLICE_ROWS):
                chunk = batch.slice(start, arrays.SLICE_ROWS)
                texts = decoder.decode(*arrays.list_view(chunk["ids"]))
                yield pa.record_batch({"doc_id": chunk["doc_id"], "text": texts})

    typed = encoded.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<long>")
    )
    return typed.toDF("doc_id", "ids").mapInArrow(
        decode_partition, "doc_id long, text string"
    )


class Encoder:
    """Finds the best segmentation of a text into pieces in a single left-to-right pass."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._longest = max(map(len, model.pieces))
        self._characters = {text for text in model.pieces if len(text) == 1}
        self._spans_words = any(" " in text.lstrip(" ") for text in model.pieces)
        self._may_follow = functools.lru_cache(MAX_CACHED_STEPS)(self._stay_apart)
        self._matcher = ahocorasick.Automaton()
        for text, (piece_id, score) in model.pieces.items():
            self._matcher.add_word(
                text, (text, piece_id, len(text), 0 if model.merges else score)
            )
        self._matcher.make_automaton()

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces where all paths converge because no piece spans them."""
        return (data == 0x20) & (np.roll(data, 1) != 0x20) & (not self._spans_words)

    def encode_all(self, texts: list[str]) -> pa.Array:
        return pa.array(
            [list(self.encode(text)) for text in texts], pa.list_(pa.int32())
        )

    def encode(self, text: str) -> Iterator[int]:
        return (
            self._viterbi(text)
            if self._characters.issuperset(text)
            else self._spell(text)
        )

    def _spell(self, text: str) -> Iterator[int]:
        for in_vocab, run in itertools.groupby(text, self._characters.__contains__):
            if in_vocab:
                yield from self._viterbi("".join(run))
            else:
                yield from (
                    self._model.byte_ids[byte] for byte in "".join(run).encode()
                )

    def _viterbi(self, text: str) -> Iterator[int]:
        """Yield each id as soon as every path that can still be extended contains it.

        `window` maps a boundary to its best path's score, last piece, piece id and backpointer.
        Only paths ending within the maximum piece length of the current position stay active.
        """
        window, committed, next_check = {0: (0, "", None, 0)}, 0, 2 * self._longest
        is_valid_transition = self._may_follow
        for end, (piece, piece_id, length, score) in self._matcher.iter(text):
            end += 1
            if end > next_check:
                converged_at = _convergence(
                    window, set(range(end - self._longest, end))
                )
                yield from _path(window, committed, converged_at)
                window = {
                    boundary: state
                    for boundary, state in window.items()
                    if boundary >= converged_at
                }
                committed = converged_at
                next_check = 2 * end - converged_at
            prev_state = window[end - length]
            score += prev_state[0]
            if (end not in window or score > window[end][0]) and is_valid_transition(
                prev_state[1], piece
            ):
                window[end] = score, piece, piece_id, end - length
        yield from _path(window, committed, len(text))

    def _stay_apart(self, first: str, second: str) -> bool:
        """Return whether applying BPE merges to the concatenated pieces reproduces those pieces."""
        if not self._model.merges:
            return True
        symbols = list(first + second)
        pieces = self._model.pieces
        missing_entry = (None, -math.inf)
        while len(symbols) > 1:
            scores = [
                pieces.get(a + b, missing_entry)[1]
                for a, b in itertools.pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            merge_idx = scores.index(best_score)
            symbols[merge_idx] += symbols.pop(merge_idx + 1)
        return symbols == ([first, second] if first else [second])


def _convergence(window: dict[int, tuple], boundaries: set[int]) -> int:
    """Return the last boundary shared by the best paths to all of `boundaries`."""
    while len(boundaries) > 1:
        boundaries.remove(last := max(boundaries))
        boundaries.add(window[last][3])
    return boundaries.pop()


def _path(window: dict[int, tuple], start: int, end: int) -> Iterator[int]:
    ids = []
    while end > start:
        _, _, piece_id, end = window[end]
        ids.append(piece_id)
    return reversed(ids)


class Decoder:
    def __init__(self, model: PieceModel):
        self.prefix = model.prefix
        self._spellings = pa.array(
            [*model.spellings(), "�".encode()], pa.large_binary()
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode a ragged array of token ids into one string per row."""
        unknown_id = len(self._spellings) - 1
        valid_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        data, piece_offsets = arrays.byte_view(self._spellings.take(valid_ids))
        return [
            data[start:end].tobytes().decode(errors="replace").removeprefix(self.prefix)
            for start, end in itertools.pairwise(piece_offsets[offsets])
        ]
