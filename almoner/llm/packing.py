"""Pack tokenised documents into as few fixed-length sequences as possible.

Uses the minimum bin slack heuristic (Gupta and Ho, 1999). Pieces of equal length are
interchangeable, so bins are planned from a histogram of piece lengths, whose size depends only on
the capacity. Spark counts the pieces, assigns row numbers within each length and joins them to
their slots in the plan. Packing is therefore global across the corpus and independent of its
partitioning.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from almoner.functions.ordering import asc
from almoner.llm import arrays
from almoner.llm.frames import select_texts
from almoner.llm.word_cache import encode_by_words, read_tokenizer_file
from almoner.operators.windows import SplitWindow, row_number
from almoner.sources.scratch import materialize
from almoner.sources.tables import create_local_dataframe

SEQUENCE_CAPACITY = 2048
# Min and max pieces of one length per row-numbering task. Each piece may hold kilobytes of ids.
SLICE_LIMITS = (0, 100_000)

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLAN_SCHEMA = "length long, taken long, bins long, per_bin long, first_bin long, first_offset long"


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | os.PathLike | None = None,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each text with byte-level BPE, append `eos_id` and split into `capacity` tokens.

    Only a document's first piece may be shorter. Each output row has `doc_id`, the `piece` index,
    its `start` offset in the document, its `length`, and `ids` as little-endian 32-bit integers.
    A null or empty text yields only `eos_id`. Every input row is treated as a document, even if
    its id is null or duplicated.
    """
    tokenizer_json = read_tokenizer_file(tokenizer_path, "byte_bpe_50k.json")
    _require_byte_level(json.loads(tokenizer_json))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_buffer(tokenizer_json)

        def encode_words(words: list[str]) -> pa.Array:
            encodings = tokenizer.encode_batch_fast(words, add_special_tokens=False)
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )

        # Each Spark task has one core, so disable the tokenizer's thread pool by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch, ids, offsets in encode_by_words(
            batches, _find_word_boundaries, encode_words
        ):
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            piece_indices = arrays.ragged_arange(piece_counts)
            ends = (
                np.repeat(doc_lengths - (piece_counts - 1) * capacity, piece_counts)
                + piece_indices * capacity
            )
            lengths = np.minimum(ends, capacity)
            ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(
                        np.repeat(np.arange(len(batch)), piece_counts)
                    ),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": arrays.to_binary_array(
                        ids_with_eos, arrays.counts_to_offsets(lengths)
                    ),
                }
            )

    return select_texts(documents).mapInArrow(tokenize_partition, _PIECES_SCHEMA)


def _require_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel" and config["normalizer"] is None
    )
    if (
        not is_plain_byte_level
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(
            "The tokenizer must be byte-level, with no normalizer or prefix space."
        )
    for token in config["added_tokens"]:
        if token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" ,.\n"):
            raise ValueError(
                f"The added token {token['content']!r} may reach across words."
            )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which byte-level BPE always splits.

    These are a space after non-whitespace, and a comma, period or line feed after a letter.
    """
    prev_byte = np.roll(data, 1)
    second_prev_byte = np.roll(data, 2)
    # In UTF-8, all non-ASCII whitespace has one of these as its second-to-last byte.
    maybe_unicode_space = (prev_byte >= 0x80) & _is_in(
        second_prev_byte, b"\x80\x81\x9a\xc2"
    )
    after_letter = (prev_byte | 0x20 >= ord("a")) & (prev_byte | 0x20 <= ord("z"))
    return (data == 0x20) & (
        prev_byte > 0x20
    ) & ~maybe_unicode_space | after_letter & _is_in(data, b",.\n")


def _is_in(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == byte for byte in values])


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in it, both zero-based and contiguous.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length
    raises ValueError. Pieces of equal length are assigned in order of `doc_id` and `piece`.
    """
    keyed = materialize(
        pieces.select("length", "doc_id", "piece", F.struct("*").alias("row"))
    )
    length_counts = dict(keyed.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"Every piece must be 1 to {capacity} tokens long.")
    plan = create_local_dataframe(
        pieces.sparkSession, _iter_bin_slots(length_counts, capacity), _PLAN_SCHEMA
    )

    length_window = SplitWindow.fit(
        keyed, ["length"], [asc("doc_id"), asc("piece")], SLICE_LIMITS
    )
    slot_index = F.col("number") - 1 - F.col("taken")
    assigned = (
        length_window.scan(keyed, number=row_number())
        .join(F.broadcast(plan), "length")
        .where((slot_index >= 0) & (slot_index < F.col("bins") * F.col("per_bin")))
    )
    sequence_id = F.col("first_bin") + F.call_function(
        "div", slot_index, F.col("per_bin")
    )
    offset = F.col("first_offset") + slot_index % F.col("per_bin") * F.col("length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `lengths`."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def plan_bins(
    length_counts: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Return (length combination, bin count) pairs from the better of two heuristic runs.

    Always choosing the fullest bin can leave long pieces with nothing to pair with, so one run
    seeds each bin with the longest remaining piece (Fleszar and Hindi, 2002).
    """
    plans = (
        list(fill_bins(length_counts, capacity, longest_first))
        for longest_first in (False, True)
    )
    return min(plans, key=lambda plan: sum(n_bins for _, n_bins in plan))


def fill_bins(
    length_counts: Mapping[int, int], capacity: int, longest_first: bool = False
) -> Iterator[tuple[Counter, int]]:
    """Repeatedly yield the fullest combination of the remaining lengths and its bin count.

    A combination remains the fullest while it is available, so it is exhausted in one step. That
    leaves one of its lengths with under half its count and too few pieces to fill a bin, so there
    are at most about three combinations per length, regardless of the number of pieces.
    """
    remaining = Counter(dict(sorted(length_counts.items())))
    while remaining:
        seed = Counter([next(reversed(remaining))] if longest_first else [])
        remaining.subtract(seed)
        combination = seed + _find_fullest_combination(remaining, capacity - sum(seed))
        remaining.update(seed)
        n_bins = min(
            remaining[length] // per_bin for length, per_bin in combination.items()
        )
        for length, per_bin in combination.items():
            remaining[length] -= n_bins * per_bin
            if not remaining[length]:
                del remaining[length]
        yield combination, n_bins


def _find_fullest_combination(remaining: Mapping[int, int], free_space: int) -> Counter:
    """Solve subset sum with a bitset, breaking ties in favour of the longest pieces."""
    full_mask = (2 << free_space) - 1
    reachable = 1
    history = []
    for length, count in remaining.items():
        if length > free_space:
            break
        history.append((length, reachable))
        for _ in (
            range(min(count, free_space // length)) if reachable != full_mask else ()
        ):
            reachable |= (reachable << length) & full_mask

    target, combination = reachable.bit_length() - 1, Counter()
    for length, prev_reachable in reversed(history):
        if length <= target:
            max_per_bin = min(remaining[length], target // length)
            per_bin = next(
                n
                for n in range(max_per_bin, -1, -1)
                if prev_reachable >> (target - n * length) & 1
            )
            combination[length] = per_bin
            target -= per_bin * length
    return combination


def _iter_bin_slots(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    assigned_counts, first_bin = Counter(), 0
    for combination, n_bins in plan_bins(length_counts, capacity):
        offset = 0
        for length, per_bin in combination.items():
            yield length, assigned_counts[length], n_bins, per_bin, first_bin, offset
            assigned_counts[length] += n_bins * per_bin
            offset += per_bin * length
        first_bin += n_bins
