"""Batch text tokenization that deduplicates words and encodes each distinct word once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa

from almoner.llm import arrays

MAX_CACHE_BYTES = 32 << 20
WORDS_PER_CALL = 500


def read_tokenizer_file(path: str | os.PathLike | None, default_name: str) -> bytes:
    """Read the file at `path`, falling back to `default_name` in `TOKENIZER_DIR`."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass the path of {default_name}, or set TOKENIZER_DIR to its folder."
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def encode_by_words(
    batches: Iterable[pa.RecordBatch],
    find_word_starts: Callable[[np.ndarray], np.ndarray],
    encode_words: Callable[[list[str]], pa.Array],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each batch slice with its token ids and the offset of each text into those ids.

    `find_word_starts` returns a mask of the bytes that start a token regardless of context.
    `encode_words` returns a list of token ids for each word between those boundaries.
    """
    for slices in _group_slices_for_cache(arrays.slice_text_batches(batches)):
        splits = [_split_words(batch["text"], find_word_starts) for batch in slices]
        dict_array = (
            pa.chunked_array([words for words, _ in splits])
            .dictionary_encode()
            .combine_chunks()
        )
        distinct_words = dict_array.dictionary.cast(pa.string())
        token_cache = pa.concat_arrays(
            encode_words(distinct_words.slice(start, WORDS_PER_CALL).to_pylist())
            for start in range(0, max(len(distinct_words), 1), WORDS_PER_CALL)
        )
        cursor = 0
        for batch, (words, offsets) in zip(slices, splits, strict=True):
            ids, word_offsets = arrays.list_view(
                token_cache.take(dict_array.indices.slice(cursor, len(words)))
            )
            cursor += len(words)
            yield batch, ids, word_offsets[offsets]


def _group_slices_for_cache(
    slices: Iterable[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    buffer, buffered_bytes = [], 0
    for batch in slices:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= MAX_CACHE_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _split_words(
    texts: pa.Array, find_word_starts: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    data, offsets = arrays.byte_view(texts)
    is_boundary = np.append(find_word_starts(data), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(data, boundaries), np.searchsorted(
        boundaries, offsets
    )
