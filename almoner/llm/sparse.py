"""Hashed n-gram count features for the text classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm import arrays

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SparseRows:
    """One sparse vector per text in CSR layout: row `offsets`, `features` and their `values`."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end in zip(self.offsets[:-1], self.offsets[1:], strict=True):
            yield self.features[start:end], self.values[start:end]

    def unit(self, values: np.ndarray) -> SparseRows:
        """Return the same features with the given `values`, L2-normalizing each non-zero row."""
        norms = np.sqrt(arrays.ragged_sum(values * values, self.offsets))
        norms[norms == 0] = 1
        normalized = values / np.repeat(norms, np.diff(self.offsets))
        return SparseRows(self.offsets, self.features, normalized)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return arrays.ragged_sum(
            self.values * weights.take(self.features), self.offsets
        )


def count_ngrams(
    sequences: Iterable[tuple[np.ndarray, int]], offsets: np.ndarray, bits: int
) -> SparseRows:
    """Count each text's n-grams, hashed into 2^bits features, for at most 2^(32 - bits) texts.

    Each item of `sequences` pairs a ragged token array, delimited by `offsets`, with the maximum
    n-gram length to count.
    """
    row_keys = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.uint32) << bits, np.diff(offsets)
    )
    keys = []
    for tokens, max_n in sequences:
        tokens = tokens.astype(np.uint32)
        hashes = np.full(len(tokens), len(keys) + 1, np.uint32) * _HASH_MULTIPLIER
        for shift in range(max_n):
            hashes = (hashes[: len(tokens[shift:])] ^ tokens[shift:]) * _HASH_MULTIPLIER
            same_row = row_keys[: len(hashes)] == row_keys[shift:]
            keys.append((row_keys[shift:] | hashes >> (32 - bits))[same_row])
            hashes ^= hashes >> 15
    keys = np.concatenate(keys)
    keys.sort()
    runs = arrays.run_offsets(keys)
    distinct = keys[runs[:-1]]
    return SparseRows(
        np.searchsorted(distinct >> bits, np.arange(len(offsets), dtype=np.uint32)),
        (distinct & ((1 << bits) - 1)).view(np.int32),
        np.diff(runs).astype(np.float32),
    )


def document_frequencies(
    texts: DataFrame,
    extract_features: Callable[[pa.RecordBatch], np.ndarray],
    num_features: int,
) -> np.ndarray:
    """Count how often `extract_features` returns each feature across all batches of `texts`."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_features, np.int64)
        for batch in arrays.slice_text_batches(batches):
            np.add.at(totals, extract_features(batch), 1)
        seen = np.flatnonzero(totals)
        yield pa.record_batch({"feature": seen, "texts": totals[seen]})

    partial_counts = texts.mapInArrow(count_features, "feature long, texts long")
    counts = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.zeros(num_features, np.int64)
    frequencies[counts["feature"].to_numpy()] = counts["texts"].to_numpy()
    return frequencies
