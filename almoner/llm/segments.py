"""Shingle sets and partition-based signatures for Jaccard similarity joins.

Sets are bucketed by size into bands, wide enough that similar sets fall in the same or adjacent
bands. A pair is matched in the band of its smaller set; the larger set is replicated to that band
when needed. Each band hash-partitions the shingles into slightly more segments than the maximum
symmetric difference between its similar sets.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from almoner.llm import arrays

BAND_GROWTH = Fraction(3, 2)
SEGMENTS_PER_DIFFERENCE = 1.25
_COLUMN_CHUNK_SIZE = 2048


@dataclass(frozen=True)
class SegmentedSets:
    """A batch of sets, each partitioned into the segments of one band.

    `rows`, `bands` and `differences` (the maximum symmetric difference from a similar set) have one
    entry per set. `signatures` and `sizes` have one entry per segment, including empty segments,
    and `offsets` delimits each set's segments. A signature is a sum over the segment's `terms`, so
    deleting a shingle subtracts its term.
    """

    rows: np.ndarray
    bands: np.ndarray
    differences: np.ndarray
    offsets: np.ndarray
    signatures: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray


@dataclass(frozen=True)
class JaccardSimilarity:
    """Jaccard similarity of at least `threshold` between sets of `words`-word shingles."""

    words: int
    threshold: Fraction

    def band_tops(self) -> list[int]:
        """Return the maximum set size of each band."""
        limits = [8]
        growth = max(BAND_GROWTH, 1 / self.threshold)
        while limits[-1] < 1 << 31:
            limits.append(math.ceil(limits[-1] * growth))
        return limits

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, and their offsets."""
        data, offsets = arrays.byte_view(pc.ascii_lower(texts))
        starts, ends, word_offsets = arrays.find_word_spans(data, offsets)
        # Zero-pad each text so that one with too few words still produces a single shingle.
        padded = np.zeros(len(starts) + self.words * len(texts), np.uint64)
        row_ids = arrays.offsets_to_row_indices(word_offsets)
        padded[np.arange(len(starts)) + self.words * row_ids] = arrays.hash_spans(
            data, starts, ends
        )
        rolling = padded
        for step in range(1, self.words):
            rolling = rolling[:-1] * np.uint64(0x9E3779B97F4A7C15) + padded[step:]

        n_words = np.diff(word_offsets)
        counts = np.maximum(n_words - self.words + 1, n_words > 0)
        first = word_offsets[:-1] + self.words * np.arange(len(texts))
        shingles = arrays.mix64(
            rolling[np.repeat(first, counts) + arrays.ragged_arange(counts)]
        )
        bounds = arrays.counts_to_offsets(counts)
        for start, end in itertools.pairwise(bounds.tolist()):
            shingles[start:end].sort()
        distinct = arrays.run_offsets(shingles, arrays.offsets_to_row_indices(bounds))[
            :-1
        ]
        return shingles[distinct], np.searchsorted(distinct, bounds)

    def partitions(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[SegmentedSets]:
        """Yield the non-empty sets in their own bands, then those replicated to the band below."""
        numer, denom = self.threshold.as_integer_ratio()
        limits = np.array(self.band_tops())
        sizes = np.diff(offsets)
        own_bands = np.searchsorted(limits, sizes)
        is_replicated = (own_bands > 0) & (
            sizes * numer <= limits[own_bands - 1] * denom
        )
        for mask, all_bands in ((sizes > 0, own_bands), (is_replicated, own_bands - 1)):
            rows = np.flatnonzero(mask)
            bands = all_bands[mask]
            max_diffs = limits[bands] * (denom - numer) // numer
            counts = np.ceil(SEGMENTS_PER_DIFFERENCE * (max_diffs + 1)).astype(np.int64)
            bounds = arrays.counts_to_offsets(counts)

            members = shingles[np.repeat(mask, sizes)]
            segments = (members >> np.uint64(33)).view(np.int64) * np.repeat(
                counts, sizes[rows]
            )
            segments = (segments >> 31) + np.repeat(bounds[:-1], sizes[rows])
            segment_sizes = np.bincount(segments, minlength=bounds[-1])
            terms = arrays.mix64(members)
            salts = arrays.mix64(
                np.repeat(bands << 40, counts) + arrays.ragged_arange(counts)
            )
            signatures = salts + arrays.ragged_sum(
                terms, arrays.counts_to_offsets(segment_sizes)
            )
            differences = (
                np.minimum(sizes[rows], limits[bands]) * (denom - numer) // numer
            )
            yield SegmentedSets(
                rows, bands, differences, bounds, signatures, segment_sizes, terms
            )

    def similar_pairs(
        self, texts: list[str], left: np.ndarray, right: np.ndarray
    ) -> tuple:
        """Return similar pairs of `left` and `right` indices, comparing exact words, not hashes."""
        shingle_ids, counter = {}, itertools.count()
        sets = [
            set(map(shingle_ids.setdefault, self._shingles(text), counter))
            for text in texts
        ]
        sizes = np.array([len(members) for members in sets])
        shingles = np.fromiter(itertools.chain.from_iterable(sets), np.int64)
        row_ids = np.repeat(np.arange(len(sets)), sizes)

        shared = np.bincount(shingles) > 1
        columns = np.where(shared, np.cumsum(shared) - 1, -1)[shingles]
        intersection = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, shared.sum(), _COLUMN_CHUNK_SIZE):
            in_chunk = (columns >= start) & (columns < start + _COLUMN_CHUNK_SIZE)
            matrix = np.zeros(
                (len(sets), min(_COLUMN_CHUNK_SIZE, shared.sum() - start)), np.float32
            )
            matrix[row_ids[in_chunk], columns[in_chunk] - start] = 1
            intersection += (matrix[left] @ matrix[right].T).astype(np.int64)
        union = sizes[left, None] + sizes[right] - intersection
        numer, denom = self.threshold.as_integer_ratio()
        left_idx, right_idx = np.nonzero(intersection * denom >= union * numer)
        return left[left_idx], right[right_idx]

    def _shingles(self, text: str) -> Iterator[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return zip(
            *(words[shift:] for shift in range(min(self.words, len(words)))),
            strict=False,
        )
