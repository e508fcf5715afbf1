"""Split texts into fragments so that duplicate passages land in the same suffix index shard.

Each window of `match_bytes` bytes selects a *seed*, slightly over half the window long, based
only on its content (mod-minimizers; Groot Koerkamp and Pibiri, 2024). Identical windows therefore
select identical seeds at the same offsets. Adjacent windows usually share a seed; a *fragment* is
one such run of windows, stored as the bytes around the seed. Only suffixes that start at a seed
(about one in fifteen) need indexing, and a shard can compare them without fetching other text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from almoner.llm import arrays

SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")])

_CHUNK_BITS = 17
_FIELD_DTYPES = {"doc_id": "<i8", "origin": "<i4", "first": "u1", "last": "u1"}


@dataclass(frozen=True)
class FragmentLayout:
    """Binary layout of a fragment record.

    A fragment's `context` starts at byte `origin` of its document. Within `context`, the windows
    start at offsets `first` through `last` and the seed starts at offset `reach`. Bytes outside
    the windows are zeroed.
    """

    match_bytes: int

    def __post_init__(self):
        if not 10 <= self.match_bytes <= 256:
            raise ValueError("match_bytes must be from 10 to 256.")

    @property
    def reach(self) -> int:
        """Maximum offset of a seed within its window."""
        return self.match_bytes // 2 - 4

    @property
    def width(self) -> int:
        return self.match_bytes + self.reach

    @property
    def density(self) -> float:
        """Expected number of fragments per byte of text."""
        return 3 / (2 * self.reach + 3)

    @property
    def dtype(self) -> np.dtype:
        return np.dtype([*_FIELD_DTYPES.items(), ("context", "u1", self.width)])

    def cut(
        self, batch: pa.RecordBatch, bucket: int = 0, num_buckets: int = 1
    ) -> Iterator[np.ndarray]:
        """Yield the fragments whose seeds hash to `bucket`, in chunks of bounded size."""
        data, offsets = arrays.byte_view(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        step = (1 << _CHUNK_BITS) - self.match_bytes
        for chunk_start in range(0, len(data) - self.match_bytes + 1, step):
            chunk = data[chunk_start : chunk_start + step + self.match_bytes - 1]
            seeds = self._seed_positions(chunk)
            doc_offsets = offsets - chunk_start
            inner_offsets = doc_offsets[(doc_offsets > 0) & (doc_offsets < len(seeds))]
            runs = np.sort(np.concatenate([arrays.run_offsets(seeds), inner_offsets]))
            doc_indices = np.searchsorted(doc_offsets, runs[:-1], "right") - 1
            last = np.minimum(
                runs[1:] - 1, doc_offsets[doc_indices + 1] - self.match_bytes
            )
            buckets = arrays.mix64(
                arrays.sliding_uint64(chunk)[seeds[runs[:-1]]]
            ) % np.uint64(num_buckets)
            mask = (runs[:-1] <= last) & (buckets == bucket)
            first = runs[:-1][mask]
            last = last[mask]
            doc_indices = doc_indices[mask]

            origins = seeds[first] - self.reach
            fragments = np.empty(len(first), self.dtype)
            fragments["doc_id"], fragments["origin"] = (
                doc_ids[doc_indices],
                origins - doc_offsets[doc_indices],
            )
            fragments["first"], fragments["last"] = first - origins, last - origins
            contexts = sliding_window_view(np.pad(chunk, self.reach), self.width)[
                seeds[first]
            ]
            fragments["context"] = contexts & self._window_bytes(fragments)
            yield fragments

    def _seed_positions(self, chunk: np.ndarray) -> np.ndarray:
        """Return each window's seed position. A seed starts or ends with the min-hash n-gram."""
        num_offsets = self.reach + 1
        ngram_bytes = self.match_bytes + 1 - 2 * num_offsets
        positions = np.arange(len(chunk), dtype=np.uint32)
        ngrams = arrays.sliding_uint64(chunk) << np.uint64(64 - 8 * ngram_bytes)
        hashes = ((ngrams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(
            np.uint32
        )
        minima = (hashes >> _CHUNK_BITS << _CHUNK_BITS) | positions
        covered = 1
        while covered < 2 * num_offsets:
            stride = min(covered, 2 * num_offsets - covered)
            minima = np.minimum(minima[:-stride], minima[stride:])
            covered = covered + stride
        window_starts = positions[: len(chunk) - self.match_bytes + 1]
        min_pos = minima[: len(window_starts)] & np.uint32((1 << _CHUNK_BITS) - 1)
        return (
            min_pos - (min_pos - window_starts >= num_offsets) * np.uint32(num_offsets)
        ).view(np.int32)

    def _window_bytes(self, fragments: np.ndarray) -> np.ndarray:
        columns = np.arange(self.width)
        starts = np.arange(self.reach + 1)[:, None]
        start_masks = (columns >= starts) * np.uint8(0xFF)
        end_masks = (columns < starts + self.match_bytes) * np.uint8(0xFF)
        return start_masks.take(fragments["first"], 0) & end_masks.take(
            fragments["last"], 0
        )

    def single_windows(self, fragments: np.ndarray) -> np.ndarray:
        """Explode the fragments into one fragment per window."""
        counts = (fragments["last"] - fragments["first"]).astype(np.int64) + 1
        exploded = np.repeat(fragments, counts)
        exploded["first"] = exploded["last"] = exploded["first"] + arrays.ragged_arange(
            counts
        )
        exploded["context"] &= self._window_bytes(exploded)
        return exploded

    def seeds(self, fragments: np.ndarray) -> np.ndarray:
        return fragments["context"][:, self.reach : self.match_bytes]

    def contents(self, fragments: np.ndarray) -> np.ndarray:
        """Return the `first`, `last` and `context` bytes, which are equal for identical windows."""
        return fragments.view(np.uint8).reshape(-1, self.dtype.itemsize)[
            :, -self.width - 2 :
        ]

    def spans(self, fragments: np.ndarray) -> np.ndarray:
        """Return the document byte range covered by each fragment's windows."""
        spans = np.empty(len(fragments), SPAN_DTYPE)
        spans["doc_id"] = fragments["doc_id"]
        spans["start"] = fragments["origin"] + fragments["first"]
        spans["end"] = fragments["origin"] + fragments["last"] + self.match_bytes
        return spans

    def pack(self, fragments: np.ndarray) -> tuple[bytes, bytes]:
        """Compress the location fields (transposed into byte planes) and the text separately."""
        locations = fragments.view(np.uint8).reshape(-1, self.dtype.itemsize)[
            :, : -self.width
        ]
        parts = (
            locations.T.tobytes(),
            np.ascontiguousarray(fragments["context"]).tobytes(),
        )
        return tuple(zstandard.compress(part, 1) for part in parts)

    def unpack(self, locations: bytes, text: bytes) -> np.ndarray:
        contexts = np.frombuffer(zstandard.decompress(text), np.uint8).reshape(
            -1, self.width
        )
        planes = np.frombuffer(zstandard.decompress(locations), np.uint8)
        rows = np.empty((len(contexts), self.dtype.itemsize), np.uint8)
        rows[:, : -self.width] = planes.reshape(self.dtype.itemsize - self.width, -1).T
        rows[:, -self.width :] = contexts
        return rows.reshape(-1).view(self.dtype)


def as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """View each row as a byte string that NumPy sorts and compares lexicographically."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").reshape(-1)


def hash_rows(rows: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8)), np.uint64)
    padded.view(np.uint8)[:, : rows.shape[1]] = rows
    padded ^= padded >> np.uint64(32)
    return arrays.mix64(
        padded @ (arrays.mix64(np.arange(padded.shape[1])) | np.uint64(1))
    )


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans and return them sorted by document and position."""
    _, doc_ranks = np.unique(spans["doc_id"], return_inverse=True)
    starts = (doc_ranks << 32) + spans["start"]
    ends = (doc_ranks << 32) + spans["end"]
    order = np.argsort(starts)
    running_max_end = np.maximum.accumulate(ends[order])
    is_run_start = np.ones(len(spans), bool)
    is_run_start[1:] = starts[order][1:] > running_max_end[:-1]
    merged = spans.take(order[is_run_start])
    merged["end"] = running_max_end[np.roll(is_run_start, -1)] & 0xFFFFFFFF
    return merged
