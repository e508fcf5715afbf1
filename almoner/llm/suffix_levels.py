"""Per-shard sparse suffix arrays, merged with the logarithmic method (Bentley and Saxe, 1980)."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from almoner.llm import arrays
from almoner.llm.fragments import FragmentLayout, as_byte_strings


@dataclass(frozen=True)
class SuffixArray:
    """Fragments sorted by the suffix that starts at their seed."""

    fragments: np.ndarray
    seeds: np.ndarray

    @classmethod
    def of(cls, layout: FragmentLayout, *parts: np.ndarray) -> SuffixArray:
        """Build a suffix array from fragments. Presorted parts are merged in linear time."""
        fragments = np.concatenate([part.view(np.uint8) for part in parts]).view(
            layout.dtype
        )
        suffixes = as_byte_strings(fragments["context"][:, layout.reach :])
        fragments = fragments.take(np.argsort(suffixes, kind="stable"))
        return cls(fragments, as_byte_strings(layout.seeds(fragments)))

    def scan(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up sorted, distinct seeds. Return a mask of those found and their fragments."""
        low = np.searchsorted(self.seeds, seeds)
        found = low < len(self.seeds)
        found[found] = self.seeds[low[found]] == seeds[found]
        counts = np.searchsorted(self.seeds, seeds[found], "right") - low[found]
        return found, self.fragments.take(
            np.repeat(low[found], counts) + arrays.ragged_arange(counts)
        )


@dataclass
class SuffixLevels:
    """Log-structured index in which level n, if present, is the suffix array of 2^n batches."""

    geometry: FragmentLayout
    levels: dict[int, SuffixArray] = field(default_factory=dict)

    def add(self, fragments: np.ndarray) -> np.ndarray:
        """Index a batch and return the spans of its windows that also occur in a lower `doc_id`."""
        batch = SuffixArray.of(self.geometry, fragments)
        runs = arrays.run_offsets(batch.seeds)
        seeds = batch.seeds[runs[:-1]]
        is_shared = np.diff(runs) > 1
        matches = []
        for suffix_array in self.levels.values():
            found, stored = suffix_array.scan(seeds)
            is_shared |= found
            matches.append(stored)
        candidates = batch.fragments.compress(np.repeat(is_shared, np.diff(runs)))
        spans = self._extend(np.concatenate([candidates, *matches]), len(candidates))

        level = 0
        while level in self.levels:
            batch = SuffixArray.of(
                self.geometry, self.levels.pop(level).fragments, batch.fragments
            )
            level += 1
        self.levels[level] = batch
        return spans

    def _extend(self, fragments: np.ndarray, num_new: int) -> np.ndarray:
        """Extend seed matches to full windows. Return spans for the first `num_new` fragments only.

        Identical fragments are deduplicated before comparison. All windows of a fragment overlap in
        its seed, so its first and last duplicate windows bound a single span.
        """
        layout = self.geometry
        content_ids, indices, min_ids = _group_with_min_doc_id(
            layout.contents(fragments), fragments["doc_id"]
        )
        distinct = fragments.take(indices)
        groups, *_ = _group_with_min_doc_id(layout.seeds(distinct), min_ids)
        shares_seed = np.bincount(groups)[groups] > 1

        batch = fragments[:num_new].copy()
        content_ids = content_ids[:num_new]
        is_dup = batch["doc_id"] > min_ids[content_ids]
        unresolved = np.flatnonzero(~is_dup & shares_seed[content_ids])
        for offset in range(layout.reach + 1) if len(unresolved) else ():
            has_window = (
                shares_seed
                & (distinct["first"] <= offset)
                & (offset <= distinct["last"])
            )
            windows = distinct["context"][
                has_window, offset : offset + layout.match_bytes
            ]
            groups, _, window_min_ids = _group_with_min_doc_id(
                windows, min_ids[has_window]
            )
            matched = np.zeros(len(distinct), bool)
            matched[has_window] = window_min_ids[groups] < min_ids[has_window]
            hits = unresolved[matched[content_ids[unresolved]]]
            batch["first"][hits[~is_dup[hits]]] = offset
            batch["last"][hits] = offset
            is_dup[hits] = True
        return layout.spans(batch.compress(is_dup))


def _group_with_min_doc_id(
    rows: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group identical byte rows.

    Return each row's group id, and each group's first row index and minimum `doc_id`.
    """
    strings = as_byte_strings(rows)
    order = np.argsort(strings, kind="stable")
    runs = arrays.run_offsets(strings[order])
    groups = np.empty(len(rows), np.int64)
    groups[order] = arrays.offsets_to_row_indices(runs)
    return groups, order[runs[:-1]], np.minimum.reduceat(doc_ids[order], runs[:-1])
