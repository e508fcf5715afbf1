"""Remove boilerplate lines by mining line templates with a log-parsing tree.

The tree follows Drain (He et al., 2017). Tokens containing a digit are variable fields. A line's
token count and leading tokens determine its leaf, where it is assigned to the most similar
template; positions that differ become variable too. The path to a leaf is the shuffle key, so
leaves are mined in parallel, and tokens are shuffled as 40-bit hash codes.

An oversized leaf is mined in slices. The first line of each resulting template, its
representative, is then mined again in a candidate block with potentially similar representatives
from other slices. A candidate block is never sliced: it is only split in ways that keep every
pair of similar representatives together.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from almoner.functions.ordering import asc
from almoner.llm import arrays
from almoner.llm.frames import (
    left_join_by_doc_id,
    broadcast_if_small,
    select_texts_with_id,
    unique_column_name,
    workspace,
)
from almoner.operators.joins import join_summary, restrict_to, union_all
from almoner.operators.windows import SLICE_COLUMN, SplitWindow
from almoner.sources.scratch import materialize

VARIABLE_TOKEN = 0
WILDCARD = "<*>"

_LINES_SCHEMA = (
    "doc_id long, line_no int, leaf long, line long, copies long, codes binary"
)
# `n_lines` and `copies` are per-template totals. `codes` is set only for representatives in a
# sliced leaf.
_MATCHES_SCHEMA = pa.schema(
    dict.fromkeys(["leaf", "line", "template_id", "n_lines", "copies"], pa.int64())
    | {"fields": pa.list_(pa.int32()), "codes": pa.binary()}
)
# Four-byte codes would cause hash collisions between tokens in a leaf of 100,000 lines.
_CODE_BYTES = 5


@dataclass(frozen=True)
class TemplateTree:
    """Template miner, with thresholds for matching lines and for treating a template as recurring.

    A line matches a template if the fraction of equal positions is at least `similarity`. A leaf
    with more than `leaf_lines` distinct lines is mined in slices, whose templates are then merged.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    similarity: float = 0.7
    leaf_lines: int = 5_000

    def parse(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per non-blank line. Among duplicates in a slice, only the first has codes."""
        for batch in arrays.slice_text_batches(batches, 2 << 20):
            data, offsets = arrays.byte_view(batch["text"])
            starts, ends, _ = arrays.find_word_spans(data, offsets)
            newlines = np.flatnonzero(data == ord("\n"))
            line_offsets = np.unique(
                np.searchsorted(starts, np.concatenate([offsets, newlines]))
            )
            tokens = _masked_tokens(data, starts, ends, line_offsets)
            token_counts = np.diff(line_offsets)
            positions = arrays.ragged_arange(token_counts)
            positional_hashes = arrays.mix64(tokens + positions.view(np.uint64))
            prefix_hashes = arrays.ragged_sum(
                positional_hashes * (positions < self.leading_tokens), line_offsets
            )
            line_hashes = arrays.ragged_sum(positional_hashes, line_offsets).view(
                np.int64
            )

            _, first_indices, occurrences = np.unique(
                line_hashes, return_index=True, return_counts=True
            )
            copies = np.zeros(len(token_counts), np.int64)
            copies[first_indices] = occurrences
            codes = _pack_tokens(tokens[np.repeat(copies > 0, token_counts)])

            line_starts = starts[line_offsets[:-1]]
            doc_indices = np.searchsorted(offsets, line_starts, "right") - 1
            line_no = np.searchsorted(newlines, line_starts) - np.searchsorted(
                newlines, offsets[doc_indices]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "line_no": line_no.astype(np.int32),
                    "leaf": (prefix_hashes + arrays.mix64(-token_counts)).view(
                        np.int64
                    ),
                    "line": line_hashes,
                    "copies": copies,
                    "codes": arrays.to_binary_array(
                        codes, arrays.counts_to_offsets(token_counts * (copies > 0))
                    ),
                }
            )

    def mine(
        self, batches: Iterator[pa.RecordBatch], max_slice_lines: int | None = None
    ) -> Iterator[pa.RecordBatch]:
        """Match sorted lines to templates, skipping those that cannot recur.

        Each group is mined whole, or in further slices of `max_slice_lines` if that is set.
        """
        matches = (
            match
            for (*_, leaf, is_sliced), rows in arrays.iter_row_groups(batches, keys=3)
            for match in self._mine_leaf(leaf, is_sliced, rows, max_slice_lines)
        )
        while chunk := list(itertools.islice(matches, arrays.SLICE_ROWS)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), _MATCHES_SCHEMA)

    def _mine_leaf(
        self,
        leaf: int,
        is_sliced: bool,
        rows: Iterator[tuple],
        max_slice_lines: int | None,
    ) -> Iterator[tuple]:
        duplicate_groups = itertools.groupby(rows, key=lambda row: row[:-1])
        distinct_rows = (
            (*line, sum(row[-1] for row in group)) for line, group in duplicate_groups
        )
        while chunk := list(itertools.islice(distinct_rows, max_slice_lines)):
            *_, line_hashes, codes, copies = zip(*chunk, strict=True)
            is_sliced = is_sliced or len(chunk) == max_slice_lines
            min_support = 1 if is_sliced else self.min_documents
            if sum(copies) < min_support:
                continue
            tokens = _unpack_tokens(b"".join(codes)).reshape(len(chunk), -1)
            templates, assignments = self._generalise(tokens)
            sizes = np.bincount(assignments)
            support = np.bincount(assignments, copies).astype(np.int64)
            seen_clusters = set()
            for line_idx in np.flatnonzero(support[assignments] >= min_support):
                cluster = assignments[line_idx]
                template_id = (
                    xxhash.xxh64_intdigest(
                        templates[cluster].tobytes(), leaf % (1 << 64)
                    )
                    >> 1
                )
                fields = np.flatnonzero(templates[cluster] == VARIABLE_TOKEN).tolist()
                representative = (
                    codes[line_idx]
                    if is_sliced and cluster not in seen_clusters
                    else None
                )
                seen_clusters.add(cluster)
                yield leaf, line_hashes[line_idx], template_id, sizes[cluster], support[
                    cluster
                ], fields, representative

    def _generalise(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cluster equal-length lines, returning the templates and each line's template index."""
        templates = lines.copy()
        assignments = np.zeros(len(lines), np.int64)
        n_templates = 1
        for line_idx, line in enumerate(lines[1:], 1):
            match_counts = (templates[:n_templates] == line).sum(axis=1)
            best = match_counts.argmax()
            if match_counts[best] / len(line) >= self.similarity:
                templates[best, templates[best] != line] = VARIABLE_TOKEN
            else:
                best, n_templates = n_templates, n_templates + 1
                templates[best] = line
            assignments[line_idx] = best
        return templates[:n_templates], assignments

    def segments(self, codes: Column, positions: Column | None = None) -> Column:
        """Hash interleaved segments of a line for use as blocking keys.

        There is one more segment than the number of positions in which similar lines can differ.
        The segments cover the whole line, or only the given `positions`, in which case some may
        be empty.
        """
        length = _token_count(codes)
        min_matches = F.greatest(
            F.ceil(length * self.similarity - 1e-9).cast("int"), F.lit(1)
        )
        n_segments = length - min_matches + 1
        n_positions = length if positions is None else F.size(positions)

        def get_token(index: Column) -> Column:
            return _token_at(
                codes, index if positions is None else F.get(positions, index)
            )

        def hash_segment(start: Column) -> Column:
            tokens = F.transform(
                F.sequence(start, n_positions - 1, n_segments), get_token
            )
            return F.xxhash64(start, F.when(start < n_positions, tokens))

        return F.transform(F.sequence(F.lit(0), n_segments - 1), hash_segment)


def _pack_tokens(tokens: np.ndarray) -> np.ndarray:
    """Truncate each token hash to its low `_CODE_BYTES` bytes."""
    low_bytes = (
        tokens.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, :_CODE_BYTES]
    )
    return low_bytes.ravel().view(f"V{_CODE_BYTES}")


def _unpack_tokens(codes: bytes) -> np.ndarray:
    values = arrays.sliding_uint64(np.frombuffer(codes, np.uint8))[::_CODE_BYTES]
    return values & np.uint64((1 << 8 * _CODE_BYTES) - 1)


def _token_count(codes: Column) -> Column:
    return (F.length(codes) / _CODE_BYTES).cast("int")


def _token_at(codes: Column, position: Column) -> Column:
    return F.substring(codes, position * _CODE_BYTES + 1, _CODE_BYTES)


def _masked_tokens(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, line_offsets: np.ndarray
) -> np.ndarray:
    """Hash tokens and mask those with digits. Mostly numeric lines are data and stay unmasked."""
    tokens = arrays.hash_spans(data, starts, ends) | np.uint64(1)
    digit_positions = np.flatnonzero((data >= ord("0")) & (data <= ord("9")))
    has_digit = np.zeros(len(tokens), np.int32)
    has_digit[np.searchsorted(starts, digit_positions, "right") - 1] = 1
    token_counts = np.diff(line_offsets)
    is_text_line = 2 * arrays.ragged_sum(has_digit, line_offsets) <= token_counts
    tokens[(has_digit > 0) & np.repeat(is_text_line, token_counts)] = VARIABLE_TOKEN
    return tokens


def find_recurring_lines(
    documents: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each line whose template occurs in at least `tree.min_documents` documents.

    The columns are `doc_id`, `line_no` (zero-based, split on line feeds), `template_id`, `fields`
    (the template's variable positions), `n_documents` and `first_doc_id` (the lowest id among
    those documents). Blank lines, null texts and rows with a null id have no template. Duplicate
    rows count once.
    """
    with workspace(documents.sparkSession) as persist_result:
        lines = materialize(
            select_texts_with_id(documents).mapInArrow(tree.parse, _LINES_SCHEMA)
        )
        occurrences = lines.select("doc_id", "line_no", "line")
        matched = materialize(
            occurrences.join(_match_templates(lines, tree), "line").drop("line")
        )
        recurring = (
            matched.select("template_id", "doc_id")
            .distinct()
            .groupBy("template_id")
            .agg(
                F.count("*").alias("n_documents"), F.min("doc_id").alias("first_doc_id")
            )
            .where(F.col("n_documents") >= tree.min_documents)
        )
        return persist_result(
            join_summary(matched, recurring, ["template_id"], "inner")
        )


def _match_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return `template_id` and `fields` for each distinct `line` whose template could recur."""
    matches = materialize(_mine_leaves(lines.where("copies > 0"), tree))
    local_matches = matches.select("line", "template_id", "fields")
    representatives = matches.where("codes is not null").withColumn(
        "line", F.col("template_id")
    )
    if representatives.isEmpty():
        return local_matches
    blocks = _assign_candidate_blocks(
        representatives.select("leaf", "line", "codes", "copies"), tree
    )
    merged_templates = (
        _mine_partitions(blocks.withColumn("sliced", F.lit(False)), "meeting", tree)
        .where("n_lines > 1")
        .groupBy("line")
        .agg(F.max(F.struct("copies", "template_id", "fields")))
    )
    merged_fields = F.array_sort(F.array_union("fields", "united.fields"))
    return join_summary(
        local_matches, merged_templates.toDF("template_id", "united"), ["template_id"]
    ).select(
        "line",
        F.coalesce("united.template_id", "template_id").alias("template_id"),
        F.coalesce(merged_fields, "fields").alias("fields"),
    )


def _assign_candidate_blocks(
    representatives: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Assign representatives to candidate blocks so that all those of one template share a block.

    Returns one row per representative and block, with the block id in `meeting`. An oversized
    block is split repeatedly, by segments of the positions in which its members differ, until it
    fits. It is left whole if splitting would not reduce the number of candidate pairs, as when
    its members are nearly identical.
    """
    blocks = _split_oversized_blocks(
        representatives.withColumn("crowd", F.col("leaf")), tree
    )
    final_blocks = []
    pair_count = F.pow("count", 2)
    while True:
        block_sizes = blocks.groupBy("meeting").count()
        oversized = materialize(block_sizes.where(F.col("count") > tree.leaf_lines))
        if oversized.isEmpty():
            return union_all([*final_blocks, blocks])
        members = restrict_to(blocks, oversized, ["meeting"])
        members = members.withColumn("crowd", F.col("meeting")).drop("meeting")
        sub_blocks = _split_oversized_blocks(
            members, tree, _differing_positions(members)
        )
        unsplittable = materialize(
            sub_blocks.groupBy("crowd", "meeting")
            .count()
            .groupBy("crowd")
            .agg(F.sum(pair_count).alias("pairs_left"))
            .join(oversized.toDF("crowd", "count"), "crowd")
            .where(F.col("pairs_left") >= pair_count)
            .select("crowd")
        )
        final_blocks.append(join_summary(blocks, oversized, ["meeting"], "left_anti"))
        final_blocks.append(
            restrict_to(blocks, unsplittable.toDF("meeting"), ["meeting"])
        )
        blocks = join_summary(sub_blocks, unsplittable, ["crowd"], "left_anti")


def _split_oversized_blocks(
    representatives: DataFrame,
    tree: TemplateTree,
    differing_positions: DataFrame | None = None,
) -> DataFrame:
    """Split each parent block (`crowd`) into sub-blocks (`meeting`) that share a segment hash.

    All lines of a template share the segments that contain no variable field. A sub-block's id
    is derived from its lowest `line`, so lines that share many segments are still grouped only
    once.
    """
    enriched, positions = representatives, None
    if differing_positions is not None:
        enriched = join_summary(representatives, differing_positions, ["crowd"])
        positions = F.col("positions")
    signature = F.explode(tree.segments(F.col("codes"), positions)).alias("signature")
    segments = enriched.select("crowd", "line", "copies", signature)
    could_recur = (F.min("line") < F.max("line")) & (
        F.sum("copies") >= tree.min_documents
    )
    shared_segments = (
        segments.groupBy("crowd", "signature")
        .agg(
            F.xxhash64("crowd", F.min("line")).alias("meeting"),
            could_recur.alias("could_recur"),
        )
        .where("could_recur")
    )
    assignments = join_summary(
        segments, shared_segments, ["crowd", "signature"], "inner"
    )
    assignments = assignments.select("crowd", "line", "meeting").distinct()
    return materialize(
        join_summary(representatives, assignments, ["crowd", "line"], "inner")
    )


def _differing_positions(representatives: DataFrame) -> DataFrame:
    """Return the token `positions` that vary within each parent block (`crowd`).

    The most varied positions come first, so that each segment gets one of them.
    """
    codes = F.col("codes")
    tokens = F.transform(
        F.sequence(F.lit(0), _token_count(codes) - 1), lambda i: _token_at(codes, i)
    )
    ranked = F.array_sort(F.collect_list(F.struct("commonest", "position")))
    return materialize(
        representatives.select("crowd", F.posexplode(tokens).alias("position", "token"))
        .groupBy("crowd", "position", "token")
        .count()
        .groupBy("crowd", "position")
        .agg(F.max("count").alias("commonest"), F.count("*").alias("tokens"))
        .where("tokens > 1")
        .groupBy("crowd")
        .agg(ranked["position"].alias("positions"))
    )


def _mine_leaves(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Mine each leaf in a single task, or in sorted slices if it is oversized."""
    lines = lines.withColumn("opening", F.substring("codes", 1, 6 * _CODE_BYTES))
    order_by = [asc("opening"), asc("line")]
    distinct_lines = materialize(lines.select("leaf", "opening", "line").distinct())
    window = SplitWindow.fit(
        distinct_lines, ["leaf"], order_by, (tree.leaf_lines, tree.leaf_lines)
    )
    sliced_lines = window.with_slice(lines).withColumn("sliced", window.in_split_group)
    return _mine_partitions(sliced_lines, SLICE_COLUMN, tree, 2 * tree.leaf_lines)


def _mine_partitions(
    lines: DataFrame,
    partition_col: str,
    tree: TemplateTree,
    max_slice_lines: int | None = None,
) -> DataFrame:
    """Repartition by `leaf` and `partition_col`, and mine each group in a single task."""
    return (
        lines.repartition("leaf", partition_col)
        .sortWithinPartitions("leaf", partition_col, "codes", "line")
        .select(partition_col, "leaf", "sliced", "line", "codes", "copies")
        .mapInArrow(
            lambda batches: tree.mine(batches, max_slice_lines),
            from_arrow_schema(_MATCHES_SCHEMA),
        )
    )


def drop_recurring_lines(
    documents: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Remove the lines found by `find_recurring_lines` from `text` and add `n_dropped_lines`.

    All rows and columns are preserved. With `keep_first`, each template's lines are retained in
    the document with the lowest id, so one copy of a heavily duplicated text remains. A text
    whose lines are all removed becomes empty. Null texts and rows with a null id are unchanged,
    and duplicate rows all get the same result.
    """
    with workspace(documents.sparkSession) as persist_result:
        lines = find_recurring_lines(documents, tree)
        if keep_first:
            lines = lines.where("doc_id != first_doc_id")
        lines_to_drop = persist_result(
            lines.groupBy("doc_id").agg(F.collect_set("line_no").alias("numbers"))
        )
    joined, dropped_col = left_join_by_doc_id(
        documents, broadcast_if_small(lines_to_drop, 40 + 4 * F.size("numbers"))
    )
    lines_col = unique_column_name(joined, "_lines")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get(lines_col, i)), "\n"
    )
    is_unchanged = F.col(dropped_col).isNull()
    return (
        joined.withColumn(lines_col, F.when(~is_unchanged, F.split("text", "\n")))
        .withColumn("text", F.when(is_unchanged, F.col("text")).otherwise(cleaned_text))
        .withColumn("n_dropped_lines", F.coalesce(F.array_size(dropped_col), F.lit(0)))
        .drop(lines_col, dropped_col)
    )


def find_recurring_templates(
    documents: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each recurring `template` as text, with `<*>` for its fields, and `n_documents`."""
    examples = (
        find_recurring_lines(documents, tree)
        .where("doc_id = first_doc_id")
        .groupBy("template_id", "doc_id", "fields", "n_documents")
        .agg(F.min("line_no").alias("line_no"))
    )
    line = F.get(F.split("text", "\n"), F.col("line_no"))
    tokens = F.transform(
        F.regexp_extract_all(line, F.lit(r"\S+"), 0),
        lambda token, position: F.when(
            F.array_contains("fields", position), WILDCARD
        ).otherwise(token),
    )
    return (
        examples.join(select_texts_with_id(documents), "doc_id")
        .select(
            "template_id", F.array_join(tokens, " ").alias("template"), "n_documents"
        )
        .distinct()
    )
