"""Reconstruct chat conversations from email and forum messages by matching quoted text.

A message has a unique integer `message_id`, a `sent_at` of any sortable type, a `role` and a
`text`, in which quoted lines start with one `>` per level or follow an "Original Message"
separator. Passages are paragraphs and their sentences. They are compared by a hash that ignores
case and whitespace, so a quote still matches after being rewrapped or trimmed.
"""

from __future__ import annotations

import itertools
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from almoner.functions.ordering import asc
from almoner.llm.frames import workspace
from almoner.operators.joins import join_summary, union_all
from almoner.operators.windows import SplitWindow, max_preceding, row_number, scan_rows
from almoner.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_ROLE = "unknown"
# Minimum and maximum number of occurrences of one passage that a single task sorts.
SLICE_LIMITS = (0, 2_000_000)
# Shorter sentences are too common to identify their source message.
MIN_SENTENCE_CHARS = 30

_QUOTE_MARKS = re.compile(r"(?: {0,3}>)*")
_ATTRIBUTION = re.compile(r".{0,200}\b(?:wrote|writes):\s*")
_ORIGINAL_MESSAGE_SEPARATOR = re.compile(
    r" *-{2,} ?original message ?-{2,}\s*", re.IGNORECASE
)
_HEADER = re.compile(r" *(?:from|sent|date|to|cc|subject):", re.IGNORECASE)
_SENTENCE_END = re.compile(r"(?<=[.!?]) |(?<=。) ?")
_PASSAGE_TYPE = pa.struct(
    {"level": pa.int32(), "digest": pa.int64(), "weight": pa.int64()}
)
_PARSED_MESSAGE_TYPE = pa.struct(
    {"body": pa.string(), "passages": pa.list_(_PASSAGE_TYPE)}
)
_CHRONOLOGICAL_ORDER = [asc("sent_at"), asc("message_id")]


def parse_message(text: str | None) -> dict:
    """Parse a message into its unquoted `body` and the `passages` at every quote level.

    Level 0 is the author's own text. Each paragraph is hashed both alone and together with the text
    its author was quoting. The second hash distinguishes identical replies, such as "Thanks", to
    different messages. The sentences at levels 0 and 1 are hashed as well.
    """
    paragraphs, body_blocks = defaultdict(list), []
    for level, run in itertools.groupby(
        _parse_quote_levels(text or ""), key=lambda line: line[0]
    ):
        block = [line for _, line in run]
        paragraphs[level] += _normalize_paragraphs(block)
        if level == 0 and "".join(block).strip():
            body_blocks.append("\n".join(block).strip("\r\n"))

    weights = {}
    for level, level_paragraphs in paragraphs.items():
        quoted = " ".join(paragraphs.get(level + 1, ()))
        # A match in context gets double weight. A missing deeper level isn't hashed as an empty
        # context, because the quote may have been trimmed.
        contexts = (
            [(0, 1), (xxhash.xxh3_64_intdigest(quoted), 2)] if quoted else [(0, 1)]
        )
        for paragraph, (seed, factor) in itertools.product(level_paragraphs, contexts):
            weights[level, xxhash.xxh3_64_intdigest(paragraph, seed) >> 1] = (
                factor * len(paragraph)
            )
    for level in (0, 1):
        for sentence in itertools.chain.from_iterable(
            map(_SENTENCE_END.split, paragraphs[level])
        ):
            if len(sentence) >= MIN_SENTENCE_CHARS:
                weights[level, xxhash.xxh3_64_intdigest(sentence) >> 1] = len(sentence)
    return {
        "body": "\n\n".join(body_blocks),
        "passages": [(*key, n) for key, n in weights.items()],
    }


def _parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return each line's quote level and content, dropping attributions, separators and headers."""
    lines, separator_stack, in_header = [], [], False
    for line in text.split("\n"):
        prefix = _QUOTE_MARKS.match(line)[0]
        prefix_depth = prefix.count(">")
        content = line[len(prefix) :]
        while separator_stack and separator_stack[-1] > prefix_depth:
            separator_stack.pop()
        if separator := _ORIGINAL_MESSAGE_SEPARATOR.fullmatch(content):
            separator_stack.append(prefix_depth)
        if in_header := separator or (in_header and _HEADER.match(content)):
            continue
        level = prefix_depth + len(separator_stack)
        if lines and level > lines[-1][0]:
            last = -1 if lines[-1][1].strip() or len(lines) == 1 else -2
            if level > lines[last][0] and _ATTRIBUTION.fullmatch(lines[last][1]):
                del lines[last:]
        lines.append((level, content))
    return lines


def _normalize_paragraphs(lines: Iterable[str]) -> list[str]:
    return [
        " ".join(unicodedata.normalize("NFKC", " ".join(run)).casefold().split())
        for has_text, run in itertools.groupby(
            lines, key=lambda line: bool(line.strip())
        )
        if has_text
    ]


def link_replies(messages: DataFrame) -> DataFrame:
    """Return each message's `parent_id`, `thread_id`, `depth`, `turn`, `role` and unquoted `body`.

    A quoted passage is attributed to the latest earlier message that wrote it. The parent is the
    source of the most text at the shallowest quote level with any match, so a reply to a missing
    message links to an earlier ancestor. `thread_id` is the id of the root message. Turns are
    numbered from 0, ordered by time and then id, which puts every reply after its parent.

    A message with no matching quote starts a new thread. Null text is treated as empty, a null role
    becomes "unknown", and null times sort last. Rows with a null id are dropped, and duplicate ids
    keep only the earliest row.
    """

    @F.arrow_udf(from_arrow_type(_PARSED_MESSAGE_TYPE))
    def parse(texts: pa.Array) -> pa.Array:
        return pa.array(
            (parse_message(text.as_py()) for text in texts), _PARSED_MESSAGE_TYPE
        )

    with workspace(messages.sparkSession) as persist:
        role = F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role")
        parsed = materialize(
            messages.where(F.col("message_id").isNotNull())
            .select("message_id", "sent_at", role, parse("text").alias("parsed"))
            .select("message_id", "sent_at", "role", "parsed.*")
        )
        parsed = _deduplicate_messages(parsed)
        parents = materialize(_find_parents(parsed))
        threaded = (
            parsed.select("message_id", "sent_at")
            .join(_resolve_roots(parents), "message_id", "left")
            .withColumn("thread_id", F.coalesce("ancestor", "message_id"))
        )
        turns = scan_rows(
            threaded, ["thread_id"], _CHRONOLOGICAL_ORDER, number=row_number()
        )
        return persist(
            turns.join(
                parsed.select("message_id", "role", "body"), "message_id"
            ).select(
                "message_id",
                "parent_id",
                "thread_id",
                F.coalesce("depth", F.lit(0)).alias("depth"),
                (F.col("number") - 1).alias("turn"),
                "role",
                "body",
            )
        )


def _deduplicate_messages(parsed: DataFrame) -> DataFrame:
    """Keep the earliest row per `message_id`. Only rows with duplicate ids are shuffled."""
    counts = parsed.groupBy("message_id").count()
    duplicate_ids = materialize(counts.where("count > 1").select("message_id"))
    if duplicate_ids.isEmpty():
        return parsed
    row = F.struct(F.col("sent_at").isNull(), *parsed.drop("message_id").columns)
    earliest = (
        parsed.join(duplicate_ids, "message_id", "left_semi")
        .groupBy("message_id")
        .agg(F.min(row).alias("row"))
        .select("message_id", "row.*")
    )
    unique_rows = parsed.join(duplicate_ids, "message_id", "left_anti")
    return materialize(unique_rows.union(earliest.select(*parsed.columns)))


def _find_parents(parsed: DataFrame) -> DataFrame:
    """Find each reply's parent with an as-of join, so common passages don't cause a pair blowup."""
    passages = parsed.select("message_id", "sent_at", F.inline("passages"))
    passages = passages.withColumn("own", F.col("level") == 0)
    window = SplitWindow.fit(
        passages, ["digest"], [*_CHRONOLOGICAL_ORDER, asc("own")], SLICE_LIMITS
    )
    sort_key = F.struct(
        F.col("sent_at").isNull().alias("undated"), "sent_at", "message_id"
    )
    latest_source = max_preceding(F.when(F.col("own"), sort_key))
    return (
        window.scan(passages, source=latest_source)
        .where("not own and source is not null")
        .groupBy("message_id", "level", "source")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("message_id")
        .agg(F.max(F.struct(-F.col("level"), "weight", "source")).alias("best"))
        .select("message_id", F.col("best.source.message_id").alias("parent_id"))
    )


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Add each reply's root `ancestor` and its `depth`.

    Uses pointer jumping: each iteration doubles the distance covered by unresolved replies.
    """
    pending = parents.selectExpr(
        "*", "parent_id AS ancestor", "1L AS depth", "false AS arrived"
    )
    resolved = []
    while True:
        ancestors = union_all([pending, *resolved]).select(
            F.col("message_id").alias("ancestor"),
            F.struct("ancestor", "depth", "arrived").alias("above"),
        )
        updated = materialize(
            join_summary(pending, ancestors, ["ancestor"]).select(
                "message_id",
                "parent_id",
                F.coalesce("above.ancestor", "ancestor").alias("ancestor"),
                (F.col("depth") + F.coalesce("above.depth", F.lit(0))).alias("depth"),
                F.coalesce("above.arrived", F.lit(True)).alias("arrived"),
            )
        )
        resolved.append(updated.where("arrived"))
        pending = updated.where("not arrived")
        if pending.isEmpty():
            return union_all(resolved).drop("arrived")


def format_conversations(linked: DataFrame, turns_per_part: int = 100) -> DataFrame:
    """Format the threads from `link_replies` as ChatML `text`, with `message_ids` and `parent_ids`.

    Threads longer than `turns_per_part` are split across rows, numbered by `part`. Turn markers
    inside a message are escaped, so that it can't inject extra turns.
    """
    content = F.concat_ws("\n", "role", "body")
    content = F.regexp_replace(content, r"<\|(?=im_(start|end)\|>)", "< |")
    text = F.concat(F.lit(TURN_START), content, F.lit(TURN_END)).alias("text")
    turns = F.array_sort(
        F.collect_list(F.struct("turn", "message_id", "parent_id", text))
    )
    return (
        linked.groupBy(
            "thread_id", F.floor(F.col("turn") / turns_per_part).alias("part")
        )
        .agg(turns.alias("turns"))
        .select(
            "thread_id",
            "part",
            F.col("turns.message_id").alias("message_ids"),
            F.col("turns.parent_id").alias("parent_ids"),
            F.array_join("turns.text", "\n").alias("text"),
        )
    )
