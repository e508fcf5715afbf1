"""Enforce the budget cap with an ordered fold over each project's spend.

The input rows, called steps, have these columns (amounts in whole cents):

- `_project`, and `_room`, the headroom between its opening spend and its cap;
- `seq` and `_own`, the sort keys;
- `_cents`, the change in spend, and `_needs`, the headroom required (null if no cap applies);
- `_origin`, the `seq` of a capped step in the same project that must be accepted for this one to
  take effect, if any; and `_origin_admitted`, the outcome assumed for that step if the two are
  folded in different slices.

Window functions resolve most steps. Up to a project's first rejection its spend is a running sum,
so a project with no rejections needs no further work. After that, an upper bound on the headroom
identifies most rejections. Only the remaining steps are folded in Python, as plain numbers and
with projects in parallel. If a project has too many of them for one task, it is split into slices
and the remaining headroom is carried from each slice to the next.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from almoner.functions.ordering import asc
from almoner.operators.joins import join_summary, union_all
from almoner.operators.windows import (
    SLICE_COLUMN,
    WindowAggregate,
    SplitWindow,
    max_preceding,
    sum_preceding,
)
from almoner.sources.scratch import IterationCheckpoint, materialize

# Minimum and maximum steps per slice. A smaller slice would cost more to schedule than to fold.
SLICE_LIMITS = (20_000, 2_000_000)

_STEP_ORDER = ["seq", "_own"]
_NUMERIC_COLUMNS = [
    "_project",
    *_STEP_ORDER,
    "_cents",
    "_needs",
    "_origin",
    "_origin_admitted",
]
# Wide enough to sum any number of steps without overflow.
_WIDE_DECIMAL = "decimal(24,0)"


def apply_budget_cap(steps: DataFrame) -> DataFrame:
    """Add `_over_budget` and `_change`, the project's cumulative spend change through each step."""
    steps = materialize(steps)
    window = _build_project_window(steps, SLICE_LIMITS)
    unresolved = select_unresolved_steps(
        steps.select(*_NUMERIC_COLUMNS, "_room"), window
    )
    folded = _fold_slices_sequentially(unresolved) if window.cuts else _walk(unresolved)

    fold_state = F.when(F.col("_left").isNotNull(), F.struct(*_STEP_ORDER, "_left"))
    outcomes = steps.join(
        folded.select(*_STEP_ORDER, "_admitted", "_left"), _STEP_ORDER, "left"
    )
    scanned = window.scan(
        outcomes, _sum=_sum_preceding_cents(), _walked=max_preceding(fold_state)
    )
    headroom = F.greatest(fold_state, "_walked")["_left"]
    is_rejected = headroom.isNotNull() & ~F.col("_admitted").eqNullSafe(True)
    return scanned.withColumns(
        {
            "_over_budget": F.col("_needs").isNotNull() & is_rejected,
            "_change": F.coalesce(
                F.col("_room") - headroom, F.col("_sum") + F.col("_cents")
            ),
        }
    )


def select_unresolved_steps(steps: DataFrame, window: SplitWindow) -> DataFrame:
    """Return each project's first rejected step and the undecided steps after it.

    `_room` is set to the headroom at that first rejection.

    After a rejected expense, the headroom is below what the expense required; after an accepted
    one, it is reduced by the amount. The headroom is therefore at most what some earlier rejection
    would have left had all later steps been accepted. It is also at most any earlier such bound
    plus the refunds since then.
    """

    def scan(df: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        scanned = window.scan(df, **aggregates)
        # Materialize because the next scan reads a split project twice.
        return materialize(scanned) if window.cuts else scanned

    cents, required = F.col("_cents"), F.col("_needs")
    # Lower bound on the headroom a step consumes, unless it is a rejected expense.
    min_consumed = F.when(F.col("_origin").isNull(), cents).otherwise(
        F.least(cents, F.lit(0))
    )
    running_totals = scan(
        steps,
        _sum=_sum_preceding_cents(),
        _taken=sum_preceding(min_consumed.cast(_WIDE_DECIMAL)),
        _refunded=sum_preceding(F.greatest(-cents, F.lit(0)).cast(_WIDE_DECIMAL)),
    ).withColumn("_left", F.col("_room") - F.col("_sum"))

    exceeds_budget = required > F.col("_left")
    bound_if_rejected = required - 1 + F.col("_taken") + cents
    # Invert `seq` so that the max aggregate selects the earliest rejection.
    rejection = F.when(
        exceeds_budget, F.struct(F.bitwise_not("seq").alias("priority"), "_left")
    )
    bounded = scan(
        running_totals,
        _refusal=max_preceding(rejection),
        _peak=max_preceding(F.when(cents > 0, bound_if_rejected)),
    ).withColumn("_bound", F.greatest("_peak", "_room") - F.col("_taken"))
    tightened = window.scan(
        bounded, _tightest=max_preceding(F.col("_refunded") - F.col("_bound"))
    )

    max_headroom = F.least("_bound", F.col("_refunded") - F.col("_tightest"))
    undecided = F.coalesce(required <= max_headroom, cents != 0)
    needs_fold = F.when(F.col("_refusal").isNotNull(), undecided).otherwise(
        exceeds_budget
    )
    headroom = F.coalesce("_refusal._left", "_left").cast(
        steps.schema["_room"].dataType
    )
    since_seq = F.col("seq").alias("_since")
    return tightened.where(needs_fold).select(
        *_NUMERIC_COLUMNS, headroom.alias("_room"), since_seq
    )


def _sum_preceding_cents() -> WindowAggregate:
    return sum_preceding(F.col("_cents").cast(_WIDE_DECIMAL))


def _build_project_window(steps: DataFrame, limits: tuple[int, int]) -> SplitWindow:
    return SplitWindow.fit(
        steps, ["_project"], [asc(name) for name in _STEP_ORDER], limits
    )


def _fold_slices_sequentially(unresolved: DataFrame) -> DataFrame:
    """Fold each project's slices in order, carrying the remaining headroom from one to the next.

    Removing rejected steps tightens the bounds, so they are first reapplied for as long as each
    pass halves the number of steps in projects that span multiple slices.
    """
    checkpoint = IterationCheckpoint()
    previous_count = math.inf
    while True:
        unresolved = checkpoint.replace(unresolved)
        window = _build_project_window(unresolved, (SLICE_LIMITS[1],) * 2)
        if not window.cuts:
            return materialize(_walk(unresolved))
        if (
            remaining_count := unresolved.where(window.in_split_group).count()
        ) > previous_count / 2:
            break
        unresolved = select_unresolved_steps(unresolved, window)
        previous_count = remaining_count

    sliced = window.with_slice(unresolved)
    slices = (
        sliced.where(window.in_split_group).select("_project", SLICE_COLUMN).distinct()
    )
    slice_index = (
        F.row_number().over(Window.partitionBy("_project").orderBy(SLICE_COLUMN)) - 1
    )
    indexed_steps = join_summary(
        sliced, slices.withColumn("leg", slice_index), ["_project", SLICE_COLUMN]
    )
    indexed_steps = materialize(indexed_steps.fillna({"leg": 0}), partition_by=["leg"])

    folded_slices, carried_state = [], None
    for index in range(indexed_steps.agg(F.max("leg")).first()[0] + 1):
        steps = indexed_steps.where(F.col("leg") == index)
        if index:
            steps = join_summary(
                steps.drop("_room", "_since"), carried_state, ["_project"]
            )
        folded_slices.append(materialize(_walk(steps)))
        carried_state = (
            folded_slices[-1]
            .where("_last")
            .selectExpr("_project", "_left AS _room", "_since")
        )
    return union_all(folded_slices)


def _walk(steps: DataFrame) -> DataFrame:
    """Fold each project's steps in order and return the first, last and `_admitted` ones.

    `_left` is the headroom after the step. A project's first step supplies the initial `_room` and
    `_since`, the `seq` before which all steps were accepted. The helper functions are nested and
    self-contained so that executors do not need this package installed.
    """
    schema = pa.schema(
        dict.fromkeys(["_project", "seq", "_since"], pa.int64())
        | dict.fromkeys(["_own", "_admitted", "_last"], pa.bool_())
        | {"_left": pa.decimal128(38, 0)}
    )

    def fold_project(rows: Iterator[tuple]) -> Iterator[tuple]:
        first_row, accepted_seqs = next(rows), set()
        start_seq = first_row[1]
        headroom = int(first_row[-2])
        since_seq = first_row[-1]
        for row, next_row in itertools.pairwise(
            itertools.chain([first_row], rows, [None])
        ):
            project, seq, own, cents, required, origin_seq, origin_accepted, *_ = row
            if required is not None:
                accepted = required <= headroom
            elif origin_seq is None or origin_seq < since_seq:
                accepted = True
            else:
                accepted = (
                    origin_seq in accepted_seqs
                    if origin_seq >= start_seq
                    else origin_accepted
                )
            if accepted:
                headroom -= cents
                accepted_seqs.add(seq)
            if accepted or row is first_row or not next_row:
                yield project, seq, since_seq, own, accepted, not next_row, headroom

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        projects = itertools.groupby(rows, key=lambda row: row[0])
        results = (
            result
            for _, project_rows in projects
            for result in fold_project(project_rows)
        )
        while chunk := list(itertools.islice(results, 10_000)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema)

    return (
        steps.select(*_NUMERIC_COLUMNS, "_room", "_since")
        .repartition("_project")
        .sortWithinPartitions("_project", *_STEP_ORDER)
        .mapInArrow(fold_partition, from_arrow_schema(schema))
    )
