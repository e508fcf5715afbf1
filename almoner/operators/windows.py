"""Skew-tolerant ordered window functions.

Spark sorts each window partition in a single task, which fails when one event holds a third
of all participations, or when all donors are ranked together. `SplitWindow` range-partitions
such a group into slices by its sort order, evaluates the window on each slice in parallel, and
merges in the partial aggregates of the other slices. Groups of ordinary size are not split.

Slice boundaries come from a sample. They affect only load balancing: results are exact
regardless of the sample.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from almoner.functions.decimals import coalesce_zero
from almoner.functions.ordering import SortKey, asc, sort_columns
from almoner.operators.joins import join_null_safe
from almoner.session import ROWS_PER_TASK, get_shuffle_partitions, estimate_task_count
from almoner.sources.scratch import materialize

SLICE_COLUMN = "_slice"
TIE_COUNT_COLUMN = "_tied"

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 20
# Unless rows are wide, a smaller slice would cost more to set up than to sort.
MIN_SLICE_ROWS = 20_000
# Caps the sample size, the boundary count and the broadcast carry table at any input size.
MAX_SLICES = 10_000

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_FULL_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over a row frame, with a function that merges partial results across slices."""

    value: Column
    aggregate: Callable[[Column], Column]
    frame: tuple[int, int]
    complete: Callable[[Column, Column], Column]


def _null_safe_add(own: Column, carried: Column) -> Column:
    return coalesce_zero(own) + coalesce_zero(carried)


def sum_preceding(value: Column) -> WindowAggregate:
    """Sum `value` over the preceding rows, defaulting to 0."""
    return WindowAggregate(value, F.sum, _PRECEDING_FRAME, _null_safe_add)


def cumulative_sum(value: Column) -> WindowAggregate:
    """Sum `value` over the preceding rows and the current row, defaulting to 0."""
    return WindowAggregate(value, F.sum, _CUMULATIVE_FRAME, _null_safe_add)


def group_sum(value: Column) -> WindowAggregate:
    """Sum `value` over the whole group, defaulting to 0."""
    return WindowAggregate(
        value,
        F.sum,
        _FULL_FRAME,
        lambda own, carried: F.coalesce(carried, own, F.lit(0)),
    )


def max_preceding(value: Column) -> WindowAggregate:
    """Take the max over preceding rows. For the latest, pass a struct with the sort key first."""
    return WindowAggregate(value, F.max, _PRECEDING_FRAME, F.greatest)


def row_number() -> WindowAggregate:
    return cumulative_sum(F.lit(1))


def group_size() -> WindowAggregate:
    return group_sum(F.lit(1))


@dataclass(frozen=True)
class SplitWindow:
    """A window specification with the range boundaries used to split its large groups."""

    partition_by: tuple[str, ...]
    order_by: tuple[SortKey, ...]
    key_type: StructType
    cuts: tuple[str, ...]
    split_groups: frozenset[int]
    row_count: int
    # Number of partitions used by `scan`; None lets Spark decide.
    tasks: int | None = None

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[SortKey],
        slice_limits: tuple[float, float] | None = None,
    ) -> SplitWindow:
        """Sample `rows` to compute the slice boundaries.

        The slice size is a fraction of the mean shuffle partition size, clamped to `slice_limits`.
        `rows` is read twice, so it should be a stored or materialized table.
        """
        keys = [*map(asc, partition_by), *order_by]
        key_rows = rows.select(*(key.name for key in keys))
        row_count = rows.count()
        target_rows = row_count / (
            SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        )
        min_rows, max_rows = slice_limits or (MIN_SLICE_ROWS, math.inf)
        slice_rows = max(
            min(target_rows, max_rows),
            min_rows,
            row_count / MAX_SLICES,
            SAMPLES_PER_SLICE,
        )

        boundaries = []
        if row_count > slice_rows:
            sample = (
                key_rows.sample(SAMPLES_PER_SLICE / slice_rows, seed=0)
                .orderBy(*sort_columns(keys))
                .limit(2 * SAMPLES_PER_SLICE * MAX_SLICES)
                .select(
                    _group_hash(partition_by), F.to_json(F.struct(*key_rows.columns))
                )
                .collect()
            )
            for _, group_rows in itertools.groupby(sample, key=lambda row: row[0]):
                boundaries += list(group_rows)[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
        return cls(
            tuple(partition_by),
            tuple(order_by),
            key_rows.schema,
            tuple(boundary for _, boundary in boundaries),
            frozenset(group_hash for group_hash, _ in boundaries),
            row_count,
        )

    @property
    def in_split_group(self) -> Column:
        return _group_hash(self.partition_by).isin(sorted(self.split_groups))

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN`, a slice index that is non-decreasing in each group's sort order."""
        if not self.cuts:
            return rows.withColumn(SLICE_COLUMN, F.lit(0))
        return rows.withColumn(
            SLICE_COLUMN, F.when(self.in_split_group, self._cuts_passed()).otherwise(0)
        )

    def scan(self, rows: DataFrame, **measures: WindowAggregate) -> DataFrame:
        """Add one column per measure. `rows` may differ from the DataFrame passed to `fit`."""
        sliced = self.with_slice(rows)
        keys = [*self.partition_by, SLICE_COLUMN]
        slice_window = Window.partitionBy(*keys).orderBy(*sort_columns(self.order_by))
        partitioned = sliced.repartition(self.tasks, *keys) if self.tasks else sliced
        result = partitioned.withColumns(
            {
                name: measure.aggregate(measure.value).over(
                    slice_window.rowsBetween(*measure.frame)
                )
                for name, measure in measures.items()
            }
        )
        carried = dict.fromkeys(measures, F.lit(None))
        if self.cuts:
            result = join_null_safe(
                result, F.broadcast(self._carry(sliced, measures)), keys
            )
            carried = {name: F.col(f"_carried_{name}") for name in measures}
        return result.select(
            *(name for name in rows.columns if name not in measures),
            *(
                m.complete(F.col(name), carried[name]).alias(name)
                for name, m in measures.items()
            ),
        )

    def _carry(
        self, sliced: DataFrame, measures: dict[str, WindowAggregate]
    ) -> DataFrame:
        """Compute cross-slice aggregates for split groups, with at most two rows per boundary."""
        slice_aggregates = (
            sliced.where(self.in_split_group)
            .groupBy(*self.partition_by, SLICE_COLUMN)
            .agg(*(m.aggregate(m.value).alias(name) for name, m in measures.items()))
        )
        group_window = Window.partitionBy(*self.partition_by).orderBy(SLICE_COLUMN)
        return slice_aggregates.select(
            *self.partition_by,
            SLICE_COLUMN,
            *(
                m.aggregate(F.col(name))
                .over(
                    group_window.rowsBetween(
                        *(_FULL_FRAME if m.frame == _FULL_FRAME else _PRECEDING_FRAME)
                    )
                )
                .alias(f"_carried_{name}")
                for name, m in measures.items()
            ),
        )

    def _cuts_passed(self) -> Column:
        """Count the boundaries that sort at or before the row, using binary search."""
        boundaries = F.from_json(
            F.lit(f"[{','.join(self.cuts)}]"), ArrayType(self.key_type)
        )

        def search_step(index: Column, stride: Column) -> Column:
            probe = index + stride
            boundary = F.try_element_at(boundaries, probe)
            at_or_before = F.when(boundary.isNull(), False)
            for key in (*map(asc, self.partition_by), *self.order_by):
                boundary_value = boundary[key.name]
                row_value = F.col(key.name)
                at_or_before = at_or_before.when(
                    ~boundary_value.eqNullSafe(row_value),
                    key.precedes(boundary_value, row_value),
                )
            return F.when(at_or_before.otherwise(True), probe).otherwise(index)

        strides = [1 << bit for bit in reversed(range(len(self.cuts).bit_length()))]
        return F.aggregate(F.lit(strides), F.lit(0), search_step)


def _group_hash(partition_by: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *partition_by)


def scan_rows(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[SortKey],
    **measures: WindowAggregate,
) -> DataFrame:
    """Add window aggregates with ROWS frame semantics. The sort order should have no ties."""
    rows = materialize(rows)
    window = SplitWindow.fit(
        rows, partition_by, order_by, (MIN_SLICE_ROWS, ROWS_PER_TASK)
    )
    if window.row_count > ROWS_PER_TASK:
        window = replace(
            window, tasks=estimate_task_count(rows.sparkSession, window.row_count)
        )
    return window.scan(rows, **measures)


def with_range_aggregates(
    rows: DataFrame,
    partition_by: Sequence[str],
    order: SortKey,
    **measures: WindowAggregate,
) -> DataFrame:
    """Add window aggregates with RANGE frame semantics, so tied rows get the same result.

    Measures are evaluated on one row per distinct value, with its row count in `TIE_COUNT_COLUMN`.
    """
    rows = materialize(rows)
    keys = [*partition_by, order.name]
    value_counts = rows.groupBy(*keys).agg(F.count("*").alias(TIE_COUNT_COLUMN))
    aggregated = SplitWindow.fit(rows, partition_by, [order]).scan(
        value_counts, **measures
    )
    return join_null_safe(rows, aggregated.drop(TIE_COUNT_COLUMN), keys)
