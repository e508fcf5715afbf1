"""Id assignment for registrations in the mixed feed: the current maximum id plus one.

A block tracks the ids that its own requests reference. Of the remaining ids, it needs only the
highest one that exists at the start of the block, called its *id floor*.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MaxIdByBlock = dict[int, int | None]


def get_max_id_by_block(id_ranges: DataFrame, blocks: Sequence[int]) -> MaxIdByBlock:
    """Return, for each block, the highest `ev_id` whose range from `first` to `last` contains it.

    Avoids a range join by using aligned power-of-two intervals, as in a segment tree. A range is
    covered by at most two intervals of each size, and a block lies in one interval of each size.
    Only about two maxima per block are collected to the driver.
    """
    sizes = [1 << level for level in range((max(blocks) + 1).bit_length())]
    size = F.col("size")
    last = F.coalesce("last", F.lit(max(blocks)))
    bounds = F.ceil(F.col("first") / size), F.floor((last + 1) / size) - 1
    intervals = (
        id_ranges.groupBy("first", "last")
        .agg(F.max("ev_id").alias("ev_id"))
        .withColumn("size", F.explode(F.lit(sizes)))
        .where(bounds[0] <= bounds[1])
        .withColumn("stretch", F.explode(F.array(*bounds)))
        .groupBy("size", "stretch")
        .agg(F.max("ev_id"))
    )
    max_ids = {(size, interval): ev_id for size, interval, ev_id in intervals.collect()}
    return {
        b: _max_non_null(*(max_ids.get((size, b // size)) for size in sizes))
        for b in blocks
    }


def propagate_max_ids(
    computed: MaxIdByBlock, previous: MaxIdByBlock, block_summaries: Mapping[int, tuple]
) -> MaxIdByBlock:
    """Propagate a changed id floor to all later blocks at once, instead of one per iteration.

    `block_summaries` holds each block's final maximum id and its count of registrations that still
    exist. After a block whose floor is unchanged from `previous`, the `computed` floor is used, so
    estimates never override converged values.
    """
    id_floors, estimate = {}, None
    for block, id_floor in computed.items():
        id_floors[block] = id_floor if estimate is None else estimate
        estimate = None
        if block in block_summaries and id_floors[block] != previous[block]:
            final_max_id, registration_count = block_summaries[block]
            explicit_max_id = (
                final_max_id
                if final_max_id != (previous[block] or 0) + registration_count
                else None
            )
            estimate = _max_non_null(
                (id_floors[block] or 0) + registration_count, explicit_max_id
            )
    return id_floors


def _max_non_null(*ids: int | None) -> int | None:
    return max((ev_id for ev_id in ids if ev_id is not None), default=None)
