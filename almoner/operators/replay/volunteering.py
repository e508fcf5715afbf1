"""Replay volunteer and participation requests from the mixed feed.

A volunteer can be deleted only while they have no participations. A participation requires an
existing volunteer, and a new one requires an unused (event, volunteer) pair. A registration is an
insert whose generated id also depends on earlier requests.

The feed is split into blocks of consecutive requests that are replayed in parallel, so a dependency
chain of any length within a block takes one iteration. Between iterations, each block receives the
changes that earlier blocks made to its keys, and is replayed again only if those inputs changed.
A block depends only on earlier blocks, so each iteration finalizes at least one more, and the
result converges to that of sequential row-by-row processing.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from almoner.functions.logic import all_of, any_of
from almoner.functions.ordering import asc
from almoner.operators.changes import is_stored, prevalidate_changes
from almoner.operators.intake import (
    PARTICIPATION_KEYS,
    as_participations,
    count_stored_matches,
)
from almoner.operators.joins import (
    flag_key_exists,
    join_hashed,
    join_summary,
    union_all,
)
from almoner.operators.replay import block_walk as facts
from almoner.operators.replay.fixed_point import with_converged_verdicts
from almoner.operators.replay.next_ids import (
    MaxIdByBlock,
    propagate_max_ids,
    get_max_id_by_block,
)
from almoner.operators.rules import (
    exceeds_column_size,
    with_foreign_key_flags,
    is_kind,
    violates_foreign_key,
    apply_rejection_rules,
    is_undecided,
)
from almoner.operators.windows import SLICE_COLUMN, SplitWindow
from almoner.schema import EVENT_VOLUNTEERS, VOLUNTEER, Table
from almoner.session import concurrent_map, run_concurrently, get_shuffle_partitions
from almoner.sources.scratch import IterationCheckpoint, materialize
from almoner.sources.tables import Tables

# Minimum and maximum number of requests per block.
BLOCK_LIMITS = (10_000, 200_000)

_FACT_KEY = ["fact", "a", "b"]
_COUNT_FACTS = [facts.HOLDERS, facts.CHILDREN]

# The feed inserts and deletes volunteers, so that foreign key is checked as of each request.
_PARTICIPATION = dataclasses.replace(
    EVENT_VOLUNTEERS,
    fields=tuple(
        (
            dataclasses.replace(field, parent=None)
            if field.parent == VOLUNTEER.name
            else field
        )
        for field in EVENT_VOLUNTEERS.fields
    ),
)


def replay_volunteering(
    tables: Tables,
    volunteers: DataFrame,
    participations: DataFrame,
    registrations: DataFrame,
) -> dict[Table, DataFrame]:
    """Validate volunteer changes, participation changes and registration calls together.

    Returns the requests with their verdicts for each of the two tables.
    """
    prevalidated = [
        prevalidate_changes(tables, VOLUNTEER, volunteers).drop("_stored"),
        prevalidate_changes(
            tables, _PARTICIPATION, participations, remember=PARTICIPATION_KEYS
        ),
        apply_rejection_rules(
            with_foreign_key_flags(
                as_participations(registrations), tables, _PARTICIPATION
            ),
            MISSING=any_of(F.col(key).isNull() for key in PARTICIPATION_KEYS),
            TOO_LARGE=exceeds_column_size(_PARTICIPATION),
            NO_PARENT=violates_foreign_key(_PARTICIPATION),
        ),
    ]
    volunteer_df, participation_df, registration_df = concurrent_map(
        registrations.sparkSession, materialize, prevalidated
    )
    verdicts = _resolve_verdicts(
        tables,
        _build_pending_requests(
            tables, volunteer_df, union_all([participation_df, registration_df])
        ),
    )
    # A registration for an existing pair is skipped, regardless of any other validation errors.
    reset_registrations = registration_df.withColumn(
        "verdict", F.lit(None).cast("string")
    )
    resolved_registrations = with_converged_verdicts(
        reset_registrations, verdicts, EVENT_VOLUNTEERS.key
    )
    return {
        VOLUNTEER: with_converged_verdicts(volunteer_df, verdicts),
        EVENT_VOLUNTEERS: union_all(
            [
                with_converged_verdicts(participation_df, verdicts),
                resolved_registrations,
            ]
        ),
    }


def _build_pending_requests(
    tables: Tables, volunteers: DataFrame, participations: DataFrame
) -> DataFrame:
    """Union registrations and undecided posts into a narrow DataFrame with their stored state."""
    stored = tables.event_volunteers
    join_keys = [VOLUNTEER.key]
    participation_requests = participations.withColumn(
        "entity", F.lit(EVENT_VOLUNTEERS.name)
    )
    volunteer_requests = volunteers.withColumn("entity", F.lit(VOLUNTEER.name))
    # Nearly all stored pairs are unique, so aggregating before the semi join would save nothing.
    requested_pairs = (
        participations.where(is_kind("INSERT", "REGISTER"))
        .select(*PARTICIPATION_KEYS)
        .distinct()
    )
    pair_counts = join_hashed(stored, requested_pairs, PARTICIPATION_KEYS, "left_semi")
    pair_counts = pair_counts.groupBy(*PARTICIPATION_KEYS).agg(
        F.count("*").alias("_stored_holders")
    )
    child_counts = count_stored_matches(
        stored, volunteers.where(is_kind("DELETE")), join_keys, "_stored_children"
    )
    count_columns = ["_stored_holders", "_stored_children"]
    requests = (
        union_all(
            [
                join_summary(participation_requests, pair_counts, PARTICIPATION_KEYS),
                join_summary(volunteer_requests, child_counts, join_keys),
            ]
        )
        .where(is_undecided() | is_kind("REGISTER"))
        .select(
            "seq",
            "entity",
            "kind",
            "verdict",
            "ev_id",
            *PARTICIPATION_KEYS,
            "_stored",
            *count_columns,
        )
        .fillna(0, count_columns)
    )
    return materialize(
        flag_key_exists(requests, tables.volunteer, VOLUNTEER.key, "_volunteer_stored")
    )


def _resolve_verdicts(tables: Tables, pending: DataFrame) -> DataFrame:
    """Iterate to a fixed point and return each request's `seq`, `verdict` and `ev_id`.

    Only a few numbers per block are collected to the driver.
    """
    spark = pending.sparkSession
    window = SplitWindow.fit(pending, [], [asc("seq")], BLOCK_LIMITS)
    requests = materialize(
        window.with_slice(pending).withColumnRenamed(SLICE_COLUMN, "block")
    )
    blocks = range(len(window.cuts) + 1)
    lookups = materialize(_questions(tables, requests))

    results = spark.createDataFrame(facts.RESULT_SCHEMA.empty_table())
    results_checkpoint = IterationCheckpoint()
    history_checkpoint = IterationCheckpoint()
    counts_checkpoint = IterationCheckpoint()
    previous_max_ids, previous_digests = {}, {}
    while True:
        history = history_checkpoint.replace(_build_state_history(lookups, results))
        prior_facts = history.where("asked and state is not null")
        prior_facts = prior_facts.withColumn("change", F.lit(None).cast("long"))
        if previous_max_ids:
            prior_facts = union_all(
                [
                    prior_facts,
                    counts_checkpoint.replace(_build_count_history(lookups, history)),
                ]
            )
        observed_max_ids, digests, end_states = _collect_block_summaries(
            history, prior_facts, results, blocks
        )
        max_ids = propagate_max_ids(observed_max_ids, previous_max_ids, end_states)
        stale_blocks = {
            block: max_id
            for block, max_id in max_ids.items()
            if (block, max_id) not in previous_max_ids.items()
            or digests.get(block) != previous_digests.get(block)
        }
        if not stale_blocks:
            verdicts = results.where(F.col("fact") == facts.VERDICT)
            return verdicts.select(
                F.col("a").alias("seq"), "verdict", F.col("b").alias("ev_id")
            )
        unchanged_results = results.where(~F.col("block").isin(*stale_blocks))
        results = results_checkpoint.replace(
            unchanged_results.union(_walk_blocks(requests, prior_facts, stale_blocks))
        )
        previous_max_ids, previous_digests = max_ids, digests


def _questions(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return the facts each block looks up (`asked`), plus the relevant stored rows as block -1.

    A block skips the lookup of a volunteer or count that no earlier block can change. It looks up
    every row it references, since a registration may have been assigned any id.
    """

    def make_access(
        is_lookup: bool, fact: str, condition: Column, *key_columns: str
    ) -> Column:
        access = _make_fact_key(fact, *map(F.col, key_columns)).withField(
            "asked", F.lit(is_lookup)
        )
        return F.when(
            condition & all_of(F.col(name).isNotNull() for name in key_columns), access
        )

    always, volunteer_key = F.lit(True), VOLUNTEER.key
    is_volunteer_request = F.col("entity") == VOLUNTEER.name
    accesses = F.array(
        make_access(True, facts.ROW, always, "ev_id"),
        make_access(True, facts.VOLUNTEER, always, volunteer_key),
        make_access(
            True, facts.HOLDERS, is_kind("INSERT", "REGISTER"), *PARTICIPATION_KEYS
        ),
        make_access(True, facts.CHILDREN, is_kind("DELETE"), volunteer_key),
        make_access(
            False,
            facts.VOLUNTEER,
            is_volunteer_request & is_kind("INSERT", "DELETE"),
            volunteer_key,
        ),
        make_access(False, facts.HOLDERS, always, *PARTICIPATION_KEYS),
        make_access(
            False,
            facts.HOLDERS,
            always,
            *(f"_stored.{key}" for key in PARTICIPATION_KEYS),
        ),
        make_access(False, facts.CHILDREN, ~is_volunteer_request, volunteer_key),
        make_access(False, facts.CHILDREN, always, f"_stored.{volunteer_key}"),
    )
    first_write_block = F.min(F.when(F.col("changes"), F.col("block"))).over(
        Window.partitionBy(*_FACT_KEY)
    )
    lookups = (
        requests.select("block", F.inline(accesses))
        .where("fact is not null")
        .groupBy(*_FACT_KEY, "block")
        .agg(F.max("asked").alias("asked"), F.max(~F.col("asked")).alias("changes"))
        .withColumn(
            "open", (F.col("fact") == facts.ROW) | (first_write_block < F.col("block"))
        )
        .where("asked and open")
        .drop("changes", "open")
    )

    stored_pair = F.array(*(f"_stored.{key}" for key in PARTICIPATION_KEYS)).alias(
        "state"
    )
    referenced = requests.where(is_stored()).select("ev_id", stored_pair).distinct()
    unreferenced = join_hashed(
        tables.event_volunteers, referenced, ["ev_id"], "left_anti"
    )
    stored = union_all(
        [referenced.toDF("a", "state"), unreferenced.agg(F.max("ev_id").alias("a"))]
    )
    constants = {"block": -1, "fact": facts.ROW, "b": 0}
    return union_all(
        [lookups, stored.withColumns({k: F.lit(v) for k, v in constants.items()})]
    )


def _build_state_history(lookups: DataFrame, results: DataFrame) -> DataFrame:
    """Return each lookup and write of a row or volunteer, with its `state` before that block.

    `exists` applies from the next block through `last`, the last block before one that tracks the
    row itself. A fact has at most two rows per block, so there are no hot keys.
    """
    fact_window = Window.partitionBy(*_FACT_KEY).orderBy(
        "block", F.col("asked").asc_nulls_last()
    )
    preceding_window = fact_window.rowsBetween(Window.unboundedPreceding, -1)
    writes = results.where(F.col("fact").isin(facts.ROW, facts.VOLUNTEER))
    accesses = union_all([lookups.where(~F.col("fact").isin(_COUNT_FACTS)), writes])
    states = accesses.select(
        *_FACT_KEY, "block", "asked", F.col("state").alias("written")
    ).withColumns(
        {
            "state": F.last("written", ignorenulls=True).over(preceding_window),
            "last": F.lead(
                F.col("block") - F.col("asked").isNotNull().cast("int")
            ).over(fact_window),
        }
    )
    exists = (F.col("block") < 0) | (F.array_size(F.coalesce("written", "state")) > 0)
    return states.withColumn("exists", exists).where(F.col("exists").isNotNull())


def _build_count_history(lookups: DataFrame, history: DataFrame) -> DataFrame:
    """Return the net `change` from earlier blocks to each count a block looks up, if nonzero."""
    count_lookups = lookups.where(F.col("fact").isin(_COUNT_FACTS))
    row_writes = history.where(F.col("fact") == facts.ROW).where(
        "written is not null and block >= 0"
    )
    deltas = join_hashed(
        _build_count_deltas(row_writes),
        count_lookups.select(*_FACT_KEY),
        _FACT_KEY,
        "left_semi",
    )
    preceding_window = (
        Window.partitionBy(*_FACT_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_all([count_lookups, deltas])
        .groupBy(*_FACT_KEY, "block")
        .agg(F.max("asked").alias("asked"), F.sum("change").alias("change"))
        .withColumn("change", F.sum("change").over(preceding_window))
        .where("asked and change != 0")
    )


def _build_count_deltas(rows: DataFrame) -> DataFrame:
    """Return the per-pair and per-volunteer count deltas as rows go from `state` to `written`."""
    deltas = []
    for column_name, delta in (("state", -1), ("written", 1)):
        event_id = F.get(column_name, 0)
        volunteer_id = F.get(column_name, 1)
        for key in (
            _make_fact_key(facts.HOLDERS, event_id, volunteer_id),
            _make_fact_key(facts.CHILDREN, volunteer_id),
        ):
            deltas.append(
                F.when(volunteer_id.isNotNull(), key.withField("change", F.lit(delta)))
            )
    return rows.select("block", F.inline(F.array(*deltas))).where("fact is not null")


def _make_fact_key(kind: str, a: Column, b: Column | int = 0) -> Column:
    return F.struct(
        F.lit(kind).alias("fact"), a.alias("a"), F.lit(b).cast("long").alias("b")
    )


def _collect_block_summaries(
    history: DataFrame, prior_facts: DataFrame, results: DataFrame, blocks: range
) -> list:
    """Collect each block's max id, a digest of its prior facts, and its latest end state."""
    id_lifetimes = history.where((F.col("fact") == facts.ROW) & F.col("exists")).select(
        F.col("a").alias("ev_id"), (F.col("block") + 1).alias("first"), "last"
    )
    digests = prior_facts.groupBy("block").agg(
        F.bit_xor(F.xxhash64(*_FACT_KEY, "state", "change"))
    )
    end_states = results.where(F.col("fact") == facts.CLOSING).select(
        "block", F.struct("a", "b")
    )
    return run_concurrently(
        history.sparkSession,
        lambda: get_max_id_by_block(id_lifetimes, blocks),
        lambda: dict(digests.collect()),
        lambda: dict(end_states.collect()),
    )


def _walk_blocks(
    requests: DataFrame, prior_facts: DataFrame, max_ids: MaxIdByBlock
) -> DataFrame:
    """Replay the blocks that have an entry in `max_ids`."""

    def replay_group(key, block_requests, block_facts):
        block = key[0].as_py()
        return facts.replay_block(block, block_requests, block_facts, max_ids[block])

    grouped_requests, grouped_facts = (
        df.where(F.col("block").isin(*max_ids))
        .select("block", *columns)
        .repartition(
            min(len(max_ids), get_shuffle_partitions(df.sparkSession)), "block"
        )
        .groupBy("block")
        for df, columns in (
            (requests, facts.REQUEST_COLUMNS),
            (prior_facts, facts.PRIOR_FACT_COLUMNS),
        )
    )
    return grouped_requests.cogroup(grouped_facts).applyInArrow(
        replay_group, from_arrow_schema(facts.RESULT_SCHEMA)
    )
