"""Validate and apply batches of inserts, updates and deletes.

An INSERT is checked against all of its table's rules and has defaults applied. An UPDATE replaces
the whole row and is checked only against the constraints and the positive donation amount rule,
so it may exceed the budget cap or duplicate a registration. A DELETE never cascades.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.decimals import coalesce_zero
from almoner.operators.budget_cap import DEFAULT_CAP, project_limits, track_spend
from almoner.operators.intake import PARTICIPATION_KEYS, count_stored_matches
from almoner.operators.joins import join_summary, restrict_to
from almoner.operators.requests import ArrivalWindow
from almoner.operators.rollups import spend_by_project
from almoner.operators.rules import (
    accept_remaining,
    to_table_schema,
    with_foreign_key_flags,
    is_accepted,
    is_kind,
    apply_rejection_rules,
    build_validation_rules,
    is_undecided,
    with_defaults,
)
from almoner.operators.windows import max_preceding, sum_preceding
from almoner.schema import DONATION, EVENT_VOLUNTEERS, EXPENSES, VOLUNTEER, Table
from almoner.sources.scratch import materialize
from almoner.sources.tables import Tables

# Columns that determine how an expense counts against a budget.
SPEND_COLUMNS = ("project_id", "amount")


def prevalidate_changes(
    tables: Tables, table: Table, batch: DataFrame, remember: Sequence[str] = ()
) -> DataFrame:
    """Apply the validation rules that don't depend on other requests.

    Adds `_stored`, a struct of the stored row's `remember` columns, or null if the key isn't stored.
    """
    stored_df = restrict_to(tables[table.name], batch, [table.key]).select(
        table.key, F.struct(*(remember or [table.key])).alias("_stored")
    )
    requests = join_summary(
        with_foreign_key_flags(batch, tables, table), stored_df, [table.key]
    )
    requests = apply_rejection_rules(
        requests, MISSING=is_kind("DELETE") & F.col(table.key).isNull()
    )
    rules = {
        name: ~is_kind("DELETE") & violation
        for name, violation in build_validation_rules(table).items()
    }
    return apply_rejection_rules(with_defaults(requests, table), **rules)


def with_key_exists(
    window: ArrivalWindow,
    requests: DataFrame,
    is_valid: Column,
    initially_exists: Column,
    flag_col: str = "_present",
) -> DataFrame:
    """Add a flag for whether each request's key exists at the time the request arrives.

    `is_valid` marks requests that pass their other rules. After a valid INSERT the key exists,
    whether or not it did before, and after a valid DELETE it does not. Only the latest of these
    matters, so no verdict depends on an earlier verdict.
    """
    key_state = F.struct("seq", is_kind("INSERT").alias("present"))
    scanned_df = window.scan(
        requests,
        _switch=max_preceding(
            F.when(is_valid & is_kind("INSERT", "DELETE"), key_state)
        ),
    )
    return scanned_df.withColumn(
        flag_col, F.coalesce("_switch.present", initially_exists)
    ).drop("_switch")


def reject_key_conflicts(requests: DataFrame, key_exists: Column) -> DataFrame:
    return apply_rejection_rules(
        requests,
        DUPLICATE_KEY=is_kind("INSERT") & key_exists,
        NOT_FOUND=is_kind("UPDATE", "DELETE") & ~key_exists,
    )


def is_stored() -> Column:
    return F.col("_stored").isNotNull()


def _validate_in_arrival_order(
    requests: DataFrame, batch: DataFrame, table: Table
) -> DataFrame:
    flagged_df = with_key_exists(
        ArrivalWindow(batch, [table.key]), requests, is_undecided(), is_stored()
    )
    return reject_key_conflicts(flagged_df, F.col("_present"))


def _reject_repeated_changes(
    requests: DataFrame, batch: DataFrame, table: Table
) -> DataFrame:
    counted_df = ArrivalWindow(batch, [table.key]).scan(
        requests, _earlier=sum_preceding(F.lit(1))
    )
    return reject_key_conflicts(
        apply_rejection_rules(counted_df, REPEATED_CHANGE=F.col("_earlier") > 0),
        is_stored(),
    )


def judge_donation_changes(tables: Tables, batch: DataFrame) -> DataFrame:
    """Validate donation changes. A key may change repeatedly, and a deleted id may be reinserted."""
    return accept_remaining(
        _validate_in_arrival_order(
            prevalidate_changes(tables, DONATION, batch), batch, DONATION
        )
    )


def judge_volunteer_changes(tables: Tables, batch: DataFrame) -> DataFrame:
    """Validate volunteer changes, any number per key. Volunteers with participations can't be deleted."""
    join_keys = [VOLUNTEER.key]
    participation_counts = count_stored_matches(
        tables.event_volunteers, batch.where(is_kind("DELETE")), join_keys, "_rows"
    )
    requests = apply_rejection_rules(
        join_summary(
            prevalidate_changes(tables, VOLUNTEER, batch),
            participation_counts,
            join_keys,
        ),
        HAS_PARTICIPATIONS=is_kind("DELETE") & F.col("_rows").isNotNull(),
    )
    return accept_remaining(_validate_in_arrival_order(requests, batch, VOLUNTEER))


def judge_expense_changes(
    tables: Tables, batch: DataFrame, cap: Decimal = DEFAULT_CAP
) -> DataFrame:
    """Validate expense changes, allowing only the first change per key.

    Updates and deletes adjust spend in arrival order, and inserts are checked against the cap.
    """
    prevalidated_df = prevalidate_changes(
        tables, EXPENSES, batch, remember=SPEND_COLUMNS
    )
    limits = project_limits(tables.projects, spend_by_project(tables.expenses), cap)
    tracked_df = track_spend(
        _reject_repeated_changes(prevalidated_df, batch, EXPENSES),
        limits,
        replaces=F.col("_stored"),
    )
    return accept_remaining(
        apply_rejection_rules(tracked_df, OVER_BUDGET=F.col("_over_budget"))
    )


def expand_pair_changes(requests: DataFrame, takes: Column, frees: Column) -> DataFrame:
    """Emit a row per request (`_own`), plus a row for the pair in `frees` if that struct isn't null.

    `_holders` is the change in the participation count of the row's (event, volunteer) pair.
    """

    def build_delta(is_own: bool, pair: Column, count_delta: Column) -> Column:
        return F.struct(
            F.lit(is_own).alias("_own"),
            *(pair[k].alias(k) for k in PARTICIPATION_KEYS),
            count_delta.alias("_holders"),
        )

    new_pair_delta = build_delta(True, F.struct(*PARTICIPATION_KEYS), takes.cast("int"))
    old_pair_delta = F.when(frees.isNotNull(), build_delta(False, frees, F.lit(-1)))
    other_cols = [name for name in requests.columns if name not in PARTICIPATION_KEYS]
    return requests.select(
        *other_cols, F.inline(F.array_compact(F.array(new_pair_delta, old_pair_delta)))
    )


def judge_participation_changes(tables: Tables, batch: DataFrame) -> DataFrame:
    """Validate participation changes, allowing only the first change per key.

    An insert is rejected while any row has the same (event, volunteer) pair. Updates and deletes
    release the old pair, and updates occupy the new one.
    """
    prevalidated_df = prevalidate_changes(
        tables, EVENT_VOLUNTEERS, batch, remember=PARTICIPATION_KEYS
    )
    stored_pair_counts = count_stored_matches(
        tables.event_volunteers,
        batch.where(is_kind("INSERT")),
        PARTICIPATION_KEYS,
        "_stored_holders",
    )
    requests = join_summary(
        _reject_repeated_changes(prevalidated_df, batch, EVENT_VOLUNTEERS),
        stored_pair_counts,
        PARTICIPATION_KEYS,
    )
    pair_deltas = materialize(
        expand_pair_changes(
            requests,
            takes=is_undecided() & is_kind("UPDATE"),
            frees=F.when(is_undecided(), F.col("_stored")),
        )
    )
    # An inserted row persists for the rest of the batch, so for each pair accept the first
    # insert that doesn't conflict with a stored or updated row.
    pair_window = ArrivalWindow(pair_deltas, PARTICIPATION_KEYS)
    pair_deltas = pair_window.scan(pair_deltas, _moved=sum_preceding(F.col("_holders")))
    is_available = coalesce_zero("_stored_holders") + F.col("_moved") == 0
    is_eligible_insert = is_undecided() & is_kind("INSERT") & is_available
    requests = pair_window.scan(
        pair_deltas, _claimed=sum_preceding(is_eligible_insert.cast("int"))
    ).where("_own")
    pair_exists = ~is_available | (F.col("_claimed") > 0)
    return accept_remaining(
        apply_rejection_rules(
            requests, ALREADY_REGISTERED=is_kind("INSERT") & pair_exists
        )
    )


def get_latest_changes(validated_df: DataFrame, table: Table) -> DataFrame:
    """Return the latest accepted change per key, with `seq`, `kind` and the table's columns."""
    change = F.struct("seq", "kind", *table.columns)
    return (
        validated_df.where(is_accepted())
        .groupBy(table.key)
        .agg(F.max_by(change, "seq").alias("change"))
        .select("change.*")
    )


def apply_changes(tables: Tables, table: Table, validated_df: DataFrame) -> DataFrame:
    """Merge the accepted changes into the stored table, adding the `last_seq` that wrote each row."""
    changed_keys = validated_df.where(is_accepted()).select(table.key).distinct()
    unchanged_df = (
        tables[table.name]
        .select(*table.columns)
        .join(changed_keys, table.key, "left_anti")
    )
    upserts_df = get_latest_changes(validated_df, table).where(~is_kind("DELETE"))
    return unchanged_df.unionByName(
        to_table_schema(upserts_df, table, F.col("seq").alias("last_seq")),
        allowMissingColumns=True,
    )
