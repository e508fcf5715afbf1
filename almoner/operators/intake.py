"""Validate batches of inserts and procedure calls as if they were applied sequentially.

A batch has one row per request, with a unique `seq` that defines the arrival order. An invalid
request never raises: it is returned with its `verdict` and `error_code`, like any other request.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.decimals import coalesce_zero
from almoner.functions.grades import first_matching_label
from almoner.functions.ordering import asc
from almoner.operators.budget_cap import DEFAULT_CAP, project_limits, track_spend
from almoner.operators.joins import flag_key_exists, join_summary, restrict_to
from almoner.operators.requests import ArrivalWindow
from almoner.operators.rollups import spend_by_project
from almoner.operators.rules import (
    accept_remaining,
    to_table_schema,
    exceeds_column_size,
    with_foreign_key_flags,
    violates_foreign_key,
    apply_rejection_rules,
    build_validation_rules,
    is_undecided,
    with_defaults,
)
from almoner.operators.windows import scan_rows, sum_preceding, cumulative_sum
from almoner.schema import (
    DONATION,
    EVENT_TASKS,
    EVENT_VOLUNTEERS,
    EXPENSES,
    VOLUNTEER,
    Table,
)
from almoner.sources.tables import Tables

PARTICIPATION_KEYS = ("event_id", "volunteer_id")


def count_stored_matches(
    stored_df: DataFrame, batch: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Count the stored rows that match each value of `keys` in the batch.

    Aggregates before filtering so that a hot key is collapsed before any shuffle. If the batch is
    small enough to broadcast, Spark pushes the semi join below the aggregation automatically.
    """
    return restrict_to(
        stored_df.groupBy(*keys).agg(F.count("*").alias(count_col)), batch, keys
    )


def flag_duplicate_keys(
    requests: DataFrame, batch: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `_taken`: whether a stored row, or an earlier undecided request, has the same `keys`.

    `requests` is `batch` with the preceding validation rules applied.
    """
    requests = join_summary(
        requests, count_stored_matches(stored_df, batch, keys, "_stored"), keys
    )
    counted_df = ArrivalWindow(batch, keys).scan(
        requests, _earlier=sum_preceding(is_undecided().cast("int"))
    )
    is_duplicate = F.col("_stored").isNotNull() | (F.col("_earlier") > 0)
    return counted_df.withColumn("_taken", is_duplicate).drop("_stored", "_earlier")


def _validate_inserts(tables: Tables, table: Table, batch: DataFrame) -> DataFrame:
    checked_df = apply_rejection_rules(
        with_foreign_key_flags(with_defaults(batch, table), tables, table),
        **build_validation_rules(table),
    )
    flagged_df = flag_duplicate_keys(checked_df, batch, tables[table.name], [table.key])
    return apply_rejection_rules(flagged_df, DUPLICATE_KEY=F.col("_taken"))


def judge_donations(tables: Tables, batch: DataFrame) -> DataFrame:
    """Validate new donations, rejecting non-positive amounts and defaulting the status and date."""
    return accept_remaining(_validate_inserts(tables, DONATION, batch))


def judge_volunteers(tables: Tables, batch: DataFrame) -> DataFrame:
    """Validate new volunteers against the table constraints and default the registration date."""
    return accept_remaining(_validate_inserts(tables, VOLUNTEER, batch))


def judge_expenses(
    tables: Tables, batch: DataFrame, cap: Decimal = DEFAULT_CAP
) -> DataFrame:
    """Validate new expenses, accepting each if its project stays within `cap` times its budget.

    Reaching the cap exactly, a null amount and a null budget all pass. A request rejected as
    over budget still consumes its id. `spend_after` is the project's spend after the request.
    """
    limits = project_limits(tables.projects, spend_by_project(tables.expenses), cap)
    tracked_df = track_spend(_validate_inserts(tables, EXPENSES, batch), limits)
    return accept_remaining(
        apply_rejection_rules(tracked_df, OVER_BUDGET=F.col("_over_budget"))
    )


def judge_participations(tables: Tables, batch: DataFrame) -> DataFrame:
    """Validate new participations, rejecting duplicate (event, volunteer) pairs."""
    checked_df = _validate_inserts(tables, EVENT_VOLUNTEERS, batch)
    flagged_df = flag_duplicate_keys(
        checked_df, batch, tables.event_volunteers, PARTICIPATION_KEYS
    )
    return accept_remaining(
        apply_rejection_rules(flagged_df, ALREADY_REGISTERED=F.col("_taken"))
    )


def append_rows(tables: Tables, table: Table, requests: DataFrame) -> DataFrame:
    """Return the stored table with the rows from `requests` appended."""
    return (
        tables[table.name]
        .select(*table.columns)
        .unionByName(to_table_schema(requests, table))
    )


def as_participations(calls: DataFrame) -> DataFrame:
    """Add the initial participation status to registration calls."""
    return calls.withColumn("participation_status", F.lit("ASSIGNED"))


def validate_registrations(tables: Tables, calls: DataFrame) -> DataFrame:
    """Validate calls to register a volunteer for an event and return each call's `outcome`.

    An existing (event, volunteer) pair is skipped. A call with an unknown event or volunteer, or
    too many hours, fails without reserving the pair or an id. The rest get the next available ids.
    """
    requests = with_foreign_key_flags(
        as_participations(calls), tables, EVENT_VOLUNTEERS
    )
    is_invalid = violates_foreign_key(EVENT_VOLUNTEERS) | exceeds_column_size(
        EVENT_VOLUNTEERS
    )
    flagged_df = flag_duplicate_keys(
        apply_rejection_rules(requests, FAILED=is_invalid),
        calls,
        tables.event_volunteers,
        PARTICIPATION_KEYS,
    )
    outcome = first_matching_label(
        [("ALREADY_REGISTERED", F.col("_taken")), ("FAILED", ~is_undecided())],
        "REGISTERED",
    )
    is_registered = F.col("outcome") == "REGISTERED"
    max_stored_id = tables.event_volunteers.agg(coalesce_zero(F.max("ev_id"))).scalar()
    validated_df = scan_rows(
        flagged_df.withColumn("outcome", outcome),
        [],
        [asc("seq")],
        _number=cumulative_sum(is_registered.cast("int")),
    ).withColumn("ev_id", max_stored_id + F.col("_number"))
    new_row_fields = [
        field
        for field in EVENT_VOLUNTEERS.fields
        if field.name not in PARTICIPATION_KEYS
    ]
    return validated_df.select(
        "seq",
        *PARTICIPATION_KEYS,
        "outcome",
        *(
            F.when(is_registered, F.col(f.name)).cast(f.dtype).alias(f.name)
            for f in new_row_fields
        ),
    )


def _is_open_task() -> Column:
    """Check whether a task is open. A task with a null status is not, so closing skips it."""
    return F.col("status") != "COMPLETED"


def count_closed_tasks(tables: Tables, calls: DataFrame) -> DataFrame:
    """Add `tasks_closed` to each call. Only the first call for an event closes any tasks."""
    first_calls = calls.groupBy("event_id").agg(F.min("seq").alias("seq"))
    open_tasks = tables.event_tasks.where(_is_open_task())
    closed_counts = first_calls.join(
        count_stored_matches(open_tasks, calls, ["event_id"], "closed"), "event_id"
    )
    return calls.join(closed_counts.drop("event_id"), "seq", "left").select(
        *calls.columns, coalesce_zero("closed").alias("tasks_closed")
    )


def close_tasks(tables: Tables, calls: DataFrame) -> DataFrame:
    """Return the task table with open tasks marked COMPLETED for the events in `calls`."""
    event_ids = calls.select("event_id").distinct()
    should_close = F.col("_called") & _is_open_task()
    return (
        flag_key_exists(tables.event_tasks, event_ids, "event_id", "_called")
        .withColumn(
            "status", F.when(should_close, "COMPLETED").otherwise(F.col("status"))
        )
        .select(*EVENT_TASKS.columns)
    )
