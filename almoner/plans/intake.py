"""Jobs that apply the request feed to the stored tables.

The data directory is never modified. Each job publishes the updated table to its output
directory, with `verdicts` for all requests and a `quarantine` of the rejected ones. The verdicts
are written first and the other outputs derive from them, so a restart does not revalidate.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.operators import changes, intake
from almoner.operators.budget_cap import DEFAULT_CAP
from almoner.operators.requests import (
    CHANGE_KINDS,
    INSERT_KINDS,
    as_batch,
    extract_closing_calls,
    extract_form_posts,
    extract_registration_calls,
)
from almoner.operators.rules import is_accepted
from almoner.schema import DONATION, EVENT_VOLUNTEERS, EXPENSES, VOLUNTEER, Table
from almoner.sources.outputs import JobOutput, open_output
from almoner.sources.tables import DataDir, Tables, read_tables

RequestValidator = Callable[[Tables, DataFrame], DataFrame]


def _validate_posts(
    tables: Tables,
    output: JobOutput,
    table: Table,
    kinds: Sequence[str],
    validator: RequestValidator,
) -> DataFrame:
    return output.resume(
        "verdicts",
        lambda: validator(
            tables, as_batch(extract_form_posts(tables.form_requests, table, kinds))
        ),
    )


def _append_accepted_rows(
    tables: Tables, output: JobOutput, table: Table, validator: RequestValidator
) -> DataFrame:
    """Validate inserts, publish `table` with accepted rows appended, and return the verdicts."""
    verdicts = _validate_posts(tables, output, table, INSERT_KINDS, validator)
    output.publish_all(
        quarantine=verdicts.where(~is_accepted()),
        **{
            table.name: intake.append_rows(tables, table, verdicts.where(is_accepted()))
        },
    )
    return verdicts


def _merge_changes(
    tables: Tables, output: JobOutput, table: Table, validator: RequestValidator
) -> DataFrame:
    """Validate the changes to `table`, then publish and return the merged table."""
    verdicts = _validate_posts(tables, output, table, CHANGE_KINDS, validator)
    published = output.publish_all(
        quarantine=verdicts.where(~is_accepted()),
        **{table.name: changes.apply_changes(tables, table, verdicts)},
    )
    return published[table.name]


def intake_donations(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Validate new donations, reject non-positive amounts, and append the rest with defaults."""
    output = open_output(spark, "intake_donations", data_dir, output_dir)
    verdicts = _append_accepted_rows(
        read_tables(spark, data_dir), output, DONATION, intake.judge_donations
    )
    donation_columns = [
        "donation_id",
        "donor_id",
        "project_id",
        "donation_date",
        "amount",
        "status",
    ]
    return verdicts.select("seq", *donation_columns, "verdict", "error_code")


def intake_volunteers(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Validate new volunteers, fill in missing registration dates, and append them."""
    output = open_output(spark, "intake_volunteers", data_dir, output_dir)
    verdicts = _append_accepted_rows(
        read_tables(spark, data_dir), output, VOLUNTEER, intake.judge_volunteers
    )
    return verdicts.select(
        "seq", "volunteer_id", "first_name", "last_name", "registration_date", "verdict"
    )


def intake_expenses(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    cap: Decimal = DEFAULT_CAP,
) -> DataFrame:
    """Append new expenses in arrival order, enforcing each project's budget cap."""
    output = open_output(spark, "intake_expenses", data_dir, output_dir, cap)
    validator = functools.partial(intake.judge_expenses, cap=cap)
    return _append_accepted_rows(
        read_tables(spark, data_dir), output, EXPENSES, validator
    ).select(
        "seq",
        "expense_id",
        "project_id",
        "amount",
        "verdict",
        "error_code",
        "spend_after",
    )


def intake_participations(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Append new participations, rejecting duplicate (event, volunteer) pairs."""
    output = open_output(spark, "intake_participations", data_dir, output_dir)
    tables = read_tables(spark, data_dir)
    verdicts = _append_accepted_rows(
        tables, output, EVENT_VOLUNTEERS, intake.judge_participations
    )
    return verdicts.select(
        "seq", "ev_id", "event_id", "volunteer_id", "verdict", "error_code"
    )


def register_volunteers(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Register volunteers for events in bulk, assigning consecutive ids to the new rows.

    Publishes `event_volunteers` and the `outcomes` of all calls, and returns the outcomes.
    """
    tables = read_tables(spark, data_dir)
    output = open_output(spark, "register_volunteers", data_dir, output_dir)
    calls = extract_registration_calls(tables.form_requests)
    outcomes = output.resume(
        "outcomes", lambda: intake.validate_registrations(tables, as_batch(calls))
    )
    registered = outcomes.where(F.col("outcome") == "REGISTERED")
    output.publish(
        EVENT_VOLUNTEERS.name, intake.append_rows(tables, EVENT_VOLUNTEERS, registered)
    )
    return outcomes


def close_event_tasks(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Mark the open tasks of the requested events as completed.

    Publishes `event_tasks` and `outcomes`, which holds the number of tasks updated by each call.
    """
    tables = read_tables(spark, data_dir)
    output = open_output(spark, "close_event_tasks", data_dir, output_dir)
    calls = as_batch(extract_closing_calls(tables.form_requests))
    published = output.publish_all(
        event_tasks=intake.close_tasks(tables, calls),
        outcomes=intake.count_closed_tasks(tables, calls).drop("kind"),
    )
    return published["outcomes"]


def merge_volunteer_changes(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Insert, update and delete volunteers. Volunteers with participations cannot be deleted."""
    output = open_output(spark, "merge_volunteer_changes", data_dir, output_dir)
    return _merge_changes(
        read_tables(spark, data_dir), output, VOLUNTEER, changes.judge_volunteer_changes
    )


def merge_donation_changes(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Insert, update and delete donations. Inserted and updated amounts must be positive."""
    output = open_output(spark, "merge_donation_changes", data_dir, output_dir)
    return _merge_changes(
        read_tables(spark, data_dir), output, DONATION, changes.judge_donation_changes
    )


def merge_expense_changes(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    cap: Decimal = DEFAULT_CAP,
) -> DataFrame:
    """Merge one insert, update or delete per expense. The budget cap applies only to inserts."""
    output = open_output(spark, "merge_expense_changes", data_dir, output_dir, cap)
    validator = functools.partial(changes.judge_expense_changes, cap=cap)
    return _merge_changes(read_tables(spark, data_dir), output, EXPENSES, validator)


def merge_participation_changes(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Merge one change per participation. Inserts cannot duplicate an (event, volunteer) pair."""
    output = open_output(spark, "merge_participation_changes", data_dir, output_dir)
    tables = read_tables(spark, data_dir)
    return _merge_changes(
        tables, output, EVENT_VOLUNTEERS, changes.judge_participation_changes
    )
