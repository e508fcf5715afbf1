"""Filtered, searchable and sorted listings of volunteers, donations, expenses and participations.

All filters are optional and combine with AND. Names, skills and availability use case-insensitive
substring matching; a donor, project, event or volunteer can also be specified by id. Payment
methods, statuses and categories match exactly. Every listing also takes:

- `search`: text to find in any column, or a mapping from column name to text;
- `order_by`: sort keys built with `asc` and `desc`; the primary key breaks ties;
- `limit`: the maximum number of rows to return.

The `position` column holds the row number in sort order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.logic import all_of, any_of
from almoner.functions.ordering import SortKey, asc, desc, sort_columns
from almoner.functions.text import contains_text, full_name
from almoner.operators.windows import row_number, scan_rows
from almoner.sources.tables import Tables

# Larger limits use distributed row numbering, as listings without a limit do.
MAX_ROWS_IN_ONE_TASK = 100_000

Search = str | Mapping[str, str] | None


def browse_volunteers(
    tables: Tables,
    name: str | None = None,
    skills: str | None = None,
    availability: str | None = None,
    search: Search = None,
    order_by: Sequence[SortKey] = (asc("last_name"), asc("first_name")),
    limit: int | None = None,
) -> DataFrame:
    """List volunteers, filtered by name, skills and availability."""
    filtered_df = tables.volunteer.where(
        _contains_filter(full_name(), name)
        & _contains_filter(F.col("skills"), skills)
        & _contains_filter(F.col("availability"), availability)
    )
    return _build_listing(filtered_df, "volunteer_id", search, order_by, limit)


def browse_donations(
    tables: Tables,
    donor: str | int | None = None,
    project: str | int | None = None,
    payment_method: str | None = None,
    status: str | None = None,
    search: Search = None,
    order_by: Sequence[SortKey] = (desc("donation_date"),),
    limit: int | None = None,
) -> DataFrame:
    """List donations, filtered by donor, project, payment method and status."""
    filtered_df = (
        tables.donation.join(_project_names(tables), "project_id")
        .join(
            tables.donor.select("donor_id", F.col("name").alias("donor_name")),
            "donor_id",
        )
        .where(
            _entity_filter("donor", donor)
            & _entity_filter("project", project)
            & _equals_filter("payment_method", payment_method)
            & _equals_filter("status", status)
        )
        .select(
            "donation_id",
            "donor_id",
            "donor_name",
            "project_id",
            "project_name",
            "donation_date",
            "amount",
            "payment_method",
            "status",
            "donation_comment",
        )
    )
    return _build_listing(filtered_df, "donation_id", search, order_by, limit)


def browse_expenses(
    tables: Tables,
    category: str | None = None,
    project: str | int | None = None,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
    search: Search = None,
    order_by: Sequence[SortKey] = (asc("project_name"), asc("expense_date")),
    limit: int | None = None,
) -> DataFrame:
    """List expenses with their approver, filtered by category, project and inclusive date range."""
    expenses_df = tables.expenses.where(_equals_filter("category", category))
    if date_from:
        expenses_df = expenses_df.where(
            F.col("expense_date") >= _timestamp_literal(date_from, dt.time.min)
        )
    if date_to:
        expenses_df = expenses_df.where(
            F.col("expense_date") <= _timestamp_literal(date_to, dt.time.max)
        )
    if "ledger_year" in expenses_df.columns and (date_from or date_to):
        # Filter on the partition column so that partition pruning skips the other years.
        year_range = (date_from or dt.date.min).year, (date_to or dt.date.max).year
        expenses_df = expenses_df.where(F.col("ledger_year").between(*year_range))
    approvers_df = tables.staff.select("staff_id", full_name().alias("approved_by"))
    filtered_df = (
        expenses_df.join(_project_names(tables), "project_id")
        .where(_entity_filter("project", project))
        .join(approvers_df, "staff_id", "left")
        .select(
            "expense_id",
            "project_id",
            "project_name",
            "staff_id",
            "approved_by",
            "amount",
            "expense_date",
            "category",
            "description",
        )
    )
    return _build_listing(filtered_df, "expense_id", search, order_by, limit)


def browse_participations(
    tables: Tables,
    event: str | int | None = None,
    volunteer: str | int | None = None,
    status: str | None = None,
    search: Search = None,
    order_by: Sequence[SortKey] = (desc("hours_volunteered"),),
    limit: int | None = None,
) -> DataFrame:
    """List participations with their hours, filtered by event, volunteer and status."""
    events_df = tables.project_events.select(
        "event_id", F.col("name").alias("event_name"), "event_date"
    )
    volunteers_df = tables.volunteer.select(
        "volunteer_id", full_name().alias("volunteer_name")
    )
    filtered_df = (
        tables.event_volunteers.join(events_df, "event_id")
        .join(volunteers_df, "volunteer_id")
        .where(
            _entity_filter("event", event)
            & _entity_filter("volunteer", volunteer)
            & _equals_filter("participation_status", status)
        )
        .select(
            "ev_id",
            *events_df.columns,
            *volunteers_df.columns,
            "participation_status",
            "hours_volunteered",
        )
    )
    return _build_listing(filtered_df, "ev_id", search, order_by, limit)


def _project_names(tables: Tables) -> DataFrame:
    return tables.projects.select("project_id", F.col("name").alias("project_name"))


def _timestamp_literal(date: dt.date, time: dt.time) -> Column:
    return F.lit(dt.datetime.combine(date, time).isoformat()).cast("timestamp_ntz")


def _contains_filter(column: Column, substring: str | None) -> Column:
    return F.lit(True) if substring is None else contains_text(column, substring)


def _equals_filter(column_name: str, value: str | int | None) -> Column:
    return F.lit(True) if value is None else F.col(column_name) == value


def _entity_filter(entity: str, id_or_name: str | int | None) -> Column:
    if isinstance(id_or_name, int):
        return _equals_filter(f"{entity}_id", id_or_name)
    return _contains_filter(F.col(f"{entity}_name"), id_or_name)


def _build_listing(
    rows: DataFrame,
    key: str,
    search: Search,
    order_by: Sequence[SortKey],
    limit: int | None,
) -> DataFrame:
    if isinstance(search, str):
        rows = rows.where(
            any_of(contains_text(F.col(name), search) for name in rows.columns)
        )
    elif search:
        rows = rows.where(
            all_of(contains_text(F.col(c), text) for c, text in search.items())
        )

    sort_keys = list(order_by)
    if all(sort_key.name != key for sort_key in sort_keys):
        sort_keys.append(asc(key))
    if limit is None or limit > MAX_ROWS_IN_ONE_TASK:
        numbered_df = scan_rows(rows, [], sort_keys, position=row_number())
        numbered_df = (
            numbered_df.where(F.col("position") <= limit) if limit else numbered_df
        )
    else:
        position = (
            F.row_number().over(Window.orderBy(*sort_columns(sort_keys))).cast("long")
        )
        numbered_df = (
            rows.orderBy(*sort_columns(sort_keys))
            .limit(limit)
            .withColumn("position", position)
        )
    return numbered_df.select("position", *rows.columns)
