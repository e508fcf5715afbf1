"""Build the replay journal: one row per request, with its verdict and changed row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.operators.requests import CHANGE_KINDS
from almoner.operators.rules import ACCEPTED, is_accepted, is_kind
from almoner.schema import (
    DONATION,
    EVENT_VOLUNTEERS,
    EXPENSES,
    PROJECT_EVENTS,
    VOLUNTEER,
    Table,
)


def _build_journal(requests: DataFrame, **columns: Column) -> DataFrame:
    return requests.withColumns(columns).select(
        "seq",
        "kind",
        "entity",
        "row_key",
        "verdict",
        F.col("error_code").cast("int"),
        F.col("rows_changed").cast("long"),
    )


def journal_of_changes(table: Table, validated: DataFrame) -> DataFrame:
    return _build_journal(
        validated,
        entity=F.lit(table.name),
        row_key=F.col(table.key),
        rows_changed=is_accepted(),
    )


def journal_of_closings(close_requests: DataFrame) -> DataFrame:
    return _build_journal(
        close_requests,
        entity=F.lit(PROJECT_EVENTS.name),
        row_key=F.col("event_id"),
        verdict=F.lit(ACCEPTED),
        error_code=F.lit(None),
        rows_changed=F.col("tasks_closed"),
    )


def journal_of_other_requests(feed: DataFrame) -> DataFrame:
    """Return NO_CHANGE journal rows for requests that are not supported changes, mainly lookups."""
    editable_tables = [
        table.name for table in (DONATION, EXPENSES, VOLUNTEER, EVENT_VOLUNTEERS)
    ]
    is_supported_change = is_kind(*CHANGE_KINDS) & F.col("entity").isin(editable_tables)
    return _build_journal(
        feed.where(~is_supported_change & ~is_kind("REGISTER", "CLOSE_TASKS")),
        row_key=F.coalesce("ngo_id", "project_id", "volunteer_id"),
        verdict=F.lit("NO_CHANGE"),
        error_code=F.lit(None),
        rows_changed=F.lit(0),
    ).distinct()
