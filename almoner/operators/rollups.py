"""Per-entity aggregates shared by many reports.

Each fact table is aggregated separately before it is joined. Partial aggregation collapses hot
keys within each map task, and no join fans out donations against expenses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.decimals import coalesce_zero, total_or_zero
from almoner.functions.text import month_start
from almoner.operators.joins import join_summary
from almoner.sources.tables import Tables, shareable


def aggregate_donations(donation: DataFrame, *keys: str) -> DataFrame:
    """Aggregate donations by `keys` into `gift_count`, `amount_count` and `raised`.

    `amount_count` counts non-null amounts, and `raised` is null if there are none.
    """
    return donation.groupBy(*keys).agg(
        F.count("*").alias("gift_count"),
        F.count("amount").alias("amount_count"),
        F.sum("amount").alias("raised"),
    )


def spend_by_project(expenses: DataFrame) -> DataFrame:
    return expenses.groupBy("project_id").agg(F.sum("amount").alias("spent"))


def hours_by_volunteer(participations: DataFrame) -> DataFrame:
    return participations.groupBy("volunteer_id").agg(
        F.sum("hours_volunteered").alias("total_hours")
    )


@shareable
def gifts_per_project(tables: Tables) -> DataFrame:
    return aggregate_donations(tables.donation, "project_id")


@shareable
def gifts_per_donor(tables: Tables) -> DataFrame:
    return aggregate_donations(tables.donation, "donor_id")


@shareable
def gifts_per_month(tables: Tables) -> DataFrame:
    return tables.donation.groupBy(month_start("donation_date").alias("month")).agg(
        F.sum("amount").alias("total"), F.count("*").alias("donation_count")
    )


@shareable
def activity_per_volunteer(tables: Tables) -> DataFrame:
    return tables.event_volunteers.groupBy("volunteer_id").agg(
        F.count_distinct("event_id").alias("events_participated"),
        coalesce_zero(F.sum("hours_volunteered")).alias("total_hours"),
        F.count_if(F.col("participation_status") == "PRESENT").alias("times_present"),
    )


@shareable
def _aggregate_distinct_donations(tables: Tables) -> DataFrame:
    return aggregate_donations(
        tables.donation.select("project_id", "amount").distinct(), "project_id"
    )


@shareable
def _aggregate_distinct_expenses(tables: Tables) -> DataFrame:
    return spend_by_project(tables.expenses.select("project_id", "amount").distinct())


def get_donors_with_donations(tables: Tables) -> DataFrame:
    """Return donors with at least one donation, with the columns from `aggregate_donations`."""
    return tables.donor.join(gifts_per_donor(tables), "donor_id")


def with_project_financials(
    projects: DataFrame, tables: Tables, equal_amounts_once: bool = False
) -> DataFrame:
    """Add `raised` and `spent`, each defaulting to 0, to a DataFrame keyed by `project_id`."""
    if equal_amounts_once:
        donation_totals = _aggregate_distinct_donations(tables)
        expense_totals = _aggregate_distinct_expenses(tables)
    else:
        donation_totals = gifts_per_project(tables)
        expense_totals = spend_by_project(tables.expenses)
    return (
        projects.join(donation_totals, "project_id", "left")
        .join(expense_totals, "project_id", "left")
        .select(*projects.columns, total_or_zero("raised"), total_or_zero("spent"))
    )


def fundraising_by_organization(tables: Tables) -> DataFrame:
    """Return `project_count` and the `aggregate_donations` columns per `ngo_id` with projects."""
    return (
        tables.projects.join(gifts_per_project(tables), "project_id", "left")
        .groupBy("ngo_id")
        .agg(
            F.count("*").alias("project_count"),
            *(
                F.sum(name).alias(name)
                for name in ("gift_count", "amount_count", "raised")
            ),
        )
    )


def staffing_by_organization(staff: DataFrame) -> DataFrame:
    return staff.groupBy("ngo_id").agg(
        F.count("*").alias("staff_count"), F.sum("salary").alias("total_payroll")
    )


def participations_by_organization(tables: Tables) -> DataFrame:
    """Return participations whose event and project exist, with `ngo_id` and `event_date`."""
    events = tables.project_events.select("event_id", "project_id", "event_date").join(
        tables.projects.select("project_id", "ngo_id"), "project_id"
    )
    return join_summary(tables.event_volunteers, events, ["event_id"], "inner")


def volunteering_by_organization(tables: Tables) -> DataFrame:
    """Aggregate distinct volunteers (any status), participations, attendance and hours per NGO."""
    return (
        participations_by_organization(tables)
        .groupBy("ngo_id")
        .agg(
            F.count_distinct("volunteer_id").alias("volunteer_count"),
            F.count("*").alias("participations"),
            F.count_if(F.col("participation_status") == "PRESENT").alias("present"),
            F.sum("hours_volunteered").alias("total_hours"),
        )
    )
