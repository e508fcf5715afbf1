"""Reports on organizations and their staff.

Functions that take `ids` return results for the `ngo_id` values in that DataFrame, or for all
organizations if it is None.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.decimals import (
    as_total,
    coalesce_zero,
    percent,
    ratio,
    total_or_zero,
)
from almoner.functions.ordering import asc, desc
from almoner.functions.text import full_name
from almoner.operators.joins import lookup_by_ids, restrict_to, union_all
from almoner.operators.rollups import (
    fundraising_by_organization,
    gifts_per_project,
    staffing_by_organization,
    volunteering_by_organization,
)
from almoner.operators.windows import (
    TIE_COUNT_COLUMN,
    group_size,
    group_sum,
    row_number,
    scan_rows,
    with_range_aggregates,
    sum_preceding,
)
from almoner.sources.tables import Tables


def _organizations(tables: Tables) -> DataFrame:
    return tables.ngo.select("ngo_id", F.col("name").alias("ngo_name"))


def _fundraising_rank() -> Column:
    """Rank by `total_raised`. The unpartitioned window holds only one row per organization."""
    return F.rank().over(Window.orderBy(desc("total_raised").column)).cast("long")


def staff_performance(tables: Tables, corrected: bool = False) -> DataFrame:
    """Dense-rank employees by the amount their projects raised.

    The standard report counts a project and its budget once per donation. `corrected` counts
    each project once. The amount raised and the rank are the same either way.
    """
    weight = F.lit(1) if corrected else F.coalesce("gift_count", F.lit(1))
    project_totals = (
        tables.projects.join(gifts_per_project(tables), "project_id", "left")
        .groupBy("staff_id")
        .agg(
            F.sum(weight).alias("projects_managed"),
            F.sum(F.col("budget") * weight).alias("total_budget_managed"),
            F.sum("raised").alias("total_donations_raised"),
        )
    )
    employees = (
        tables.staff.join(_organizations(tables), "ngo_id")
        .join(project_totals, "staff_id", "left")
        .select(
            "staff_id",
            full_name().alias("staff_name"),
            "role",
            "ngo_name",
            coalesce_zero("projects_managed"),
            total_or_zero("total_budget_managed"),
            total_or_zero("total_donations_raised"),
        )
    )
    return with_range_aggregates(
        employees, [], desc("total_donations_raised"), fundraising_rank=row_number()
    )


def organization_efficiency(
    tables: Tables, as_of: dt.date | None = None, corrected: bool = False
) -> DataFrame:
    """Return the amount raised per employee and per project, and each organization's age.

    Age is in calendar years at `as_of`, which defaults to today. The standard report counts each
    donation once per employee. `corrected` counts it once.
    """
    staff_count = coalesce_zero(F.col("staff_count"))
    multiplier = F.lit(1) if corrected else F.greatest(staff_count, F.lit(1))
    raised = coalesce_zero(F.col("raised")) * multiplier
    return (
        tables.ngo.join(staffing_by_organization(tables.staff), "ngo_id", "left")
        .join(fundraising_by_organization(tables), "ngo_id", "left")
        .select(
            "ngo_id",
            F.col("name").alias("ngo_name"),
            "founded_date",
            ((as_of or dt.date.today()).year - F.year("founded_date")).alias(
                "years_active"
            ),
            coalesce_zero("staff_count"),
            coalesce_zero("project_count"),
            as_total(raised).alias("total_raised"),
            ratio(raised, "staff_count").alias("donations_per_staff"),
            ratio(raised, "project_count").alias("donations_per_project"),
        )
    )


def salary_distribution(tables: Tables) -> DataFrame:
    """Compare each salary with its organization's rounded mean, and add its percent rank (0 to 1).

    Null salaries are excluded from the mean and rank highest.
    """
    employees = tables.staff.join(_organizations(tables), "ngo_id").select(
        "ngo_id",
        "staff_id",
        "ngo_name",
        "role",
        full_name().alias("staff_name"),
        "salary",
    )
    salary = F.col("salary")
    tie_count = F.col(TIE_COUNT_COLUMN)
    with_stats = with_range_aggregates(
        employees,
        ["ngo_id"],
        asc("salary"),
        paid_less=sum_preceding(tie_count),
        head_count=group_sum(tie_count),
        payroll=group_sum(salary * tie_count),
        salaries=group_sum(F.when(salary.isNotNull(), tie_count)),
    ).withColumn("avg_salary_in_ngo", ratio("payroll", "salaries"))
    return with_stats.select(
        *employees.drop("ngo_id").columns,
        "avg_salary_in_ngo",
        as_total(salary - F.col("avg_salary_in_ngo")).alias("diff_from_avg"),
        coalesce_zero(F.try_divide("paid_less", F.col("head_count") - 1)).alias(
            "salary_percentile"
        ),
    )


def organization_impact(tables: Tables) -> DataFrame:
    """Rank all organizations by amount raised; ties share a rank and leave gaps."""
    return (
        _organizations(tables)
        .join(fundraising_by_organization(tables), "ngo_id", "left")
        .select(
            "ngo_id",
            "ngo_name",
            coalesce_zero("project_count"),
            total_or_zero("raised").alias("total_raised"),
        )
        .withColumn("fundraising_rank", _fundraising_rank())
    )


def organization_summary(tables: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Return the amount raised and distinct volunteer count. Unknown ids are flagged not found."""
    summaries = (
        tables.ngo.join(fundraising_by_organization(tables), "ngo_id", "left")
        .join(volunteering_by_organization(tables), "ngo_id", "left")
        .select(
            "ngo_id",
            "name",
            total_or_zero("raised").alias("total_raised"),
            coalesce_zero("volunteer_count"),
        )
    )
    return lookup_by_ids(summaries, "ngo_id", ids)


def staff_payroll(tables: Tables, ids: DataFrame | None = None) -> DataFrame:
    """List each organization's employees by salary, with headcount, total payroll and mean salary.

    A null salary counts as 0. An organization without staff still gets one row.
    """
    organizations = (
        (tables.ngo if ids is None else ids).select("ngo_id").dropna().distinct()
    )
    employees = scan_rows(
        restrict_to(tables.staff, organizations, ["ngo_id"]).select(
            "ngo_id", "staff_id", full_name().alias("staff_name"), "role", "salary"
        ),
        ["ngo_id"],
        [desc("salary"), asc("staff_id")],
        position=row_number(),
        staff_count=group_size(),
        total_payroll=group_sum(F.col("salary")),
    )
    staffed_ids = tables.staff.select("ngo_id").distinct()
    unstaffed = organizations.join(staffed_ids, "ngo_id", "left_anti")
    return union_all([employees, unstaffed.withColumn("position", F.lit(1))]).select(
        "ngo_id",
        "position",
        "staff_id",
        "staff_name",
        "role",
        "salary",
        coalesce_zero("staff_count"),
        total_or_zero("total_payroll"),
        ratio("total_payroll", "staff_count").alias("avg_salary"),
    )


def _activity_by_organization(tables: Tables) -> DataFrame:
    """Aggregate staffing and all project activity into one row per organization.

    Facts roll up one level at a time, from events to projects to organizations, so no row is
    counted twice and every join is one-to-one.
    """
    tasks = tables.event_tasks.groupBy("event_id").agg(
        F.count("*").alias("task_count"),
        F.count_if(F.col("status") == "COMPLETED").alias("completed"),
    )
    event_measures = ("task_count", "completed")
    events = (
        tables.project_events.join(tasks, "event_id", "left")
        .groupBy("project_id")
        .agg(
            F.count("*").alias("event_count"),
            *(F.sum(m).alias(m) for m in event_measures),
        )
    )
    donations = tables.donation.groupBy("project_id").agg(
        F.sum("amount").alias("total_raised"),
        F.max("donation_date").alias("last_gift_at"),
    )
    spend = tables.expenses.groupBy("project_id").agg(
        F.sum("amount").alias("total_spent")
    )
    project_measures = (*event_measures, "event_count", "total_raised", "total_spent")
    projects = (
        tables.projects.join(donations, "project_id", "left")
        .join(spend, "project_id", "left")
        .join(events, "project_id", "left")
        .groupBy("ngo_id")
        .agg(
            F.count("*").alias("project_count"),
            F.max("last_gift_at").alias("last_gift_at"),
            *(F.sum(m).alias(m) for m in project_measures),
        )
    )
    return (
        _organizations(tables)
        .join(staffing_by_organization(tables.staff), "ngo_id", "left")
        .join(projects, "ngo_id", "left")
        .join(volunteering_by_organization(tables), "ngo_id", "left")
    )


def organization_scorecard(tables: Tables) -> DataFrame:
    """Return staffing, financial, event, task and volunteering metrics per organization."""
    return _activity_by_organization(tables).select(
        "ngo_id",
        "ngo_name",
        coalesce_zero("staff_count"),
        total_or_zero("total_payroll"),
        coalesce_zero("project_count"),
        total_or_zero("total_raised"),
        total_or_zero("total_spent"),
        coalesce_zero("event_count"),
        coalesce_zero("volunteer_count"),
        total_or_zero("total_hours"),
        percent("completed", "task_count").alias("task_completion_pct"),
        percent("present", "participations").alias("attendance_pct"),
    )


def organization_overview(tables: Tables) -> DataFrame:
    """Rank organizations by amount raised, with their staff, spend, task and hour totals."""
    return (
        _activity_by_organization(tables)
        .select(
            "ngo_id",
            "ngo_name",
            coalesce_zero("staff_count"),
            coalesce_zero("project_count"),
            total_or_zero("total_raised"),
            total_or_zero("total_spent"),
            coalesce_zero("task_count"),
            total_or_zero("total_hours"),
            "last_gift_at",
        )
        .withColumn("fundraising_rank", _fundraising_rank())
    )
