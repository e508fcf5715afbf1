"""The sort order of each report.

Jobs return unsorted rows, since a global sort adds a shuffle of the whole result. These sort
orders are applied at publish time and by the CLI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from almoner.functions.ordering import asc, desc, sort_columns

REPORT_SORT_ORDERS = {
    "top_organizations": (desc("total_amount"), asc("ngo_id")),
    "volunteer_skill_ranking": (
        asc("skills"),
        asc("rank_in_skill"),
        asc("volunteer_id"),
    ),
    "monthly_donation_trend": (asc("yr"), asc("mo")),
    "project_financial_health": (desc("net_balance"), asc("project_id")),
    "donor_retention": (desc("total_contributed"), asc("donor_category")),
    "event_coverage": (asc("attendance_rate_pct"), asc("event_id")),
    "staff_performance": (asc("fundraising_rank"), asc("staff_id")),
    "expense_breakdown": (desc("cat_total"), asc("category")),
    "project_skill_mix": (
        asc("project_name"),
        desc("total_skill_hours"),
        asc("project_id"),
        asc("skills"),
    ),
    "organization_efficiency": (
        desc("donations_per_staff", nulls_first=False),
        asc("ngo_id"),
    ),
    "payment_preferences": (
        asc("donor_type"),
        desc("total_amount"),
        asc("payment_method"),
    ),
    "project_risk": (desc("expense_ratio_pct", nulls_first=False), asc("project_id")),
    "volunteer_cohorts": (asc("cohort_year"),),
    "donor_pareto": (desc("total_donated"), asc("donor_id")),
    "task_completion": (desc("completion_rate_pct"), asc("event_id")),
    "salary_distribution": (asc("ngo_name"), desc("salary"), asc("staff_id")),
    "seasonal_donations": (asc("year"),),
    "volunteer_engagement": (desc("engagement_score"), asc("volunteer_id")),
    "unfunded_projects": (desc("budget"), asc("project_id")),
    "organization_impact": (asc("fundraising_rank"), asc("ngo_id")),
    "over_budget_projects": (desc("deficit"), asc("project_id")),
    "monthly_expense_change": (asc("month"),),
    "project_cash_flow": (asc("project_id"), asc("month")),
    "event_roster": (asc("event_id"), asc("position")),
    "staff_payroll": (asc("ngo_id"), asc("position")),
    "volunteer_history": (asc("volunteer_id"), asc("position")),
    "donor_cohort_retention": (asc("cohort_year"), asc("gift_year")),
    "volunteer_cohort_activity": (asc("cohort_year"), asc("activity_year")),
    "donation_forecast": (asc("ngo_id"), asc("month")),
    "volunteer_project_matching": (asc("project_id"), asc("skill"), asc("position")),
    "load_and_report": (asc("fundraising_rank"), asc("ngo_id")),
}


def sort_report(name: str, report_df: DataFrame) -> DataFrame:
    """Sort a job's result by its configured order, defaulting to its first two columns."""
    sort_keys = REPORT_SORT_ORDERS.get(name.removesuffix("_corrected")) or map(
        asc, report_df.columns[:2]
    )
    return report_df.orderBy(*sort_columns(sort_keys))
