"""Report jobs over the stored tables. See the underlying operators for details."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from almoner.operators import (
    approvals,
    donors,
    estimates,
    finance,
    fundraising,
    network,
    organizations,
    volunteering,
)
from almoner.operators.budget_cap import DEFAULT_CAP
from almoner.plans.periods import REPORTING_DATE
from almoner.sources.tables import DataDir, read_tables


def top_organizations(spark: SparkSession, data_dir: DataDir, n: int = 5) -> DataFrame:
    """Return the top organizations by total donations."""
    return fundraising.top_organizations(read_tables(spark, data_dir), n)


def monthly_donation_trend(
    spark: SparkSession, data_dir: DataDir, window: int = 3
) -> DataFrame:
    """Compute monthly donations with year-to-date total, moving average and growth."""
    return fundraising.monthly_donation_trend(read_tables(spark, data_dir), window)


def donor_retention(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare one-time, regular and loyal donors by count and total donations."""
    return fundraising.donor_retention(read_tables(spark, data_dir))


def payment_preferences(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Break down payment method usage by donor type."""
    return fundraising.payment_preferences(read_tables(spark, data_dir))


def donor_pareto(spark: SparkSession, data_dir: DataDir, cutoff: int = 80) -> DataFrame:
    """Split donors into top contributors and the long tail by cumulative share of donations."""
    return fundraising.donor_pareto(read_tables(spark, data_dir), cutoff)


def seasonal_donations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Break down each year's donations by quarter."""
    return fundraising.seasonal_donations(read_tables(spark, data_dir))


def top_donors(spark: SparkSession, data_dir: DataDir, n: int = 10) -> DataFrame:
    """List the top donors with a running total."""
    return fundraising.top_donors(read_tables(spark, data_dir), n)


def top_donor_tiers(spark: SparkSession, data_dir: DataDir, n: int = 10) -> DataFrame:
    """Assign recognition tiers to the top donors."""
    return fundraising.donor_tiers(read_tables(spark, data_dir), n)


def all_donor_tiers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank all donors with donations by total amount and assign recognition tiers."""
    return fundraising.donor_tiers(read_tables(spark, data_dir), n=None)


def donor_profiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize each donor's donation history, category, tier and preferred payment method."""
    return donors.donor_profiles(read_tables(spark, data_dir))


def donor_cohort_retention(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute yearly donor retention for each first-donation-year cohort."""
    return donors.donor_cohort_retention(read_tables(spark, data_dir))


def donor_identity_groups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group donor records that are linked by email address or phone number."""
    return donors.donor_identity_groups(read_tables(spark, data_dir))


def project_financial_health(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each project's budget, income and expenses, summing only distinct amounts."""
    return finance.project_financial_health(read_tables(spark, data_dir))


def project_financial_health_corrected(
    spark: SparkSession, data_dir: DataDir
) -> DataFrame:
    """Compare each project's budget, income and expenses, summing all amounts."""
    return finance.project_financial_health(
        read_tables(spark, data_dir), corrected=True
    )


def project_risk(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Classify project risk by expense-to-income ratio, summing only distinct amounts."""
    return finance.project_risk(read_tables(spark, data_dir))


def project_risk_corrected(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Classify project risk by total expenses over total income; unfunded spending is critical."""
    return finance.project_risk(read_tables(spark, data_dir), corrected=True)


def expense_breakdown(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Break down expenses by category."""
    return finance.expense_breakdown(read_tables(spark, data_dir))


def expense_approvals(
    spark: SparkSession, data_dir: DataDir, cap: Decimal = DEFAULT_CAP
) -> DataFrame:
    """Summarize each employee's approved expenses, project ownership and amount over the cap."""
    return approvals.expense_approvals(read_tables(spark, data_dir), cap)


def unfunded_projects(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List projects with no donations."""
    return finance.unfunded_projects(read_tables(spark, data_dir))


def over_budget_projects(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List projects whose expenses exceed their budget."""
    return finance.over_budget_projects(read_tables(spark, data_dir))


def monthly_expense_change(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute monthly expenses and their month-over-month change."""
    return finance.monthly_expense_change(read_tables(spark, data_dir))


def project_cash_flow(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute monthly income, expenses and balance for each project."""
    return finance.project_cash_flow(read_tables(spark, data_dir))


def volunteer_skill_ranking(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank volunteers by hours within each skill."""
    return volunteering.volunteer_skill_ranking(read_tables(spark, data_dir))


def event_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize staffing and attendance for each event."""
    return volunteering.event_coverage(read_tables(spark, data_dir))


def project_skill_mix(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Break down each project's volunteer skills, with quartiles by hours."""
    return volunteering.project_skill_mix(read_tables(spark, data_dir))


def volunteer_cohorts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count volunteer registrations per year, with running total and share."""
    return volunteering.volunteer_cohorts(read_tables(spark, data_dir))


def volunteer_cohort_activity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count active volunteers per year for each registration-year cohort."""
    return volunteering.volunteer_cohort_activity(read_tables(spark, data_dir))


def task_completion(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the task completion rate for each event."""
    return volunteering.task_completion(read_tables(spark, data_dir))


def volunteer_engagement(
    spark: SparkSession, data_dir: DataDir, n: int = 20
) -> DataFrame:
    """Return the top volunteers by weighted engagement score."""
    return volunteering.volunteer_engagement(read_tables(spark, data_dir), n)


def volunteer_network_rank(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score volunteers by centrality in the event co-attendance graph."""
    return network.volunteer_network_rank(read_tables(spark, data_dir))


def staff_performance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank employees by funds raised, counting a project and its budget once per donation."""
    return organizations.staff_performance(read_tables(spark, data_dir))


def staff_performance_corrected(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank employees by funds raised, counting each project and its budget once."""
    return organizations.staff_performance(read_tables(spark, data_dir), corrected=True)


def organization_efficiency(
    spark: SparkSession, data_dir: DataDir, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Compute funds raised per employee and project, counting each donation once per employee."""
    return organizations.organization_efficiency(read_tables(spark, data_dir), as_of)


def organization_efficiency_corrected(
    spark: SparkSession, data_dir: DataDir, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Compute funds raised per employee and project, counting each donation once."""
    tables = read_tables(spark, data_dir)
    return organizations.organization_efficiency(tables, as_of, corrected=True)


def salary_distribution(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank each salary within its organization and compare it with the organization's mean."""
    return organizations.salary_distribution(read_tables(spark, data_dir))


def organization_impact(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank all organizations by funds raised."""
    return organizations.organization_impact(read_tables(spark, data_dir))


def organization_scorecard(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return one row of staffing, finance, event, task and volunteer metrics per organization."""
    return organizations.organization_scorecard(read_tables(spark, data_dir))


def approx_volunteer_reach(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the distinct volunteer count for each organization, by year and overall."""
    return estimates.approx_volunteer_reach(read_tables(spark, data_dir))


def approx_gift_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate donation amount quantiles for each donor type."""
    return estimates.approx_gift_quantiles(read_tables(spark, data_dir))


def approx_pareto_cutoff(
    spark: SparkSession, data_dir: DataDir, share: int = 80
) -> DataFrame:
    """Estimate, per organization, the donor total separating major donors from the long tail."""
    return estimates.approx_pareto_cutoff(read_tables(spark, data_dir), share)
