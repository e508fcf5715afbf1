"""Reports on project budgets, income and spend.

Functions that take `ids` return a row for each `project_id` in that DataFrame, whether or not
the project exists, or for all projects if `ids` is None.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.decimals import (
    as_total,
    mean,
    coalesce_zero,
    percent,
    total_or_zero,
)
from almoner.functions.grades import balance_status, risk_level
from almoner.functions.ordering import asc
from almoner.functions.text import full_name, month_start
from almoner.operators.joins import join_summary, lookup_by_ids, union_all
from almoner.operators.rollups import (
    gifts_per_project,
    spend_by_project,
    with_project_financials,
)
from almoner.sources.tables import Tables


def _balance() -> Column:
    return F.col("raised") - F.col("spent")


def _utilization(spent: Column | str) -> Column:
    """Return spend as a percentage of `budget`, or 0 if the budget is null or zero."""
    return coalesce_zero(percent(spent, "budget"))


def project_financial_health(tables: Tables, corrected: bool = False) -> DataFrame:
    """Return each project's budget, income, spend and balance.

    The standard report sums distinct amounts within a project, so donations of 100, 100 and
    50 total 150. With `corrected`, every donation and expense is counted.
    """
    return with_project_financials(
        tables.projects, tables, equal_amounts_once=not corrected
    ).select(
        "project_id",
        F.col("name").alias("project_name"),
        "budget",
        F.col("raised").alias("total_donated"),
        F.col("spent").alias("total_expenses"),
        _balance().alias("net_balance"),
        percent("raised", "budget").alias("funding_pct"),
        balance_status(_balance()).alias("financial_status"),
    )


def project_risk(tables: Tables, corrected: bool = False) -> DataFrame:
    """Assign each project a risk level based on its ratio of spend to income.

    The standard report sums distinct amounts and labels a project without income HEALTHY.
    With `corrected`, every amount is counted and spending without income is CRITICAL.
    """
    return with_project_financials(
        tables.projects, tables, equal_amounts_once=not corrected
    ).select(
        "project_id",
        "name",
        F.col("raised").alias("total_donations"),
        F.col("spent").alias("total_expenses"),
        percent("spent", "raised").alias("expense_ratio_pct"),
        risk_level(F.col("spent"), F.col("raised"), flag_no_income=corrected).alias(
            "risk_level"
        ),
    )


def expense_breakdown(tables: Tables) -> DataFrame:
    """Aggregate spend by category.

    Uncategorized spend counts toward the total but has no row, so percentages may not sum to 100.
    """
    category_totals = tables.expenses.groupBy("category").agg(
        F.count("*").alias("expense_count"),
        F.sum("amount").alias("spent"),
        mean("amount").alias("avg_expense_amount"),
        F.max("amount").alias("max_single_expense"),
    )
    return category_totals.select(
        "category",
        "expense_count",
        as_total("spent").alias("cat_total"),
        percent("spent", category_totals.agg(F.sum("spent")).scalar()).alias(
            "pct_of_total"
        ),
        "avg_expense_amount",
        "max_single_expense",
    ).where(F.col("category").isNotNull())


def unfunded_projects(tables: Tables) -> DataFrame:
    """Return projects with no donations of any amount, with their organization and manager."""
    funded_projects = gifts_per_project(tables)
    organizations = tables.ngo.select("ngo_id", F.col("name").alias("ngo_name"))
    managers = tables.staff.select("staff_id", full_name().alias("manager"))
    return (
        tables.projects.join(funded_projects, "project_id", "left_anti")
        .join(organizations, "ngo_id")
        .join(managers, "staff_id")
        .select(
            "project_id",
            "name",
            "start_date",
            "end_date",
            "budget",
            "ngo_name",
            "manager",
        )
    )


def over_budget_projects(tables: Tables) -> DataFrame:
    """Return projects whose spend exceeds their budget, with the count of such projects."""
    over_budget_df = (
        tables.projects.join(spend_by_project(tables.expenses), "project_id", "left")
        .select("project_id", "name", "budget", total_or_zero("spent"))
        .where(F.col("spent") > F.col("budget"))
    )
    return over_budget_df.select(
        "project_id",
        "name",
        "budget",
        F.col("spent").alias("total_expenses"),
        as_total(F.col("spent") - F.col("budget")).alias("deficit"),
        over_budget_df.agg(F.count("*")).scalar().alias("over_budget_count"),
    )


def monthly_expense_change(tables: Tables) -> DataFrame:
    """Compute monthly spend and its change from the previous row, using 0 before the first row.

    Undated expenses form the last row. A null total makes `change` null in that row and the next.
    """
    monthly_totals = tables.expenses.groupBy(
        month_start("expense_date").alias("first_day")
    ).agg(
        as_total(F.sum("amount")).alias("monthly_total"),
        F.count("*").alias("expense_count"),
    )
    previous_total = F.lag("monthly_total", 1, 0).over(
        Window.orderBy(asc("first_day").column)
    )
    return monthly_totals.select(
        F.date_format("first_day", "yyyy-MM").alias("month"),
        "monthly_total",
        "expense_count",
        as_total(F.col("monthly_total") - previous_total).alias("change"),
    )


def budget_utilization(tables: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Return total donations and the percentage of budget spent. Both default to 0, never null."""
    return with_project_financials(
        lookup_by_ids(tables.projects, "project_id", ids), tables
    ).select(
        "project_id",
        F.col("raised").alias("total_donations"),
        _utilization("spent").alias("utilization_pct"),
    )


def project_statement(tables: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Return each project's financial statement. Unknown ids get nulls and `found` set to false."""
    statements = with_project_financials(tables.projects, tables).select(
        "project_id",
        "name",
        "budget",
        F.col("raised").alias("total_donated"),
        F.col("spent").alias("total_expenses"),
        _balance().alias("net_balance"),
        balance_status(_balance()).alias("status"),
    )
    return lookup_by_ids(statements, "project_id", ids)


def project_balance_report(tables: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Return each project's balance and status. Unknown ids get nulls and `found` set to false."""
    balances = with_project_financials(tables.projects, tables).select(
        "project_id",
        "name",
        _balance().alias("balance"),
        balance_status(_balance(), negative="NEGATIVE BALANCE").alias("status"),
    )
    return lookup_by_ids(balances, "project_id", ids)


def risk_changes(
    prior_totals: DataFrame, donations: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Return updated totals and before/after risk for projects with new donations or expenses.

    `prior_totals` holds each project's `total_donations` and `total_expenses` before these rows.
    """
    transactions = union_all(
        [
            donations.select("project_id", F.lit(True).alias("is_gift"), "amount"),
            expenses.select("project_id", F.lit(False).alias("is_gift"), "amount"),
        ]
    )
    is_gift = F.col("is_gift")
    amount = F.col("amount")
    deltas = transactions.groupBy("project_id").agg(
        F.count_if(is_gift).alias("new_gifts"),
        F.count_if(~is_gift).alias("new_expenses"),
        coalesce_zero(F.sum(F.when(is_gift, amount))).alias("raised"),
        coalesce_zero(F.sum(F.when(~is_gift, amount))).alias("spent"),
    )
    old_income = F.col("total_donations")
    old_spend = F.col("total_expenses")
    new_income = old_income + F.col("raised")
    new_spend = old_spend + F.col("spent")
    return deltas.join(prior_totals, "project_id").select(
        "project_id",
        "new_gifts",
        "new_expenses",
        as_total(new_income).alias("total_donations"),
        as_total(new_spend).alias("total_expenses"),
        risk_level(old_spend, old_income).alias("risk_before"),
        risk_level(new_spend, new_income).alias("risk_after"),
    )


def project_cash_flow(tables: Tables) -> DataFrame:
    """Compute each project's monthly income, spend and running balance. Undated rows sort last."""
    transactions = union_all(
        df.select(
            "project_id",
            month_start(date_col).alias("first_day"),
            F.col("amount").alias(amount_alias),
        )
        for df, date_col, amount_alias in (
            (tables.donation, "donation_date", "income"),
            (tables.expenses, "expense_date", "spend"),
        )
    )
    monthly_totals = transactions.groupBy("project_id", "first_day").agg(
        coalesce_zero(F.sum("income")).alias("income"),
        coalesce_zero(F.sum("spend")).alias("spend"),
    )
    running_window = Window.partitionBy("project_id").orderBy(asc("first_day").column)
    return join_summary(
        monthly_totals, tables.projects, ["project_id"], "inner"
    ).select(
        "project_id",
        F.date_format("first_day", "yyyy-MM").alias("month"),
        as_total("income").alias("income"),
        as_total("spend").alias("spend"),
        as_total(F.sum(F.col("income") - F.col("spend")).over(running_window)).alias(
            "running_balance"
        ),
        _utilization(F.sum("spend").over(running_window)).alias("utilization_pct"),
    )
