"""Expense approval metrics per employee."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.decimals import coalesce_zero, total_or_zero
from almoner.functions.ordering import asc
from almoner.functions.text import full_name
from almoner.operators.budget_cap import DEFAULT_CAP, spend_limit
from almoner.operators.joins import join_summary
from almoner.operators.windows import scan_rows, cumulative_sum
from almoner.sources.tables import Tables


def expense_approvals(tables: Tables, cap: Decimal = DEFAULT_CAP) -> DataFrame:
    """Aggregate expenses per approver, with counts of those flagged for review.

    An expense is flagged if the approver manages its project, the project belongs to another
    organization, or it leaves the project's cumulative spend above `cap` times its budget.
    """
    projects_df = tables.projects.select(
        "project_id", F.col("staff_id").alias("manager"), F.col("ngo_id").alias("owner")
    )
    staff_df = tables.staff.select(
        "staff_id", full_name().alias("staff_name"), "ngo_id"
    )
    approved_df = tables.expenses.groupBy("staff_id", "project_id").agg(
        F.count("*").alias("expenses"), F.sum("amount").alias("amount")
    )
    expense_count = F.col("expenses")
    totals_df = (
        join_summary(
            join_summary(approved_df, projects_df, ["project_id"]),
            staff_df,
            ["staff_id"],
        )
        .groupBy(*staff_df.columns)
        .agg(
            F.sum(expense_count).alias("expense_count"),
            F.sum("amount").alias("total_approved"),
            F.sum(F.when(F.col("manager") == F.col("staff_id"), expense_count)).alias(
                "own_project_count"
            ),
            F.sum(F.when(F.col("owner") != F.col("ngo_id"), expense_count)).alias(
                "outside_count"
            ),
        )
    )
    over_cap_df = (
        _expenses_over_cap(tables, cap)
        .groupBy("staff_id")
        .agg(
            F.count("*").alias("over_cap_count"),
            F.sum("amount").alias("over_cap_amount"),
        )
    )
    return totals_df.join(over_cap_df, "staff_id", "left").select(
        *staff_df.columns,
        "expense_count",
        total_or_zero("total_approved"),
        coalesce_zero("own_project_count"),
        coalesce_zero("outside_count"),
        coalesce_zero("over_cap_count"),
        total_or_zero("over_cap_amount"),
    )


def _expenses_over_cap(tables: Tables, cap: Decimal) -> DataFrame:
    """Return expenses where the project's running total, by date and id, exceeds its spend limit.

    Only projects whose positive amounts sum to more than the limit need to be sorted.
    """
    expenses_df = tables.expenses.where(F.col("amount").isNotNull())
    gross_df = expenses_df.groupBy("project_id").agg(
        F.sum(F.greatest("amount", F.lit(0))).alias("gross")
    )
    at_risk_df = tables.projects.join(gross_df, "project_id").where(
        F.col("gross") > spend_limit(cap)
    )
    detail_df = expenses_df.select(
        "project_id", "expense_date", "expense_id", "staff_id", "amount"
    )
    running_totals_df = scan_rows(
        join_summary(
            detail_df,
            at_risk_df.select("project_id", "budget"),
            ["project_id"],
            "inner",
        ),
        ["project_id"],
        [asc("expense_date"), asc("expense_id")],
        spent=cumulative_sum(F.col("amount")),
    )
    return running_totals_df.where(F.col("spent") > spend_limit(cap))
