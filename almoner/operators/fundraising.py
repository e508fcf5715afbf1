"""Fundraising reports on donors, amounts and trends. All include donations of every status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.decimals import as_total, mean, percent, ratio
from almoner.functions.grades import donor_class, donor_tier
from almoner.functions.ordering import asc, desc, sort_columns
from almoner.functions.text import year_start
from almoner.operators.joins import join_null_safe, join_summary
from almoner.operators.rollups import (
    fundraising_by_organization,
    aggregate_donations,
    gifts_per_month,
    get_donors_with_donations,
)
from almoner.operators.windows import (
    TIE_COUNT_COLUMN,
    group_size,
    group_sum,
    row_number,
    scan_rows,
    with_range_aggregates,
    cumulative_sum,
)
from almoner.sources.scratch import materialize
from almoner.sources.tables import Tables

_DONOR_RANK_ORDER = (desc("raised"), asc("donor_id"))


def top_organizations(tables: Tables, n: int = 5) -> DataFrame:
    """Return the top `n` organizations by amount raised.

    `total_donations` counts donations, including those with a null amount; the mean excludes them.
    """
    funded_orgs = fundraising_by_organization(tables).where(F.col("gift_count") > 0)
    return (
        tables.ngo.join(funded_orgs, "ngo_id")
        .select(
            "ngo_id",
            F.col("name").alias("ngo_name"),
            F.col("gift_count").alias("total_donations"),
            as_total("raised").alias("total_amount"),
            ratio("raised", "amount_count").alias("avg_donation"),
        )
        .orderBy(desc("total_amount").column, "ngo_id")
        .limit(n)
    )


def monthly_donation_trend(tables: Tables, window_size: int = 3) -> DataFrame:
    """Compute monthly donation totals with year-to-date total, moving average and growth rate.

    Months without donations are not filled in, so "previous" means the previous row. Undated
    donations form the last row. The windows run over one row per month.
    """
    monthly_totals = gifts_per_month(tables)
    month_window = Window.orderBy(asc("month").column)
    moving_window = month_window.rowsBetween(1 - window_size, Window.currentRow)
    ytd_window = Window.partitionBy(F.year("month")).orderBy("month")
    previous_total = F.lag("total").over(month_window)
    return monthly_totals.select(
        F.date_format("month", "yyyy").alias("yr"),
        F.date_format("month", "MM").alias("mo"),
        as_total("total").alias("monthly_total"),
        "donation_count",
        as_total(F.sum("total").over(ytd_window)).alias("cumulative_yearly"),
        ratio(
            F.sum("total").over(moving_window), F.count("total").over(moving_window)
        ).alias(f"moving_avg_{window_size}mo"),
        percent(F.col("total") - previous_total, previous_total).alias(
            "growth_rate_pct"
        ),
    )


def donor_retention(tables: Tables) -> DataFrame:
    """Aggregate donor counts and contributions for one-time, regular and loyal donors."""
    return (
        get_donors_with_donations(tables)
        .groupBy(donor_class(F.col("gift_count")).alias("donor_category"))
        .agg(
            F.count("*").alias("donor_count"),
            as_total(F.sum("raised")).alias("total_contributed"),
            mean("raised").alias("avg_contribution"),
        )
    )


def payment_preferences(tables: Tables) -> DataFrame:
    """Aggregate donations by donor type and payment method. Shares are by count, not amount."""
    donor_method_totals = aggregate_donations(
        tables.donation, "donor_id", "payment_method"
    )
    type_method_totals = materialize(
        join_summary(donor_method_totals, tables.donor, ["donor_id"], "inner")
        .groupBy("donor_type", "payment_method")
        .agg(
            F.sum("gift_count").alias("transaction_count"),
            as_total(F.sum("raised")).alias("total_amount"),
        )
    )
    type_totals = type_method_totals.groupBy("donor_type").agg(
        F.sum("transaction_count").alias("gifts_of_type")
    )
    share_pct = percent("transaction_count", "gifts_of_type").alias("pct_within_type")
    return join_null_safe(type_method_totals, type_totals, ["donor_type"]).select(
        *type_method_totals.columns, share_pct
    )


def donor_pareto(tables: Tables, cutoff_pct: int = 80) -> DataFrame:
    """Segment donors into those giving the top `cutoff_pct` percent of the total and the long tail.

    Tied donors share a running total, and the donor who crosses the cutoff is in the long tail.
    """
    tie_group_amount = F.col("raised") * F.col(TIE_COUNT_COLUMN)
    donors = with_range_aggregates(
        get_donors_with_donations(tables).select(
            "donor_id", "name", "donor_type", "raised"
        ),
        [],
        desc("raised"),
        running=cumulative_sum(tie_group_amount),
        all_money=group_sum(tie_group_amount),
    )
    running_total = F.when(F.col("raised").isNotNull(), F.col("running"))
    segment = F.when(
        F.col("cumulative_pct") <= cutoff_pct, f"TOP {cutoff_pct}%"
    ).otherwise("LONG TAIL")
    return donors.select(
        "donor_id",
        "name",
        "donor_type",
        as_total("raised").alias("total_donated"),
        as_total(running_total).alias("running_total"),
        percent(running_total, "all_money").alias("cumulative_pct"),
    ).withColumn("pareto_segment", segment)


def seasonal_donations(tables: Tables) -> DataFrame:
    """Pivot yearly donations by quarter. Undated ones form a null year with only an annual total."""
    monthly_totals = gifts_per_month(tables)
    quarterly_totals = [
        F.sum(F.when(F.quarter("month") == quarter, F.col("total")).otherwise(0))
        for quarter in (1, 2, 3, 4)
    ]
    return monthly_totals.groupBy(
        F.date_format(year_start("month"), "yyyy").alias("year")
    ).agg(
        *(
            as_total(total).alias(f"q{quarter}")
            for quarter, total in enumerate(quarterly_totals, 1)
        ),
        as_total(F.sum("total")).alias("annual_total"),
    )


def _largest_donors(tables: Tables, n: int) -> DataFrame:
    """Return the top `n` donors with their `position`. The limit bounds all downstream windows."""
    order_cols = sort_columns(_DONOR_RANK_ORDER)
    top_df = get_donors_with_donations(tables).orderBy(*order_cols).limit(n)
    return top_df.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_cols)).cast("long")
    )


def top_donors(tables: Tables, n: int = 10) -> DataFrame:
    """Return the top `n` donors with a running total.

    A donor with a null total sorts first and makes every running total null.
    """
    running_window = Window.orderBy("position")
    has_no_nulls = F.count("raised").over(running_window) == F.col("position")
    return _largest_donors(tables, n).select(
        "position",
        "donor_id",
        "name",
        "donor_type",
        as_total("raised").alias("total_donated"),
        as_total(F.when(has_no_nulls, F.sum("raised").over(running_window))).alias(
            "cumulative"
        ),
    )


def donor_tiers(tables: Tables, n: int | None = 10) -> DataFrame:
    """Rank the top `n` donors, or all if `n` is None, and assign each a recognition tier."""
    if n is None:
        donors = scan_rows(
            get_donors_with_donations(tables).select("donor_id", "name", "raised"),
            [],
            _DONOR_RANK_ORDER,
            position=row_number(),
            donors_processed=group_size(),
        )
    else:
        global_window = Window.partitionBy()
        donors = _largest_donors(tables, n).withColumn(
            "donors_processed", F.count("*").over(global_window)
        )
    return donors.select(
        "position",
        "donor_id",
        "name",
        as_total("raised").alias("total_amount"),
        donor_tier(F.col("raised")).alias("category"),
        "donors_processed",
    )
