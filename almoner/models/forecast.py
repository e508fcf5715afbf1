"""Monthly donation forecasts per organization, using a linear trend and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.decimals import coalesce_zero
from almoner.functions.text import month_start, make_year_start
from almoner.operators.joins import join_summary
from almoner.sources.tables import Tables

MONTHS = range(1, 13)


def donation_forecast(tables: Tables, year: int, history_years: int = 6) -> DataFrame:
    """Forecast each month of `year` with a least-squares fit on the preceding `history_years`.

    The model has one level per calendar month plus a shared monthly slope; missing months count
    as 0. Every calendar month occurs equally often, so the fit has a closed form: each level is
    that month's mean, anchored at the history midpoint, and the slope is a weighted sum of the
    amounts. Both reduce to sums, so all organizations are fitted in one aggregation.
    """
    if history_years < 2:
        raise ValueError("A trend needs at least two years of history.")
    first_year = year - history_years
    last_year = year - 1
    # Each year's offset from the history midpoint, doubled to keep it an integer.
    year_offsets = [2 * y - first_year - last_year for y in range(first_year, year)]
    year_offset_col = 2 * F.year("first_day") - first_year - last_year
    squared_month_offsets = len(MONTHS) * sum((6 * o) ** 2 for o in year_offsets)
    months_ahead = 6 * (history_years + 1)

    monthly_df = (
        tables.donation.where(F.col("amount").isNotNull())
        .where(F.col("donation_date") >= make_year_start(first_year))
        .where(F.col("donation_date") < make_year_start(year))
        .groupBy("project_id", month_start("donation_date").alias("first_day"))
        .agg(F.sum("amount").alias("raised"))
    )
    raised = F.col("raised")
    levels = [
        coalesce_zero(F.sum(F.when(F.month("first_day") == month, raised))).cast(
            "double"
        )
        / history_years
        for month in MONTHS
    ]
    slope = 6 * F.sum(raised * year_offset_col).cast("double") / squared_month_offsets
    return (
        join_summary(monthly_df, tables.projects, ["project_id"], "inner")
        .groupBy("ngo_id")
        .agg(F.array(*levels).alias("levels"), slope.alias("monthly_slope"))
        .select(
            "ngo_id", "monthly_slope", F.posexplode("levels").alias("index", "level")
        )
        .select(
            "ngo_id",
            F.format_string(f"{year:04d}-%02d", F.col("index") + 1).alias("month"),
            (F.col("level") + F.col("monthly_slope") * months_ahead).alias(
                "forecast_amount"
            ),
            "monthly_slope",
        )
    )
