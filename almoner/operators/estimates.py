"""Approximate metrics whose exact computation would shuffle or sort a whole fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.decimals import as_total, coalesce_zero
from almoner.functions.text import year_start
from almoner.operators.joins import join_summary
from almoner.operators.rollups import participations_by_organization
from almoner.sources.tables import Tables

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
HLL_LG_CONFIG_K = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2000
# Ratio between the upper and lower bound of each bin in the histogram of donor totals.
HISTOGRAM_BIN_RATIO = 1.002


def approx_volunteer_reach(tables: Tables) -> DataFrame:
    """Estimate distinct volunteers per organization, by event year and overall (period `all`).

    Only HyperLogLog sketches are shuffled. Yearly sketches are merged for `all`, so the
    participations are read once. Events without a date fall into the period `undated`.
    """
    yearly_sketches = (
        participations_by_organization(tables)
        .groupBy("ngo_id", year_start("event_date").alias("year"))
        .agg(
            F.count("*").alias("participations"),
            F.hll_sketch_agg("volunteer_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    period = F.coalesce(F.date_format("year", "yyyy"), F.lit("undated"))
    return (
        yearly_sketches.withColumn("period", F.explode(F.array(period, F.lit("all"))))
        .groupBy("ngo_id", "period")
        .agg(
            F.sum("participations").alias("participations"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_volunteers"),
        )
    )


def approx_gift_quantiles(
    tables: Tables, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate donation amount percentiles per donor type. Each estimate is an observed amount."""
    donations = tables.donation.where(F.col("amount").isNotNull())
    quantiles = F.percentile_approx(
        "amount", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        join_summary(donations, tables.donor, ["donor_id"], "inner")
        .groupBy("donor_type")
        .agg(F.count("*").alias("gift_count"), quantiles.alias("approx_amount"))
        .withColumn("percent", F.lit(list(percentiles)))
        .select(
            "donor_type",
            "gift_count",
            F.inline(F.arrays_zip("percent", "approx_amount")),
        )
        .select("donor_type", "percent", "gift_count", "approx_amount")
    )


def approx_pareto_cutoff(tables: Tables, share_pct: int = 80) -> DataFrame:
    """Find each organization's donor total at or above which donors give `share_pct` % of its income.

    Avoids sorting donors. A logarithmic histogram of their positive totals identifies the narrow
    bin in which the share is reached, and only that bin's distinct totals are then sorted.
    """
    donor_totals = (
        join_summary(tables.donation, tables.projects, ["project_id"], "inner")
        .groupBy("ngo_id", "donor_id")
        .agg(F.sum("amount").alias("total"))
        .where(F.col("total") > 0)
        .withColumn("band", F.floor(F.log(HISTOGRAM_BIN_RATIO, "total")))
    )
    org_window = Window.partitionBy("ngo_id")

    def accumulate_descending(
        df: DataFrame, order_col: str, *extra_cols: str
    ) -> DataFrame:
        """Compute the amount and donor count at each value of `order_col`, and summed over higher values."""
        preceding_window = org_window.orderBy(F.desc(order_col)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return (
            df.groupBy("ngo_id", order_col, *extra_cols)
            .agg(F.sum("total").alias("money"), F.count("*").alias("donors"))
            .withColumn(
                f"money_above_{order_col}",
                coalesce_zero(F.sum("money").over(preceding_window)),
            )
            .withColumn(
                f"donors_above_{order_col}",
                coalesce_zero(F.sum("donors").over(preceding_window)),
            )
        )

    def crosses_threshold(amount_above: Column) -> Column:
        threshold = F.col("total_raised") * share_pct
        return (amount_above * 100 < threshold) & (
            (amount_above + F.col("money")) * 100 >= threshold
        )

    cutoff_bin = (
        accumulate_descending(donor_totals, "band")
        .withColumn("total_raised", F.sum("money").over(org_window))
        .withColumn("donor_count", F.sum("donors").over(org_window))
        .where(crosses_threshold(F.col("money_above_band")))
        .drop("money", "donors")
    )
    donors_in_bin = join_summary(donor_totals, cutoff_bin, ["ngo_id", "band"], "inner")
    top_donor_count = (
        F.col("donors_above_band") + F.col("donors_above_total") + F.col("donors")
    )
    return (
        accumulate_descending(
            donors_in_bin, "total", *cutoff_bin.drop("ngo_id").columns
        )
        .where(
            crosses_threshold(F.col("money_above_band") + F.col("money_above_total"))
        )
        .select(
            "ngo_id",
            "donor_count",
            as_total("total_raised").alias("total_raised"),
            as_total("total").alias("cutoff"),
            top_donor_count.alias("top_donor_count"),
        )
    )
