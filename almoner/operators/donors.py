"""Donor profiles, cohort retention and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.decimals import as_total, coalesce_zero, percent, total_or_zero
from almoner.functions.grades import donor_class, donor_tier
from almoner.operators.components import connected_components
from almoner.operators.joins import join_summary
from almoner.operators.rollups import aggregate_donations
from almoner.sources.scratch import materialize
from almoner.sources.tables import Tables

# Shorter digit strings are placeholders such as 000, not phone numbers.
MIN_PHONE_DIGITS = 7


def donor_profiles(tables: Tables) -> DataFrame:
    """Return each donor's donation history, retention class, tier and most used payment method."""
    method_totals = tables.donation.groupBy("donor_id", "payment_method").agg(
        F.count("*").alias("gifts"),
        F.sum("amount").alias("raised"),
        F.min("donation_date").alias("first_gift_at"),
        F.max("donation_date").alias("last_gift_at"),
    )
    method = F.col("payment_method")
    method_sort_key = F.when(method.isNotNull(), F.struct(-F.col("gifts"), method))
    donation_history = method_totals.groupBy("donor_id").agg(
        F.sum("gifts").alias("gift_count"),
        as_total(F.sum("raised")).alias("total_donated"),
        F.min("first_gift_at").alias("first_gift_at"),
        F.max("last_gift_at").alias("last_gift_at"),
        F.min(method_sort_key)["payment_method"].alias("favourite_method"),
    )
    project_counts = tables.donation.groupBy("donor_id").agg(
        F.count_distinct("project_id").alias("projects_supported")
    )
    return (
        tables.donor.join(donation_history, "donor_id", "left")
        .join(project_counts, "donor_id", "left")
        .select(
            "donor_id",
            coalesce_zero("gift_count"),
            coalesce_zero("projects_supported"),
            "total_donated",
            "first_gift_at",
            "last_gift_at",
            donor_class(F.col("gift_count")).alias("donor_category"),
            F.when(F.col("gift_count") > 0, donor_tier(F.col("total_donated"))).alias(
                "tier"
            ),
            "favourite_method",
        )
    )


def donor_cohort_retention(tables: Tables) -> DataFrame:
    """Compute yearly retention and donation totals for cohorts defined by first donation year.

    Undated donations are excluded. Both window partitions contain one row per year.
    """
    donor_years = (
        tables.donation.where(F.col("donation_date").isNotNull())
        .groupBy("donor_id", F.year("donation_date").alias("gift_year"))
        .agg(F.sum("amount").alias("raised"))
        .withColumn(
            "cohort_year", F.min("gift_year").over(Window.partitionBy("donor_id"))
        )
    )
    cohort_activity = donor_years.groupBy("cohort_year", "gift_year").agg(
        F.count("*").alias("active_donors"), F.sum("raised").alias("total_amount")
    )
    # Every donor is active in the cohort's first year, so the maximum equals the cohort size.
    cohort_size = F.max("active_donors").over(Window.partitionBy("cohort_year"))
    return cohort_activity.withColumn("cohort_size", cohort_size).select(
        "cohort_year",
        "gift_year",
        "cohort_size",
        "active_donors",
        total_or_zero("total_amount"),
        percent("active_donors", "cohort_size").alias("retention_pct"),
    )


def _contact_hubs(donor_df: DataFrame) -> DataFrame:
    """Return `hub` and `other_hub` for each donor record that shares an email or phone number.

    A contact's hub is the lowest donor id with that contact. Records are never compared pairwise,
    so a widely shared value such as a switchboard number still produces one row per record.
    """
    email = F.lower(F.trim("email"))
    phone = F.regexp_replace("phone", "[^0-9]", "")
    valid_contacts = F.array(
        F.when(email.contains("@"), email),
        F.when(F.length(phone) >= MIN_PHONE_DIGITS, phone),
    )
    contacts = donor_df.select(
        "donor_id", F.explode(valid_contacts).alias("contact")
    ).dropna()
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("donor_id").alias("first_id"), F.count("*").alias("records"))
        .where(F.col("records") > 1)
    )
    return (
        join_summary(contacts, shared_contacts, ["contact"], "inner")
        .groupBy("donor_id")
        .agg(F.min("first_id").alias("hub"), F.max("first_id").alias("other_hub"))
    )


def donor_identity_groups(tables: Tables) -> DataFrame:
    """Group donor records that are transitively connected by shared contact details.

    A returning donor with several records is classified by their combined donation count.
    """
    hubs = materialize(_contact_hubs(tables.donor))
    # Only records with two distinct hubs contribute an edge, so this graph is small.
    groups = connected_components(hubs.select("hub", "other_hub")).toDF(
        "hub", "group_id"
    )
    members = tables.donor.join(
        join_summary(hubs, groups, ["hub"]), "donor_id", "left"
    ).select("donor_id", F.coalesce("group_id", "hub", "donor_id").alias("group_id"))
    members = materialize(members)
    group_totals = (
        members.join(
            aggregate_donations(tables.donation, "donor_id"), "donor_id", "left"
        )
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_size"),
            coalesce_zero(F.sum("gift_count")).alias("group_gifts"),
        )
    )
    return join_summary(members, group_totals, ["group_id"]).select(
        "donor_id",
        "group_id",
        "group_size",
        "group_gifts",
        donor_class(F.col("group_gifts")).alias("group_category"),
    )
