"""Reports on volunteers, events and tasks.

Hours are counted regardless of participation status. Statuses and skills are matched exactly.
Functions that take `ids` return results for the ids in that DataFrame, or for all ids if None.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.decimals import as_total, coalesce_zero, percent, total_or_zero
from almoner.functions.grades import experience_level
from almoner.functions.ordering import asc, desc
from almoner.functions.text import full_name, year_start
from almoner.operators.joins import (
    join_hashed,
    join_null_safe,
    join_summary,
    lookup_by_ids,
    restrict_to,
    union_all,
)
from almoner.operators.rollups import activity_per_volunteer
from almoner.operators.windows import (
    TIE_COUNT_COLUMN,
    group_size,
    group_sum,
    row_number,
    scan_rows,
    with_range_aggregates,
    sum_preceding,
)
from almoner.session import estimate_task_count
from almoner.sources.tables import Tables

# Weight of each event, hour and attendance in a volunteer's engagement score.
ENGAGEMENT_WEIGHTS = {
    "events_participated": Decimal("0.3"),
    "total_hours": Decimal("0.5"),
    "times_present": Decimal("0.2"),
}


def _with_total_hours(volunteers: DataFrame, tables: Tables) -> DataFrame:
    hours = activity_per_volunteer(tables).select("volunteer_id", "total_hours")
    return volunteers.join(hours, "volunteer_id", "left").withColumn(
        "total_hours", coalesce_zero("total_hours")
    )


def volunteer_skill_ranking(tables: Tables) -> DataFrame:
    """Return each volunteer's rank and share of hours among those with the same skills label."""
    volunteers = tables.volunteer.select(
        "volunteer_id", full_name().alias("full_name"), "skills"
    )
    ranked = with_range_aggregates(
        _with_total_hours(volunteers, tables),
        ["skills"],
        desc("total_hours"),
        ahead=sum_preceding(F.col(TIE_COUNT_COLUMN)),
        skill_hours=group_sum(F.col("total_hours") * F.col(TIE_COUNT_COLUMN)),
    )
    return ranked.select(
        *volunteers.columns,
        as_total("total_hours").alias("total_hours"),
        (F.col("ahead") + 1).alias("rank_in_skill"),
        percent("total_hours", "skill_hours").alias("pct_of_skill_total"),
    )


def event_coverage(tables: Tables) -> DataFrame:
    """Return staffing and attendance per event. Unstaffed events get zeros and a null rate."""
    status = F.col("participation_status")
    attendance = tables.event_volunteers.groupBy("event_id").agg(
        F.count("*").alias("volunteers_assigned"),
        F.sum("hours_volunteered").alias("total_hours"),
        F.count_if(status == "PRESENT").alias("attended"),
        F.count_if(status == "ABSENT").alias("absent"),
    )
    return tables.project_events.join(attendance, "event_id", "left").select(
        "event_id",
        F.col("name").alias("event_name"),
        "event_date",
        "location",
        coalesce_zero("volunteers_assigned"),
        total_or_zero("total_hours"),
        coalesce_zero("attended"),
        coalesce_zero("absent"),
        percent("attended", "volunteers_assigned").alias("attendance_rate_pct"),
    )


def _compute_ntile(position: Column, size: Column, num_buckets: int) -> Column:
    """Compute SQL NTILE from the row number and group size. Larger buckets come first."""
    rows_per_bucket = F.floor(size / num_buckets)
    num_large_buckets = size % num_buckets
    in_large_bucket = position <= num_large_buckets * (rows_per_bucket + 1)
    return (
        F.when(in_large_bucket, F.ceil(position / (rows_per_bucket + 1)))
        .otherwise(F.ceil((position - num_large_buckets) / rows_per_bucket))
        .cast("int")
    )


def project_skill_mix(tables: Tables) -> DataFrame:
    """Return the volunteer skills used by each project, bucketed into quartiles by hours."""
    volunteer_hours = (
        join_summary(
            tables.event_volunteers, tables.project_events, ["event_id"], "inner"
        )
        .groupBy("project_id", "volunteer_id")
        .agg(F.sum("hours_volunteered").alias("hours"))
    )
    skill_totals = (
        join_summary(volunteer_hours, tables.volunteer, ["volunteer_id"], "inner")
        .groupBy("project_id", "skills")
        .agg(F.count("*").alias("volunteers_with_skill"), F.sum("hours").alias("hours"))
    )
    ranked = scan_rows(
        skill_totals,
        ["project_id"],
        [desc("hours"), asc("skills")],
        position=row_number(),
        skill_count=group_size(),
    )
    return join_summary(ranked, tables.projects, ["project_id"], "inner").select(
        "project_id",
        F.col("name").alias("project_name"),
        "skills",
        "volunteers_with_skill",
        as_total("hours").alias("total_skill_hours"),
        _compute_ntile(F.col("position"), F.col("skill_count"), 4).alias(
            "skill_quartile"
        ),
    )


def volunteer_cohorts(tables: Tables) -> DataFrame:
    """Count registrations per year, with running total and share. Null dates sort last."""
    cohorts = tables.volunteer.groupBy(
        year_start("registration_date").alias("first_day")
    ).count()
    return cohorts.select(
        F.date_format("first_day", "yyyy").alias("cohort_year"),
        F.col("count").alias("volunteers_registered"),
        F.sum("count")
        .over(Window.orderBy(asc("first_day").column))
        .alias("cumulative_volunteers"),
        percent("count", F.sum("count").over(Window.partitionBy())).alias(
            "pct_of_total"
        ),
    )


def task_completion(tables: Tables) -> DataFrame:
    """Return task counts and completion rate per event. Other statuses count only in the total."""
    status = F.col("status")
    task_counts = tables.event_tasks.groupBy("event_id").agg(
        F.count("*").alias("total_tasks"),
        F.count_if(status == "COMPLETED").alias("completed"),
        F.count_if(status == "IN PROGRESS").alias("in_progress"),
        F.count_if(status == "PENDING").alias("pending"),
    )
    return (
        tables.project_events.select(
            "event_id", F.col("name").alias("event_name"), "event_date"
        )
        .join(task_counts, "event_id")
        .withColumn("completion_rate_pct", percent("completed", "total_tasks"))
    )


def volunteer_engagement(tables: Tables, n: int = 20) -> DataFrame:
    """Return the top `n` volunteers by engagement score, weighted by `ENGAGEMENT_WEIGHTS`."""
    score = sum(
        F.col(name) * F.lit(weight) for name, weight in ENGAGEMENT_WEIGHTS.items()
    )
    return (
        tables.volunteer.join(activity_per_volunteer(tables), "volunteer_id")
        .select(
            "volunteer_id",
            full_name().alias("volunteer_name"),
            "skills",
            "availability",
            "events_participated",
            as_total("total_hours").alias("total_hours"),
            "times_present",
            as_total(score).alias("engagement_score"),
        )
        .orderBy(desc("engagement_score").column, "volunteer_id")
        .limit(n)
    )


def volunteer_status(tables: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Return total hours and experience level per volunteer, or NOT FOUND for an unknown id."""
    volunteers = lookup_by_ids(
        tables.volunteer.select("volunteer_id"), "volunteer_id", ids
    )
    level = experience_level(F.col("total_hours"))
    return _with_total_hours(volunteers, tables).select(
        "volunteer_id",
        as_total("total_hours").alias("total_hours"),
        F.when(F.col("found"), level).otherwise("NOT FOUND").alias("status"),
    )


def volunteer_history(tables: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Return each volunteer's participations in date order, with their experience level.

    A volunteer with no participations gets one row. So does an unknown id, flagged as not found.
    """
    keys = ["volunteer_id"]
    participations = tables.event_volunteers
    num_partitions = estimate_task_count(
        participations.sparkSession,
        union_all([participations, tables.volunteer]).count(),
    )

    def repartition_by_volunteer(df: DataFrame) -> DataFrame:
        # Ids compress so well that Spark would otherwise put millions of them in one partition.
        return df.repartition(num_partitions, *keys)

    volunteers = repartition_by_volunteer(tables.volunteer)
    hours = (
        repartition_by_volunteer(participations)
        .groupBy(*keys)
        .agg(F.sum("hours_volunteered").alias("total_hours"))
    )
    levels = volunteers.join(hours.hint("shuffle_hash"), keys, "left").select(
        *keys,
        full_name().alias("full_name"),
        experience_level(coalesce_zero("total_hours")).alias("status"),
    )
    requested_ids = (
        None if ids is None else repartition_by_volunteer(ids.select(*keys).dropna())
    )
    volunteer_ids = lookup_by_ids(
        volunteers.select(*keys), "volunteer_id", requested_ids
    )
    event_dates = tables.project_events.select("event_id", "event_date")
    matched = join_hashed(participations, volunteer_ids.where("found"), keys, "inner")
    matched = join_hashed(matched, event_dates, ["event_id"], "inner")

    # Add a placeholder row per id, which sorts last and is kept only if it is the id's only row.
    # An outer join from volunteers could not split a skewed volunteer_id across tasks.
    history = scan_rows(
        union_all([matched, volunteer_ids]),
        ["volunteer_id"],
        [asc("event_date"), asc("ev_id")],
        position=row_number(),
    ).where(F.col("ev_id").isNotNull() | (F.col("position") == 1))
    event_names = tables.project_events.select(
        "event_id", F.col("name").alias("event_name")
    )
    return join_hashed(
        join_hashed(history, levels, keys), event_names, ["event_id"]
    ).select(
        "volunteer_id",
        "position",
        "found",
        "full_name",
        "ev_id",
        "event_name",
        F.col("event_date").cast("date").cast("string").alias("event_date"),
        "participation_status",
        "hours_volunteered",
        "status",
    )


def event_roster(tables: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Return each event's volunteers, ranked by hours in descending order."""
    participations = restrict_to(tables.event_volunteers, ids, ["event_id"])
    volunteers = tables.volunteer.select(
        "volunteer_id", full_name().alias("full_name"), "skills"
    )
    roster = scan_rows(
        join_summary(participations, volunteers, ["volunteer_id"], "left_semi"),
        ["event_id"],
        [desc("hours_volunteered"), asc("ev_id")],
        position=row_number(),
    )
    return join_summary(roster, volunteers, ["volunteer_id"], "inner").select(
        "event_id",
        "position",
        "ev_id",
        *volunteers.columns,
        "participation_status",
        "hours_volunteered",
    )


def volunteer_cohort_activity(tables: Tables) -> DataFrame:
    """Return attending volunteer counts and hours by registration year and activity year."""
    cohorts = tables.volunteer.select(
        "volunteer_id", F.year("registration_date").alias("cohort_year")
    )
    events = tables.project_events.where(F.col("event_date").isNotNull()).select(
        "event_id", F.year("event_date").alias("activity_year")
    )
    attended = tables.event_volunteers.where(F.col("participation_status") == "PRESENT")
    yearly_hours = (
        join_summary(attended, events, ["event_id"], "inner")
        .groupBy("volunteer_id", "activity_year")
        .agg(F.sum("hours_volunteered").alias("hours"))
    )
    activity = (
        yearly_hours.join(cohorts, "volunteer_id")
        .groupBy("cohort_year", "activity_year")
        .agg(
            F.count("*").alias("active_volunteers"), F.sum("hours").alias("total_hours")
        )
    )
    cohort_sizes = cohorts.groupBy("cohort_year").agg(F.count("*").alias("cohort_size"))
    return join_null_safe(activity, cohort_sizes, ["cohort_year"]).select(
        "cohort_year",
        "activity_year",
        "cohort_size",
        "active_volunteers",
        total_or_zero("total_hours"),
        percent("active_volunteers", "cohort_size").alias("active_pct"),
    )
