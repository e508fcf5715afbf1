"""Streaming jobs for volunteers and their event participations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.decimals import as_total, coalesce_zero, total_or_zero
from almoner.functions.grades import experience_level
from almoner.operators.intake import PARTICIPATION_KEYS, flag_duplicate_keys
from almoner.operators.joins import join_summary
from almoner.operators.requests import INSERT_KINDS, ArrivalWindow
from almoner.operators.rollups import hours_by_volunteer
from almoner.operators.rules import (
    accept_remaining,
    with_foreign_key_flags,
    is_accepted,
    violates_foreign_key,
    violates_not_null,
    apply_rejection_rules,
    too_large_for,
    with_defaults,
)
from almoner.operators.windows import sum_preceding
from almoner.schema import EVENT_VOLUNTEERS, VOLUNTEER
from almoner.session import run_concurrently
from almoner.sources.key_sets import KeySet
from almoner.sources.scratch import materialize
from almoner.sources.tables import DataDir
from almoner.streaming.job import AVAILABLE_NOW, TriggerConfig, StreamJob


def stream_volunteer_intake(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Validate sign-ups regardless of arrival order, and fill in missing registration dates.

    Writes the `accepted` and `refused` logs, and returns all validation results so far.
    """
    job = StreamJob(spark, "stream_volunteer_intake", data_dir, output_dir)

    def process_batch(batch_df: DataFrame, stamp: str) -> None:
        flagged_df = batch_df.withColumn(
            "date_defaulted", F.col("registration_date").isNull()
        )
        checked_df = apply_rejection_rules(
            with_defaults(flagged_df, VOLUNTEER), MISSING=violates_not_null(VOLUNTEER)
        )
        job.record_verdicts(accept_remaining(checked_df), stamp)

    job.run(VOLUNTEER, INSERT_KINDS, process_batch, pace)
    volunteer_columns = [
        "volunteer_id",
        "first_name",
        "last_name",
        "skills",
        "registration_date",
    ]
    return job.verdicts().select("seq", *volunteer_columns, "date_defaulted", "verdict")


def _open_registered_pairs(job: StreamJob) -> KeySet:
    """Open the set of registered keys. Stored participations are scanned once, not per batch."""
    return job.key_set(
        "taken_pairs", job.tables.event_volunteers.select(*PARTICIPATION_KEYS)
    )


def _reject_duplicate_pairs(
    job: StreamJob, batch_df: DataFrame, registered_df: DataFrame, **extra_rules: Column
) -> DataFrame:
    """Reject event-volunteer pairs already in `registered_df` or accepted earlier in the batch."""
    checked_df = apply_rejection_rules(
        with_foreign_key_flags(batch_df, job.tables, EVENT_VOLUNTEERS),
        NO_PARENT=violates_foreign_key(EVENT_VOLUNTEERS),
        **extra_rules,
    )
    flagged_df = flag_duplicate_keys(
        checked_df, batch_df, registered_df, PARTICIPATION_KEYS
    )
    return accept_remaining(
        apply_rejection_rules(flagged_df, ALREADY_REGISTERED=F.col("_taken"))
    )


def stream_registrations(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Reject duplicate event registrations as they arrive. Registered keys never expire.

    Writes the `accepted` and `refused` logs, and returns all validation results so far.
    """
    job = StreamJob(spark, "stream_registrations", data_dir, output_dir)
    registered_pairs = _open_registered_pairs(job)

    def process_batch(batch_df: DataFrame, stamp: str) -> None:
        validated_df = materialize(
            _reject_duplicate_pairs(
                job, batch_df, registered_pairs.near(batch_df, before=stamp)
            )
        )
        job.record_verdicts(
            validated_df,
            stamp,
            lambda: registered_pairs.add(validated_df.where(is_accepted()), stamp),
        )

    job.run(EVENT_VOLUNTEERS, INSERT_KINDS, process_batch, pace)
    return job.verdicts().select(
        "seq", "ev_id", *PARTICIPATION_KEYS, "verdict", "error_code"
    )


def _find_level_changes(participations_df: DataFrame, hours: DataFrame) -> DataFrame:
    """Return participations that change a volunteer's level, given the prior totals in `hours`."""
    hours_added = coalesce_zero(F.col("hours_volunteered"))
    running_totals_df = ArrivalWindow(participations_df, ["volunteer_id"]).scan(
        participations_df, earlier=sum_preceding(hours_added)
    )
    hours_before = coalesce_zero(F.col("total_hours")) + F.col("earlier")
    return (
        join_summary(running_totals_df, hours, ["volunteer_id"])
        .select(
            "seq",
            "volunteer_id",
            experience_level(hours_before).alias("old_status"),
            experience_level(hours_before + hours_added).alias("new_status"),
            as_total(hours_before + hours_added).alias("total_hours"),
        )
        .where(F.col("old_status") != F.col("new_status"))
    )


def stream_volunteer_promotions(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Emit a record whenever incoming hours raise or lower a volunteer's experience level.

    Maintains the `volunteer_hours` table and `accepted` log, and returns the `level_changes` log.
    """
    job = StreamJob(spark, "stream_volunteer_promotions", data_dir, output_dir)

    def aggregate_hours(participations_df: DataFrame) -> DataFrame:
        return hours_by_volunteer(participations_df).select(
            "volunteer_id", total_or_zero("total_hours")
        )

    hours_table = job.table(
        "volunteer_hours",
        ["volunteer_id"],
        aggregate_hours(job.tables.event_volunteers),
    )
    registered_pairs = _open_registered_pairs(job)

    def process_batch(batch_df: DataFrame, stamp: str) -> None:
        hours_overflow = too_large_for(EVENT_VOLUNTEERS.field("hours_volunteered"))
        validated_df = _reject_duplicate_pairs(
            job,
            batch_df,
            registered_pairs.near(batch_df, before=stamp),
            TOO_LARGE=hours_overflow,
        )
        accepted_df = materialize(validated_df.where(is_accepted()))
        level_changes_df = _find_level_changes(
            accepted_df, hours_table.read(before=stamp)
        )
        run_concurrently(
            spark,
            lambda: job.log("level_changes").append(level_changes_df, stamp),
            lambda: job.log("accepted").append(accepted_df, stamp),
            lambda: registered_pairs.add(accepted_df, stamp),
            lambda: hours_table.add(aggregate_hours(accepted_df), stamp),
        )

    job.run(EVENT_VOLUNTEERS, INSERT_KINDS, process_batch, pace)
    return job.log("level_changes").read()
