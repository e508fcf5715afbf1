"""Streaming jobs for donations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.decimals import as_total, coalesce_zero, total_or_zero
from almoner.operators.changes import judge_donation_changes, get_latest_changes
from almoner.operators.joins import union_all
from almoner.operators.requests import CHANGE_KINDS, INSERT_KINDS
from almoner.operators.rollups import aggregate_donations
from almoner.operators.rules import (
    MAJOR_GIFT_THRESHOLD,
    accept_remaining,
    to_table_schema,
    with_foreign_key_flags,
    is_non_positive_donation,
    is_accepted,
    is_kind,
    violates_foreign_key,
    apply_rejection_rules,
    with_defaults,
)
from almoner.schema import DONATION
from almoner.session import run_concurrently
from almoner.sources.scratch import materialize
from almoner.sources.tables import DataDir, Tables
from almoner.streaming.job import AVAILABLE_NOW, TriggerConfig, StreamJob


def _validate_donations(tables: Tables, batch_df: DataFrame) -> DataFrame:
    """Validate new donations against the rules that don't depend on arrival order."""
    donations_df = with_foreign_key_flags(
        with_defaults(batch_df, DONATION), tables, DONATION
    )
    return accept_remaining(
        apply_rejection_rules(
            donations_df,
            NOT_POSITIVE=is_non_positive_donation(),
            NO_PARENT=violates_foreign_key(DONATION),
        )
    )


def stream_donation_intake(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Validate incoming donations and fill in defaults, regardless of arrival order.

    Writes the `accepted` and `refused` logs, and returns all validation results so far.
    """
    job = StreamJob(spark, "stream_donation_intake", data_dir, output_dir)

    def process_batch(batch_df: DataFrame, stamp: str) -> None:
        job.record_verdicts(
            materialize(_validate_donations(job.tables, batch_df)), stamp
        )

    job.run(DONATION, INSERT_KINDS, process_batch, pace)
    donation_columns = [
        "donation_id",
        "donor_id",
        "project_id",
        "donation_date",
        "amount",
        "status",
    ]
    return job.verdicts().select("seq", *donation_columns, "verdict", "error_code")


def _aggregate_daily_totals(donations_df: DataFrame) -> DataFrame:
    return donations_df.groupBy(
        "project_id", F.col("donation_date").cast("date").alias("gift_day")
    ).agg(
        F.count("*").alias("gift_count"),
        as_total(coalesce_zero(F.sum("amount"))).alias("total_amount"),
        F.count_if(F.col("amount") >= MAJOR_GIFT_THRESHOLD).alias("major_count"),
    )


def stream_daily_donations(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily totals of new donations per project, including late-arriving donations.

    Each batch upserts only the affected days into the `daily_totals` table, which is returned.
    """
    job = StreamJob(spark, "stream_daily_donations", data_dir, output_dir)
    empty_df = spark.createDataFrame([], DONATION.struct).limit(0)
    totals_table = job.table(
        "daily_totals", ["project_id", "gift_day"], _aggregate_daily_totals(empty_df)
    )

    def process_batch(batch_df: DataFrame, stamp: str) -> None:
        accepted_df = _validate_donations(job.tables, batch_df).where(is_accepted())
        totals_table.add(materialize(_aggregate_daily_totals(accepted_df)), stamp)

    job.run(DONATION, INSERT_KINDS, process_batch, pace)
    return totals_table.read()


def stream_donation_changes(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Apply inserts, updates and deletes to the donation table and the per-project totals.

    Writes the `donation` and `project_totals` tables, and returns the latter. Totals are updated
    incrementally with the delta between each batch's old and new rows, never recomputed.
    """
    job = StreamJob(spark, "stream_donation_changes", data_dir, output_dir)
    source_tables = job.tables
    initial_totals_df = source_tables.projects.join(
        aggregate_donations(source_tables.donation, "project_id"), "project_id", "left"
    ).select(
        "project_id",
        coalesce_zero("gift_count"),
        total_or_zero("raised").alias("total_donations"),
    )
    donations_table, totals_table = run_concurrently(
        spark,
        lambda: job.table(
            DONATION.name,
            [DONATION.key],
            source_tables.donation.select(*DONATION.columns),
        ),
        lambda: job.table("project_totals", ["project_id"], initial_totals_df),
    )

    def compute_deltas(df: DataFrame, sign: int) -> DataFrame:
        return aggregate_donations(df, "project_id").select(
            "project_id",
            (F.col("gift_count") * sign).alias("gift_count"),
            coalesce_zero(F.col("raised") * sign).alias("total_donations"),
        )

    def process_batch(batch_df: DataFrame, stamp: str) -> None:
        keys_df = batch_df.select(DONATION.key).distinct()
        existing_df = materialize(
            donations_table.read(before=stamp).join(keys_df, DONATION.key, "left_semi")
        )
        validated_df = judge_donation_changes(
            source_tables.replace(donation=existing_df), batch_df
        )
        changes_df = materialize(
            to_table_schema(
                get_latest_changes(validated_df, DONATION),
                DONATION,
                is_kind("DELETE").alias("deleted"),
            )
        )
        old_rows_df = existing_df.join(changes_df, DONATION.key, "left_semi")
        deltas_df = union_all(
            [
                compute_deltas(old_rows_df, -1),
                compute_deltas(changes_df.where("not deleted"), 1),
            ]
        )
        run_concurrently(
            spark,
            lambda: donations_table.upsert(changes_df, stamp),
            lambda: totals_table.add(
                deltas_df.join(source_tables.projects, "project_id", "left_semi"), stamp
            ),
        )

    job.run(DONATION, CHANGE_KINDS, process_batch, pace)
    return totals_table.read()
