"""Streaming job for expenses."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.decimals import as_total
from almoner.operators.budget_cap import DEFAULT_CAP, project_limits, track_spend
from almoner.operators.requests import INSERT_KINDS
from almoner.operators.rollups import spend_by_project
from almoner.operators.rules import accept_remaining, is_accepted, apply_rejection_rules
from almoner.schema import EXPENSES
from almoner.sources.scratch import materialize
from almoner.sources.tables import DataDir
from almoner.streaming.job import AVAILABLE_NOW, TriggerConfig, StreamJob


def stream_expense_cap(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    cap: Decimal = DEFAULT_CAP,
) -> DataFrame:
    """Reject incoming expenses that would take a project's spend above `cap` times its budget.

    Existing expenses are aggregated once into the `project_spend` table, which each batch updates.
    Writes the `accepted` and `refused` logs, and returns all validation results so far.
    """
    job = StreamJob(spark, "stream_expense_cap", data_dir, output_dir)
    initial_spend_df = spend_by_project(job.tables.expenses).withColumn(
        "spent", as_total("spent")
    )
    spend_table = job.table("project_spend", ["project_id"], initial_spend_df)

    def process_batch(batch_df: DataFrame, stamp: str) -> None:
        limits_df = project_limits(
            job.tables.projects, spend_table.read(before=stamp), cap
        )
        checked_df = apply_rejection_rules(
            track_spend(batch_df, limits_df, applies=F.lit(True)),
            NO_PROJECT=F.col("spend_after").isNull(),
            OVER_BUDGET=F.col("_over_budget"),
        )
        validated_df = materialize(accept_remaining(checked_df))
        latest_spend_df = (
            validated_df.where(is_accepted())
            .groupBy("project_id")
            .agg(F.max_by("spend_after", "seq").alias("spent"))
        )
        job.record_verdicts(
            validated_df, stamp, lambda: spend_table.upsert(latest_spend_df, stamp)
        )

    job.run(EXPENSES, INSERT_KINDS, process_batch, pace)
    return job.verdicts().select(
        "seq",
        "expense_id",
        "project_id",
        "amount",
        "verdict",
        "error_code",
        "spend_after",
    )
