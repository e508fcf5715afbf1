"""Jobs that process multiple request types and compute their combined effect."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from almoner.operators import changes, finance, intake, replay
from almoner.operators.budget_cap import DEFAULT_CAP
from almoner.operators.joins import union_all
from almoner.operators.requests import (
    CHANGE_KINDS,
    INSERT_KINDS,
    as_batch,
    extract_closing_calls,
    extract_form_posts,
    extract_registration_calls,
)
from almoner.operators.rollups import with_project_financials
from almoner.operators.rules import is_accepted
from almoner.schema import (
    DONATION,
    EVENT_TASKS,
    EVENT_VOLUNTEERS,
    EXPENSES,
    VOLUNTEER,
    Table,
)
from almoner.session import concurrent_map, run_concurrently
from almoner.sources.increments import UpsertTable
from almoner.sources.outputs import JobOutput, open_output
from almoner.sources.tables import DataDir, Tables, read_tables


def replay_all_requests(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    cap: Decimal = DEFAULT_CAP,
) -> DataFrame:
    """Replay the request feed in order, so each request sees the effects of all earlier ones.

    Publishes the five tables that requests can modify, the full validated requests, and a
    `journal` with each request's verdict and affected row count. Returns the journal.
    Read-only requests, such as lookups, get the verdict NO_CHANGE.
    """
    tables = read_tables(spark, data_dir)
    output = open_output(spark, "replay", data_dir, output_dir, cap)
    requests_df = tables.form_requests

    def apply_table_changes() -> DataFrame:
        verdicts = _replay_requests(tables, output, cap)
        output.publish_all(
            **{t.name: changes.apply_changes(tables, t, verdicts[t]) for t in verdicts}
        )
        return union_all(
            replay.journal_of_changes(table, verdicts[table]) for table in verdicts
        )

    def apply_task_closures() -> DataFrame:
        calls_df = as_batch(extract_closing_calls(requests_df))
        output.publish(EVENT_TASKS.name, intake.close_tasks(tables, calls_df))
        return replay.journal_of_closings(intake.count_closed_tasks(tables, calls_df))

    def build_journal() -> DataFrame:
        journal_dfs = run_concurrently(spark, apply_table_changes, apply_task_closures)
        return union_all([*journal_dfs, replay.journal_of_other_requests(requests_df)])

    return output.resume("journal", build_journal)


def answer_lookups(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    cap: Decimal = DEFAULT_CAP,
) -> DataFrame:
    """Answer each lookup against the point-in-time table state after all earlier requests.

    Publishes `lookup_answers`. Reuses existing verdicts if given a replay's output folder.
    """
    tables = read_tables(spark, data_dir)
    output = open_output(spark, "replay", data_dir, output_dir, cap)
    return output.resume(
        "lookup_answers",
        lambda: replay.answer_lookups(tables, _replay_requests(tables, output, cap)),
    )


def _replay_requests(
    tables: Tables, output: JobOutput, cap: Decimal
) -> dict[Table, DataFrame]:
    """Validate the requests for each form-editable table and publish them as `<table>_verdicts`."""
    requests_df = tables.form_requests
    output_names = {
        t: f"{t.name}_verdicts"
        for t in (DONATION, EXPENSES, VOLUNTEER, EVENT_VOLUNTEERS)
    }

    def get_posts(table: Table) -> DataFrame:
        return extract_form_posts(requests_df, table, CHANGE_KINDS)

    def validate_donations() -> DataFrame:
        return changes.judge_donation_changes(tables, as_batch(get_posts(DONATION)))

    def validate_expenses() -> DataFrame:
        return replay.replay_expenses(tables, as_batch(get_posts(EXPENSES)), cap)

    def validate_volunteering() -> dict[str, DataFrame]:
        request_dfs = [
            get_posts(VOLUNTEER),
            get_posts(EVENT_VOLUNTEERS),
            extract_registration_calls(requests_df),
        ]
        batches = concurrent_map(requests_df.sparkSession, as_batch, request_dfs)
        return {
            output_names[t]: df
            for t, df in replay.replay_volunteering(tables, *batches).items()
        }

    donation_verdicts_df, expense_verdicts_df, volunteering_outputs = run_concurrently(
        requests_df.sparkSession,
        lambda: output.resume(output_names[DONATION], validate_donations),
        lambda: output.resume(output_names[EXPENSES], validate_expenses),
        lambda: output.resume_all(
            [output_names[VOLUNTEER], output_names[EVENT_VOLUNTEERS]],
            validate_volunteering,
        ),
    )
    volunteering_verdicts = {
        table: volunteering_outputs[output_names[table]]
        for table in (VOLUNTEER, EVENT_VOLUNTEERS)
    }
    return {
        DONATION: donation_verdicts_df,
        EXPENSES: expense_verdicts_df,
    } | volunteering_verdicts


def intake_and_refresh_risk(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    cap: Decimal = DEFAULT_CAP,
) -> DataFrame:
    """Ingest new donations and expenses, and report the risk change for each affected project.

    Initial totals for all projects are written once to the `project_totals` table, after which
    only affected projects are upserted. The risk changes are published as `risk_movements`.
    """
    tables = read_tables(spark, data_dir)
    output = open_output(spark, "intake_and_refresh_risk", data_dir, output_dir, cap)
    initial_totals_df = with_project_financials(
        tables.projects.select("project_id"), tables
    ).withColumnsRenamed({"raised": "total_donations", "spent": "total_expenses"})
    totals_folder = output.folder / "project_totals"

    def get_insert_batch(table: Table) -> DataFrame:
        return as_batch(extract_form_posts(tables.form_requests, table, INSERT_KINDS))

    donations_df, expenses_df, totals_table = run_concurrently(
        spark,
        lambda: output.resume(
            "donation_verdicts",
            lambda: intake.judge_donations(tables, get_insert_batch(DONATION)),
        ),
        lambda: output.resume(
            "expenses_verdicts",
            lambda: intake.judge_expenses(tables, get_insert_batch(EXPENSES), cap),
        ),
        lambda: UpsertTable.start(
            totals_folder, initial_totals_df, ["project_id"], output.stamp
        ),
    )
    risk_changes_df = finance.risk_changes(
        totals_table.read(before=output.stamp),
        donations_df.where(is_accepted()),
        expenses_df.where(is_accepted()),
    )
    risk_changes_df = output.publish("risk_movements", risk_changes_df)
    totals_table.upsert(
        risk_changes_df.select(*initial_totals_df.columns), output.stamp
    )
    return risk_changes_df
