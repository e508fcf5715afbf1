"""Tests that batch jobs write the expected output and can be safely interrupted and rerun."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from almoner import read_published, read_tables
from almoner.catalog import load_reference_sql
from almoner.plans import intake, integrity, loading, publishing, replay, reports
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from tests.support.records import (
    make_amount_rows,
    make_arrow_table,
    get_file_mtimes,
    values,
    write_data_folder,
)
from tests.support.settings import stop_while_writing


def interrupt_and_restart(spark, job, data_dir, output_dir, output_name, nth=1):
    """Fail the job mid-write, rerun it to completion, then assert that a third run is a no-op."""
    with stop_while_writing(output_name, nth), pytest.raises(
        RuntimeError, match="on purpose"
    ):
        job(spark, data_dir, str(output_dir))
    mtimes_before_restart = get_file_mtimes(output_dir)
    job(spark, data_dir, str(output_dir))
    mtimes_after_restart = get_file_mtimes(output_dir)
    result_df = job(spark, data_dir, str(output_dir))
    assert mtimes_before_restart.items() <= mtimes_after_restart.items()
    assert get_file_mtimes(output_dir) == mtimes_after_restart
    return result_df


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (intake.intake_donations, "donation"),
        (intake.intake_volunteers, "volunteer"),
        (intake.intake_expenses, "expenses"),
        (intake.intake_participations, "event_volunteers"),
    ],
)
def test_intake_appends_each_accepted_row_once(
    spark, awkward_dir, tmp_path, job, table
):
    verdicts_df = interrupt_and_restart(spark, job, awkward_dir, tmp_path, table)
    assert_matches_sql(verdicts_df, job, awkward_dir)

    source_tables = read_tables(spark, awkward_dir)
    accepted_df = verdicts_df.where("verdict = 'ACCEPTED'")
    requests_df = source_tables.form_requests.distinct().replace("", None)
    inserted_df = requests_df.drop(*accepted_df.drop("seq").columns).join(
        accepted_df, "seq"
    )
    expected_df = source_tables[table].union(
        inserted_df.select(*source_tables[table].columns)
    )
    assert_same_rows(
        collect_rows(read_tables(spark, [awkward_dir, tmp_path])[table]),
        collect_rows(expected_df),
    )

    quarantine_df = read_published(spark, tmp_path, "quarantine").select(
        *verdicts_df.columns
    )
    assert_same_rows(
        collect_rows(quarantine_df),
        collect_rows(verdicts_df.where("verdict <> 'ACCEPTED'")),
    )


def test_merge_keeps_old_table_visible_until_commit(spark, awkward_dir, tmp_path):
    job = intake.merge_donation_changes
    with stop_while_writing("donation"), pytest.raises(RuntimeError):
        job(spark, awkward_dir, str(tmp_path))
    visible_df = read_tables(spark, [awkward_dir, tmp_path]).donation
    assert_same_rows(
        collect_rows(visible_df), collect_rows(read_tables(spark, awkward_dir).donation)
    )

    job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(read_published(spark, tmp_path, "donation"), job, awkward_dir)


def test_registration_ids_are_stable_across_restarts(spark, awkward_dir, tmp_path):
    job = intake.register_volunteers
    outcomes_df = interrupt_and_restart(
        spark, job, awkward_dir, tmp_path, "event_volunteers"
    )
    assert_matches_sql(outcomes_df, job, awkward_dir)
    stored_df = read_tables(spark, awkward_dir).event_volunteers
    inserted_df = outcomes_df.where("outcome = 'REGISTERED'").select(*stored_df.columns)
    written_df = read_tables(spark, tmp_path).event_volunteers
    assert_same_rows(
        collect_rows(written_df), collect_rows(stored_df.union(inserted_df))
    )
    assert "REGISTERED" not in values(job(spark, [awkward_dir, tmp_path]), "outcome")


def test_close_event_tasks_is_idempotent(spark, awkward_dir, tmp_path):
    job = intake.close_event_tasks
    first_run_df = interrupt_and_restart(
        spark, job, awkward_dir, tmp_path, "event_tasks"
    )
    assert sum(values(first_run_df, "tasks_closed")) > 0
    assert sum(values(job(spark, [awkward_dir, tmp_path]), "tasks_closed")) == 0


def test_refreshed_totals_do_not_double_count_requests(spark, awkward_dir, tmp_path):
    job = replay.intake_and_refresh_risk
    changes_df = interrupt_and_restart(
        spark, job, awkward_dir, tmp_path, "project_totals", nth=2
    )
    assert_matches_sql(changes_df, job, awkward_dir)

    totals_df = read_published(spark, tmp_path, "project_totals")
    initial_df = reports.project_risk_corrected(spark, awkward_dir)
    unchanged_df = initial_df.join(changes_df, "project_id", "left_anti").select(
        *totals_df.columns
    )
    assert_same_rows(
        collect_rows(totals_df),
        collect_rows(unchanged_df.union(changes_df.select(*totals_df.columns))),
    )


def test_restart_publishes_missing_reports(spark, awkward_dir, tmp_path):
    job = publishing.publish_reports
    counts_df = interrupt_and_restart(spark, job, awkward_dir, tmp_path, "donor_pareto")
    connection = connect_duckdb(awkward_dir)
    assert dict(counts_df.collect()) == {
        name: len(connection.sql(load_reference_sql(report)).fetchall())
        for name, report in publishing.STANDARD_REPORTS.items()
    }
    for name, report in publishing.STANDARD_REPORTS.items():
        assert_matches_sql(read_published(spark, tmp_path, name), report, awkward_dir)


def test_single_report_is_published_in_sort_order(spark, awkward_dir, tmp_path):
    publishing.publish_reports(spark, awkward_dir, str(tmp_path), only="project_risk")
    assert [folder.name for folder in tmp_path.iterdir()] == ["project_risk"]
    published_df = read_published(spark, tmp_path, "project_risk")
    file_order_df = published_df.orderBy("_metadata.file_name", "_metadata.row_index")
    ratios = [row.expense_ratio_pct for row in file_order_df.collect()]
    non_null_ratios = sorted(
        (ratio for ratio in ratios if ratio is not None), reverse=True
    )
    assert ratios == non_null_ratios + [None] * ratios.count(None)


def test_ledgers_contain_all_rows_partitioned_by_year(spark, awkward_dir, tmp_path):
    interrupt_and_restart(
        spark, publishing.write_yearly_ledgers, awkward_dir, tmp_path, "expenses"
    )
    for name, date_column in publishing.LEDGER_DATE_COLUMNS.items():
        expected_df = read_tables(spark, awkward_dir)[name].withColumn(
            "ledger_year", F.year(date_column)
        )
        written_df = read_published(spark, tmp_path, name)
        assert written_df.dtypes == expected_df.dtypes
        assert_same_rows(collect_rows(written_df), collect_rows(expected_df))
        assert list(tmp_path.glob(f"{name}/*/ledger_year=2023"))


def test_rerun_on_changed_input_replaces_ledger(spark, tmp_path):
    for donations in (make_amount_rows(1, 2), make_amount_rows(1, 2, 4)):
        data_dir = write_data_folder(tmp_path / "data", donation=donations)
        totals_df = publishing.write_yearly_ledgers(
            spark, data_dir, str(tmp_path / "out")
        )
    assert values(totals_df, "row_count", "total_amount") == [(3, "7.00")]


def test_detects_same_size_rewrite_of_part_file(spark, tmp_path):
    data_dir = write_data_folder(tmp_path / "data", donation=None)
    part_file = tmp_path / "data" / "donation.parquet" / "part-0.parquet"
    part_file.parent.mkdir()
    file_sizes = set()
    for amount in ("100.00", "900.00"):
        pq.write_table(
            make_arrow_table("donation", make_amount_rows(amount)),
            part_file,
            compression="none",
        )
        file_sizes.add(part_file.stat().st_size)
        totals_df = publishing.write_yearly_ledgers(
            spark, data_dir, str(tmp_path / "out")
        )
        assert values(totals_df, "total_amount") == [amount]
    assert len(file_sizes) == 1


def test_detects_same_size_rewrite_of_nested_csv_file(spark, tmp_path):
    (tmp_path / "csv" / "march").mkdir(parents=True)
    for key in (1, 2):
        (tmp_path / "csv" / "march" / "ngo.csv").write_text(
            f"header\n{key},Fund,,,,,\n"
        )
        verdicts_df = loading.load_csv_upload(
            spark, tmp_path / "csv", str(tmp_path / "out")
        )
        assert values(verdicts_df, "row_key") == [key]


def test_each_invalid_request_is_quarantined_once(spark, awkward_dir, tmp_path):
    job = integrity.check_request_fields
    violations_df = interrupt_and_restart(
        spark, job, awkward_dir, tmp_path, "quarantine"
    )
    quarantine_df = read_published(spark, tmp_path, "quarantine").select(
        "seq", F.size("faults")
    )
    assert_same_rows(
        collect_rows(quarantine_df), collect_rows(violations_df.groupBy("seq").count())
    )


def test_output_dir_inside_input_dir_is_rejected(spark, awkward_dir):
    with pytest.raises(ValueError, match="input folder"):
        intake.intake_donations(spark, awkward_dir, f"{awkward_dir}/out")
