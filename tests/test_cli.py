import pytest

from almoner.catalog import JOBS
from almoner.cli import job_option, main
from tests.support.records import make_amount_rows, values, write_data_folder


@pytest.fixture
def data_dir(spark, tmp_path):
    expenses = make_amount_rows(
        5, 20, 9, expense_date="2024-03-01", category="Supplies"
    )
    projects = [{"name": "Water", "budget": 100}]
    return write_data_folder(tmp_path / "data", projects=projects, expenses=expenses)


def test_list_describes_every_job(capsys):
    main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(JOBS)


def test_run_passes_options_and_saves_result(spark, data_dir, tmp_path):
    options = [
        "--set",
        "order_by=-amount",
        "--set",
        "limit=2",
        "--set",
        "date_from=2024-03-01",
    ]
    output_dir = str(tmp_path / "saved")
    main(["run", "browse_expenses", "--data", data_dir, "--save", output_dir, *options])
    assert values(spark.read.parquet(output_dir), "amount", by="position") == [
        "20.00",
        "9.00",
    ]


def test_numeric_search_term_is_treated_as_string(data_dir, capsys):
    main(["run", "browse_expenses", "--data", data_dir, "--set", "search=9"])
    stdout = capsys.readouterr().out
    assert "9.00" in stdout and "5.00" not in stdout


def test_null_clears_filter_of_any_type():
    assert [
        job_option(f"{name}=null")[1] for name in ("status", "date_to", "donor")
    ] == [None] * 3


def test_missing_overlay_folder_exits_with_error(data_dir, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "expense_breakdown",
                "--data",
                data_dir,
                "--data",
                f"{data_dir}-typo",
            ]
        )
    assert "no data folder" in capsys.readouterr().err


def test_run_prints_rows_for_requested_ids(data_dir, capsys):
    main(["run", "project_statement", "--data", data_dir, "--set", "ids=[1, 404]"])
    stdout = capsys.readouterr().out
    assert "DEFICIT" in stdout and "404" in stdout


def test_sql_can_query_tables_and_metrics(data_dir, capsys):
    main(
        [
            "sql",
            "--data",
            data_dir,
            "SELECT budget_utilization(project_id) FROM projects",
        ]
    )
    assert "34.00" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments", [["no_such_job"], ["top_donors", "--set", "size=3"]]
)
def test_invalid_arguments_are_reported_before_job_runs(arguments, capsys):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", "nowhere"])
    assert arguments[0] in capsys.readouterr().err
