"""Tests for reading and loading CSV files. The corrupt lines are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from almoner import read_tables
from almoner.functions.csv_fields import split_fields
from almoner.operators import upload_checks
from almoner.operators.joins import union_all
from almoner.operators.loading import judge_upload
from almoner.plans import integrity, loading, publishing
from almoner.schema import STORED_TABLES
from almoner.sources.outputs import read_published
from almoner.sources.uploads import read_csv_files
from tests.support.awkward import csv_field
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.records import (
    get_file_mtimes,
    read_data_folder,
    values,
    write_data_folder,
)
from tests.support.settings import session_settings


def make_upload_lines(**lines_by_entity):
    return [
        {"entity": entity, "line_no": line_no, "line_text": text}
        for entity, lines in lines_by_entity.items()
        for line_no, text in enumerate(lines, 2)
    ]


def test_split_fields_enforces_strict_quoting(spark):
    cases = {
        "": [""],
        " a ,,b\\": [" a ", "", "b\\"],
        '"a,b","","say ""hi""",': ["a,b", "", 'say "hi"', ""],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
        '"",' * 50_000: [""] * 50_001,
        'a"b': None,
        '"a"b': None,
        ' "a"': None,
        '"a,b': None,
    }
    df = spark.createDataFrame([(line,) for line in cases], "line string")
    assert dict(df.select("line", split_fields(F.col("line"))).collect()) == cases


def test_invalid_values_are_classified_by_rule(build):
    hours = {
        "12.345": None,
        "9999.994": None,
        "9999.995": "TOO_LARGE",
        "1e3": "UNPARSABLE",
    }
    dates = {"2024-02-29": None, "2023-02-29": "UNPARSABLE", "0000-01-01": "UNPARSABLE"}
    upload = make_upload_lines(
        event_volunteers=[f"1,1,1,,{text}" for text in hours] + [f"1,1,1,{'é' * 31},"],
        project_events=[f"1,1,n,{text},," for text in dates],
    )
    violations_df = upload_checks.check_value_domains(
        build(upload_lines=upload).upload_lines
    )
    expected = {text: rule for text, rule in (hours | dates).items() if rule}
    assert dict(values(violations_df, "field_text", "rule")) == expected | {
        "é" * 31: "TOO_LONG"
    }


def test_rejections_cascade_and_first_valid_row_per_key_is_loaded(build):
    upload = make_upload_lines(
        projects=["1,1,5,Wells,,,,", "2,1,6,Roofs,,,,"],
        staff=[
            "5,2,A,B,,,,,",
            "005,1,A,B,,,,,",
            "5,1,A,B,,,,,",
            "6,2,A,B,,,,,",
            "7,1,,B,,,,,",
        ],
        ngo=["1,Fund,,,,,", "2,Trust,,,,,soon", "3,Short"],
    )
    validated_dfs = judge_upload(build(upload_lines=upload).upload_lines)
    verdicts_df = union_all(
        df.select("line_id", "verdict") for df in validated_dfs.values()
    )
    assert values(verdicts_df, "verdict", by="line_id") == [
        *("LOADED", "NO_PARENT"),
        *("NO_PARENT", "LOADED", "DUPLICATE_KEY", "NO_PARENT", "MISSING"),
        *("LOADED", "BAD_VALUE", "MALFORMED"),
    ]


def test_lines_are_numbered_across_blocks_and_files(spark, tmp_path):
    line_counts = {"donor_0001.csv": 700, "donor_0002.csv": 3, "ngo.csv": 50}
    expected = [
        (name, n) for name, count in line_counts.items() for n in range(1, count + 1)
    ]
    for name, count in line_counts.items():
        (tmp_path / name).write_bytes(
            b"".join(b"%d\r\n" % n for n in range(1, count + 1))
        )
    (tmp_path / "notes.txt").write_text("not part of the upload")

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        upload_df = read_csv_files(spark, str(tmp_path))
    assert values(upload_df, *upload_df.columns, by="line_id") == [
        (line_id, name, "ngo" if name == "ngo.csv" else "donor", n, str(n))
        for line_id, (name, n) in enumerate(expected, 1)
    ]


def test_csv_load_reproduces_source_tables(spark, samples, tmp_path):
    records = read_data_folder(samples / "sf0.001")
    (tmp_path / "csv").mkdir()
    for name, table in STORED_TABLES.items():
        rows = [table.columns, *(row.values() for row in records[name])]
        text = "".join(",".join(map(csv_field, row)) + "\n" for row in rows)
        (tmp_path / "csv" / f"{name}.csv").write_text(text, encoding="utf-8")
    (tmp_path / "csv" / "donor_2.csv").write_text("header\ncut,short\n")

    loading.load_csv_upload(spark, tmp_path / "csv", str(tmp_path / "out"))

    loaded = read_tables(spark, tmp_path / "out")
    for name in STORED_TABLES:
        assert_same_rows(
            collect_rows(loaded[name]), [tuple(row.values()) for row in records[name]]
        )
    quarantine_df = read_published(spark, tmp_path / "out", "quarantine")
    assert values(quarantine_df, "file_name", "line_no", "line_text", "verdict") == [
        ("donor_2.csv", 2, "cut,short", "MALFORMED")
    ]


def test_csv_export_round_trips(spark, samples, tmp_path):
    publishing.export_csv_tables(spark, samples / "sf0.001", str(tmp_path / "export"))
    loading.load_csv_upload(
        spark, next(tmp_path.glob("export/csv/v*")), str(tmp_path / "out")
    )
    original, loaded = (
        read_tables(spark, path) for path in (samples / "sf0.001", tmp_path / "out")
    )
    for name in STORED_TABLES:
        assert_same_rows(collect_rows(loaded[name]), collect_rows(original[name]))


def test_export_quarantines_rows_that_cannot_round_trip(spark, tmp_path):
    injected_address = "1 Main St\n99,Ghost,,,,\nTown"
    donors = [
        {"name": ' "a", \\'},
        {"address": injected_address},
        {"name": "carriage\rreturn"},
    ]
    data_dir = write_data_folder(tmp_path / "data", donor=donors)
    counts_df = publishing.export_csv_tables(spark, data_dir, str(tmp_path / "export"))
    assert collect_rows(counts_df) == [("donor", 3, 1, 2)]
    quarantine_df = read_published(spark, tmp_path / "export", "quarantine").select(
        "donor.*"
    )

    loading.load_csv_upload(
        spark, next(tmp_path.glob("export/csv/v*")), str(tmp_path / "out")
    )
    combined_df = read_tables(spark, tmp_path / "out").donor.union(quarantine_df)
    assert_same_rows(
        collect_rows(combined_df), collect_rows(read_tables(spark, data_dir).donor)
    )


def test_file_report_covers_every_uploaded_file(spark, tmp_path):
    header = "donor_id,name,donor_type,phone,email,address\n"
    record = "1,Ann,,,,\n"
    files = {
        "donor.csv": (header + record + "cut\n" + header.upper(), "OK", 3, 1, 1),
        "donor_1.csv": (header.replace("name", '"Name"'), "OK", 0, 0, 0),
        "donor_2.csv": (record, "NO_HEADER", 0, 0, 0),
        "donor_3.csv": ("", "NO_HEADER", 0, 0, 0),
        "donor_4.csv": (
            header.replace("phone,email", "email,phone"),
            "WRONG_ORDER",
            0,
            0,
            0,
        ),
        "donor_5.csv": (header.replace("phone", "email"), "WRONG_COLUMNS", 0, 0, 0),
        "Donor_6.csv": (header, "WRONG_NAME", 0, 0, 0),
        "donor.xlsx": (header, "WRONG_NAME", 0, 0, 0),
        "events.csv": (header + record, "UNKNOWN_TABLE", 1, None, None),
    }
    (tmp_path / "csv").mkdir()
    for name, (text, *_) in files.items():
        (tmp_path / "csv" / name).write_text(text)
    expected = [(name, *results) for name, (_, *results) in files.items()]

    report_df = integrity.check_upload_files(spark, tmp_path / "csv")
    assert_same_rows(collect_rows(report_df.drop("entity")), expected)
    loading.load_csv_upload(spark, tmp_path / "csv", str(tmp_path / "out"))
    assert_same_rows(
        collect_rows(read_published(spark, tmp_path / "out", "files")),
        collect_rows(report_df),
    )


def test_cascading_rejections_are_traced_to_root_cause(spark, tmp_path):
    upload = make_upload_lines(
        event_tasks=["1,1,Task,,,"],
        project_events=["1,1,Day,,,"],
        projects=["1,2,1,Wells,,,,"],
        staff=["1,1,A,B,,,,,"],
        ngo=["1,Trust,,,,,soon", "2,Fund,,,,,"],
    )
    traced_df = loading.trace_upload_refusals(
        spark, write_data_folder(tmp_path, upload_lines=upload)
    )
    columns = ["event_id", "project_id", "staff_id", "ngo_id", "founded_date"]
    assert values(
        traced_df, "column_name", "root_line_id", "lines_lost", by="line_id"
    ) == [(column, 5, 5) for column in columns]


def test_restart_after_load_reports_without_reloading(
    spark, samples, tmp_path, monkeypatch
):
    loading.load_csv_upload(spark, samples / "sf0.001", str(tmp_path))
    mtimes_after_load = get_file_mtimes(tmp_path)
    monkeypatch.setattr(
        loading, "judge_upload", lambda upload: pytest.fail("loaded again")
    )
    report_df = loading.load_and_report(spark, samples / "sf0.001", str(tmp_path))
    assert report_df.count() == read_tables(spark, tmp_path).ngo.count() > 0
    assert mtimes_after_load.items() <= get_file_mtimes(tmp_path).items()


def test_corrected_file_is_reloaded(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    for key, verdict in (("x", "BAD_VALUE"), ("1", "LOADED")):
        (tmp_path / "csv" / "ngo.csv").write_text(f"header\n{key},Fund,,,,,\n")
        verdicts_df = loading.load_csv_upload(
            spark, tmp_path / "csv", str(tmp_path / "out")
        )
        assert values(verdicts_df, "verdict") == [verdict]
