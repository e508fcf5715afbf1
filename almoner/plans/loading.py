"""Jobs that load uploaded CSV files into the ten tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.operators.joins import union_all
from almoner.operators.loading import (
    LOADED,
    judge_upload,
    loaded_rows,
    trace_rejection_causes,
)
from almoner.operators.organizations import organization_overview
from almoner.operators.upload_checks import check_files
from almoner.schema import STORED_TABLES, UPLOAD_LINES
from almoner.sources.outputs import JobOutput, open_output, read_published
from almoner.sources.tables import DataDir, read_tables
from almoner.sources.uploads import list_upload_files, read_upload


def _open_load_output(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None
) -> JobOutput:
    return open_output(spark, "load", data_dir, output_dir, reads=[UPLOAD_LINES.name])


def _run_load(spark: SparkSession, data_dir: DataDir, output: JobOutput) -> DataFrame:
    """Publish the tables and quarantine, then the verdicts, which act as the completion marker."""

    def load_tables() -> DataFrame:
        upload = read_upload(spark, data_dir)
        validated = judge_upload(upload)
        verdict_columns = [
            *UPLOAD_LINES.columns,
            "row_key",
            "verdict",
            "column_name",
            "parent",
        ]
        lines = union_all(df.select(*verdict_columns) for df in validated.values())
        output.publish_all(
            files=check_files(upload, list_upload_files(spark, data_dir)),
            quarantine=lines.where(F.col("verdict") != LOADED),
            **{
                name: loaded_rows(validated[name], table)
                for name, table in STORED_TABLES.items()
            },
        )
        return lines.select("line_id", "entity", "row_key", "verdict")

    return output.resume("verdicts", load_tables)


def load_csv_upload(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files, enforcing the declared schemas and constraints and quarantining bad lines.

    `data_dir` holds the files, or their lines as the `upload_lines` table. The output directory
    gets the ten typed tables and a `quarantine`, and can be used as any other job's `data_dir`.
    Its `files` table shows which files were skipped or have a suspect header.
    Returns the verdict for every data line. Intake rules are not applied during a load.
    """
    return _run_load(spark, data_dir, _open_load_output(spark, data_dir, output_dir))


def trace_upload_refusals(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Report the failing field of each rejected line, and the root-cause line to fix first.

    Reads the load's `quarantine`, running the load first if it is not in the output directory.
    """
    output = _open_load_output(spark, data_dir, output_dir)
    _run_load(spark, data_dir, output)
    quarantine = read_published(spark, output.folder.path, "quarantine")
    return output.resume("refusal_roots", lambda: trace_rejection_causes(quarantine))


def load_and_report(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files, then rank the loaded organizations by funds raised.

    The report is computed from the written tables and published as `organization_overview`.
    """
    output = _open_load_output(spark, data_dir, output_dir)
    _run_load(spark, data_dir, output)
    loaded_tables = read_tables(spark, output.folder.path)
    return output.publish("organization_overview", organization_overview(loaded_tables))
