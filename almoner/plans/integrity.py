"""Data quality jobs: validate uploads and forms before ingestion, and audit the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.operators import audits, upload_checks
from almoner.operators.request_checks import find_invalid_requests
from almoner.sources.outputs import open_output
from almoner.sources.tables import DataDir, read_tables
from almoner.sources.uploads import list_upload_files, read_upload


def check_request_fields(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Report field-level validation errors for each create or edit form.

    Returns one row per invalid field, and publishes one row per invalid form to `quarantine`.
    """
    output = open_output(spark, "check_request_fields", data_dir, output_dir)
    quarantine = output.publish(
        "quarantine", find_invalid_requests(read_tables(spark, data_dir))
    )
    return quarantine.select("seq", "kind", "entity", "row_key", F.inline("faults"))


def check_upload_files(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Validate each uploaded file's name and header, so none is silently skipped or misparsed."""
    file_listing = list_upload_files(spark, data_dir)
    return upload_checks.check_files(read_upload(spark, data_dir), file_listing)


def check_primary_keys(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find missing and duplicate primary keys in an upload."""
    return upload_checks.check_primary_keys(read_upload(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find uploaded rows whose foreign key has no parent row in the upload."""
    return upload_checks.check_foreign_keys(read_upload(spark, data_dir))


def check_required_values(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find empty values in the required columns of an upload."""
    return upload_checks.check_required_values(read_upload(spark, data_dir))


def check_value_domains(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find uploaded values that violate their column's length, range or data type."""
    return upload_checks.check_value_domains(read_upload(spark, data_dir))


def audit_stored_links(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Audit every foreign key in the stored tables for orphan rows and unreferenced parents."""
    return audits.audit_foreign_keys(read_tables(spark, data_dir))


def audit_stored_rules(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find stored rows that the intake rules would have rejected or filled with defaults."""
    return audits.audit_business_rules(read_tables(spark, data_dir))


def audit_stored_values(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Audit every stored column for empty, missing, oversized and duplicate values."""
    return audits.audit_column_constraints(read_tables(spark, data_dir))


def find_double_entries(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find likely duplicates: stored rows that match on every column except the primary key."""
    return audits.find_duplicate_records(read_tables(spark, data_dir))
