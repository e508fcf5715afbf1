"""Read CSV uploads as numbered lines, and write tables in the same CSV format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from almoner.functions.decimals import coalesce_zero
from almoner.functions.text import empty_as_null
from almoner.schema import UPLOAD_LINES, Table
from almoner.sources.scratch import materialize
from almoner.sources.tables import (
    DataDir,
    resolve_data_folders,
    find_table,
    create_local_dataframe,
    read_tables,
)


def read_upload(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the folder's `upload_lines` table, falling back to its CSV files."""
    tables = read_tables(spark, data_dir)
    if find_table(spark, data_dir, UPLOAD_LINES.name):
        return tables.upload_lines
    return read_csv_files(
        spark, *(folder.path for folder in resolve_data_folders(spark, data_dir))
    )


def list_upload_files(spark: SparkSession, data_dir: DataDir) -> DataFrame | None:
    """List the `file_name` and `entity` of every file in a CSV upload, including non-CSV files.

    Skips hidden files (prefixed with `.` or `_`). Returns None for an `upload_lines` table.
    """
    if find_table(spark, data_dir, UPLOAD_LINES.name):
        return None
    folders = [folder.path for folder in resolve_data_folders(spark, data_dir)]
    paths = spark.read.text(folders, recursiveFileLookup=True).inputFiles()
    files = ((path, path.rpartition("/")[2]) for path in paths)
    files_df = create_local_dataframe(
        spark, files, "file_path string, file_name string"
    )
    return files_df.select("file_name", _infer_entity_from_path())


def _infer_entity_from_path() -> Column:
    from_file_name = F.regexp_replace("file_name", r"(_[0-9]+)?\.[^.]*$", "")
    from_folder_name = F.regexp_extract("file_path", r"/([^/]*)/part-[^/]*$", 1)
    return F.lower(F.coalesce(empty_as_null(from_folder_name), from_file_name)).alias(
        "entity"
    )


def read_csv_files(spark: SparkSession, *folders: str) -> DataFrame:
    """Read the `*.csv` files under `folders` as numbered lines, ordered by file path.

    `donation.csv`, `donation_0002.csv` and `donation/part-7.csv` all map to the entity `donation`.
    Spark splits large files into blocks. Lines are numbered within each block and offset by the
    line count of preceding blocks, so no file has to be processed by a single task.
    """
    block_keys = ["file_path", "file_name", "file_block_start"]
    raw_df = spark.read.text(
        list(folders), pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    if not raw_df.inputFiles():
        raise FileNotFoundError(f"No CSV files in {', '.join(folders)}")
    lines_df = materialize(
        raw_df.select(
            *(f"_metadata.{name}" for name in block_keys),
            F.monotonically_increasing_id().alias("read_as"),
            F.col("value").alias("line_text"),
        )
    )
    blocks_df = lines_df.groupBy(*block_keys).agg(
        F.min("read_as").alias("first"), F.count("*").alias("size")
    )

    def compute_line_offset(window: WindowSpec) -> Column:
        preceding_blocks = window.orderBy(*block_keys).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return coalesce_zero(F.sum("size").over(preceding_blocks)) + 1 - F.col("first")

    offsets_df = materialize(
        blocks_df.select(
            *block_keys,
            _infer_entity_from_path(),
            compute_line_offset(Window.partitionBy()).alias("in_upload"),
            compute_line_offset(Window.partitionBy("file_path")).alias("in_file"),
        )
    )
    return lines_df.join(offsets_df, block_keys).select(
        (F.col("read_as") + F.col("in_upload")).alias("line_id"),
        "file_name",
        "entity",
        (F.col("read_as") + F.col("in_file")).cast("int").alias("line_no"),
        "line_text",
    )


def has_line_break(table: Table) -> Column:
    """Check whether a row contains a line break, which a line-delimited format can't represent."""
    return F.concat_ws("", *(f.name for f in table.fields if f.max_length)).rlike(
        r"[\r\n]"
    )


def write_csv_files(df: DataFrame, table: Table, folder: str) -> None:
    """Write `<folder>/<table>/part-*.csv`, skipping rows that match `has_line_break`.

    Timestamps are truncated to seconds, and empty strings are read back as null.
    """
    df.where(~has_line_break(table)).select(*table.columns).write.options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
    ).csv(f"{folder}/{table.name}")
