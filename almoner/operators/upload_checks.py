"""Data quality reports for an upload, one per constraint type.

Unlike loading, which stops at a line's first error, these checks list every violation, and errors
do not cascade. Value checks cover only well-formed data lines. All ten tables share one scan.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from almoner.functions.csv_fields import parse_field, split_fields, type_error_reason
from almoner.functions.grades import first_matching_label
from almoner.operators.joins import join_summary, union_all
from almoner.operators.loading import parse_data_lines
from almoner.schema import STORED_TABLES, Field
from almoner.sources.scratch import materialize
from almoner.sources.tables import create_local_dataframe


def _explode_fields(
    upload: DataFrame, field_filter: Callable[[int, Field], bool]
) -> DataFrame:
    """Return one row per well-formed line and selected column, with `field_text` and metadata."""
    column_metadata = create_local_dataframe(
        upload.sparkSession,
        (
            (
                table.name,
                position,
                f.name,
                f.dtype.simpleString(),
                f.max_length,
                f.parent,
            )
            for table in STORED_TABLES.values()
            for position, f in enumerate(table.fields)
            if field_filter(position, f)
        ),
        "entity string, position int, column_name string, type_name string, max_length int, "
        "parent_entity string",
    )
    # posexplode_outer keeps Spark from parsing each line again just to filter out nulls.
    field_values = parse_data_lines(upload).select(
        "line_id",
        "entity",
        "row_key",
        F.posexplode_outer("fields").alias("position", "field_text"),
    )
    # Safe to broadcast: the metadata has at most one row per column in the schema.
    return field_values.join(F.broadcast(column_metadata), ["entity", "position"])


def check_files(upload: DataFrame, listing: DataFrame | None = None) -> DataFrame:
    """Validate each file's name and header, and count its data lines.

    The verdict is the first of UNKNOWN_TABLE, WRONG_NAME, NO_HEADER, WRONG_COLUMNS and WRONG_ORDER
    that applies, else OK. Header names may be quoted and in any ASCII case. Passing a directory
    `listing` adds its empty and unread files, and allows the `part-*.csv` file names of an export.
    """
    file_keys = ["file_name", "entity"]
    tables = STORED_TABLES.values()
    columns_by_table = F.create_map(
        *(F.lit(item) for t in tables for item in (t.name, t.columns))
    )
    expected_columns = columns_by_table[F.col("entity")]
    text = F.col("line_text")
    is_data = F.col("line_no") > 1

    def parse_header(line: Column) -> Column:
        return split_fields(
            F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
        )

    is_well_formed = F.array_size(split_fields(text)).eqNullSafe(
        F.array_size(expected_columns)
    )
    # Every header starts with an id column, so the regex avoids parsing other lines a second time.
    is_header = text.rlike('(?i)^"?[a-z]+_id') & (
        parse_header(text) == expected_columns
    )
    file_stats = (
        (upload if listing is None else union_all([upload, listing]))
        .groupBy(*file_keys)
        .agg(
            F.min_by(text, F.when(F.col("line_no") == 1, F.col("line_id"))).alias(
                "header"
            ),
            F.count_if(is_data).alias("line_count"),
            F.count_if(is_data & ~is_well_formed).alias("malformed_lines"),
            F.count_if(is_data & is_header).alias("repeated_headers"),
        )
        .withColumn("header", parse_header(F.col("header")))
    )

    has_valid_name = F.regexp_extract(
        "file_name", r"\A(.*?)(_[0-9]+)?\.csv\z", 1
    ) == F.col("entity")
    if listing is not None:
        has_valid_name |= F.col("file_name").like("part-%.csv")
    header = F.col("header")
    rules = {
        "UNKNOWN_TABLE": expected_columns.isNull(),
        "WRONG_NAME": ~has_valid_name,
        "NO_HEADER": header.isNull() | ~F.arrays_overlap(header, expected_columns),
        "WRONG_COLUMNS": F.sort_array(header) != F.sort_array(expected_columns),
        "WRONG_ORDER": header != expected_columns,
    }
    return file_stats.select(
        *file_keys,
        first_matching_label(rules.items(), "OK").alias("verdict"),
        "line_count",
        F.when(expected_columns.isNotNull(), F.col("malformed_lines")).alias(
            "malformed_lines"
        ),
        F.when(expected_columns.isNotNull(), F.col("repeated_headers")).alias(
            "repeated_headers"
        ),
    )


def check_primary_keys(upload: DataFrame) -> DataFrame:
    """Return all lines with an empty (NULL_KEY) or duplicate (REPEATED_KEY) primary key."""
    is_empty = (F.col("fields")[0] == "").alias("is_empty")
    keys = materialize(
        parse_data_lines(upload).select("line_id", "entity", "row_key", is_empty)
    )
    duplicate_keys = (
        keys.where(F.col("row_key").isNotNull())
        .groupBy("entity", "row_key")
        .agg(F.count("*").alias("occurrences"), F.lit("REPEATED_KEY").alias("rule"))
        .where(F.col("occurrences") > 1)
    )
    return union_all(
        [
            keys.where("is_empty").withColumn("rule", F.lit("NULL_KEY")),
            join_summary(keys, duplicate_keys, ["entity", "row_key"], "inner"),
        ]
    ).select("line_id", "entity", "rule", "row_key", "occurrences")


def check_foreign_keys(upload: DataFrame) -> DataFrame:
    """Return foreign key values with no matching primary key in the uploaded parent table."""
    ids = materialize(
        _explode_fields(
            upload, lambda position, field: position == 0 or field.parent is not None
        )
        .withColumn("id", parse_field(F.col("field_text"), LongType()))
        .select("line_id", "entity", "column_name", "parent_entity", "row_key", "id")
    ).where(F.col("id").isNotNull())
    is_primary_key = F.col("parent_entity").isNull()
    # Aggregate before joining to avoid skew from a parent with very many children.
    missing_ids = (
        ids.groupBy(F.coalesce("parent_entity", "entity").alias("parent_entity"), "id")
        .agg(F.bool_or(is_primary_key).alias("exists"))
        .where(~F.col("exists"))
    )
    return join_summary(ids, missing_ids, ["parent_entity", "id"], "inner").select(
        "line_id",
        "entity",
        "column_name",
        "parent_entity",
        "row_key",
        F.col("id").alias("missing_id"),
    )


def check_required_values(upload: DataFrame) -> DataFrame:
    """Return empty fields in required non-key columns. Whitespace does not count as empty."""
    return (
        _explode_fields(upload, lambda position, field: position > 0 and field.required)
        .where(F.col("field_text") == "")
        .select("line_id", "entity", "column_name", "row_key")
    )


def check_value_domains(upload: DataFrame) -> DataFrame:
    """Return fields that are TOO_LONG or TOO_LARGE for their column, or UNPARSABLE as its type."""
    text = F.col("field_text")
    dtypes = {
        f.dtype
        for table in STORED_TABLES.values()
        for f in table.fields
        if not f.max_length
    }
    rule = F.when(F.length(text) > F.col("max_length"), "TOO_LONG")
    for dtype in sorted(dtypes, key=str):
        rule = rule.when(
            F.col("type_name") == dtype.simpleString(), type_error_reason(text, dtype)
        )
    return (
        _explode_fields(upload, lambda position, field: True)
        .where(text != "")
        .select(
            "line_id",
            "entity",
            "column_name",
            rule.alias("rule"),
            "row_key",
            "field_text",
        )
        .where(F.col("rule").isNotNull())
    )
