"""Parse and validate the lines of an upload into rows of the ten tables."""

from __future__ import annotations

import graphlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from almoner.functions.csv_fields import parse_field, split_fields
from almoner.functions.grades import first_matching_label
from almoner.operators.joins import join_summary
from almoner.operators.requests import ArrivalWindow
from almoner.operators.rules import with_foreign_key_flags
from almoner.operators.windows import sum_preceding
from almoner.schema import STORED_TABLES, UPLOAD_LINES, Table
from almoner.session import concurrent_map
from almoner.sources.scratch import materialize
from almoner.sources.tables import Tables

LOADED = "LOADED"


def parse_data_lines(upload: DataFrame) -> DataFrame:
    """Return the non-header lines for known tables, adding `fields` and `row_key`.

    `fields` is null unless the line is well-formed, with exactly one field per column.
    `row_key` is the first field parsed as a long, or null if it cannot be parsed.
    """
    field_counts = F.create_map(
        *(
            F.lit(item)
            for t in STORED_TABLES.values()
            for item in (t.name, len(t.fields))
        )
    )
    fields = F.col("fields")
    return (
        upload.where((F.col("line_no") > 1) & F.col("entity").isin(*STORED_TABLES))
        .withColumn("fields", split_fields(F.col("line_text")))
        .withColumn(
            "fields",
            F.when(F.array_size(fields) == field_counts[F.col("entity")], fields),
        )
        .withColumn("row_key", parse_field(fields[0], LongType()))
    )


def judge_upload(upload: DataFrame) -> dict[str, DataFrame]:
    """Validate an upload and return each table's data lines with parsed values and a `verdict`.

    The verdict is the first of MALFORMED, BAD_VALUE, MISSING, NO_PARENT and DUPLICATE_KEY that
    applies, otherwise LOADED. Parent tables are validated before their children regardless of
    upload order, so rejections cascade. If several valid lines share a key, the first is loaded.
    Only rejected lines keep their text, along with the failing `column_name` and any missing
    `parent`.
    """
    lines = materialize(parse_data_lines(upload), partition_by=["entity"])
    key_window = ArrivalWindow(lines, ["row_key"], order="line_id")
    validated: dict[str, DataFrame] = {}
    loaded = Tables(lambda name: loaded_rows(validated[name], STORED_TABLES[name]))

    def validate_table(name: str) -> None:
        table_lines = lines.where(F.col("entity") == name)
        validated[name] = materialize(
            _validate_lines(table_lines, STORED_TABLES[name], loaded, key_window)
        )

    for table_names in _tables_in_dependency_order():
        concurrent_map(upload.sparkSession, validate_table, table_names)
    return validated


def loaded_rows(validated: DataFrame, table: Table) -> DataFrame:
    return validated.where(F.col("verdict") == LOADED).select(*table.columns)


def trace_rejection_causes(rejected: DataFrame) -> DataFrame:
    """Trace each line rejected by `judge_upload` to its root cause, the line to fix first.

    A line with a missing parent is attributed to the first rejected line with that parent's key,
    if any. The root is the end of that chain, and `lines_lost` counts all lines with that root.
    """
    parents = rejected.groupBy(F.struct("entity", "row_key").alias("parent")).agg(
        F.min("line_id").alias("cause")
    )
    line_columns = ["line_id", "entity", "verdict", "column_name"]
    lines = join_summary(rejected, parents, ["parent"])
    lines = lines.select(
        *line_columns, F.coalesce("cause", "line_id").alias("root_line_id")
    )
    # Pointer jumping: each iteration doubles the distance followed along the chain of causes.
    for _ in range((len(list(_tables_in_dependency_order())) - 2).bit_length()):
        lines = materialize(lines)
        ancestors = lines.select("line_id", "root_line_id").toDF("root_line_id", "up")
        lines = lines.join(ancestors, "root_line_id").select(
            *line_columns, F.col("up").alias("root_line_id")
        )
    lines = materialize(lines)
    is_root = F.col("line_id") == F.col("root_line_id")
    roots = lines.groupBy("root_line_id").agg(
        F.max(F.when(is_root, F.col("verdict"))).alias("root_verdict"),
        F.max(F.when(is_root, F.col("column_name"))).alias("root_column"),
        F.count("*").alias("lines_lost"),
    )
    return join_summary(lines, roots, ["root_line_id"]).select(
        *line_columns, *roots.columns
    )


def _tables_in_dependency_order() -> Iterator[tuple[str, ...]]:
    """Yield groups of table names in topological order; each references only earlier groups."""
    sorter = graphlib.TopologicalSorter(
        {
            name: [key.parent for key in table.foreign_keys]
            for name, table in STORED_TABLES.items()
        }
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        yield ready
        sorter.done(*ready)


def _validate_lines(
    lines: DataFrame, table: Table, loaded: Tables, key_window: ArrivalWindow
) -> DataFrame:
    parsed_values, bad_value_checks = {}, {}
    for position, field in enumerate(table.fields):
        text = F.col("fields")[position]
        parsed_values[field.name] = parse_field(text, field.dtype)
        if field.max_length:
            bad_value_checks[field.name] = F.length(text) > field.max_length
        else:
            bad_value_checks[field.name] = (text != "") & F.col(field.name).isNull()

    # Error conditions in order of precedence, labeled with the verdict and the failing column.
    checks = {"MALFORMED": F.col("fields").isNull()}
    checks |= {
        f"BAD_VALUE {name}": is_invalid for name, is_invalid in bad_value_checks.items()
    }
    checks |= {
        f"MISSING {f.name}": F.col(f.name).isNull() for f in table.fields if f.required
    }
    checks |= {
        f"NO_PARENT {f.name}": ~F.col(f"_known_{f.name}") for f in table.foreign_keys
    }
    flagged = with_foreign_key_flags(lines.withColumns(parsed_values), loaded, table)
    flagged = flagged.withColumn("_fault", first_matching_label(checks.items())).drop(
        "fields"
    )
    counted = key_window.scan(
        flagged, _earlier=sum_preceding(F.col("_fault").isNull().cast("int"))
    )

    error = F.coalesce(
        "_fault", F.when(F.col("_earlier") > 0, f"DUPLICATE_KEY {table.key}")
    )
    parent = F.lit(None).cast("struct<entity: string, row_key: long>")
    for key in table.foreign_keys:
        parent_ref = F.struct(
            F.lit(key.parent).alias("entity"), F.col(key.name).alias("row_key")
        )
        parent = F.when(
            F.col("_fault") == f"NO_PARENT {key.name}", parent_ref
        ).otherwise(parent)
    return counted.withColumn(
        "line_text", F.when(error.isNotNull(), F.col("line_text"))
    ).select(
        *UPLOAD_LINES.columns,
        "row_key",
        F.coalesce(F.substring_index(error, " ", 1), F.lit(LOADED)).alias("verdict"),
        F.get(F.split(error, " "), 1).alias("column_name"),
        parent.alias("parent"),
        *table.columns,
    )
