"""Data quality audits for the stored tables, whose files enforce no constraints or intake rules."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.decimals import as_total, coalesce_zero
from almoner.functions.logic import any_of
from almoner.functions.ordering import asc
from almoner.functions.text import empty_as_null
from almoner.operators.budget_cap import DEFAULT_CAP, spend_limit
from almoner.operators.intake import PARTICIPATION_KEYS
from almoner.operators.joins import join_summary, union_all
from almoner.operators.rollups import spend_by_project
from almoner.operators.rules import is_non_positive_donation, too_large_for
from almoner.operators.windows import SplitWindow, row_number
from almoner.schema import (
    DONATION,
    EVENT_TASKS,
    EVENT_VOLUNTEERS,
    EXPENSES,
    STORED_TABLES,
    Field,
    Table,
)
from almoner.sources.scratch import materialize
from almoner.sources.tables import Tables, create_local_dataframe


def audit_foreign_keys(tables: Tables) -> DataFrame:
    """Report child rows, orphans, childless parents and maximum fan-out for each foreign key.

    Parent and child tables are never joined. Each table is scanned once to emit its primary and
    foreign key values, and one aggregation by foreign key and id matches the two sides.
    """
    foreign_keys = [
        (table.name, field.name, field.parent)
        for table in STORED_TABLES.values()
        for field in table.foreign_keys
    ]

    def extract_key_values(table_name: str) -> DataFrame:
        key_structs = [
            F.struct(
                F.lit(fk_index).alias("link"),
                F.col(column).alias("id"),
                F.lit(table_name == parent).alias("as_parent"),
            )
            for fk_index, (child, column, parent) in enumerate(foreign_keys)
            if table_name in (child, parent)
        ]
        return tables[table_name].select(F.inline(F.array(*key_structs)))

    key_counts_df = (
        union_all(map(extract_key_values, STORED_TABLES))
        .groupBy("link", "id")
        .agg(
            F.count_if(~F.col("as_parent")).alias("children"),
            F.bool_or("as_parent").alias("known"),
        )
    )
    child_count = F.col("children")
    parent_exists = F.col("known")
    metrics = {
        "child_rows": F.sum(child_count),
        "orphan_rows": F.sum(F.when(~parent_exists, child_count)),
        "childless_parents": F.count_if(child_count == 0),
        "max_children": F.max(F.when(parent_exists, child_count)),
    }
    metrics_df = key_counts_df.groupBy("link").agg(
        *(value.alias(name) for name, value in metrics.items())
    )
    foreign_keys_df = create_local_dataframe(
        metrics_df.sparkSession,
        ((fk_index, *foreign_key) for fk_index, foreign_key in enumerate(foreign_keys)),
        "link int, child_table string, column_name string, parent_table string",
    )
    return foreign_keys_df.join(metrics_df, "link", "left").fillna(0).drop("link")


def _column_counts(df: DataFrame, table: Table) -> DataFrame:
    """Count total, empty, missing and oversized values for every column in a single scan."""

    def build_counts(field: Field) -> Column:
        value = empty_as_null(field.name) if field.max_length else F.col(field.name)
        return F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("empty_rows"),
            F.count_if(value.isNull() & F.lit(field.required)).alias("missing_rows"),
            F.count_if(too_large_for(field)).alias("too_large_rows"),
        )

    return df.agg(F.array(*map(build_counts, table.fields)).alias("counts")).select(
        F.inline("counts")
    )


def audit_column_constraints(tables: Tables) -> DataFrame:
    """Count empty values and constraint violations, returning one row per stored column.

    `missing_rows` counts empty values in a required column. `repeated_rows` counts duplicates in
    a primary key column, excluding the first occurrence of each key.
    """
    keys_df = union_all(
        tables[name].select(
            F.lit(name).alias("table_name"),
            F.lit(table.key).alias("column_name"),
            F.col(table.key).alias("id"),
        )
        for name, table in STORED_TABLES.items()
    )
    duplicate_counts_df = keys_df.groupBy("table_name", "column_name").agg(
        (F.count("id") - F.count_distinct("id")).alias("repeated_rows")
    )
    counts_df = union_all(
        _column_counts(tables[name], table) for name, table in STORED_TABLES.items()
    )
    return counts_df.join(
        duplicate_counts_df, ["table_name", "column_name"], "left"
    ).fillna(0)


def find_duplicate_records(tables: Tables) -> DataFrame:
    """Find donations, expenses, tasks and participations with duplicate non-key columns.

    `first_key` is the lowest key with the same content; that row is not reported. Rows are
    compared by SHA-256 digest to avoid shuffling their text.
    """

    def hash_rows(table: Table) -> DataFrame:
        content = F.struct(*(F.col(name).cast("string") for name in table.columns[1:]))
        return tables[table.name].select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("row_key"),
            F.unhex(F.sha2(F.to_json(content), 256)).alias("content"),
        )

    hashed_df = materialize(
        union_all(map(hash_rows, (DONATION, EXPENSES, EVENT_TASKS, EVENT_VOLUNTEERS)))
    )
    duplicate_groups_df = (
        hashed_df.groupBy("table_name", "content")
        .agg(F.min("row_key").alias("first_key"), F.count("*").alias("entries"))
        .where(F.col("entries") > 1)
    )
    return (
        join_summary(hashed_df, duplicate_groups_df, ["table_name", "content"], "inner")
        .where(F.col("row_key") > F.col("first_key"))
        .drop("content")
    )


def _rule_violations(
    df: DataFrame, key_col: str, **rules: tuple[Column, Column | None]
) -> DataFrame:
    """Return one row per violation. Each rule is a (violation condition, value to report) pair."""
    violations = [
        F.when(
            is_violated,
            F.struct(
                F.lit(rule).alias("rule"), as_total(F.lit(measure)).alias("measure")
            ),
        )
        for rule, (is_violated, measure) in rules.items()
    ]
    return (
        df.where(any_of(is_violated for is_violated, _ in rules.values()))
        .select(
            F.col(key_col).alias("row_key"),
            F.inline(F.array_compact(F.array(*violations))),
        )
        .select("rule", "row_key", "measure")
    )


def audit_business_rules(tables: Tables, cap: Decimal = DEFAULT_CAP) -> DataFrame:
    """Find stored rows that intake would have rejected or filled with defaults.

    The result has one row per rule violation.
    """
    projects_df = tables.projects.join(
        spend_by_project(tables.expenses), "project_id", "left"
    )
    spent = coalesce_zero(F.col("spent"))
    participations_df = tables.event_volunteers.select("ev_id", *PARTICIPATION_KEYS)
    participation_window = SplitWindow.fit(
        participations_df, PARTICIPATION_KEYS, [asc("ev_id")]
    )
    return union_all(
        [
            _rule_violations(
                tables.donation,
                "donation_id",
                GIFT_NOT_POSITIVE=(is_non_positive_donation(), F.col("amount")),
                GIFT_NO_STATUS=(F.col("status").isNull(), None),
                GIFT_NO_DATE=(F.col("donation_date").isNull(), None),
            ),
            _rule_violations(
                tables.volunteer,
                "volunteer_id",
                VOLUNTEER_NO_DATE=(F.col("registration_date").isNull(), None),
            ),
            _rule_violations(
                projects_df,
                "project_id",
                PROJECT_OVER_CAP=(spent > spend_limit(cap), spent),
            ),
            _rule_violations(
                participation_window.scan(participations_df, nth=row_number()),
                "ev_id",
                PAIR_REPEATED=(F.col("nth") > 1, None),
            ),
        ]
    )
