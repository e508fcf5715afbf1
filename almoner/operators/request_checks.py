"""Report all field-level validation errors in form requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.grades import first_matching_label
from almoner.operators.joins import union_all
from almoner.operators.requests import extract_form_posts
from almoner.operators.rules import (
    with_foreign_key_flags,
    is_non_positive_donation,
    too_large_for,
)
from almoner.schema import DONATION, EVENT_VOLUNTEERS, EXPENSES, VOLUNTEER, Field, Table
from almoner.sources.tables import Tables


def find_invalid_requests(tables: Tables) -> DataFrame:
    """Return deduplicated invalid inserts and updates, with the `sent` payload and all `faults`.

    Each entry in `faults` is a `column_name` and the `rule` it violates: MISSING, TOO_LARGE,
    NOT_POSITIVE or NO_PARENT. Each form is validated independently against the stored tables, so
    duplicate keys, duplicate registrations and the budget cap are not checked.
    """
    editable_tables = (VOLUNTEER, DONATION, EXPENSES, EVENT_VOLUNTEERS)
    return union_all(
        _find_invalid_posts(tables, table) for table in editable_tables
    ).distinct()


def _find_invalid_posts(tables: Tables, table: Table) -> DataFrame:
    violated_rules = {
        field.name: _get_violated_rule(table, field) for field in table.fields
    }
    violations = (
        F.when(
            rule.isNotNull(),
            F.struct(F.lit(name).alias("column_name"), rule.alias("rule")),
        )
        for name, rule in violated_rules.items()
    )
    return (
        with_foreign_key_flags(
            extract_form_posts(tables.form_requests, table, ("INSERT", "UPDATE")),
            tables,
            table,
        )
        .where(F.coalesce(*violated_rules.values()).isNotNull())
        .select(
            "seq",
            "kind",
            F.lit(table.name).alias("entity"),
            F.col(table.key).alias("row_key"),
            F.to_json(F.struct(*table.columns)).alias("sent"),
            F.array_compact(F.array(*violations)).alias("faults"),
        )
    )


def _get_violated_rule(table: Table, field: Field) -> Column:
    rules = [("MISSING", F.col(field.name).isNull())] if field.required else []
    if field.parent:
        rules.append(("NO_PARENT", ~F.col(f"_known_{field.name}")))
    if (table, field.name) == (DONATION, "amount"):
        rules.append(("NOT_POSITIVE", is_non_positive_donation()))
    return first_matching_label([*rules, ("TOO_LARGE", too_large_for(field))])
