"""Row-level validation rules, default values and verdicts for requests.

A request's `verdict` stays null until a rule rejects it. `accept_remaining` ends the rule chain
and drops the temporary columns, which are prefixed with an underscore.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from almoner.functions.grades import first_matching_label
from almoner.functions.logic import any_of
from almoner.operators.joins import flag_key_exists
from almoner.schema import DONATION, EXPENSES, VOLUNTEER, Field, Table
from almoner.sources.tables import Tables

ACCEPTED = "ACCEPTED"

# Error codes exposed to callers for business rule violations. Constraint violations have no code.
ERROR_CODES = {
    "NOT_POSITIVE": -20001,
    "OVER_BUDGET": -20002,
    "NO_PROJECT": -20003,
    "ALREADY_REGISTERED": -20004,
}

# At or above this amount, a new donation's status defaults to MAJOR instead of RECEIVED.
MAJOR_GIFT_THRESHOLD = 1_000_000


def is_undecided() -> Column:
    return F.col("verdict").isNull()


def is_accepted() -> Column:
    return F.col("verdict") == ACCEPTED


def is_kind(*kinds: str) -> Column:
    return F.col("kind").isin(*kinds)


def apply_rejection_rules(requests: DataFrame, **rules: Column) -> DataFrame:
    """Set each undecided request's verdict to the name of the first rule whose condition holds."""
    verdict = first_matching_label(rules.items())
    if "verdict" in requests.columns:
        verdict = F.coalesce("verdict", verdict)
    return requests.withColumn("verdict", verdict)


def accept_remaining(requests: DataFrame) -> DataFrame:
    """Accept all requests that no rule rejected, add `error_code` and drop temporary columns."""
    error_code_map = F.create_map(
        *(F.lit(item) for pair in ERROR_CODES.items() for item in pair)
    )
    return requests.drop(
        *(name for name in requests.columns if name.startswith("_"))
    ).withColumns(
        {
            "verdict": F.coalesce("verdict", F.lit(ACCEPTED)),
            "error_code": F.try_element_at(error_code_map, "verdict"),
        }
    )


def with_foreign_key_flags(
    requests: DataFrame, tables: Tables, table: Table
) -> DataFrame:
    """Add an existence flag for each foreign key of `table`.

    The flags are required by `violates_foreign_key` and `build_validation_rules`.
    """
    for field in table.foreign_keys:
        requests = flag_key_exists(
            requests, tables[field.parent], field.name, f"_known_{field.name}"
        )
    return requests


def violates_foreign_key(table: Table) -> Column:
    return any_of(~F.col(f"_known_{field.name}") for field in table.foreign_keys)


def violates_not_null(table: Table) -> Column:
    return any_of(
        F.col(field.name).isNull() for field in table.fields if field.required
    )


def too_large_for(field: Field) -> Column:
    """Return whether the value exceeds the field's maximum length or decimal precision."""
    value = F.col(field.name)
    if isinstance(field.dtype, DecimalType):
        return value.isNotNull() & value.try_cast(field.dtype).isNull()
    return F.length(value) > field.max_length if field.max_length else F.lit(False)


def exceeds_column_size(table: Table) -> Column:
    return any_of(map(too_large_for, table.fields))


def is_non_positive_donation() -> Column:
    """Return whether the donation amount is zero or negative. A null amount is not rejected."""
    return F.col("amount") <= 0


def build_validation_rules(table: Table) -> dict[str, Column]:
    """Return the rejection conditions for an inserted or updated row, in order of precedence.

    Business rules come before constraints.
    """
    business_rules = {}
    if table.name == DONATION.name:
        business_rules["NOT_POSITIVE"] = is_non_positive_donation()
    if table.name == EXPENSES.name:
        business_rules["NO_PROJECT"] = ~F.col("_known_project_id")
    return business_rules | {
        "MISSING": violates_not_null(table),
        "TOO_LARGE": exceeds_column_size(table),
        "NO_PARENT": violates_foreign_key(table),
    }


def with_defaults(requests: DataFrame, table: Table) -> DataFrame:
    """Fill defaults on inserts: dates from `received_at`, and donation status from the amount."""
    received_at = F.col("received_at")
    donation_status = F.when(
        F.col("amount") >= MAJOR_GIFT_THRESHOLD, "MAJOR"
    ).otherwise("RECEIVED")
    defaults = {
        DONATION.name: {"donation_date": received_at, "status": donation_status},
        VOLUNTEER.name: {"registration_date": received_at},
    }
    return requests.withColumns(
        {
            name: F.coalesce(name, F.when(is_kind("INSERT"), default))
            for name, default in defaults.get(table.name, {}).items()
        }
    )


def to_table_schema(
    requests: DataFrame, table: Table, *extra_columns: Column
) -> DataFrame:
    """Select and cast the request columns to match the schema of `table`."""
    return requests.select(
        *(F.col(field.name).cast(field.dtype) for field in table.fields), *extra_columns
    )
