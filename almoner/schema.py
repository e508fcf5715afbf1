"""Table schemas: columns, types, length limits, not-null constraints and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Field:
    """A column and its constraints. For a foreign key, `parent` names the referenced table."""

    name: str
    dtype: DataType
    required: bool = False
    max_length: int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table schema whose first column is the primary key."""

    name: str
    fields: tuple[Field, ...]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.name, field.dtype) for field in self.fields]
        )


def _table(name: str, *fields: Field) -> Table:
    return Table(name, fields)


def _id_field(name: str, parent: str | None = None) -> Field:
    return Field(name, LongType(), required=True, parent=parent)


def _text_field(
    name: str, max_length: int | None = None, required: bool = False
) -> Field:
    return Field(name, StringType(), required, max_length)


def _decimal_field(name: str, precision: int) -> Field:
    return Field(name, DecimalType(precision, 2))


def _timestamp_field(name: str, required: bool = False) -> Field:
    return Field(name, TimestampNTZType(), required)


NGO = _table(
    "ngo",
    _id_field("ngo_id"),
    _text_field("name", 200, required=True),
    _text_field("address", 300),
    _text_field("phone", 30),
    _text_field("email", 100),
    _text_field("mission", 1000),
    _timestamp_field("founded_date"),
)

STAFF = _table(
    "staff",
    _id_field("staff_id"),
    _id_field("ngo_id", parent="ngo"),
    _text_field("first_name", 50, required=True),
    _text_field("last_name", 50, required=True),
    _text_field("role", 50),
    _text_field("email", 100),
    _text_field("phone", 30),
    _timestamp_field("hire_date"),
    _decimal_field("salary", 12),
)

VOLUNTEER = _table(
    "volunteer",
    _id_field("volunteer_id"),
    _text_field("first_name", 50, required=True),
    _text_field("last_name", 50, required=True),
    _text_field("phone", 30),
    _text_field("email", 100),
    _text_field("skills", 100),
    _text_field("availability", 50),
    _timestamp_field("registration_date"),
)

DONOR = _table(
    "donor",
    _id_field("donor_id"),
    _text_field("name", 100, required=True),
    _text_field("donor_type", 30),
    _text_field("phone", 30),
    _text_field("email", 100),
    _text_field("address", 300),
)

PROJECTS = _table(
    "projects",
    _id_field("project_id"),
    _id_field("ngo_id", parent="ngo"),
    _id_field("staff_id", parent="staff"),
    _text_field("name", 200, required=True),
    _text_field("description", 1000),
    _timestamp_field("start_date"),
    _timestamp_field("end_date"),
    _decimal_field("budget", 15),
)

DONATION = _table(
    "donation",
    _id_field("donation_id"),
    _id_field("donor_id", parent="donor"),
    _id_field("project_id", parent="projects"),
    _timestamp_field("donation_date"),
    _decimal_field("amount", 15),
    _text_field("payment_method", 30),
    _text_field("status", 20),
    _text_field("donation_comment", 300),
)

PROJECT_EVENTS = _table(
    "project_events",
    _id_field("event_id"),
    _id_field("project_id", parent="projects"),
    _text_field("name", 200, required=True),
    _timestamp_field("event_date"),
    _text_field("location", 200),
    _text_field("description", 500),
)

EVENT_TASKS = _table(
    "event_tasks",
    _id_field("task_id"),
    _id_field("event_id", parent="project_events"),
    _text_field("task_name", 200, required=True),
    _text_field("description", 500),
    _text_field("priority", 20),
    _text_field("status", 30),
)

EVENT_VOLUNTEERS = _table(
    "event_volunteers",
    _id_field("ev_id"),
    _id_field("event_id", parent="project_events"),
    _id_field("volunteer_id", parent="volunteer"),
    _text_field("participation_status", 30),
    _decimal_field("hours_volunteered", 6),
)

EXPENSES = _table(
    "expenses",
    _id_field("expense_id"),
    _id_field("project_id", parent="projects"),
    _id_field("staff_id", parent="staff"),
    _decimal_field("amount", 15),
    _timestamp_field("expense_date"),
    _text_field("category", 50),
    _text_field("description", 300),
)

# The ten stored tables in dependency order (parent tables before child tables).
STORED_TABLES = {
    table.name: table
    for table in (
        NGO,
        STAFF,
        VOLUNTEER,
        DONOR,
        PROJECTS,
        DONATION,
        PROJECT_EVENTS,
        EVENT_TASKS,
        EVENT_VOLUNTEERS,
        EXPENSES,
    )
}

# Raw form posts and calls. `seq` is the arrival order; rows with the same `seq` are duplicates.
FORM_REQUESTS = _table(
    "form_requests",
    _id_field("seq"),
    _timestamp_field("received_at", required=True),
    _text_field("kind", required=True),
    _text_field("entity", required=True),
    Field("ngo_id", LongType()),
    Field("project_id", LongType()),
    Field("event_id", LongType()),
    Field("staff_id", LongType()),
    Field("donor_id", LongType()),
    Field("volunteer_id", LongType()),
    Field("donation_id", LongType()),
    Field("expense_id", LongType()),
    Field("ev_id", LongType()),
    _text_field("first_name"),
    _text_field("last_name"),
    _text_field("phone"),
    _text_field("email"),
    _text_field("skills"),
    _text_field("availability"),
    _timestamp_field("registration_date"),
    _timestamp_field("donation_date"),
    _decimal_field("amount", 15),
    _text_field("payment_method"),
    _text_field("status"),
    _text_field("donation_comment"),
    _timestamp_field("expense_date"),
    _text_field("category"),
    _text_field("description"),
    _text_field("participation_status"),
    _decimal_field("hours_volunteered", 9),
    Field("hours_omitted", BooleanType()),
)

# Raw lines of uploaded CSV files. `entity` is the file's target table.
UPLOAD_LINES = _table(
    "upload_lines",
    _id_field("line_id"),
    _text_field("file_name", required=True),
    _text_field("entity", required=True),
    Field("line_no", IntegerType(), required=True),
    _text_field("line_text", required=True),
)

ALL_TABLES = {
    **STORED_TABLES,
    FORM_REQUESTS.name: FORM_REQUESTS,
    UPLOAD_LINES.name: UPLOAD_LINES,
}
