"""Generate a small edge-case dataset. All names, contact details and malformed lines are synthetic.

IDs are drawn from narrow ranges, so requests frequently target the same keys. Each entity has one
hot key holding a third of the referencing rows. The data also includes orphaned foreign keys,
nulls in every optional column, and boundary values.
"""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql.types import DecimalType, LongType, TimestampNTZType

from almoner.schema import STORED_TABLES

TABLE_SIZES = {
    "ngo": 8,
    "staff": 90,
    "volunteer": 120,
    "donor": 150,
    "projects": 25,
    "donation": 500,
    "project_events": 30,
    "event_tasks": 120,
    "event_volunteers": 300,
    "expenses": 80,
}

NAMES = [
    "Elmer",
    "elena",
    "MARA",
    "Émile",
    "Мария",
    " Ann ",
    'Jo "Day"',
    "Care, Inc",
    "a\\b",
    "😀",
]
CATEGORY_VALUES = {
    "skills": [
        "First Aid",
        "first aid",
        "Teaching, First Aid",
        "IT",
        "IT ",
        "Ｚ",
        "😀",
        "",
    ],
    "availability": ["Weekends", "WEEKDAYS", "Evenings"],
    "donor_type": ["Individual", "individual", "Corporate"],
    "payment_method": ["Card", "Card", "card", "Cash", "😀", "Ｚ"],
    "participation_status": ["PRESENT", "PRESENT", "ABSENT", "ASSIGNED", "present"],
    "status": [
        "RECEIVED",
        "RECEIVED",
        "COMPLETED",
        "completed",
        "IN PROGRESS",
        "PENDING",
    ],
    "category": ["Supplies", "Supplies", "supplies ", "Food", " "],
}
AMOUNTS = ["0", "0.01", "-0.01", "-40", "10", "10", "33.33", "50", "100", "250.55"]
LARGE_AMOUNTS = ["499999.99", "500000", "1000000", "5000000", "9999999999999.99"]
HOURS = ["0", "-3", "0.01", "2", "2", "9.99", "10", "49.99", "100"]
TIMESTAMPS = [
    "0001-01-01",
    "1582-10-10",
    "2022-07-01",
    "2024-06-30 23:59:59.999999",
    "9999-12-31",
]

BAD_FIELDS = [
    "",
    '""',
    " ",
    " 7",
    "007",
    '"3"',
    "-0",
    "+1",
    "1e3",
    "1.",
    ".5",
    "12.345",
    "9999.995",
    "9999.994",
    "1" * 18,
    "1" * 19,
    "9" * 45,
    "0." + "4" + "9" * 45,
    "٣",
    "x" * 1001,
    "😀" * 20,
    "2023-02-29",
    "2024-02-29",
    "0000-01-01",
    "2024-01-01 24:00:00",
    "2024-01-01T10:00:00",
    'a"b',
    '"a"b',
    '"open',
    '"a,""b"""',
    "a,b",
]


class _RecordGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.ids = {
            name: range(-2, size + size // 3) for name, size in TABLE_SIZES.items()
        }

    def chance(self, probability):
        return self.random.random() < probability

    def pick(self, choices):
        return self.random.choice(choices)

    def some_id(self, table_name):
        return 1 if self.chance(1 / 3) else self.pick(self.ids[table_name])

    def value(self, field):
        if field.dtype == LongType():
            return self.some_id(field.parent)
        if not field.required and self.chance(0.12):
            return None
        if field.dtype == TimestampNTZType():
            if self.chance(0.1):
                return dt.datetime.fromisoformat(self.pick(TIMESTAMPS))
            return dt.datetime(2020, 1, 1) + dt.timedelta(
                days=self.random.randrange(0, 1826, 20)
            )
        if isinstance(field.dtype, DecimalType):
            return Decimal(self.number(field.name))
        if field.name == "email":
            return self.pick([" P{}@x.test", "p{}@x.test ", "n/a"]).format(
                self.pick(range(70))
            )
        if field.name == "phone":
            return self.pick(["+999 00{:02}", "(999)00-{:02}", "000"]).format(
                self.pick(range(70))
            )
        return self.pick(CATEGORY_VALUES.get(field.name, NAMES))

    def number(self, column):
        if column == "hours_volunteered":
            return self.pick(HOURS)
        if column == "budget":
            return self.pick(["0", "0.01", "-10", "66.67", "200", "1000", "2000"])
        return self.pick(AMOUNTS)

    def row(self, table, key):
        row = {table.key: key} | {
            field.name: self.value(field) for field in table.fields[1:]
        }
        if table.name == "donation" and self.chance(0.05):
            row["amount"] = Decimal(self.pick(LARGE_AMOUNTS))
        if table.name == "projects" and key == 1:
            row["budget"] = Decimal(1500)
        return row

    def stored(self, table):
        other_keys = [key for key in self.ids[table.name] if key != 1]
        return [
            self.row(table, key)
            for key in [1, *self.random.sample(other_keys, TABLE_SIZES[table.name])]
        ]

    def post(self):
        table = STORED_TABLES[
            self.pick(["volunteer", "donation", "expenses", "event_volunteers"])
        ]
        kind = self.pick(["INSERT", "INSERT", "INSERT", "UPDATE", "DELETE"])
        key = (
            self.some_id(table.name)
            if self.chance(0.5)
            else self.random.randrange(1000, 1150)
        )
        row = {table.key: key} if kind == "DELETE" else self.row(table, key)
        field = table.field(self.pick(list(row)))
        if self.chance(0.05):
            row[field.name] = None
        elif field.max_length and self.chance(0.3):
            row[field.name] = "😀" * self.pick(
                [0, field.max_length, field.max_length + 1]
            )
        elif field.name == "hours_volunteered":
            row[field.name] = Decimal(self.pick(["9999.99", "10000", "-10000"]))
        return {"kind": kind, "entity": table.name} | row

    def call(self):
        event_id, volunteer_id = (
            None if self.chance(0.05) else self.some_id(table_name)
            for table_name in ("project_events", "volunteer")
        )
        if self.chance(0.6):
            return {
                "kind": "REGISTER",
                "entity": "event_volunteers",
                "event_id": event_id,
                "volunteer_id": volunteer_id,
                "hours_volunteered": self.pick([None, Decimal(2), Decimal(10000)]),
                "hours_omitted": self.pick([None, True, False]),
            }
        if self.chance(0.4):
            return {
                "kind": "CLOSE_TASKS",
                "entity": "project_events",
                "event_id": event_id,
            }
        table = STORED_TABLES[self.pick(["ngo", "projects", "volunteer"])]
        return {
            "kind": "LOOKUP",
            "entity": table.name,
            table.key: self.some_id(table.name),
        }

    def requests(self, count):
        rows = [
            {
                "seq": seq,
                "received_at": dt.datetime(2025, 1, 1) + dt.timedelta(hours=index),
            }
            | (self.post() if self.chance(0.85) else self.call())
            for index, seq in enumerate(
                sorted(self.random.sample(range(-999, 10**12), count))
            )
        ]
        rows += self.random.choices(rows, k=count // 10)
        self.random.shuffle(rows)
        return rows

    def line(self, table):
        key = self.pick(self.ids[table.name]) if self.chance(0.8) else 1
        fields = [csv_field(value) for value in self.row(table, key).values()]
        if self.chance(0.3):
            fields[self.random.randrange(len(fields))] = self.pick(BAD_FIELDS)
        if self.chance(0.03):
            fields = self.pick([[], fields[:-1], table.columns])
        return ",".join(fields)

    def upload(self):
        lines = [
            {
                "file_name": "notes.csv",
                "entity": "notes",
                "line_no": 2,
                "line_text": "1,a",
            }
        ]
        for table in reversed(STORED_TABLES.values()):
            csv_lines = [self.line(table) for _ in range(2 * TABLE_SIZES[table.name])]
            lines += [
                {"file_name": f"{table.name}.csv", "entity": table.name}
                | {"line_no": line_no, "line_text": text}
                for line_no, text in enumerate([",".join(table.columns), *csv_lines], 1)
            ]
        return lines


def csv_field(value):
    if isinstance(value, dt.datetime):
        return value.isoformat(" ", "seconds")
    text = "" if value is None else str(value)
    return '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text


def generate_edge_case_records(seed, requests=1500):
    generator = _RecordGenerator(seed)
    records = {name: generator.stored(table) for name, table in STORED_TABLES.items()}
    return records | {
        "form_requests": generator.requests(requests),
        "upload_lines": generator.upload(),
    }
