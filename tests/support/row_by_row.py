"""Sequential, in-memory reference implementation of the request rules, to verify batch jobs."""

from collections import Counter
from decimal import Decimal

from almoner.schema import STORED_TABLES


class SequentialReference:
    def __init__(self, records):
        self.tables = {
            name: {row[table.key]: dict(row) for row in records[name]}
            for name, table in STORED_TABLES.items()
        }
        self.spend = Counter()
        self.pairs = Counter()
        self.children = Counter()
        for name, rows in self.tables.items():
            for row in rows.values():
                self._tally(name, row, 1)
        requests = {row["seq"]: row for row in records["form_requests"]}
        self.answers = []
        self.journal = [(seq, *self._apply(requests[seq])) for seq in sorted(requests)]

    def rows(self, table_name):
        return [tuple(row.values()) for row in self.tables[table_name].values()]

    def _tally(self, table_name, row, sign):
        if table_name == "expenses":
            self.spend[row["project_id"]] += sign * (row["amount"] or 0)
        if table_name == "event_volunteers":
            self.pairs[row["event_id"], row["volunteer_id"]] += sign
            self.children[row["volunteer_id"]] += sign

    def _apply(self, request):
        """Apply one request and return its verdict and the number of affected rows."""
        kind = request["kind"]
        table = STORED_TABLES[request["entity"]]
        if kind == "LOOKUP":
            self.answers.append(
                (request["seq"], table.name, *self._answer(table, request))
            )
            return "NO_CHANGE", 0
        if kind == "CLOSE_TASKS":
            return "ACCEPTED", self._close_tasks(request["event_id"])

        row = {
            name: None if request[name] == "" else request[name]
            for name in table.columns
        }
        if kind == "REGISTER":
            if self.pairs[row["event_id"], row["volunteer_id"]]:
                return "ALREADY_REGISTERED", 0
            max_id = max(self.tables["event_volunteers"], default=0)
            row |= {"ev_id": max_id + 1, "participation_status": "ASSIGNED"}
            if request["hours_omitted"]:
                row["hours_volunteered"] = 0
        if error := self._fault("INSERT" if kind == "REGISTER" else kind, table, row):
            return error, 0

        if kind == "INSERT":
            self._complete(table.name, row, request["received_at"])
        if old_row := self.tables[table.name].pop(row[table.key], None):
            self._tally(table.name, old_row, -1)
        if kind != "DELETE":
            self.tables[table.name][row[table.key]] = row
            self._tally(table.name, row, 1)
        return "ACCEPTED", 1

    def _answer(self, table, request):
        def sum_by_ids(name, column, key, ids):
            return sum(
                row[column] or 0
                for row in self.tables[name].values()
                if row[key] in ids
            )

        def filter_by_ids(name, key, ids):
            return {
                row_id: row
                for row_id, row in self.tables[name].items()
                if row[key] in ids
            }

        key = (
            request[table.key]
            if table.name in ("ngo", "projects", "volunteer")
            else None
        )
        found = key in self.tables[table.name]
        raised = volunteer_count = balance = hours = level = None
        if table.name == "ngo":
            projects = filter_by_ids("projects", "ngo_id", {key})
            events = filter_by_ids("project_events", "project_id", projects)
            participations = filter_by_ids(
                "event_volunteers", "event_id", events
            ).values()
            volunteer_count = len({row["volunteer_id"] for row in participations})
            raised = (
                sum_by_ids("donation", "amount", "project_id", projects)
                if found
                else None
            )
        if table.name == "projects" and found:
            balance = (
                sum_by_ids("donation", "amount", "project_id", {key}) - self.spend[key]
            )
        if table.name == "volunteer":
            hours = sum_by_ids(
                "event_volunteers", "hours_volunteered", "volunteer_id", {key}
            )
            rank = sum(hours >= threshold for threshold in (10, 50, 100))
            level = (
                ["BEGINNER", "ACTIVE", "EXPERIENCED", "EXPERT"][rank]
                if found
                else "NOT FOUND"
            )
        return key, found, raised, volunteer_count, balance, hours, level

    def _close_tasks(self, event_id):
        closed_count = 0
        for task in self.tables["event_tasks"].values():
            if task["event_id"] == event_id and task["status"] not in (
                None,
                "COMPLETED",
            ):
                task["status"] = "COMPLETED"
                closed_count += 1
        return closed_count

    @staticmethod
    def _complete(table_name, row, received_at):
        if table_name == "volunteer":
            row["registration_date"] = row["registration_date"] or received_at
        if table_name == "donation":
            row["donation_date"] = row["donation_date"] or received_at
            is_major = (row["amount"] or 0) >= 1_000_000
            row["status"] = row["status"] or ("MAJOR" if is_major else "RECEIVED")

    def _fault(self, kind, table, row):
        key = row[table.key]
        if kind != "DELETE" and (error := self._row_fault(table, row)):
            return error
        if key is None:
            return "MISSING"
        if kind == "DELETE" and table.name == "volunteer" and self.children[key]:
            return "HAS_PARTICIPATIONS"
        if kind != "INSERT":
            return None if key in self.tables[table.name] else "NOT_FOUND"
        if key in self.tables[table.name]:
            return "DUPLICATE_KEY"
        if (
            table.name == "event_volunteers"
            and self.pairs[row["event_id"], row["volunteer_id"]]
        ):
            return "ALREADY_REGISTERED"
        if table.name == "expenses" and row["amount"] is not None:
            budget = self.tables["projects"][row["project_id"]]["budget"]
            spend = self.spend[row["project_id"]] + row["amount"]
            if budget is not None and spend > budget * Decimal("1.5"):
                return "OVER_BUDGET"
        return None

    def _row_fault(self, table, row):
        if (
            table.name == "donation"
            and row["amount"] is not None
            and row["amount"] <= 0
        ):
            return "NOT_POSITIVE"
        if (
            table.name == "expenses"
            and row["project_id"] not in self.tables["projects"]
        ):
            return "NO_PROJECT"
        if any(field.required and row[field.name] is None for field in table.fields):
            return "MISSING"
        too_long = any(
            f.max_length and len(row[f.name] or "") > f.max_length for f in table.fields
        )
        if too_long or abs(row.get("hours_volunteered") or 0) >= 10_000:
            return "TOO_LARGE"
        if any(
            row[field.name] not in self.tables[field.parent]
            for field in table.foreign_keys
        ):
            return "NO_PARENT"
        return None
