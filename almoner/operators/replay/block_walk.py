"""Judging one block of consecutive requests on volunteers and participations, inside a task.

Blocks tell each other *facts*, named by a kind and a key `a`, `b`. The `state` of a ROW is its
event and volunteer, that of a VOLUNTEER their id, and either is empty after a delete. HOLDERS of
a pair and CHILDREN of a volunteer are counts of participations. Their `change` is derived from
the rows, so that it agrees with them even while some blocks are still mistaken.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle

# Tasks carry this module with them, so that executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW = "row"
VOLUNTEER = "volunteer"
HOLDERS = "holders"
CHILDREN = "children"
# Two more kinds of result: request `a` left the id `b`, and a block closed with the highest id
# `a` after `b` lasting registrations.
VERDICT, CLOSING = "verdict", "closing"

# The columns that a walk reads.
REQUEST_COLUMNS = (
    *("seq", "entity", "kind", "verdict", "ev_id", "event_id", "volunteer_id"),
    *("_volunteer_stored", "_stored_holders", "_stored_children"),
)
PRIOR_FACT_COLUMNS = ("fact", "a", "b", "state", "change")

RESULT_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "fact": pa.string(),
        "a": pa.int64(),
        "b": pa.int64(),
        "state": pa.list_(pa.int64()),
        "verdict": pa.string(),
    }
)


def replay_block(
    block: int, requests: pa.Table, told: pa.Table, floor: int | None
) -> pa.Table:
    """The block's verdicts and facts, given what earlier blocks `told`.

    `floor` is the highest id that exists when the block opens and that no request of it names.
    """
    in_order = requests.sort_by("seq")
    records = _BlockState(_iter_rows(told, PRIOR_FACT_COLUMNS), floor)
    results = [
        *map(records.apply, _iter_rows(in_order, REQUEST_COLUMNS)),
        *records.facts(),
    ]
    columns = [[result[n] for result in results] for n in range(len(RESULT_SCHEMA) - 1)]
    return pa.table([[block] * len(results), *columns], schema=RESULT_SCHEMA)


def _iter_rows(table: pa.Table, names: Sequence[str]) -> Iterator[tuple]:
    """The table's rows. Flat columns are converted in bulk, which is far faster than by value."""

    def values(column: pa.ChunkedArray) -> list:
        if pa.types.is_nested(column.type):
            return column.to_pylist()
        return column.to_pandas(integer_object_nulls=True).tolist()

    return zip(*(values(table[name]) for name in names), strict=True)


class _BlockState:
    """The rows and counts that one block's requests name. Results are rows of `RESULTS`."""

    def __init__(self, told: Iterator[tuple], floor: int | None):
        self.rows = {}
        self.volunteers = {}
        self.holders = {}
        self.children = {}
        for fact, a, b, state, change in told:
            if fact == ROW:
                self.rows[a] = tuple(state)
            elif fact == VOLUNTEER:
                self.volunteers[a] = bool(state)
            elif fact == HOLDERS:
                self.holders[a, b] = change
            else:
                self.children[a] = change
        self.floor, self.negated_ids = floor, sorted(
            -key for key, row in self.rows.items() if row
        )
        self.written_rows = set()
        self.written_volunteers = set()
        self.registered = set()

    def apply(self, request: tuple) -> tuple:
        seq, entity, kind, screened, key, event, person, stored, holders, children = (
            request
        )
        exists = self.volunteers.get(person, stored)
        if entity == VOLUNTEER:
            return (
                VERDICT,
                seq,
                key,
                None,
                self._change_volunteer(kind, person, exists, children),
            )

        pair = event, person
        taken = (
            kind in ("INSERT", "REGISTER") and holders + self.holders.get(pair, 0) > 0
        )
        held = "ALREADY_REGISTERED" if taken else None
        orphan = "NO_PARENT" if kind != "DELETE" and not exists else None
        if kind == "REGISTER":
            fault = held or screened or orphan
        else:
            fault = (
                orphan or _check_key_existence(kind, bool(self.rows.get(key))) or held
            )
        if not fault:
            if kind == "REGISTER":
                key = (self._highest_id() or 0) + 1
                self.registered.add(key)
            self._write_row(key, () if kind == "DELETE" else pair)
        return VERDICT, seq, key, None, fault

    def facts(self) -> Iterator[tuple]:
        for key in self.written_rows:
            yield ROW, key, 0, self.rows[key], None
        for person in self.written_volunteers:
            yield VOLUNTEER, person, 0, (
                (person,) if self.volunteers[person] else ()
            ), None
        lasting = sum(bool(self.rows[key]) for key in self.registered)
        yield CLOSING, self._highest_id(), lasting, None, None

    def _change_volunteer(
        self, kind: str, person: int, exists: bool, children: int
    ) -> str | None:
        if kind == "DELETE" and children + self.children.get(person, 0) > 0:
            return "HAS_PARTICIPATIONS"
        fault = _check_key_existence(kind, exists)
        if not fault and kind != "UPDATE":
            self.volunteers[person] = kind == "INSERT"
            self.written_volunteers.add(person)
        return fault

    def _write_row(self, key: int, pair: tuple[int, ...]) -> None:
        for row, change in ((self.rows.get(key), -1), (pair, 1)):
            if row:
                self.holders[row] = self.holders.get(row, 0) + change
                self.children[row[1]] = self.children.get(row[1], 0) + change
        self.rows[key] = pair
        self.written_rows.add(key)
        heapq.heappush(self.negated_ids, -key)

    def _highest_id(self) -> int | None:
        while self.negated_ids and not self.rows[-self.negated_ids[0]]:
            heapq.heappop(self.negated_ids)
        known = [-key for key in self.negated_ids[:1]]
        return max(known if self.floor is None else [*known, self.floor], default=None)


def _check_key_existence(kind: str, present: bool) -> str | None:
    if kind == "INSERT":
        return "DUPLICATE_KEY" if present else None
    return None if present else "NOT_FOUND"
