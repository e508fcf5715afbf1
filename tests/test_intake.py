"""Test the rules for inserts, calls, updates and deletes against hand-computed results."""

from decimal import Decimal

from almoner.operators import changes, intake
from almoner.operators.requests import (
    CHANGE_KINDS,
    extract_closing_calls,
    extract_form_posts,
    extract_registration_calls,
)
from almoner.schema import DONATION, EVENT_VOLUNTEERS, EXPENSES, VOLUNTEER
from tests.support.records import (
    DEFAULT_RECEIVED_AT,
    make_amount_rows,
    make_posts,
    values,
)


def get_change_batch(tables, table):
    return extract_form_posts(tables.form_requests, table, CHANGE_KINDS)


def make_expense_posts(*amounts):
    rows = make_amount_rows(*amounts, project_id=1, staff_id=1)
    return make_posts(
        "expenses", *(row | {"expense_id": key} for key, row in enumerate(rows, 100))
    )


def test_donations_are_validated_and_filled_with_defaults(build):
    rows = make_amount_rows(
        -1, 0, None, "999999.99", 1_000_000, donor_id=1, project_id=1, status=""
    )
    requests = make_posts(
        "donation", *(row | {"donation_id": key} for key, row in enumerate(rows))
    )
    tables = build(donor=[{}], projects=[{}], form_requests=requests)
    verdicts_df = intake.judge_donations(tables, get_change_batch(tables, DONATION))
    assert values(
        verdicts_df, "verdict", "error_code", "status", "donation_date", by="seq"
    ) == [
        ("NOT_POSITIVE", -20001, "RECEIVED", DEFAULT_RECEIVED_AT),
        ("NOT_POSITIVE", -20001, "RECEIVED", DEFAULT_RECEIVED_AT),
        ("ACCEPTED", None, "RECEIVED", DEFAULT_RECEIVED_AT),
        ("ACCEPTED", None, "RECEIVED", DEFAULT_RECEIVED_AT),
        ("ACCEPTED", None, "MAJOR", DEFAULT_RECEIVED_AT),
    ]


def test_invalid_row_does_not_reserve_primary_key(build):
    base_row = {"volunteer_id": 7, "last_name": "B"}
    names = ("", "😀" * 51, "😀" * 50, "A")
    tables = build(
        form_requests=make_posts(
            "volunteer", *(base_row | {"first_name": n} for n in names)
        )
    )
    verdicts_df = intake.judge_volunteers(tables, get_change_batch(tables, VOLUNTEER))
    verdicts = values(verdicts_df, "verdict", by="seq")
    assert verdicts == ["MISSING", "TOO_LARGE", "ACCEPTED", "DUPLICATE_KEY"]


def test_rejected_expense_does_not_consume_budget(build):
    requests = make_expense_posts(100, 80, 40, 10, "0.01", None, -5, 5)
    tables = build(projects=[{"budget": 100}], staff=[{}], form_requests=requests)
    verdicts_df = intake.judge_expenses(tables, get_change_batch(tables, EXPENSES))
    assert values(verdicts_df, "error_code", "spend_after", by="seq") == [
        (None, "100.00"),
        (-20002, "100.00"),
        (None, "140.00"),
        (None, "150.00"),
        (-20002, "150.00"),
        (None, "150.00"),
        (None, "145.00"),
        (None, "150.00"),
    ]


def test_budget_cap_is_not_rounded_up_and_is_configurable(build):
    tables = build(
        projects=[{"budget": "0.01"}],
        staff=[{}],
        form_requests=make_expense_posts("0.02"),
    )
    requests = get_change_batch(tables, EXPENSES)
    assert values(intake.judge_expenses(tables, requests), "verdict") == ["OVER_BUDGET"]
    assert values(intake.judge_expenses(tables, requests, Decimal(2)), "verdict") == [
        "ACCEPTED"
    ]


def test_registrations_get_consecutive_ids(build):
    calls = [
        {"volunteer_id": 2, "hours_volunteered": 10_000},
        {"volunteer_id": 2, "hours_omitted": True},
        {"volunteer_id": 2, "hours_volunteered": 10_000},
        {"volunteer_id": 1},
        {"volunteer_id": 3},
    ]
    requests = make_posts(
        "event_volunteers", *(call | {"event_id": 1} for call in calls), kind="REGISTER"
    )
    tables = build(
        volunteer=[{}] * 3,
        project_events=[{}],
        event_volunteers=[{"ev_id": 7}],
        form_requests=requests,
    )
    outcomes_df = intake.validate_registrations(
        tables, extract_registration_calls(tables.form_requests)
    )
    assert values(outcomes_df, "outcome", "ev_id", "hours_volunteered", by="seq") == [
        ("FAILED", None, None),
        ("REGISTERED", 8, "0.00"),
        ("ALREADY_REGISTERED", None, None),
        ("ALREADY_REGISTERED", None, None),
        ("REGISTERED", 9, None),
    ]


def test_close_tasks_skips_null_status_and_is_idempotent(build):
    statuses = ("PENDING", "completed", "COMPLETED", None)
    tables = build(
        event_tasks=[
            *({"status": s} for s in statuses),
            {"event_id": 2, "status": "PENDING"},
        ],
        form_requests=make_posts(
            "project_events", *[{"event_id": 1}] * 2, {}, kind="CLOSE_TASKS"
        ),
    )
    calls = extract_closing_calls(tables.form_requests)
    tasks_df = intake.close_tasks(tables, calls)
    assert values(tasks_df, "status", by="task_id") == [
        *["COMPLETED"] * 3,
        None,
        "PENDING",
    ]
    assert values(
        intake.count_closed_tasks(tables, calls), "tasks_closed", by="seq"
    ) == [2, 0, 0]
    rerun_df = intake.count_closed_tasks(tables.replace(event_tasks=tasks_df), calls)
    assert values(rerun_df, "tasks_closed") == [0, 0, 0]


def test_deleted_donation_id_can_be_reused_and_update_skips_defaults(build):
    donation = {"donation_id": 1, "donor_id": 1, "project_id": 1}
    kinds = ("INSERT", "DELETE", "UPDATE", "INSERT", "UPDATE")
    requests = make_posts("donation", *(donation | {"kind": kind} for kind in kinds))
    tables = build(
        donor=[{}], projects=[{}], donation=make_amount_rows(5), form_requests=requests
    )
    verdicts_df = changes.judge_donation_changes(
        tables, get_change_batch(tables, DONATION)
    )
    verdicts = values(verdicts_df, "verdict", by="seq")
    assert verdicts == [
        "DUPLICATE_KEY",
        "ACCEPTED",
        "NOT_FOUND",
        "ACCEPTED",
        "ACCEPTED",
    ]
    merged_df = changes.apply_changes(tables, DONATION, verdicts_df)
    assert values(merged_df, "status", "donation_date", "last_seq") == [(None, None, 5)]


def test_update_can_exceed_cap_and_delete_frees_budget(build):
    first_insert, second_insert = make_expense_posts(10, 10)
    update = {"expense_id": 1, "project_id": 1, "staff_id": 1, "amount": 140}
    requests = [
        *make_posts("expenses", update, kind="UPDATE"),
        first_insert,
        *make_posts("expenses", {"expense_id": 1}, {"expense_id": 2}, kind="DELETE"),
        second_insert,
    ]
    tables = build(
        projects=[{"budget": 100}],
        staff=[{}],
        expenses=make_amount_rows(1, 50),
        form_requests=requests,
    )
    verdicts_df = changes.judge_expense_changes(
        tables, get_change_batch(tables, EXPENSES)
    )
    verdicts = values(verdicts_df, "verdict", by="seq")
    assert verdicts == [
        "ACCEPTED",
        "OVER_BUDGET",
        "REPEATED_CHANGE",
        "ACCEPTED",
        "ACCEPTED",
    ]


def test_delete_frees_event_volunteer_pair_and_update_skips_uniqueness_check(build):
    pair = {"event_id": 1, "volunteer_id": 1}
    steps = [
        ({"ev_id": 10, **pair}, "ALREADY_REGISTERED"),
        ({"ev_id": 1, "kind": "DELETE"}, "ACCEPTED"),
        ({"ev_id": 11, **pair}, "ACCEPTED"),
        ({"ev_id": 12, **pair}, "ALREADY_REGISTERED"),
        ({"ev_id": 2, "kind": "UPDATE", **pair}, "ACCEPTED"),
    ]
    tables = build(
        volunteer=[{}, {}],
        project_events=[{}],
        event_volunteers=[pair, {"volunteer_id": 2}],
        form_requests=make_posts(
            "event_volunteers", *(request for request, _ in steps)
        ),
    )
    verdicts_df = changes.judge_participation_changes(
        tables, get_change_batch(tables, EVENT_VOLUNTEERS)
    )
    assert values(verdicts_df, "verdict", by="seq") == [verdict for _, verdict in steps]
