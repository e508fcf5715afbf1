"""Test that processing a project in slices gives the same verdicts as one sequential scan."""

import random
from decimal import Decimal

import pytest

from almoner.operators import intake, spend_fold
from almoner.operators.audits import audit_business_rules
from almoner.operators.requests import INSERT_KINDS, extract_form_posts
from almoner.plans.intake import merge_expense_changes
from almoner.schema import EXPENSES
from tests.support.compare import assert_matches_sql
from tests.support.records import make_amount_rows, make_posts, values


@pytest.fixture(autouse=True)
def short_slices(monkeypatch):
    monkeypatch.setattr(spend_fold, "SLICE_LIMITS", (40, 40))


@pytest.fixture
def walked(monkeypatch):
    """Record the `seq` of every step passed to the Python scan, including repeats."""
    scanned_seqs, original_walk = [], spend_fold._walk

    def spy_walk(steps_df):
        scanned_seqs.extend(values(steps_df, "seq"))
        return original_walk(steps_df)

    monkeypatch.setattr(spend_fold, "_walk", spy_walk)
    return scanned_seqs


def assert_matches_sequential_reference(build, budget, expenses):
    """Check verdicts and running spend against a sequential scan, and return the verdicts.

    `expenses` holds (project_id, amount) pairs, where project_id is 1, 2 or None.
    """
    requests = [
        {"expense_id": key, "staff_id": 1, "project_id": project_id, "amount": amount}
        for key, (project_id, amount) in enumerate(expenses)
    ]
    tables = build(
        projects=[{"budget": budget}] * 2,
        staff=[{}],
        form_requests=make_posts("expenses", *requests),
    )

    spend, expected = {1: 0, 2: 0}, []
    for project_id, amount in expenses:
        if project_id is None:
            expected.append(("NO_PROJECT", None))
            continue
        within_cap = budget is None or spend[project_id] + amount <= 1.5 * budget
        spend[project_id] += amount * within_cap
        expected.append(
            ("ACCEPTED" if within_cap else "OVER_BUDGET", f"{spend[project_id]}.00")
        )

    verdicts_df = intake.judge_expenses(
        tables, extract_form_posts(tables.form_requests, EXPENSES, INSERT_KINDS)
    )
    assert values(verdicts_df, "verdict", "spend_after", by="seq") == expected
    return [verdict for verdict, _ in expected]


@pytest.mark.parametrize(
    ("budget", "lowest"),
    [(10**6, 1), (2000, 1), (2000, -30), (None, 1), (-10, -30)],
    ids=[
        "never full",
        "full for good",
        "refunds make room",
        "no budget",
        "over from the start",
    ],
)
def test_sliced_project_matches_sequential_scan(build, walked, budget, lowest):
    rng = random.Random(lowest)
    expenses = [
        (rng.choice([1, 1, 1, 2, None]), rng.randint(lowest, 99)) for _ in range(500)
    ]
    verdicts = assert_matches_sequential_reference(build, budget, expenses)
    assert bool(walked) == ("OVER_BUDGET" in verdicts)


def test_scans_only_undecided_steps_of_project_at_cap_without_repeats(
    build, walked, monkeypatch
):
    monkeypatch.setattr(spend_fold, "SLICE_LIMITS", (300, 300))
    rng = random.Random(1)
    signs = rng.choices([1, -1], weights=[99, 1], k=6000)
    expenses = [(1, sign * rng.randint(1, 999)) for sign in signs]
    expenses[::100] = [(2, 5)] * 60
    assert_matches_sequential_reference(build, 100_000, expenses)
    assert 300 < len(walked) == len(set(walked)) < len(expenses) / 5
    assert {expenses[seq - 1][0] for seq in walked} == {1}


def test_spend_in_cents_can_exceed_int64_range(build):
    max_amount = "9999999999999.99"
    request = {"expense_id": 0, "project_id": 1, "staff_id": 1, "amount": 1}
    tables = build(
        projects=[{"budget": 1}],
        staff=[{}],
        expenses=make_amount_rows(*[max_amount] * 10_000),
        form_requests=make_posts("expenses", request),
    )
    total = str(Decimal(max_amount) * 10_000)
    verdicts_df = intake.judge_expenses(
        tables, extract_form_posts(tables.form_requests, EXPENSES, INSERT_KINDS)
    )
    assert values(verdicts_df, "verdict", "spend_after") == [("OVER_BUDGET", total)]
    assert values(audit_business_rules(tables), "rule", "measure") == [
        ("PROJECT_OVER_CAP", total)
    ]


def test_updates_and_deletes_propagate_across_slices(spark, sample_dir):
    assert_matches_sql(
        merge_expense_changes(spark, sample_dir), merge_expense_changes, sample_dir
    )
