"""Tests that bulk replay of the mixed request feed matches applying the requests sequentially."""

import random
from unittest import mock

import pytest

from almoner import read_tables
from almoner.operators import spend_fold
from almoner.operators.replay import expenses, volunteering
from almoner.plans.intake import register_volunteers
from almoner.plans.replay import answer_lookups, replay_all_requests
from tests.support.awkward import generate_edge_case_records
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.records import (
    make_posts,
    read_data_folder,
    values,
    write_data_folder,
)
from tests.support.row_by_row import SequentialReference


def assert_replay_matches_reference(spark, data_dir, output_dir):
    journal_df = replay_all_requests(spark, data_dir, str(output_dir))
    expected = SequentialReference(read_data_folder(data_dir))
    assert_same_rows(
        collect_rows(journal_df.select("seq", "verdict", "rows_changed")),
        expected.journal,
    )
    output_tables = read_tables(spark, output_dir)
    for name in (
        "volunteer",
        "donation",
        "expenses",
        "event_volunteers",
        "event_tasks",
    ):
        assert_same_rows(collect_rows(output_tables[name]), expected.rows(name))
    if expected.answers:
        answers_df = answer_lookups(spark, data_dir, str(output_dir))
        assert_same_rows(collect_rows(answers_df), expected.answers)


def spy_on(module, name):
    return mock.patch.object(module, name, wraps=getattr(module, name))


def test_sample_feed(spark, sample_dir, tmp_path):
    assert_replay_matches_reference(spark, sample_dir, tmp_path)


def test_feed_with_conflicting_requests(spark, awkward_dir, tmp_path):
    assert_replay_matches_reference(spark, awkward_dir, tmp_path)


def test_feed_split_into_blocks_and_slices(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(volunteering, "BLOCK_LIMITS", (40, 40))
    monkeypatch.setattr(spend_fold, "SLICE_LIMITS", (25, 25))
    data_dir = write_data_folder(
        tmp_path / "data", **generate_edge_case_records(seed=2, requests=900)
    )
    assert_replay_matches_reference(spark, data_dir, tmp_path / "out")


def test_requests_see_changes_to_other_tables(spark, tmp_path):
    volunteer = {"volunteer_id": 5, "first_name": "A", "last_name": "B"}
    participation = {"ev_id": 9, "event_id": 1, "volunteer_id": 5}
    steps = [
        (make_posts("event_volunteers", participation), "NO_PARENT"),
        (make_posts("volunteer", volunteer), "ACCEPTED"),
        (make_posts("event_volunteers", participation), "ACCEPTED"),
        (
            make_posts(
                "event_volunteers", participation | {"ev_id": None}, kind="REGISTER"
            ),
            "ALREADY_REGISTERED",
        ),
        (
            make_posts("volunteer", {"volunteer_id": 5}, kind="DELETE"),
            "HAS_PARTICIPATIONS",
        ),
        (make_posts("event_volunteers", {"ev_id": 9}, kind="DELETE"), "ACCEPTED"),
        (make_posts("volunteer", {"volunteer_id": 5}, kind="DELETE"), "ACCEPTED"),
        (
            make_posts(
                "event_volunteers", participation | {"ev_id": None}, kind="REGISTER"
            ),
            "NO_PARENT",
        ),
    ]
    feed = [request for (request,), _ in steps]
    data_dir = write_data_folder(tmp_path, project_events=[{}], form_requests=feed)
    journal_df = replay_all_requests(spark, data_dir)
    assert values(journal_df, "verdict", by="seq") == [verdict for _, verdict in steps]


def test_registration_is_assigned_current_max_id_plus_one(spark, tmp_path):
    steps = [
        ("REGISTER", 8, "ACCEPTED"),
        ("INSERT", 8, "DUPLICATE_KEY"),
        ("INSERT", 50, "ACCEPTED"),
        ("INSERT", 20, "ACCEPTED"),
        ("DELETE", 50, "ACCEPTED"),
        ("REGISTER", 21, "ACCEPTED"),
        ("UPDATE", 21, "ACCEPTED"),
        *(("DELETE", key, "ACCEPTED") for key in (7, 8, 20, 21)),
        ("REGISTER", 4, "ACCEPTED"),
        *(("DELETE", key, "ACCEPTED") for key in (3, 4)),
        ("REGISTER", 1, "ACCEPTED"),
    ]
    feed = [
        {"kind": kind, "ev_id": None if kind == "REGISTER" else key}
        | {"entity": "event_volunteers", "event_id": 1, "volunteer_id": volunteer_id}
        for volunteer_id, (kind, key, _) in enumerate(steps, 2)
    ]
    data_dir = write_data_folder(
        tmp_path,
        volunteer=[{}] * 20,
        project_events=[{}],
        event_volunteers=[{"ev_id": 3}, {"ev_id": 7}],
        form_requests=feed,
    )
    journal_df = replay_all_requests(spark, data_dir)
    assert values(journal_df, "kind", "row_key", "verdict", by="seq") == steps


def test_feed_that_repeatedly_deletes_and_reuses_max_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(volunteering, "BLOCK_LIMITS", (20, 20))
    rng = random.Random(3)
    kinds = rng.choices(
        ["REGISTER", "INSERT", "UPDATE", "DELETE"], weights=(1, 1, 1, 7), k=120
    )
    feed = [
        {"kind": kind, "entity": "event_volunteers"}
        | ({} if kind == "REGISTER" else {"ev_id": rng.randint(-1, 7)})
        | (
            {}
            if kind == "DELETE"
            else {"event_id": 1, "volunteer_id": rng.randint(1, 6)}
        )
        for kind in kinds
    ]
    tables = {
        "volunteer": [{}] * 5,
        "project_events": [{}],
        "event_volunteers": [{}, {}],
    }
    data_dir = write_data_folder(tmp_path / "data", form_requests=feed, **tables)
    assert_replay_matches_reference(spark, data_dir, tmp_path / "out")


@pytest.mark.parametrize(
    ("cancels", "block", "passes"), [(True, 10_000, 1), (True, 21, 3), (False, 21, 3)]
)
def test_long_registration_chains_converge_in_few_passes(
    spark, tmp_path, monkeypatch, cancels, block, passes
):
    monkeypatch.setattr(volunteering, "BLOCK_LIMITS", (block, block))
    feed = []
    for i in range(1, 201):
        registration = {"event_id": 1, "volunteer_id": 1 if cancels else i}
        feed += make_posts("event_volunteers", registration, kind="REGISTER")
        feed += make_posts("event_volunteers", {"ev_id": 8}, kind="DELETE") * cancels
    stored_rows = [{"ev_id": 7, "event_id": 2}]
    tables = {
        "volunteer": [{}] * 200,
        "project_events": [{}],
        "event_volunteers": stored_rows,
    }
    data_dir = write_data_folder(tmp_path / "data", form_requests=feed, **tables)
    with spy_on(volunteering, "_walk_blocks") as walk_blocks_spy:
        assert_replay_matches_reference(spark, data_dir, tmp_path / "out")
    assert walk_blocks_spy.call_count <= passes


def test_retries_of_rejected_expense_converge_in_few_passes(spark, tmp_path):
    expense = {"expense_id": 1, "project_id": 1, "staff_id": 1}
    feed = make_posts(
        "expenses", *(expense | {"amount": amount} for amount in range(300, 100, -1))
    )
    tables = {"projects": [{"budget": 100}], "staff": [{}]}
    data_dir = write_data_folder(tmp_path / "data", form_requests=feed, **tables)
    with spy_on(expenses, "track_spend") as track_spend_spy:
        assert_replay_matches_reference(spark, data_dir, tmp_path / "out")
    assert track_spend_spy.call_count <= 3


def test_blocks_only_look_up_state_that_earlier_blocks_can_change(
    spark, tmp_path, monkeypatch
):
    state_lookups = []
    original_questions = volunteering._questions

    def record_lookups(tables, requests):
        lookups_df = original_questions(tables, requests)
        state_lookups.extend(values(lookups_df.where("asked"), "fact", "a", "b"))
        return lookups_df

    monkeypatch.setattr(volunteering, "BLOCK_LIMITS", (21, 21))
    monkeypatch.setattr(volunteering, "_questions", record_lookups)
    registrations = [
        {"event_id": 1, "volunteer_id": volunteer_id}
        for volunteer_id in (*range(1, 61), 2)
    ]
    feed = make_posts("event_volunteers", *registrations, kind="REGISTER")
    data_dir = write_data_folder(
        tmp_path, volunteer=[{}] * 60, project_events=[{}], form_requests=feed
    )
    verdicts = values(replay_all_requests(spark, data_dir), "verdict", by="seq")
    assert verdicts == ["ACCEPTED"] * 60 + ["ALREADY_REGISTERED"]
    assert state_lookups == [("holders", 1, 2)]


def test_only_projects_affected_by_mispredicted_verdict_are_revalidated(
    spark, tmp_path, monkeypatch
):
    request_counts = []
    original_track_spend = expenses.track_spend

    def track_spend_spy(requests, limits, **kwargs):
        request_counts.append(requests.count())
        return original_track_spend(requests, limits, **kwargs)

    def make_expense_posts(expense_id, project_id, amount, kind="INSERT"):
        row = {
            "expense_id": expense_id,
            "project_id": project_id,
            "staff_id": 1,
            "amount": amount,
        }
        return make_posts("expenses", row, kind=kind)

    monkeypatch.setattr(expenses, "track_spend", track_spend_spy)
    feed = (
        make_expense_posts(1, 1, 200)
        + make_expense_posts(1, 2, 140, "UPDATE")
        + make_expense_posts(2, 2, 100)
    )
    feed += [
        request for key in range(3, 43) for request in make_expense_posts(key, 3, 10)
    ]
    tables = {"projects": [{"budget": 100}] * 3, "staff": [{}]}
    data_dir = write_data_folder(tmp_path / "data", form_requests=feed, **tables)
    assert_replay_matches_reference(spark, data_dir, tmp_path / "out")
    assert request_counts == [43, 3]


def test_replayed_registrations_match_bulk_job(spark, tmp_path):
    registrations = [
        {"event_id": event_id, "volunteer_id": volunteer_id, "hours_volunteered": hours}
        for event_id, volunteer_id in (
            (1, 1),
            (1, 2),
            (9, 9),
            (1, 3),
            (None, 1),
            (1, None),
        )
        for hours in (20_000, 2, 20_000)
    ]
    data_dir = write_data_folder(
        tmp_path,
        volunteer=[{}, {}],
        project_events=[{}],
        event_volunteers=[
            {"ev_id": -5},
            {"ev_id": -6, "event_id": 9, "volunteer_id": 9},
        ],
        form_requests=make_posts("event_volunteers", *registrations, kind="REGISTER"),
    )
    outcome_by_verdict = {
        "ACCEPTED": "REGISTERED",
        "ALREADY_REGISTERED": "ALREADY_REGISTERED",
    }
    journal = values(
        replay_all_requests(spark, data_dir), "verdict", "row_key", by="seq"
    )
    bulk_results = values(
        register_volunteers(spark, data_dir), "outcome", "ev_id", by="seq"
    )
    assert [
        (outcome_by_verdict.get(verdict, "FAILED"), key) for verdict, key in journal
    ] == bulk_results
    assert bulk_results[0] == ("ALREADY_REGISTERED", None) and bulk_results[4] == (
        "REGISTERED",
        -4,
    )
