from unittest import mock

from pyspark.sql import functions as F

from almoner import session
from almoner.operators import volunteering
from tests.support.records import values


def test_skill_without_hours_has_ranks_and_null_percentages(build):
    ranking = volunteering.volunteer_skill_ranking(
        build(volunteer=[{"skills": "IT"}] * 2)
    )
    assert values(ranking, "rank_in_skill", "pct_of_skill_total") == [
        (1, None),
        (1, None),
    ]


def test_engagement_score_weights_events_hours_and_attendance(build):
    tables = build(
        volunteer=[{}],
        event_volunteers=[
            {
                "event_id": 1,
                "hours_volunteered": "4.01",
                "participation_status": "PRESENT",
            },
            {"event_id": 2},
        ],
    )
    assert values(volunteering.volunteer_engagement(tables), "engagement_score") == [
        "2.81"
    ]


def test_status_thresholds_are_inclusive_lower_bounds(spark, build):
    hours = ("9.99", 10, 50, 100)
    shifts = [
        {"volunteer_id": i, "hours_volunteered": h} for i, h in enumerate(hours, 1)
    ]
    tables = build(volunteer=[{}] * 4, event_volunteers=shifts)
    report = volunteering.volunteer_status(tables, spark.range(5).toDF("volunteer_id"))
    statuses = values(report, "status", by="volunteer_id")
    assert statuses == ["NOT FOUND", "BEGINNER", "ACTIVE", "EXPERIENCED", "EXPERT"]


def test_skill_quartiles_assign_extra_rows_to_first_buckets(build):
    tables = build(
        projects=[{}, {}],
        project_events=[{"project_id": 1}, {"project_id": 2}],
        volunteer=[{"skills": skill} for skill in "abcdef"],
        event_volunteers=[
            {"event_id": event_id, "volunteer_id": volunteer_id}
            for event_id, volunteer_count in ((1, 6), (2, 3))
            for volunteer_id in range(1, volunteer_count + 1)
        ],
    )
    skill_mix = volunteering.project_skill_mix(tables)
    assert values(skill_mix, "skill_quartile", by=["project_id", "skills"]) == [
        1,
        1,
        2,
        2,
        3,
        4,
        1,
        2,
        3,
    ]


def test_history_includes_unknown_volunteers_and_those_without_matching_events(
    spark, build
):
    tables = build(
        volunteer=[{}, {}],
        project_events=[{}, {"event_date": "2024-05-06 10:00:00"}],
        event_volunteers=[
            {"event_id": 1},
            {"event_id": 2},
            {"event_id": 99, "volunteer_id": 2, "hours_volunteered": 60},
            {"event_id": 1, "volunteer_id": 3},
        ],
    )
    history = volunteering.volunteer_history(
        tables, spark.range(1, 4).toDF("volunteer_id")
    )
    columns = ("volunteer_id", "position", "found", "ev_id", "event_date", "status")
    assert values(history, *columns, by=["volunteer_id", "position"]) == [
        (1, 1, True, 2, "2024-05-06", "BEGINNER"),
        (1, 2, True, 1, None, "BEGINNER"),
        (2, 1, True, None, None, "EXPERIENCED"),
        (3, 1, False, None, None, None),
    ]


def test_history_distributes_requested_ids_across_partitions(spark, build, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 250, raising=False)
    tables = build(volunteer=[{}] * 2000, project_events=[{}], event_volunteers=[{}])
    with mock.patch.object(
        volunteering, "scan_rows", wraps=volunteering.scan_rows
    ) as scan_spy:
        history = volunteering.volunteer_history(
            tables, spark.range(2100).toDF("volunteer_id")
        )
    partition_counts = (
        scan_spy.call_args.args[0].groupBy(F.spark_partition_id()).count()
    )
    assert max(values(partition_counts, "count")) <= 500 and history.count() == 2100


def test_roster_filters_by_event_and_sorts_null_hours_first(spark, build):
    shifts = [{"hours_volunteered": hours} for hours in (1, None, 5, 5)]
    tables = build(volunteer=[{}], event_volunteers=[*shifts, {"event_id": 2}])
    roster = volunteering.event_roster(tables, spark.range(1, 2).toDF("event_id"))
    assert values(roster, "ev_id", by="position") == [2, 3, 4, 1]
