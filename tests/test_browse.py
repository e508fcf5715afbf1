import datetime as dt

import pytest

from almoner.functions.ordering import desc
from almoner.operators import browse
from almoner.plans import browsing
from tests.support.records import values


@pytest.fixture
def tables(build):
    # All names are fictional test data.
    return build(
        volunteer=[
            {"first_name": "Elke", "last_name": "Zorn", "skills": "First Aid"},
            {"first_name": "Émile", "last_name": "Abel", "skills": "100% IT"},
            {"first_name": "Bo", "last_name": "Lind", "availability": "Weekends"},
        ],
        donor=[{"name": "Anna"}, {"name": "Bert"}],
        projects=[{"name": "River Care"}, {"name": "Shelter"}],
        donation=[
            {"donor_id": 1, "amount": 5, "status": "RECEIVED"},
            {"donor_id": 2, "amount": 9, "status": "received", "project_id": 2},
            {"donor_id": 2, "amount": None},
        ],
        expenses=[
            {"expense_date": ts}
            for ts in (
                "2023-12-31 23:59:59",
                "2024-01-01",
                "2024-01-31 23:59:59",
                "2024-02-01",
            )
        ],
        project_events=[{"name": "Open Day"}, {"name": "Night Shift"}],
        event_volunteers=[{"event_id": 1}, {"event_id": 2, "volunteer_id": 2}],
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [2, 3, 1]),
        ({"name": "KE z"}, [1]),
        ({"name": "éMI"}, [2]),
        ({"name": "emi"}, []),
        ({"skills": "%"}, [2]),
        ({"skills": "aid", "availability": "week"}, []),
        ({"search": "END"}, [3]),
        ({"search": {"last_name": "l", "first_name": "b"}}, [3]),
        ({"order_by": [desc("volunteer_id")], "limit": 2}, [3, 2]),
    ],
)
def test_volunteer_filters(tables, options, expected):
    df = browse.browse_volunteers(tables, **options)
    assert values(df, "position", "volunteer_id", by="position") == list(
        enumerate(expected, 1)
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"donor": 2}, [2, 3]),
        ({"donor": "BER", "project": "river"}, [3]),
        ({"status": "RECEIVED"}, [1]),
        ({"order_by": [desc("amount")]}, [3, 2, 1]),
    ],
)
def test_donation_filters(tables, options, expected):
    df = browse.browse_donations(tables, **options)
    assert values(df, "donation_id", by="position") == expected


def test_date_range_is_inclusive(tables):
    january = {"date_from": dt.date(2024, 1, 1), "date_to": dt.date(2024, 1, 31)}
    df = browse.browse_expenses(tables, **january)
    assert values(df, "expense_id", "approved_by", by="position") == [
        (2, None),
        (3, None),
    ]


def test_filters_participations_by_event_name(tables):
    df = browse.browse_participations(tables, event="night")
    assert values(df, "volunteer_name") == ["Émile Abel"]


@pytest.mark.parametrize("longest_page", [100, 2])
def test_options_refine_saved_search(spark, sample_dir, monkeypatch, longest_page):
    monkeypatch.setattr(browse, "MAX_ROWS_IN_ONE_TASK", longest_page)
    page_df = browsing.browse_donations(spark, sample_dir, limit=3).orderBy("position")
    full_df = browsing.browse_donations(spark, sample_dir).orderBy("position")
    assert page_df.collect() == full_df.take(3)


def test_none_clears_saved_filter(spark, sample_dir):
    df = browsing.browse_donations(spark, sample_dir, payment_method=None)
    assert set(values(df, "status")) == {"RECEIVED"}
    assert set(values(df, "payment_method")) > {"Card"}
