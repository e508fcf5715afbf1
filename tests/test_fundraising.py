from almoner.operators import fundraising
from tests.support.records import make_amount_rows, values


def make_donor_records(*totals):
    return {
        "donor": [{} for _ in totals],
        "donation": [
            {"donor_id": i, "amount": total} for i, total in enumerate(totals, 1)
        ],
    }


def test_average_donation_avoids_double_rounding(build):
    tables = build(
        ngo=[{}], projects=[{}], donation=make_amount_rows(100, None, *[0] * 20_000)
    )
    report_df = fundraising.top_organizations(tables)
    assert values(report_df, "total_donations", "avg_donation") == [(20_002, "0.00")]


def test_trend_skips_empty_months_and_resets_cumulative_total_each_year(build):
    amounts = {
        "2023-11-05": 100,
        "2023-12-31 23:59:59": 200,
        "2024-03-01": 600,
        None: 30,
    }
    tables = build(
        donation=[{"donation_date": day, "amount": a} for day, a in amounts.items()]
    )
    trend_df = fundraising.monthly_donation_trend(tables)
    columns = ("mo", "cumulative_yearly", "moving_avg_3mo", "growth_rate_pct")
    assert values(trend_df, *columns, by="mo") == [
        (None, "30.00", "276.67", "-95.00"),
        ("03", "600.00", "300.00", "200.00"),
        ("11", "100.00", "100.00", None),
        ("12", "300.00", "150.00", "100.00"),
    ]


def test_retention_category_changes_at_two_and_six_donations(build):
    donations = [
        {"donor_id": i} for i, count in enumerate((1, 2, 5, 6), 1) for _ in range(count)
    ]
    report_df = fundraising.donor_retention(build(donor=[{}] * 5, donation=donations))
    assert values(report_df, "donor_category", "donor_count", by="donor_category") == [
        ("LOYAL", 1),
        ("ONE-TIME", 1),
        ("REGULAR", 2),
    ]


def test_ties_share_running_total_in_pareto_but_not_in_top_donors(build):
    tables = build(**make_donor_records(50, 20, 20, 10))
    pareto_df = fundraising.donor_pareto(tables)
    assert values(pareto_df, "running_total", "pareto_segment", by="donor_id") == [
        ("50.00", "TOP 80%"),
        ("90.00", "LONG TAIL"),
        ("90.00", "LONG TAIL"),
        ("100.00", "LONG TAIL"),
    ]
    top_df = fundraising.top_donors(tables)
    assert values(top_df, "cumulative", by="position") == [
        "50.00",
        "70.00",
        "90.00",
        "100.00",
    ]


def test_null_total_sorts_first_and_propagates_only_in_top_donors(build):
    tables = build(**make_donor_records(50, None))
    top_df = fundraising.top_donors(tables)
    assert values(top_df, "donor_id", "cumulative", by="position") == [
        (2, None),
        (1, None),
    ]
    pareto_df = fundraising.donor_pareto(tables)
    assert values(pareto_df, "running_total", by="donor_id") == ["50.00", None]


def test_tier_lower_bounds_are_inclusive(build):
    tables = build(**make_donor_records("499999.99", 500_000, 1_000_000, 5_000_000))
    assert values(
        fundraising.donor_tiers(tables, n=None), "category", by="donor_id"
    ) == [
        "BRONZE",
        "SILVER",
        "GOLD",
        "PLATINUM",
    ]
    top_df = fundraising.donor_tiers(tables, n=2)
    assert values(top_df, "donor_id", "donors_processed", by="position") == [
        (4, 2),
        (3, 2),
    ]


def test_quarter_is_null_only_if_it_has_all_rows_of_year_and_amounts_are_null(build):
    tables = build(donation=[{"donation_date": "2023-02-01"}, {"amount": 7}])
    report_df = fundraising.seasonal_donations(tables)
    assert values(report_df, "q1", "q2", "annual_total", by="year") == [
        ("0.00", "0.00", "7.00"),
        (None, "0.00", None),
    ]
