import datetime as dt

import pytest

from almoner.operators import organizations
from tests.support.records import make_amount_rows, values


@pytest.mark.parametrize(
    ("corrected", "expected"), [(False, (4, "3500.00")), (True, (2, "1500.00"))]
)
def test_standard_staff_report_counts_project_once_per_donation(
    build, corrected, expected
):
    projects = [{"budget": 1000}, {"budget": 500}]
    tables = build(
        ngo=[{}], staff=[{}], projects=projects, donation=make_amount_rows(1, 2, 3)
    )
    report_df = organizations.staff_performance(tables, corrected)
    assert values(report_df, "projects_managed", "total_budget_managed") == [expected]


@pytest.mark.parametrize(
    ("corrected", "expected"),
    [(False, ("1800.00", "600.00", "900.00")), (True, ("600.00", "200.00", "300.00"))],
)
def test_standard_efficiency_counts_donation_once_per_employee(
    build, corrected, expected
):
    tables = build(
        ngo=[{"founded_date": "2019-12-31"}],
        staff=[{}] * 3,
        projects=[{}] * 2,
        donation=make_amount_rows(200, 400),
    )
    report_df = organizations.organization_efficiency(
        tables, dt.date(2021, 1, 1), corrected
    )
    columns = (
        "years_active",
        "total_raised",
        "donations_per_staff",
        "donations_per_project",
    )
    assert values(report_df, *columns) == [(2, *expected)]


def test_null_salary_is_ignored_in_distribution_mean_and_zero_in_payroll_mean(build):
    tables = build(ngo=[{}], staff=[{"salary": 100}, {"salary": 200}, {"salary": None}])
    distribution_df = organizations.salary_distribution(tables)
    assert values(
        distribution_df, "avg_salary_in_ngo", "salary_percentile", by="staff_id"
    ) == [
        ("150.00", 0.0),
        ("150.00", 0.5),
        ("150.00", 1.0),
    ]
    payroll_df = organizations.staff_payroll(tables)
    assert values(payroll_df, "staff_id", "avg_salary", by="position") == [
        (3, "100.00"),
        (2, "100.00"),
        (1, "100.00"),
    ]


def test_payroll_includes_organization_without_staff(spark, build):
    payroll_df = organizations.staff_payroll(
        build(ngo=[{}, {}], staff=[{}]), spark.range(2, 3).toDF("ngo_id")
    )
    columns = ("ngo_id", "position", "staff_count", "total_payroll", "avg_salary")
    assert values(payroll_df, *columns) == [(2, 1, 0, "0.00", None)]
