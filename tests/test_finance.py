import pytest

from almoner.operators import finance
from tests.support.records import make_amount_rows, values


@pytest.mark.parametrize(
    ("corrected", "health", "risk"),
    [
        (False, ("150.00", "80.00", "70.00", "15.00"), ("53.33", "HEALTHY")),
        (True, ("250.00", "160.00", "90.00", "25.00"), ("64.00", "WATCH")),
    ],
)
def test_equal_amounts_are_deduplicated_unless_corrected(
    build, corrected, health, risk
):
    tables = build(
        projects=[{"budget": 1000}],
        donation=make_amount_rows(100, 100, 50),
        expenses=make_amount_rows(80, 80),
    )
    health_df = finance.project_financial_health(tables, corrected)
    columns = ("total_donated", "total_expenses", "net_balance", "funding_pct")
    assert values(health_df, *columns) == [health]
    risk_df = finance.project_risk(tables, corrected)
    assert values(risk_df, "expense_ratio_pct", "risk_level") == [risk]


def test_risk_level_uses_unrounded_ratio(build):
    cases = [
        (100, 60, "HEALTHY"),
        (100, 80, "WATCH"),
        (100, 100, "AT RISK"),
        (10**12, "1000000000000.01", "CRITICAL"),
        (-100, 500, "HEALTHY"),
        (-100, -90, "AT RISK"),
    ]
    tables = build(
        projects=[{} for _ in cases],
        donation=[
            {"project_id": i, "amount": case[0]} for i, case in enumerate(cases, 1)
        ],
        expenses=[
            {"project_id": i, "amount": case[1]} for i, case in enumerate(cases, 1)
        ],
    )
    levels = values(finance.project_risk(tables), "risk_level", by="project_id")
    assert levels == [case[2] for case in cases]


def test_spending_without_income_is_critical_only_when_corrected(build):
    tables = build(projects=[{}], expenses=make_amount_rows(10))
    assert values(finance.project_risk(tables), "risk_level") == ["HEALTHY"]
    assert values(finance.project_risk(tables, corrected=True), "risk_level") == [
        "CRITICAL"
    ]


def test_null_category_counts_toward_total_but_has_no_row(build):
    tables = build(
        expenses=[*make_amount_rows(60, category="Food"), *make_amount_rows(40)]
    )
    report_df = finance.expense_breakdown(tables)
    assert values(report_df, "category", "pct_of_total") == [("Food", "60.00")]


def test_zero_budget_can_be_exceeded_but_null_budget_cannot(build):
    tables = build(
        projects=[{"budget": 0}, {"budget": None}, {"budget": 5}],
        expenses=[{"project_id": i, "amount": 5} for i in (1, 2, 3)],
    )
    report_df = finance.over_budget_projects(tables)
    assert values(report_df, "project_id", "deficit", "over_budget_count") == [
        (1, "5.00", 1)
    ]


def test_null_monthly_total_makes_current_and_next_change_null(build):
    spend = {"2023-11-05": 100, "2023-12-05": None, "2024-03-05": 600, "2024-04-05": 50}
    tables = build(
        expenses=[{"expense_date": day, "amount": a} for day, a in spend.items()]
    )
    changes = values(finance.monthly_expense_change(tables), "change", by="month")
    assert changes == ["100.00", None, None, "-550.00"]


def test_statements_return_rows_for_unknown_ids(spark, build):
    tables = build(projects=[{"budget": 200}, {}], expenses=make_amount_rows(50))
    ids_df = spark.createDataFrame([(1,), (1,), (-1,), (None,)], "project_id long")

    def collect_report(report_fn, *columns):
        return values(report_fn(tables, ids_df), *columns, by="project_id")

    assert collect_report(finance.budget_utilization, "utilization_pct") == [
        "0.00",
        "25.00",
    ]
    assert collect_report(finance.project_statement, "found", "status") == [
        (False, None),
        (True, "DEFICIT"),
    ]
    assert collect_report(finance.project_balance_report, "balance", "status") == [
        (None, None),
        ("-50.00", "NEGATIVE BALANCE"),
    ]
