from almoner.sql_metrics import register_sql
from tests.support.records import make_amount_rows, values


def test_metrics_accept_literal_and_column_arguments(spark, build):
    tables = build(
        ngo=[{}, {}],
        projects=[{"budget": 300}],
        donation=make_amount_rows(70, 70),
        expenses=make_amount_rows(200),
        volunteer=[{}],
        project_events=[{}],
        event_volunteers=[{"hours_volunteered": 30}] * 2,
    )
    register_sql(spark, tables)
    expected_by_metric = {
        "project_donations": ("140.00", "0.00"),
        "budget_utilization": ("66.67", "0.00"),
        "project_balance": ("-60.00", None),
        "volunteer_hours": ("60.00", "0.00"),
        "volunteer_status": ("EXPERIENCED", "NOT FOUND"),
        "ngo_total_raised": ("140.00", None),
        "ngo_volunteer_count": (1, 0),
    }
    for name, expected in expected_by_metric.items():
        result_df = spark.sql(f"SELECT {name}(1) AS known, {name}(-1) AS unknown")
        assert values(result_df, "known", "unknown") == [expected], name

    per_ngo_df = spark.sql("SELECT ngo_id, ngo_total_raised(ngo_id) AS raised FROM ngo")
    assert values(per_ngo_df, "raised", by="ngo_id") == ["140.00", "0.00"]
