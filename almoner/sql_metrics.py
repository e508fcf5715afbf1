"""Expose tables as Spark SQL views and per-id metrics as SQL functions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from almoner.functions.decimals import TOTAL_TYPE
from almoner.operators import finance, organizations, rollups, volunteering
from almoner.schema import STORED_TABLES
from almoner.sources.tables import Tables


class Metric(NamedTuple):
    """A SQL function that looks up a report column by id, with a default for missing ids."""

    report: DataFrame
    key: str
    column: str
    if_absent: str = "0"
    sql_type: str = TOTAL_TYPE


def build_keyed_metrics(tables: Tables) -> dict[str, Metric]:
    donation_totals_df = rollups.aggregate_donations(tables.donation, "project_id")
    utilization_df = finance.budget_utilization(tables)
    balances_df = finance.project_balance_report(tables)
    hours_df = rollups.hours_by_volunteer(tables.event_volunteers)
    status_df = volunteering.volunteer_status(tables)
    org_summary_df = organizations.organization_summary(tables)
    org_volunteering_df = rollups.volunteering_by_organization(tables)
    return {
        "project_donations": Metric(donation_totals_df, "project_id", "raised"),
        "budget_utilization": Metric(utilization_df, "project_id", "utilization_pct"),
        "project_balance": Metric(balances_df, "project_id", "balance", "NULL"),
        "volunteer_hours": Metric(hours_df, "volunteer_id", "total_hours"),
        "volunteer_status": Metric(
            status_df, "volunteer_id", "status", "'NOT FOUND'", "string"
        ),
        "ngo_total_raised": Metric(org_summary_df, "ngo_id", "total_raised", "NULL"),
        "ngo_volunteer_count": Metric(
            org_volunteering_df, "ngo_id", "volunteer_count", "0", "bigint"
        ),
    }


def register_sql(spark: SparkSession, tables: Tables) -> dict[str, Metric]:
    """Register each stored table as a temporary view and each metric as a function of an id.

    The functions are written in SQL, so Spark inlines them: a literal id is pushed down to the
    scans, and a column of ids becomes one join instead of a query per row.
    """
    for name in STORED_TABLES:
        if name in tables:
            tables[name].createOrReplaceTempView(name)
    metrics = build_keyed_metrics(tables)
    for name, metric in metrics.items():
        lookup_df = metric.report.select(metric.key, metric.column).toDF("key", "value")
        lookup_df.createOrReplaceTempView(f"{name}_by_id")
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {name}(id BIGINT) RETURNS {metric.sql_type}
            RETURN coalesce(
                (SELECT max(value) FROM {name}_by_id WHERE key = id), {metric.if_absent}
            )
            """)
    return metrics
