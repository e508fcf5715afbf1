"""Jobs that look up statements and listings by id.

Each job returns results for the given `ids`. If omitted, statements cover every id in the stored
table or the request feed, so unknown ids are reported too, and listings are unfiltered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.decimals import TOTAL_TYPE
from almoner.operators import finance, organizations, volunteering
from almoner.operators.joins import union_all
from almoner.schema import (
    FORM_REQUESTS,
    NGO,
    PROJECT_EVENTS,
    PROJECTS,
    VOLUNTEER,
    Table,
)
from almoner.sources.tables import DataDir, Tables, create_local_dataframe, read_tables
from almoner.sql_metrics import register_sql

Ids = Sequence[int] | None
Operator = Callable[[Tables, DataFrame], DataFrame]


def _collect_referenced_ids(tables: Tables, table: Table) -> DataFrame:
    ids = tables[table.name].select(table.key)
    if FORM_REQUESTS.name in tables:
        ids = ids.union(tables.form_requests.select(table.key))
    return ids


def _run_lookup(
    spark: SparkSession, data_dir: DataDir, operator: Operator, table: Table, ids: Ids
) -> DataFrame:
    tables = read_tables(spark, data_dir)
    if ids is None:
        return operator(tables, _collect_referenced_ids(tables, table))

    def read_filtered(name: str) -> DataFrame:
        """Filter on literal ids, which, unlike a join, is pushed down to the Parquet scan."""
        df = tables[name]
        return df.where(F.col(table.key).isin(*ids)) if table.key in df.columns else df

    return operator(
        Tables(read_filtered),
        create_local_dataframe(spark, zip(ids), f"{table.key} long"),
    )


def budget_utilization(
    spark: SparkSession, data_dir: DataDir, ids: Ids = None
) -> DataFrame:
    """Return funds raised and the share of budget spent, per project id."""
    return _run_lookup(spark, data_dir, finance.budget_utilization, PROJECTS, ids)


def project_statement(
    spark: SparkSession, data_dir: DataDir, ids: Ids = None
) -> DataFrame:
    """Return the full financial statement, per project id."""
    return _run_lookup(spark, data_dir, finance.project_statement, PROJECTS, ids)


def project_balance_report(
    spark: SparkSession, data_dir: DataDir, ids: Ids = None
) -> DataFrame:
    """Return the balance and its sign, per project id."""
    return _run_lookup(spark, data_dir, finance.project_balance_report, PROJECTS, ids)


def volunteer_status(
    spark: SparkSession, data_dir: DataDir, ids: Ids = None
) -> DataFrame:
    """Return total hours and experience level, per volunteer id."""
    return _run_lookup(spark, data_dir, volunteering.volunteer_status, VOLUNTEER, ids)


def volunteer_history(
    spark: SparkSession, data_dir: DataDir, ids: Ids = None
) -> DataFrame:
    """List participations in date order with the experience level, per volunteer id."""
    return _run_lookup(spark, data_dir, volunteering.volunteer_history, VOLUNTEER, ids)


def organization_summary(
    spark: SparkSession, data_dir: DataDir, ids: Ids = None
) -> DataFrame:
    """Return funds raised and the distinct volunteer count, per organization id."""
    return _run_lookup(spark, data_dir, organizations.organization_summary, NGO, ids)


def event_roster(spark: SparkSession, data_dir: DataDir, ids: Ids = None) -> DataFrame:
    """List each event's volunteers, ranked by hours in descending order."""
    if ids is None:
        return volunteering.event_roster(read_tables(spark, data_dir))
    return _run_lookup(spark, data_dir, volunteering.event_roster, PROJECT_EVENTS, ids)


def staff_payroll(spark: SparkSession, data_dir: DataDir, ids: Ids = None) -> DataFrame:
    """List each organization's employees by salary, with headcount, payroll and mean salary."""
    if ids is None:
        return organizations.staff_payroll(read_tables(spark, data_dir))
    return _run_lookup(spark, data_dir, organizations.staff_payroll, NGO, ids)


def sql_keyed_metrics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Register the per-id metrics as SQL functions, and evaluate each for every id."""
    tables = read_tables(spark, data_dir)
    metrics = register_sql(spark, tables)
    columns = ("metric", "id", "number_value", "text_value")

    def evaluate_metrics(table: Table) -> DataFrame:
        metric_exprs = [
            (
                f"('{name}', id, CAST(NULL AS {TOTAL_TYPE}), {name}(id))"
                if metric.sql_type == "string"
                else f"('{name}', id, CAST({name}(id) AS {TOTAL_TYPE}), CAST(NULL AS STRING))"
            )
            for name, metric in metrics.items()
            if metric.key == table.key
        ]
        ids = _collect_referenced_ids(tables, table).dropna().distinct().toDF("id")
        results = spark.sql(
            f"SELECT array({', '.join(metric_exprs)}) AS answers FROM {{ids}}", ids=ids
        )
        return results.select(F.inline("answers")).toDF(*columns)

    return union_all(map(evaluate_metrics, (PROJECTS, VOLUNTEER, NGO)))
