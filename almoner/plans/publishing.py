"""Jobs that export the stored data for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.decimals import as_total
from almoner.operators.joins import union_all
from almoner.operators.loading import parse_data_lines
from almoner.plans import reports
from almoner.plans.reading_order import sort_report
from almoner.schema import STORED_TABLES, Table
from almoner.session import concurrent_map, run_concurrently
from almoner.sources.outputs import open_output
from almoner.sources.scratch import scratch_scope
from almoner.sources.tables import DataDir, SharedTables, read_tables
from almoner.sources.uploads import read_csv_files, has_line_break, write_csv_files

STANDARD_REPORTS = {
    report.__name__: report
    for report in (
        reports.top_organizations,
        reports.volunteer_skill_ranking,
        reports.monthly_donation_trend,
        reports.project_financial_health,
        reports.donor_retention,
        reports.event_coverage,
        reports.staff_performance,
        reports.expense_breakdown,
        reports.project_skill_mix,
        reports.organization_efficiency,
        reports.payment_preferences,
        reports.project_risk,
        reports.volunteer_cohorts,
        reports.donor_pareto,
        reports.task_completion,
        reports.salary_distribution,
        reports.seasonal_donations,
        reports.volunteer_engagement,
        reports.unfunded_projects,
        reports.organization_impact,
    )
}

# Maps each ledger table to the date column that determines its year partition.
LEDGER_DATE_COLUMNS = {"donation": "donation_date", "expenses": "expense_date"}


def publish_reports(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    only: str | None = None,
) -> DataFrame:
    """Publish the twenty standard reports, or `only` one, each sorted and in its own directory.

    Aggregates shared by several reports are computed once. A restart writes only missing reports.
    Returns the row count of each report.
    """
    if only is not None and only not in STANDARD_REPORTS:
        raise ValueError(f"{only!r} is not one of: {', '.join(STANDARD_REPORTS)}")
    output = open_output(
        spark, "publish_reports", data_dir, output_dir, reads=STORED_TABLES
    )

    with scratch_scope(spark):
        tables = SharedTables(read_tables(spark, data_dir))

        def publish_report(name: str) -> DataFrame:
            published = output.resume(
                name, lambda: sort_report(name, STANDARD_REPORTS[name](spark, tables))
            )
            return published.agg(
                F.lit(name).alias("report"), F.count("*").alias("row_count")
            )

        return union_all(
            concurrent_map(spark, publish_report, [only] if only else STANDARD_REPORTS)
        )


def write_yearly_ledgers(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write donations and expenses partitioned by year, and return control totals of the output.

    Each task writes its rows directly to the year partitions, so the write needs no shuffle and
    a skewed year keeps the parallelism of the source table.
    """
    tables = read_tables(spark, data_dir)
    output = open_output(
        spark, "write_yearly_ledgers", data_dir, output_dir, reads=LEDGER_DATE_COLUMNS
    )

    def write_ledger(ledger: str) -> DataFrame:
        date_column = LEDGER_DATE_COLUMNS[ledger]
        df = tables[ledger].withColumn("ledger_year", F.year(date_column))
        return output.publish(ledger, df, partition_by=["ledger_year"]).select(
            F.lit(ledger).alias("ledger"),
            "ledger_year",
            "amount",
            F.col(date_column).alias("at"),
        )

    return (
        union_all(concurrent_map(spark, write_ledger, LEDGER_DATE_COLUMNS))
        .groupBy("ledger", "ledger_year")
        .agg(
            F.count("*").alias("row_count"),
            as_total(F.sum("amount")).alias("total_amount"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
        )
    )


def export_csv_tables(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Export the ten tables as CSV files that another installation can load.

    The files are published together as `csv`. Rows containing a line break cannot be exported, so
    they go to `quarantine` as a struct column named after their table. For each non-empty table,
    returns the counts of source rows, well-formed lines read back, and rejected rows.
    """
    tables = read_tables(spark, data_dir)
    output = open_output(
        spark, "export_csv_tables", data_dir, output_dir, reads=STORED_TABLES
    )
    table_specs = STORED_TABLES.values()

    def write_tables(csv_dir: str) -> None:
        concurrent_map(
            spark, lambda t: write_csv_files(tables[t.name], t, csv_dir), table_specs
        )

    def with_table_name(table: Table) -> DataFrame:
        return tables[table.name].withColumn("table_name", F.lit(table.name))

    rejected = union_all(
        with_table_name(t)
        .where(has_line_break(t))
        .select("table_name", F.struct(*t.columns).alias(t.name))
        for t in table_specs
    )
    quarantine, csv_dir = run_concurrently(
        spark,
        lambda: output.publish("quarantine", rejected),
        lambda: output.publish_with("csv", write_tables),
    )
    lines = parse_data_lines(read_csv_files(spark, csv_dir))
    rows_by_metric = {
        "source_rows": union_all(
            with_table_name(table).select("table_name") for table in table_specs
        ),
        "exported_rows": lines.where("fields is not null").selectExpr(
            "entity AS table_name"
        ),
        "refused_rows": quarantine,
    }
    return (
        union_all(
            df.select("table_name", F.lit(1).alias(name))
            for name, df in rows_by_metric.items()
        )
        .groupBy("table_name")
        .agg(*(F.count(name).alias(name) for name in rows_by_metric))
    )
