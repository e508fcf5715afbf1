"""Tests that physical query plans are suitable for large, skewed tables."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from almoner import read_tables
from almoner.catalog import JOBS
from almoner.operators import browse, intake, joins, replay
from almoner.operators.requests import CHANGE_KINDS, extract_form_posts
from almoner.plans import browsing, lookups, publishing, reports
from almoner.schema import DONATION, EVENT_VOLUNTEERS, EXPENSES, VOLUNTEER
from almoner.sql_metrics import register_sql
from tests.support.compare import assert_matches_sql
from tests.support.settings import session_settings

# These jobs only sort small inputs: one row per month, year, organization or file block, or top-N rows.
GLOBAL_WINDOW_ALLOWLIST = {
    "monthly_donation_trend",
    "monthly_expense_change",
    "volunteer_cohorts",
    "organization_impact",
    "load_and_report",
    "publish_reports",
    "export_csv_tables",
    "top_donors",
    "top_donor_tiers",
}

# These jobs have interdependent verdicts, which are evaluated sequentially in Python.
PYTHON_UDF_ALLOWLIST = {
    "intake_expenses",
    "merge_expense_changes",
    "intake_and_refresh_risk",
    "stream_expense_cap",
    "replay_all_requests",
    "answer_lookups",
}

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        capsys.readouterr()
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_of(spark, sample_dir, monkeypatch):
    """Run a job and return the plans of its result and of every DataFrame it writes or collects."""
    plans = []

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    df_class = type(spark.range(0))
    original_write = df_class.write.fget
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(record_plan(df)))
    )
    monkeypatch.setattr(
        df_class, "collect", lambda df: original_collect(record_plan(df))
    )

    def run(job):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            record_plan(job(spark, sample_dir))
        return plans

    return run


@pytest.mark.parametrize("name", JOBS)
def test_no_cross_join_python_udf_or_unbounded_global_window(plans_of, name):
    plans = "".join(plans_of(JOBS[name]))
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plans)
    assert name in PYTHON_UDF_ALLOWLIST or not re.search(
        "EvalPython|InPandas|InArrow", plans
    )
    if name not in GLOBAL_WINDOW_ALLOWLIST:
        global_sort_keys = re.findall(
            r"windowspecdefinition\((\w+)(?:#\w+ (?:ASC|DESC)|\()", plans
        )
        assert set(global_sort_keys) <= {"_slice"}


def test_event_roster_numbering_is_partitioned_by_event_and_slice(
    spark, sample_dir, plan_of
):
    plan = plan_of(lookups.event_roster(spark, sample_dir))
    assert re.search(r"hashpartitioning\(event_id#\w+, _slice#", plan)


@pytest.mark.parametrize("job", [lookups.event_roster, lookups.volunteer_history])
def test_listings_are_numbered_before_names_are_joined(plans_of, job):
    *numbering_plans, result_plan = plans_of(job)
    assert "name" not in "".join(numbering_plans) and "first_name" in result_plan


def test_lookups_scan_stored_participations_once_to_resolve_organizations(plans_of):
    def lookup_job(spark, data_dir):
        tables = read_tables(spark, data_dir)
        validated_dfs = {
            t: extract_form_posts(tables.form_requests, t, CHANGE_KINDS).withColumn(
                "verdict", F.lit("ACCEPTED")
            )
            for t in (DONATION, EXPENSES, VOLUNTEER, EVENT_VOLUNTEERS)
        }
        return replay.answer_lookups(tables, validated_dfs)

    scans = re.findall(
        r"/event_volunteers.parquet\].*ReadSchema: (.*)", "".join(plans_of(lookup_job))
    )
    assert scans.count("struct<event_id:bigint,volunteer_id:bigint>") == 1


def test_published_reports_reuse_shared_aggregates(plans_of):
    plans = "".join(plans_of(publishing.publish_reports))
    assert (
        plans.count("/donation.parquet]") <= 5
        and plans.count("/event_volunteers.parquet]") <= 3
    )


def test_read_tables_does_not_set_partition_size_configs(spark, sample_dir):
    size_keys = [key for key in LARGE_TABLE_CONF if key.endswith("InBytes")]
    session = spark.newSession()
    for key in size_keys:
        session.conf.unset(key)
    read_tables(session, sample_dir)
    assert [session.conf.get(key, None) for key in size_keys] == [None, None]


def test_top_n_avoids_global_sort(spark, sample_dir, plan_of):
    plan = plan_of(reports.volunteer_engagement(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_unused_columns_are_pruned(spark, sample_dir, plan_of):
    plan = plan_of(reports.monthly_donation_trend(spark, sample_dir))
    assert (
        "ReadSchema: struct<donation_date:timestamp_ntz,amount:decimal(15,2)>" in plan
    )


def test_filters_and_literal_ids_are_pushed_down(spark, sample_dir, plan_of):
    tables = read_tables(spark, sample_dir)
    plan = plan_of(
        browse.browse_donations(tables, donor=7, status="RECEIVED", limit=10)
    )
    assert "EqualTo(status,RECEIVED)" in plan and "EqualTo(donor_id,7)" in plan
    register_sql(spark, tables)
    assert "EqualTo(project_id,3)" in plan_of(spark.sql("SELECT project_balance(3)"))
    plan = plan_of(lookups.project_statement(spark, sample_dir, ids=[3]))
    assert plan.count("EqualTo(project_id,3)") == 3


def test_small_batch_filters_stored_table_before_shuffle(spark, sample_dir, plan_of):
    tables = read_tables(spark, sample_dir)
    counts_df = intake.count_stored_matches(
        tables.event_volunteers, tables.form_requests, intake.PARTICIPATION_KEYS, "rows"
    )
    plan = plan_of(counts_df)
    assert plan.index("partial_count") < plan.index("LeftSemi")


def test_date_filter_prunes_ledger_year_partitions(
    spark, sample_dir, tmp_path, plan_of
):
    publishing.write_yearly_ledgers(spark, sample_dir, str(tmp_path))
    tables = read_tables(spark, [sample_dir, tmp_path])
    expenses_df = browse.browse_expenses(
        tables, date_from=dt.date(2023, 5, 1), limit=10
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*ledger_year#\d+ >= 2023", plan_of(expenses_df)
    )
    job = browsing.browse_expenses
    assert_matches_sql(job(spark, [sample_dir, tmp_path]), job, sample_dir)


@pytest.mark.parametrize(
    "join",
    [
        lambda df, summary_df: joins.join_summary(df, summary_df, ["key"]),
        lambda df, summary_df: joins.join_null_safe(df, summary_df, ["key"]),
        lambda df, summary_df: joins.restrict_to(df, summary_df, ["key"]),
    ],
    ids=["join_summary", "join_null_safe", "restrict_to"],
)
def test_skewed_key_is_split_when_joined_to_own_aggregate(spark, plan_of, join):
    skewed_df = spark.range(200_000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 997).alias("key"),
        F.xxhash64("id"),
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        joined_df = join(skewed_df, skewed_df.groupBy("key").count())
        assert joined_df.toArrow().num_rows == 200_000
        assert "skew=true" in plan_of(joined_df)
