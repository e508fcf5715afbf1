"""Compute point-in-time results for the lookups in the mixed feed.

Stored rows and accepted requests become deltas keyed by organization, project or volunteer. A
lookup is an empty delta whose result is the running total for its key. Like other running totals,
these are split across tasks, so a hot key doesn't end up in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.decimals import as_total, coalesce_zero
from almoner.functions.grades import experience_level
from almoner.functions.ordering import SortKey, asc
from almoner.operators.intake import PARTICIPATION_KEYS
from almoner.operators.joins import join_hashed, join_summary, restrict_to, union_all
from almoner.operators.requests import ArrivalWindow
from almoner.operators.rollups import participations_by_organization
from almoner.operators.rules import is_accepted, is_kind
from almoner.operators.windows import max_preceding, scan_rows, sum_preceding
from almoner.schema import (
    DONATION,
    EVENT_VOLUNTEERS,
    EXPENSES,
    NGO,
    PROJECTS,
    VOLUNTEER,
    Table,
)
from almoner.session import concurrent_map, run_concurrently, estimate_task_count
from almoner.sources.scratch import materialize
from almoner.sources.tables import Tables

# The columns of each table that affect lookup results.
_TRACKED_COLUMNS = {
    DONATION: ("project_id", "amount"),
    EXPENSES: ("project_id", "amount"),
    VOLUNTEER: ("volunteer_id",),
    EVENT_VOLUNTEERS: (*PARTICIPATION_KEYS, "hours_volunteered"),
}
_LOOKUP_KEY = ["entity", "lookup_id"]
_NGO_VOLUNTEER_KEY = ["ngo_id", "volunteer_id"]
_TOTAL_COLUMNS = ["exists", "quantity", "people"]


def answer_lookups(tables: Tables, validated: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per lookup, given the `validated` requests on the four editable tables.

    An organization has `total_raised` and a distinct `volunteer_count`, a project has `balance`,
    and a volunteer has `total_hours` and `volunteer_status`. Monetary amounts are null if the id
    is not `found`.
    """
    spark = tables.form_requests.sparkSession
    entity = F.col("entity")
    ids = (
        F.when(entity == table.name, F.col(table.key))
        for table in (NGO, PROJECTS, VOLUNTEER)
    )
    lookups = tables.form_requests.withColumn("lookup_id", F.coalesce(*ids))
    lookups = materialize(
        lookups.where(is_kind("LOOKUP")).select("seq", *_LOOKUP_KEY).distinct()
    )

    def build_table_deltas() -> dict[Table, DataFrame]:
        row_deltas = concurrent_map(
            spark,
            lambda t: _build_row_deltas(tables, t, validated[t]),
            _TRACKED_COLUMNS,
        )
        return dict(zip(_TRACKED_COLUMNS, row_deltas, strict=True))

    deltas = _build_lookup_deltas(
        tables,
        lookups,
        *run_concurrently(
            spark, build_table_deltas, lambda: _count_stored_participations(tables)
        ),
    )
    net_deltas = deltas.groupBy(*_LOOKUP_KEY, "seq").agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )
    running_totals = scan_rows(
        union_all([net_deltas, lookups.withColumn("asks", F.lit(True))]),
        _LOOKUP_KEY,
        [SortKey("seq", descending=False, nulls_first=True)],
        **{name: sum_preceding(F.col(name)) for name in _TOTAL_COLUMNS},
    )

    found = F.col("exists") > 0
    quantity = as_total("quantity")
    level = F.when(found, experience_level(quantity)).otherwise("NOT FOUND")
    return running_totals.where("asks").select(
        "seq",
        *_LOOKUP_KEY,
        found.alias("found"),
        F.when((entity == NGO.name) & found, quantity).alias("total_raised"),
        F.when(entity == NGO.name, F.col("people")).alias("volunteer_count"),
        F.when((entity == PROJECTS.name) & found, quantity).alias("balance"),
        F.when(entity == VOLUNTEER.name, quantity).alias("total_hours"),
        F.when(entity == VOLUNTEER.name, level).alias("volunteer_status"),
    )


def _build_row_deltas(tables: Tables, table: Table, validated: DataFrame) -> DataFrame:
    """Return the rows that each accepted request adds (`sign` 1) and retracts (`sign` -1)."""
    accepted = validated.where(is_accepted())
    row = F.struct(*_TRACKED_COLUMNS[table])
    stored = restrict_to(tables[table.name], accepted, [table.key])
    stored = stored.select(table.key, row.alias("stored"))
    with_previous = ArrivalWindow(accepted, [table.key]).scan(
        accepted, latest=max_preceding(F.struct("seq", row.alias("row")))
    )

    def build_delta(excluded_kind: str, sign: int, values: Column) -> Column:
        return F.when(~is_kind(excluded_kind), values.withField("sign", F.lit(sign)))

    deltas = F.array(
        build_delta("DELETE", 1, row),
        build_delta("INSERT", -1, F.coalesce("latest.row", "stored")),
    )
    with_previous = join_summary(with_previous, stored, [table.key])
    return materialize(with_previous.select("seq", F.inline(F.array_compact(deltas))))


def _build_lookup_deltas(
    tables: Tables,
    lookups: DataFrame,
    row_deltas: Mapping[Table, DataFrame],
    stored_counts: DataFrame,
) -> DataFrame:
    """Return the deltas for the looked-up keys, from stored rows (null `seq`) and `row_deltas`."""

    def get_signed_rows(table: Table) -> DataFrame:
        return union_all(
            [tables[table.name].withColumn("sign", F.lit(1)), row_deltas[table]]
        )

    def select_deltas(
        source: DataFrame, target: Table, **measures: Column
    ) -> DataFrame:
        key_columns = F.lit(target.name).alias("entity"), F.col(target.key).alias(
            "lookup_id"
        )
        requested = lookups.where(F.col("entity") == target.name)
        source = restrict_to(
            source, requested.withColumnRenamed("lookup_id", target.key), [target.key]
        )
        return source.select(
            *key_columns, "seq", *(v.alias(name) for name, v in measures.items())
        )

    sign = F.col("sign")
    signed_amount = F.col("sign") * F.col("amount")
    donations = (
        get_signed_rows(DONATION)
        .groupBy("project_id", "seq")
        .agg(F.sum(signed_amount).alias("raised"))
    )
    ngo_donations = join_summary(donations, tables.projects, ["project_id"], "inner")
    return union_all(
        [
            select_deltas(
                tables.ngo.withColumn("seq", F.lit(None)), NGO, exists=F.lit(1)
            ),
            select_deltas(ngo_donations, NGO, quantity=F.col("raised")),
            select_deltas(
                _build_headcount_deltas(
                    tables, stored_counts, row_deltas[EVENT_VOLUNTEERS]
                ),
                NGO,
                people=F.col("people"),
            ),
            select_deltas(
                tables.projects.withColumn("seq", F.lit(None)),
                PROJECTS,
                exists=F.lit(1),
            ),
            select_deltas(donations, PROJECTS, quantity=F.col("raised")),
            select_deltas(get_signed_rows(EXPENSES), PROJECTS, quantity=-signed_amount),
            select_deltas(get_signed_rows(VOLUNTEER), VOLUNTEER, exists=sign),
            select_deltas(
                get_signed_rows(EVENT_VOLUNTEERS),
                VOLUNTEER,
                quantity=sign * F.col("hours_volunteered"),
            ),
        ]
    )


def _count_stored_participations(tables: Tables) -> DataFrame:
    """Count the `stored` participations per organization and volunteer."""
    participations = tables.event_volunteers
    project_ngos = tables.projects.select("project_id", "ngo_id")
    events = join_summary(tables.project_events, project_ngos, ["project_id"], "inner")
    joined = join_hashed(participations, events, ["event_id"], "inner")
    # Keys rarely repeat within a task, so skip map-side aggregation and count after the shuffle.
    joined = joined.repartition(
        estimate_task_count(participations.sparkSession, participations.count()),
        *_NGO_VOLUNTEER_KEY,
    )
    return materialize(
        joined.groupBy(*_NGO_VOLUNTEER_KEY).agg(F.count("*").alias("stored"))
    )


def _build_headcount_deltas(
    tables: Tables, stored_counts: DataFrame, row_deltas: DataFrame
) -> DataFrame:
    """Return each organization's initial distinct volunteer count (`people`) and its deltas.

    The count changes when a volunteer's first participation is added or their last is removed.
    """
    ngo_deltas = participations_by_organization(
        tables.replace(event_volunteers=row_deltas)
    )
    ngo_deltas = materialize(
        ngo_deltas.groupBy(*_NGO_VOLUNTEER_KEY, "seq").agg(F.sum("sign").alias("sign"))
    )
    affected_counts = join_hashed(
        stored_counts,
        ngo_deltas.select(*_NGO_VOLUNTEER_KEY).distinct(),
        _NGO_VOLUNTEER_KEY,
        "left_semi",
    )
    with_counts = join_summary(ngo_deltas, affected_counts, _NGO_VOLUNTEER_KEY)
    with_counts = scan_rows(
        with_counts,
        _NGO_VOLUNTEER_KEY,
        [asc("seq")],
        earlier=sum_preceding(F.col("sign")),
    )
    prior_count = coalesce_zero(F.col("stored")) + F.col("earlier")
    delta = (prior_count + F.col("sign") > 0).cast("int") - (prior_count > 0).cast(
        "int"
    )
    initial_headcounts = stored_counts.groupBy("ngo_id").agg(
        F.count("volunteer_id").alias("people")
    )
    return union_all(
        [initial_headcounts, with_counts.select("ngo_id", "seq", delta.alias("people"))]
    )
