"""Replay expense requests. An update changes spend only if its expense passed the budget cap."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.operators.budget_cap import DEFAULT_CAP, project_limits, track_spend
from almoner.operators.changes import (
    SPEND_COLUMNS,
    is_stored,
    reject_key_conflicts,
    prevalidate_changes,
)
from almoner.operators.replay.fixed_point import (
    is_insert_of_new_key,
    update_assumptions,
    iterate_until_converged,
    with_key_state,
    with_converged_verdicts,
)
from almoner.operators.requests import ArrivalWindow
from almoner.operators.rollups import spend_by_project
from almoner.operators.rules import is_kind, apply_rejection_rules, is_undecided
from almoner.schema import EXPENSES
from almoner.session import concurrent_map
from almoner.sources.scratch import materialize
from almoner.sources.tables import Tables


def replay_expenses(
    tables: Tables, batch: DataFrame, cap: Decimal = DEFAULT_CAP
) -> DataFrame:
    """Validate any number of changes per expense, enforcing the budget cap on inserts.

    Updates and deletes enter the cap check as steps that depend on their insert. A dependency chain
    within one project therefore resolves in one iteration, and only moves between projects need
    another. An insert whose id appears to be in use is also checked against the cap, so a series
    of rejected retries takes one iteration.
    """
    prevalidated = prevalidate_changes(tables, EXPENSES, batch, remember=SPEND_COLUMNS)
    limits = project_limits(tables.projects, spend_by_project(tables.expenses), cap)
    prevalidated, limits = concurrent_map(
        batch.sparkSession, materialize, [prevalidated, limits]
    )
    undecided = prevalidated.where(is_undecided()).select(
        "seq",
        "kind",
        EXPENSES.key,
        *SPEND_COLUMNS,
        "_stored",
        F.lit(False).alias("_blocked"),
    )
    expense_window = ArrivalWindow(undecided, [EXPENSES.key])

    def validate(requests: DataFrame) -> DataFrame:
        modifies_row = ~is_kind("INSERT") & F.coalesce("_life.creates", is_stored())
        tracked = track_spend(
            with_key_state(expense_window, requests, SPEND_COLUMNS),
            limits,
            applies=is_insert_of_new_key() | modifies_row,
            tested=is_kind("INSERT"),
            replaces=F.col("_previous"),
            # An insert with a null amount always passes the cap check.
            depends_on=F.when(
                modifies_row & F.col("_life.amount").isNotNull(), F.col("_life")
            ),
        )
        over_budget = F.col("_over_budget")
        validated = apply_rejection_rules(
            reject_key_conflicts(tracked, F.col("_present")), OVER_BUDGET=over_budget
        )
        return update_assumptions(validated, _blocked=over_budget)

    return with_converged_verdicts(
        prevalidated,
        iterate_until_converged(undecided, validate, EXPENSES.key, "project_id"),
    )
