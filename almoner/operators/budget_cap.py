"""Budget cap enforcement: accept expenses in arrival order, up to each project's spend limit.

This is not a running sum. With 150 remaining and expenses of 100, 80 and 40, the first and last
are accepted, because a rejected expense uses no budget. Each decision therefore depends on all
earlier ones. This module converts requests into per-project spend deltas, which `spend_fold`
applies sequentially.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.decimals import as_total, from_cents, coalesce_zero, to_cents
from almoner.operators.joins import join_summary
from almoner.operators.rules import is_kind, is_undecided
from almoner.operators.spend_fold import apply_budget_cap

# A project may spend up to this multiple of its budget.
DEFAULT_CAP = Decimal("1.5")


def spend_limit(cap: Decimal = DEFAULT_CAP) -> Column:
    """Return `budget` times `cap`, rounded down to the cent. Null means unlimited."""
    return F.floor(F.col("budget") * F.lit(Decimal(str(cap))), 2)


def project_limits(
    projects_df: DataFrame, spend_df: DataFrame, cap: Decimal = DEFAULT_CAP
) -> DataFrame:
    """Return each project's opening spend (`_opening`) and remaining allowance in cents (`_room`).

    `spend_df` must have `project_id` and `spent` columns.
    """
    opening_spend = coalesce_zero(F.col("spent")).cast("decimal(30,2)")
    return projects_df.join(spend_df, "project_id", "left").select(
        F.col("project_id").alias("_project"),
        opening_spend.alias("_opening"),
        ((spend_limit(cap) - opening_spend) * 100).cast("decimal(33,0)").alias("_room"),
    )


def track_spend(
    requests: DataFrame,
    limits: DataFrame,
    applies: Column | None = None,
    tested: Column | None = None,
    replaces: Column | None = None,
    depends_on: Column | None = None,
) -> DataFrame:
    """Add `_over_budget` and `spend_after` to requests on the expense table.

    - `applies`: true for requests that pass every other rule; defaults to the undecided ones. Of
      these, an INSERT is subject to the cap, while an UPDATE or DELETE changes spend regardless.
    - `tested`: true for requests to check against the cap; defaults to the INSERTs that apply.
    - `replaces`: `struct(project_id, amount)` of the row that an UPDATE or DELETE removes.
    - `depends_on`: `struct(seq, admitted, project_id)` of an earlier INSERT that must be accepted
      for the request to take effect. The supplied `admitted` value is used only if that INSERT is
      processed in a separate fold.
    """
    applies = is_undecided() if applies is None else applies
    tested = applies & is_kind("INSERT") if tested is None else tested
    if replaces is None:
        replaces = F.lit(None).cast("struct<project_id:long, amount:decimal(15,2)>")
    if depends_on is None:
        depends_on = F.lit(None).cast(
            "struct<seq:long, admitted:boolean, project_id:long>"
        )

    def build_delta(is_primary: bool, project_id: Column, amount: Column) -> Column:
        return F.struct(
            F.lit(is_primary).alias("_own"),
            project_id.alias("_project"),
            to_cents(amount).alias("_cents"),
        )

    charge = build_delta(
        True, F.col("project_id"), F.when(applies & ~is_kind("DELETE"), F.col("amount"))
    )
    reversal = build_delta(False, replaces["project_id"], -replaces["amount"])
    deltas = F.array_compact(
        F.array(charge, F.when(applies & ~is_kind("INSERT"), reversal))
    )
    in_same_project = depends_on["project_id"] == F.col("_project")
    is_noop = ~in_same_project & ~depends_on["admitted"]
    deltas_df = join_summary(
        requests.select("*", F.inline(deltas)), limits, ["_project"]
    ).withColumns(
        {
            "_cents": F.when(is_noop, 0).otherwise(coalesce_zero(F.col("_cents"))),
            "_needs": F.when(tested & F.col("_room").isNotNull(), to_cents("amount")),
            "_origin": F.when(in_same_project, depends_on["seq"]),
            "_origin_admitted": depends_on["admitted"],
        }
    )
    spend_after = as_total(F.col("_opening") + from_cents("_change")).alias(
        "spend_after"
    )
    return (
        apply_budget_cap(deltas_df)
        .where("_own")
        .select(*requests.columns, "_over_budget", spend_after)
    )
