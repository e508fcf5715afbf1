"""Resolve interdependent verdicts by fixed-point iteration instead of a sequential scan.

Each iteration assumes which requests are `_blocked` by rows with other keys, derives in parallel
the state each request would see, and validates it. The next iteration revalidates only what a
wrong assumption may have affected. A verdict depends only on earlier ones, so each iteration
corrects at least the earliest wrong one, and the only fixed point is the row-by-row result. The
iteration count is the length of the longest chain of dependent wrong assumptions, typically small.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.logic import any_of
from almoner.operators.changes import is_stored, with_key_exists
from almoner.operators.joins import flag_key_exists, restrict_to
from almoner.operators.requests import ArrivalWindow
from almoner.operators.rules import accept_remaining, is_kind
from almoner.operators.windows import max_preceding
from almoner.sources.scratch import IterationCheckpoint


def iterate_until_converged(
    requests: DataFrame,
    validate: Callable[[DataFrame], DataFrame],
    key: str,
    parent_key: str,
) -> DataFrame:
    """Return the requests with their `verdict`, iterating until none depends on a wrong assumption.

    `requests` holds the initial assumptions. `validate` must add `verdict` and finish by calling
    `update_assumptions`. An assumption affects later requests with the same `key`, and through them
    all requests on any `parent_key` value that this key references or is `_stored` with.
    """
    result_checkpoint, key_checkpoint, parent_checkpoint, input_checkpoint = (
        IterationCheckpoint() for _ in range(4)
    )
    columns = [*requests.columns, "verdict", "_revised"]
    is_stale = F.min(F.when(F.col("_revised"), F.col("seq"))) < F.max("seq")
    needs_recheck = F.col("_misled") | F.col("_affected")

    validated = result_checkpoint.replace(validate(requests).select(*columns))
    while True:
        stale_keys = key_checkpoint.replace(
            validated.groupBy(key).agg(is_stale.alias("misled")).where("misled")
        )
        if stale_keys.isEmpty():
            return validated
        key_parents = validated.select(
            key,
            F.explode(F.array(parent_key, f"_stored.{parent_key}")).alias(parent_key),
        )
        affected_parents = parent_checkpoint.replace(
            restrict_to(key_parents, stale_keys, [key]).select(parent_key).distinct()
        )
        flagged = flag_key_exists(validated, stale_keys, key, "_misled")
        flagged = flag_key_exists(flagged, affected_parents, parent_key, "_affected")
        # Revalidating a parent requires the full history of every key that ever belongs to it.
        history = restrict_to(
            flagged, restrict_to(key_parents, affected_parents, [parent_key]), [key]
        )
        revalidated = validate(
            input_checkpoint.replace(history.drop("verdict", "_revised"))
        ).where(needs_recheck)
        unchanged = flagged.where(~needs_recheck).withColumn("_revised", F.lit(False))
        validated = result_checkpoint.replace(
            unchanged.select(*columns).union(revalidated.select(*columns))
        )


def update_assumptions(requests: DataFrame, **new_values: Column) -> DataFrame:
    """Overwrite the assumed columns with `new_values`, flagging changed rows as `_revised`."""
    has_changed = any_of(
        ~value.eqNullSafe(F.col(name)) for name, value in new_values.items()
    )
    return requests.withColumns({**new_values, "_revised": has_changed})


def with_converged_verdicts(
    requests: DataFrame, converged: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join the converged verdicts and any `extra_columns` onto the undecided requests."""
    verdicts = converged.select(
        "seq", F.col("verdict").alias("_settled"), *extra_columns
    )
    joined = requests.join(verdicts, "seq", "left")
    return accept_remaining(
        joined.withColumn("verdict", F.coalesce("verdict", "_settled"))
    )


def is_insert_of_new_key() -> Column:
    """Match an INSERT whose key does not exist, whether or not the request is blocked."""
    return is_kind("INSERT") & ~F.col("_present")


def with_key_state(
    key_window: ArrivalWindow, requests: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Add the state of each request's key just before it, given the requests assumed blocked.

    - `_present`: whether the row exists;
    - `_previous`: the last written values of `tracked_columns`;
    - `_life`: the latest insert or delete, as a struct of its `seq`, whether it is an insert
      (`creates`), whether it is unblocked (`admitted`), and its `tracked_columns`.

    The last two treat a blocked insert as if it had been accepted.
    """
    is_unblocked = ~F.col("_blocked")
    row_version = F.struct("seq", F.struct(*tracked_columns).alias("row"))
    admitted = is_unblocked.alias("admitted")
    lifecycle_event = F.struct(
        "seq", is_kind("INSERT").alias("creates"), admitted, *tracked_columns
    )
    with_state = key_window.scan(
        with_key_exists(key_window, requests, is_unblocked, is_stored()),
        _previous=max_preceding(
            F.when(
                is_insert_of_new_key() | (is_unblocked & is_kind("UPDATE")), row_version
            )
        ),
        _life=max_preceding(
            F.when(is_insert_of_new_key() | is_kind("DELETE"), lifecycle_event)
        ),
    )
    return with_state.withColumn("_previous", F.coalesce("_previous.row", "_stored"))
