"""Extract batches from the request feed and compute per-key window aggregates in arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from almoner.functions.logic import any_of
from almoner.functions.ordering import asc
from almoner.functions.text import empty_as_null
from almoner.operators.windows import WindowAggregate, SplitWindow
from almoner.schema import Table
from almoner.sources.scratch import materialize

INSERT_KINDS = ("INSERT",)
CHANGE_KINDS = ("INSERT", "UPDATE", "DELETE")


def extract_form_posts(
    feed: DataFrame, table: Table, kinds: Sequence[str]
) -> DataFrame:
    """Return one table's form posts with `seq`, `received_at`, `kind` and the table's columns."""
    columns = [
        (
            empty_as_null(field.name).alias(field.name)
            if field.dtype == StringType()
            else field.name
        )
        for field in table.fields
    ]
    condition = (F.col("entity") == table.name) & F.col("kind").isin(*kinds)
    return feed.where(condition).select("seq", "received_at", "kind", *columns)


def extract_registration_calls(feed: DataFrame) -> DataFrame:
    """Return volunteer registration calls. Omitted hours default to 0; explicit nulls are kept."""
    hours = F.when(F.col("hours_omitted"), 0).otherwise(F.col("hours_volunteered"))
    return feed.where(F.col("kind") == "REGISTER").select(
        "seq", "kind", "event_id", "volunteer_id", hours.alias("hours_volunteered")
    )


def extract_closing_calls(feed: DataFrame) -> DataFrame:
    """Return the calls that close an event's tasks."""
    return feed.where(F.col("kind") == "CLOSE_TASKS").select("seq", "kind", "event_id")


def as_batch(requests: DataFrame) -> DataFrame:
    """Deduplicate redelivered requests and materialize, since the rules read a batch repeatedly."""
    return materialize(requests.distinct())


class ArrivalWindow:
    """A window partitioned by key and ordered by arrival.

    A row with a null in any key column gets its own partition. `batch` is used to detect hot keys,
    whose rows must be split across tasks.
    """

    def __init__(self, batch: DataFrame, keys: Sequence[str], order: str = "seq"):
        self._batch = batch
        self._alone = F.when(any_of(F.col(key).isNull() for key in keys), F.col(order))
        self._window = SplitWindow.fit(
            batch.withColumn("_alone", self._alone), [*keys, "_alone"], [asc(order)]
        )

    def scan(self, rows: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add one column per aggregate to `rows`, which must be derived from the batch."""
        if self._window.cuts and rows is not self._batch:
            # A split key is read twice, so materialize to avoid recomputing every upstream rule.
            rows = materialize(rows)
        return self._window.scan(
            rows.withColumn("_alone", self._alone), **aggregates
        ).drop("_alone")
