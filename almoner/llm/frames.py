"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import contextvars
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.operators.components import connected_components
from almoner.operators.joins import join_summary
from almoner.session import apply_scale_settings, get_shuffle_partitions
from almoner.sources.scratch import materialize, scratch_scope

MAX_BROADCAST_BYTES = 32 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Apply `select_texts` and drop rows with a null `doc_id`."""
    return select_texts(documents).where(F.col("doc_id").isNotNull())


def total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def shard_count(spark: SparkSession, amount: float, per_shard: float) -> int:
    """Return enough shards to keep each within `per_shard`, at least one per shuffle partition."""
    return max(get_shuffle_partitions(spark), math.ceil(amount / per_shard))


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / (1 << 40)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up shuffle files after each action, and scratch tables on exit.

    Yields a function that materializes a DataFrame in the enclosing scope, so that it outlives
    the `with` block. Also applies the library's scale settings to the session.
    """
    apply_scale_settings(spark)
    outer_context = contextvars.copy_context()
    with switched_on(spark, _SHUFFLE_CLEANUP), scratch_scope(spark):
        yield lambda rows: outer_context.run(materialize, rows)


@contextmanager
def switched_on(spark: SparkSession, *options: str) -> Iterator[None]:
    """Temporarily enable the given session options, restoring their previous values on exit."""
    previous_values = {option: spark.conf.get(option) for option in options}
    try:
        for option in options:
            spark.conf.set(option, "true")
        yield
    finally:
        for option, value in previous_values.items():
            spark.conf.set(option, value)


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small; otherwise joins shuffle it."""
    size_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def unique_column_name(rows: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def left_join_by_doc_id(
    documents: DataFrame, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join a (`doc_id`, value) table; return the result and the value column's new name."""
    key_col = unique_column_name(documents, "_id")
    value_col = unique_column_name(documents, "_finding")
    joined = documents.join(
        lookup_df.toDF(key_col, value_col), F.col("doc_id") == F.col(key_col), "left"
    )
    return joined.drop(key_col), value_col


def star_components(links: DataFrame) -> DataFrame:
    """Map each `node` in an edge list to the lowest id in its connected `component`.

    `links` is a materialized table of two id columns, mostly star graphs centred on their lowest
    id. A single aggregation resolves those; only the edges between stars go through the general
    connected components algorithm.
    """
    links = links.toDF("a", "b")
    hubs = materialize(
        links.select(
            F.explode(F.array("a", "b")).alias("node"), F.least("a", "b").alias("hub")
        )
        .groupBy("node")
        .agg(F.min("hub").alias("hub"))
    )
    for endpoint in ("a", "b"):
        links = join_summary(links, hubs.toDF(endpoint, f"hub_{endpoint}"), [endpoint])
    hub_edges = materialize(
        links.select("hub_a", "hub_b").where("hub_a != hub_b").distinct()
    )
    if hub_edges.isEmpty():
        return hubs.toDF("node", "component")
    merged = join_summary(
        hubs, connected_components(hub_edges).toDF("hub", "lowest"), ["hub"]
    )
    return materialize(
        merged.select("node", F.coalesce("lowest", "hub").alias("component"))
    )
