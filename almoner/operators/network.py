"""Centrality in the network of volunteers who attended events together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.operators.joins import join_summary
from almoner.session import get_shuffle_partitions
from almoner.sources.scratch import materialize
from almoner.sources.tables import Tables

# To limit skew, a high-degree event or volunteer is salted into buckets of about this many links.
LINKS_PER_LANE = 2_000
# Iterations between score checkpoints. Bounds both plan size and the work lost with an executor.
CHECKPOINT_INTERVAL = 2


def volunteer_network_rank(
    tables: Tables, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over shared attendance; the scores sum to the number of volunteers.

    Scores propagate from volunteers to their events and back, split equally at each step. Volunteer
    pairs are never generated, so the work is linear in attendance regardless of event size.
    The links are partitioned once in each direction; after that only scores are shuffled.
    """
    links = _attendance_links(tables)
    to_events = _salted_adjacency_lists(links, "volunteer", "event").persist()
    to_volunteers = _salted_adjacency_lists(links, "event", "volunteer").persist()
    scores = links.select(
        "volunteer", "volunteer_degree", F.lit(1.0).alias("score")
    ).distinct()
    try:
        for iteration in range(1, iterations + 1):
            event_scores = _propagate_scores(scores, to_events, "volunteer", "event")
            volunteer_scores = _propagate_scores(
                event_scores, to_volunteers, "event", "volunteer"
            )
            scores = volunteer_scores.withColumn(
                "score", 1 - damping + damping * F.col("score")
            )
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores)
    finally:
        to_events.unpersist()
        to_volunteers.unpersist()
    return scores.toDF("volunteer_id", "events_attended", "score")


def _attendance_links(tables: Tables) -> DataFrame:
    """Return the distinct volunteer-event attendance links, with the degree of each endpoint."""
    links = (
        tables.event_volunteers.where(F.col("participation_status") == "PRESENT")
        .select(
            F.col("volunteer_id").alias("volunteer"), F.col("event_id").alias("event")
        )
        .distinct()
    )
    with_degrees = links
    for side in ("volunteer", "event"):
        degrees = links.groupBy(side).agg(F.count("*").alias(f"{side}_degree"))
        with_degrees = join_summary(with_degrees, degrees, [side])
    return materialize(with_degrees)


def _salt_bucket_count(side: str) -> Column:
    return F.ceil(F.col(f"{side}_degree") / LINKS_PER_LANE)


def _salted_adjacency_lists(links: DataFrame, source: str, target: str) -> DataFrame:
    """Return one row per source and salt bucket (`lane`), listing the targets in that bucket."""
    return (
        links.withColumn("lane", F.pmod(F.xxhash64(target), _salt_bucket_count(source)))
        .repartition(get_shuffle_partitions(links.sparkSession), source, "lane")
        .groupBy(source, "lane")
        .agg(F.collect_list(F.struct(target, f"{target}_degree")).alias("targets"))
        .sortWithinPartitions(source, "lane")
    )


def _propagate_scores(
    scores: DataFrame, adjacency: DataFrame, source: str, target: str
) -> DataFrame:
    """Split each source's score equally among its links, and sum the contributions per target."""
    contributions = scores.select(
        source,
        F.explode(F.sequence(F.lit(0), _salt_bucket_count(source) - 1)).alias("lane"),
        (F.col("score") / F.col(f"{source}_degree")).alias("share"),
    )
    return (
        adjacency.join(contributions, [source, "lane"])
        .select(F.inline("targets"), "share")
        .groupBy(target, f"{target}_degree")
        .agg(F.sum("share").alias("score"))
    )
