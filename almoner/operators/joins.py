"""Join helpers that tolerate skewed keys.

None of these force a broadcast. Spark broadcasts a side that it has measured as small, and
otherwise shuffles and lets adaptive query execution (AQE) split the skewed partitions.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.logic import all_of


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join detail rows to a summary that has one row, or a few, per join key.

    AQE splits a skewed partition only if both sides come directly from a shuffle, and a summary
    is usually already partitioned by its keys. Recomputing the keys hides that partitioning, so
    the small side is shuffled again and a hot key is no longer processed by a single task.
    """
    rekeyed_df = summary_df.withColumns({key: F.greatest(key, key) for key in keys})
    return df.join(rekeyed_df, list(keys), how)


def join_hashed(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run `join_summary` as a shuffle hash join, for a summary that grows with the detail rows.

    Each task holds only its partition of the summary. Detail rows are streamed without sorting,
    and nothing is broadcast, however small the summary's files are.
    """
    return join_summary(df, summary_df.hint("shuffle_hash"), keys, how)


def join_null_safe(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join using null-safe equality, so null keys match each other."""
    key_aliases = {key: f"_of_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return df.join(
        summary_df.withColumnsRenamed(key_aliases), join_condition, "left"
    ).drop(*key_aliases.values())


def restrict_to(
    df: DataFrame, keys_df: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose `keys` occur in `keys_df`, or all rows if `keys_df` is None.

    Spark broadcasts a small `keys_df`, so a large table is filtered without being shuffled.
    """
    if keys_df is None:
        return df
    return join_summary(df, keys_df.select(*keys).distinct(), keys, "left_semi")


def flag_key_exists(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add boolean `flag_col`: whether the row's `key` exists in `lookup_df`, where it must be unique."""
    existing_keys = lookup_df.select(key, F.lit(True).alias(flag_col))
    return join_summary(df, existing_keys, [key]).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def lookup_by_ids(df: DataFrame, key: str, ids: DataFrame | None) -> DataFrame:
    """Return a row per distinct id with `found` and the columns of `df`, or all rows if `ids` is None."""
    lookup_df = df.select(key, F.lit(True).alias("found"), *df.drop(key).columns)
    if ids is None:
        return lookup_df
    requested_ids = ids.select(key).where(F.col(key).isNotNull()).distinct()
    return requested_ids.join(lookup_df, key, "left").withColumn(
        "found", F.col("found").isNotNull()
    )
