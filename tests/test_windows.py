"""Test that split windows match native Spark windows and divide skewed groups into slices."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from almoner import session
from almoner.functions.ordering import asc, desc, sort_columns
from almoner.operators import windows
from almoner.operators.windows import SLICE_COLUMN, TIE_COUNT_COLUMN, SplitWindow
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data with many ties: a third of the rows share a hot key and a third have a null key."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 200) END AS team",
        "CAST(nullif(pmod(hash(id), 7), 3) - 2 AS decimal(6, 2)) AS amount",
        "get(array('a', 'Z', 'é', 'Ｚ', '😀', '', '\"'), pmod(hash(id, 1), 8)) AS word",
        "timestampadd(MICROSECOND, pmod(hash(id, 2), 2500), TIMESTAMP_NTZ '2024-03-31') AS moment",
    )


@pytest.mark.parametrize("groups", [[], ["team"], ["team", "amount"]], ids=str)
@pytest.mark.parametrize(
    "order",
    [
        [asc("id")],
        [desc("word"), asc("id")],
        [asc("moment"), desc("word", nulls_first=False), desc("id")],
    ],
    ids=["number", "text", "time"],
)
def test_scan_matches_native_window(rows, groups, order):
    amount = F.col("amount")
    window = SplitWindow.fit(rows, groups, order, slice_limits=(60, 60))
    assert window.cuts
    actual = window.scan(
        rows,
        position=windows.row_number(),
        size=windows.group_size(),
        before=windows.sum_preceding(amount),
        total=windows.group_sum(amount),
        peak=windows.max_preceding(amount),
    )
    group_window = Window.partitionBy(*groups)
    ordered_window = group_window.orderBy(*sort_columns(order))
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected = rows.select(
        "*",
        F.row_number().over(ordered_window),
        F.count("*").over(group_window),
        F.zeroifnull(F.sum(amount).over(preceding_window)),
        F.zeroifnull(F.sum(amount).over(group_window)),
        F.max(amount).over(preceding_window),
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def test_range_aggregates_match_rank_and_dense_rank(rows):
    actual = windows.with_range_aggregates(
        rows,
        ["team"],
        desc("amount"),
        ahead=windows.sum_preceding(F.col(TIE_COUNT_COLUMN)),
        dense=windows.row_number(),
    )
    ordered_window = Window.partitionBy("team").orderBy(desc("amount").column)
    expected = rows.select(
        "*", F.rank().over(ordered_window) - 1, F.dense_rank().over(ordered_window)
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def test_unrepresentative_sample_does_not_affect_results(rows):
    window = SplitWindow.fit(rows.where("id BETWEEN 1000 AND 1200"), [], [asc("id")])
    numbered_df = window.scan(rows, position=windows.row_number())
    assert numbered_df.where("position = id + 1").count() == 3000


def test_slice_size_is_bounded_despite_ties(rows):
    window = SplitWindow.fit(rows, ["team"], [desc("amount"), asc("id")])
    max_slice_size = (
        window.with_slice(rows)
        .groupBy("team", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_size <= 3000 / 8
    assert len(window.split_groups) == 2


def test_large_scan_adds_partitions_to_bound_partition_size(rows, monkeypatch):
    for module in (session, windows):
        monkeypatch.setattr(module, "ROWS_PER_TASK", 100, raising=False)
    numbered_df = windows.scan_rows(
        rows, ["team"], [asc("id")], position=windows.row_number()
    )
    partition_stats = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("position"))
        .collect()
    )
    assert max(size for _, size, _ in partition_stats) <= 600
    assert max(position for _, _, position in partition_stats) == 1000


def test_split_point_count_is_bounded(rows, monkeypatch):
    monkeypatch.setattr(windows, "MAX_SLICES", 5)
    assert (
        0
        < len(SplitWindow.fit(rows, [], [asc("id")], slice_limits=(20, 20)).cuts)
        <= 10
    )
