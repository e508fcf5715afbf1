"""Tests that streams match the batch result for any micro-batch split and recover from failures."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from almoner import read_published, read_tables
from almoner.plans.intake import merge_donation_changes
from almoner.sources import increments, key_sets
from almoner.sources.files import Location
from almoner.sources.tables import create_local_dataframe
from almoner.streaming import donations, expenses, volunteers
from almoner.streaming.job import TriggerConfig
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.records import (
    make_arrow_table,
    read_data_folder,
    values,
    write_data_folder,
)
from tests.support.settings import stop_while_writing

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


class FakeRequestFeed:
    """A copy of a data folder that delivers its requests in several files, with late duplicates."""

    def __init__(self, source, folder, in_order, split_fractions=(0.2, 0.5)):
        records = read_data_folder(source)
        self.data_dir = write_data_folder(folder, **records | {"form_requests": None})
        self._folder = Path(folder) / "form_requests.parquet"
        self._folder.mkdir()
        requests = records["form_requests"]
        if in_order:
            requests.sort(key=lambda request: request["seq"])
        offsets = [
            int(fraction * len(requests)) for fraction in (0, *split_fractions, 1)
        ]
        self._files = [
            requests[start:end]
            + random.Random(end).sample(requests[:start], start // 4)
            for start, end in zip(offsets, offsets[1:], strict=False)
        ]

    def deliver(self, *file_indices):
        for index in file_indices:
            staging_path = self._folder / f".{index}.parquet"
            pq.write_table(
                make_arrow_table("form_requests", self._files[index]), staging_path
            )
            os.utime(staging_path, (1_700_000_000 + index,) * 2)
            staging_path.rename(self._folder / f"{index}.parquet")


@pytest.mark.parametrize(
    ("job", "in_order", "output", "nth"),
    [
        (donations.stream_donation_intake, False, "refused", 2),
        (volunteers.stream_volunteer_intake, False, "accepted", 2),
        (donations.stream_daily_donations, False, "daily_totals", 4),
        (volunteers.stream_registrations, True, "refused", 2),
        (expenses.stream_expense_cap, True, "refused", 2),
        (donations.stream_donation_changes, True, "project_totals", 3),
        (volunteers.stream_volunteer_promotions, True, "level_changes", 2),
    ],
)
def test_stream_recovers_from_failure_in_second_batch(
    spark, awkward_dir, tmp_path, monkeypatch, job, in_order, output, nth
):
    monkeypatch.setattr(increments, "UPSERTS_PER_SNAPSHOT", 2)
    feed = FakeRequestFeed(awkward_dir, tmp_path / "data", in_order)
    output_dir = str(tmp_path / "out")
    feed.deliver(0, 1)
    expect_failure = pytest.raises(StreamingQueryException, match="on purpose")
    with stop_while_writing(output, nth), expect_failure:
        job(spark, feed.data_dir, output_dir, ONE_FILE_PER_BATCH)
    feed.deliver(2)
    job(spark, feed.data_dir, output_dir, ONE_FILE_PER_BATCH)
    assert_matches_sql(job(spark, feed.data_dir, output_dir), job, awkward_dir)


def test_streamed_donation_table_matches_batch_merge(spark, awkward_dir, tmp_path):
    feed = FakeRequestFeed(awkward_dir, tmp_path / "data", in_order=True)
    feed.deliver(0, 1, 2)
    donations.stream_donation_changes(
        spark, feed.data_dir, str(tmp_path / "out"), ONE_FILE_PER_BATCH
    )
    streamed_df = read_tables(spark, tmp_path / "out").donation
    merged_df = merge_donation_changes(spark, awkward_dir).drop("last_seq")
    assert_same_rows(collect_rows(streamed_df), collect_rows(merged_df))


def test_stream_can_start_before_first_file_arrives(spark, awkward_dir, tmp_path):
    job = volunteers.stream_registrations
    feed = FakeRequestFeed(awkward_dir, tmp_path / "data", in_order=True)
    output_dir = tmp_path / "out"
    assert job(spark, feed.data_dir, str(output_dir)).isEmpty()
    feed.deliver(0, 1, 2)
    assert_matches_sql(job(spark, feed.data_dir, str(output_dir)), job, awkward_dir)
    verdicts = {
        name: set(values(read_published(spark, output_dir, name), "verdict"))
        for name in ("accepted", "refused")
    }
    assert verdicts == {
        "accepted": {"ACCEPTED"},
        "refused": {"NO_PARENT", "ALREADY_REGISTERED"},
    }


def test_running_stream_picks_up_new_files(spark, awkward_dir, tmp_path):
    job = volunteers.stream_volunteer_intake
    feed = FakeRequestFeed(awkward_dir, tmp_path / "data", in_order=False)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job, spark, feed.data_dir, pace=TriggerConfig(interval="200 milliseconds")
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for index in range(3):
                feed.deliver(index)
                query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), job, awkward_dir)


def test_later_batches_do_not_rescan_stored_participations_or_all_prior_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    folder_counts = []
    original_near = key_sets.KeySet.near

    def near_spy(*args, **kwargs):
        keys_df = original_near(*args, **kwargs)
        folder_counts.append(
            len({Path(file).parents[1] for file in keys_df.inputFiles()})
        )
        return keys_df

    monkeypatch.setattr(key_sets.KeySet, "near", near_spy)
    job = volunteers.stream_registrations
    output_dir = str(tmp_path / "out")
    feed = FakeRequestFeed(
        awkward_dir, tmp_path / "data", True, [n / 20 for n in range(1, 20)]
    )
    feed.deliver(0)
    job(spark, feed.data_dir, output_dir)
    (tmp_path / "data" / "event_volunteers.parquet").write_text(
        "made unreadable for the test"
    )
    feed.deliver(*range(1, 20))
    assert_matches_sql(
        job(spark, feed.data_dir, output_dir, ONE_FILE_PER_BATCH), job, awkward_dir
    )
    assert len(folder_counts) == 20 and max(folder_counts) <= 5


def test_key_set_lookup_reads_few_buckets_and_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(key_sets, "KEYS_PER_BUCKET", 10)
    key_set = key_sets.KeySet(Location(spark, tmp_path), spark.range(-320, 0))
    for i in range(24):
        batch_df = spark.range(3 * i, 3 * i + 3)
        batch_id = f"batch-{i}"
        for _ in range(2):
            key_set.add(batch_df, batch_id)
        existing_keys = {-1 - i, 3 * i // 2 - 1, 3 * i - 1}
        lookup_df = create_local_dataframe(
            spark, zip([*existing_keys, 3 * i]), "id long"
        )
        candidates_df = key_set.near(lookup_df, before=batch_id)
        scanned_keys = set(values(candidates_df, "id"))
        assert (
            existing_keys <= scanned_keys
            and 3 * i not in scanned_keys
            and len(scanned_keys) < 120
        )
        assert (
            len({Path(file).parents[1] for file in candidates_df.inputFiles()})
            <= 1 + i.bit_count()
        )


def test_two_streams_cannot_share_an_output_folder(spark, empty_dir, tmp_path):
    volunteers.stream_volunteer_intake(spark, empty_dir, str(tmp_path))
    with pytest.raises(ValueError, match="stream_volunteer_intake"):
        donations.stream_donation_intake(spark, empty_dir, str(tmp_path))
