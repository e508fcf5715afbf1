"""Shared streaming infrastructure: the request source, deduplication, and exactly-once output.

Requests may arrive arbitrarily late, so there is no watermark: every request's `seq` stays in
Spark's state store, and duplicates are dropped whenever they arrive. Each micro-batch is then
validated by the batch operators, whose joins and windows split hot keys. Per-key streaming state
could not handle this skew, as it sends all of a key's rows to one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from almoner.operators.joins import union_all
from almoner.operators.requests import extract_form_posts
from almoner.operators.rules import is_accepted
from almoner.schema import FORM_REQUESTS, Table
from almoner.session import run_concurrently
from almoner.sources.increments import BatchLog, UpsertTable
from almoner.sources.key_sets import KeySet
from almoner.sources.outputs import resolve_output_folder
from almoner.sources.scratch import scratch_scope
from almoner.sources.tables import DataDir, require_table, read_tables


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a stream, which reads source files oldest first.

    Without an `interval` (such as "1 minute"), the stream stops after processing available data.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


class StreamJob:
    """A streaming job and its output folder. Reusing the folder resumes from the checkpoint."""

    def __init__(
        self, spark: SparkSession, name: str, data_dir: DataDir, output_dir: str | None
    ):
        self.spark = spark
        self.tables = read_tables(spark, data_dir)
        self._feed = require_table(spark, data_dir, FORM_REQUESTS.name)
        self._folder = resolve_output_folder(spark, name, data_dir, output_dir)
        self._checkpoint = self._folder / "checkpoint" / name
        if other_streams := set((self._folder / "checkpoint").children()) - {name}:
            raise ValueError(
                f"{output_dir} already belongs to the stream {other_streams.pop()}."
            )

    def log(self, name: str) -> BatchLog:
        return BatchLog(self._folder / name)

    def table(
        self, name: str, keys: Sequence[str], initial_df: DataFrame
    ) -> UpsertTable:
        """Open an output table, initializing it from `initial_df` on the job's first run."""
        return UpsertTable.start(self._folder / name, initial_df, keys, "opening")

    def key_set(self, name: str, initial_df: DataFrame) -> KeySet:
        """Open a key set in the job's state, initializing it from `initial_df` on the first run."""
        return KeySet(self._folder / "state" / name, initial_df)

    def run(
        self,
        table: Table,
        kinds: Sequence[str],
        process_batch: Callable[[DataFrame, str], None],
        pace: TriggerConfig,
    ) -> None:
        """Call `process_batch(batch_df, stamp)` for each micro-batch of form posts to `table`."""

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark) as scratch:
                # Re-read through the job's own session, where adaptive query execution is enabled.
                path = f"{scratch.path}/batch"
                batch_df.write.parquet(path)
                process_batch(
                    self.spark.read.schema(batch_df.schema).parquet(path),
                    f"batch-{batch_id}",
                )

        trigger = (
            {"processingTime": pace.interval}
            if pace.interval
            else {"availableNow": True}
        )
        query = (
            extract_form_posts(self._read_feed(pace), table, kinds)
            .dropDuplicates(["seq"])
            .writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", self._checkpoint.path)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not (self._checkpoint / "commits").children():
            # The source has no files yet. Process an empty batch so every output has a schema.
            empty_df = self.spark.createDataFrame([], FORM_REQUESTS.struct)
            process_batch(extract_form_posts(empty_df, table, kinds), "empty")

    def record_verdicts(
        self, validated_df: DataFrame, stamp: str, *extra_writes: Callable[[], None]
    ) -> None:
        """Append accepted and rejected requests to their logs, concurrently with `extra_writes`."""
        run_concurrently(
            self.spark,
            lambda: self.log("accepted").append(
                validated_df.where(is_accepted()), stamp
            ),
            lambda: self.log("refused").append(
                validated_df.where(~is_accepted()), stamp
            ),
            *extra_writes,
        )

    def verdicts(self) -> DataFrame:
        """Return all validation results so far from the `accepted` and `refused` logs."""
        return union_all(self.log(name).read() for name in ("accepted", "refused"))

    def _read_feed(self, pace: TriggerConfig) -> DataFrame:
        reader = self.spark.readStream.schema(FORM_REQUESTS.struct)
        if pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
        path = self._feed.path
        if self._feed.is_file():
            # The file source accepts a single file only if its path is a glob pattern.
            folder, _, name = path.rpartition("/")
            path = f"{folder}/{{{name}}}"
        return reader.parquet(path)
