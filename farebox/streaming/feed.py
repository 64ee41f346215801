"""File source configuration and query lifecycle management for streaming jobs."""

import math
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from farebox.errors import NoInputError
from farebox.schemas import EVENT_SCHEMA
from farebox.session import temporary_settings
from farebox.sources import files

# By default, Spark ignores files over a week older than the newest one, such as late arrivals.
_READ_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


@dataclass(frozen=True)
class Feed:
    """A streaming source that reads Parquet files from a landing folder, oldest first.

    `files_per_batch` limits the ingestion rate. With a `trigger_interval`, such as "30 seconds",
    the job polls for new files; without one it processes the available files and exits. In both
    modes it stops after `run_seconds`, if set, and the next run resumes from the checkpoint.
    `state_partitions` overrides the session's shuffle partition count. `is_replay` marks archived
    data, whose event timestamps are unrelated to the current wall-clock time.
    """

    spark: SparkSession
    folder: str
    schema: StructType = field(default_factory=lambda: EVENT_SCHEMA)
    files_per_batch: int | None = None
    trigger_interval: str | None = None
    run_seconds: float | None = None
    state_partitions: int | None = None
    is_replay: bool = False

    def read(self) -> DataFrame:
        """Return a streaming DataFrame over the landing folder."""
        if not files.exists(self.spark, self.folder):
            raise NoInputError(f"The landing folder {self.folder} does not exist")
        reader = self.spark.readStream.schema(self.schema).options(**_READ_OPTIONS)
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)

    def run(
        self,
        *sinks: DataStreamWriter,
        on_progress: Callable[[list], None] | None = None,
    ) -> None:
        """Run the sinks concurrently, stopping all of them if one fails.

        `on_progress` receives the first sink's progress updates as its micro-batches complete.
        """
        trigger = {"processingTime": self.trigger_interval}
        if self.trigger_interval is None:
            trigger = {"availableNow": True}
        with self._started(sinks, **trigger) as queries:
            deadline = (
                math.inf
                if self.run_seconds is None
                else time.monotonic() + self.run_seconds
            )
            active_queries, last_reported_id = queries, -1
            while active_queries and time.monotonic() < deadline:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
                if on_progress and (
                    updates := _get_progress_after(queries[0], last_reported_id)
                ):
                    on_progress(updates)
                    last_reported_id = updates[-1].batchId

    @contextmanager
    def _started(
        self, sinks: Sequence[DataStreamWriter], **trigger
    ) -> Iterator[list[StreamingQuery]]:
        """Start one query per sink, yield the queries, and stop them on exit."""
        settings = {
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
            # Let AQE coalesce shuffle partitions when a sink caches a small batch.
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        }
        if self.state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)

        queries = []
        try:
            # Each query copies the session configuration when it starts.
            with temporary_settings(self.spark, settings):
                for sink in sinks:
                    queries.append(sink.trigger(**trigger).start())
            yield queries
        finally:
            for query in queries:
                query.stop()


def _get_progress_after(query: StreamingQuery, batch_id: int) -> list:
    """Return progress updates for batches after `batch_id`, excluding idle triggers."""
    last_progress = query.lastProgress
    updates = (
        query.recentProgress
        if last_progress and last_progress.batchId > batch_id
        else []
    )
    return [p for p in updates if p.batchId > batch_id and "addBatch" in p.durationMs]
