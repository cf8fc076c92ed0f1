"""Utilities for starting, monitoring and stopping streaming queries."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, suppress
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paysieve.session import apply_defaults
from paysieve.storage import Folder

logger = logging.getLogger(__name__)

_POLL_SEC = 1

# State grows with the number of senders and payments, so any session that runs a stream defaults to off-heap state.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass
class Progress:
    """Cumulative metrics for a streaming query since it was started.

    Spark counts late rows after partial aggregation, so one late row may represent several messages.
    """

    name: str
    last_batch: int = -1
    input_rows: int = 0
    late_rows: int = 0

    def update(self, query: StreamingQuery) -> None:
        last_progress = query.lastProgress
        if last_progress is None or last_progress.batchId <= self.last_batch:
            return
        for batch in query.recentProgress:
            # An idle query also reports progress, using the ID of a batch that has not run yet.
            if batch.batchId > self.last_batch and "addBatch" in batch.durationMs:
                late_rows = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in batch.stateOperators
                )
                logger.log(
                    logging.WARNING if late_rows else logging.INFO,
                    "%s batch %d: read %d rows in %d ms, dropped %d as late",
                    self.name,
                    batch.batchId,
                    batch.numInputRows,
                    batch.batchDuration,
                    late_rows,
                )
                self.last_batch = batch.batchId
                self.input_rows += batch.numInputRows
                self.late_rows += late_rows


def supervise(queries: Sequence[StreamingQuery]) -> list[Progress]:
    """Log batch progress until all queries terminate. If one fails, stop the others and raise its error."""
    progress = [Progress(query.name) for query in queries]
    try:
        while True:
            active_queries = [query for query in queries if query.isActive]
            for query, query_progress in zip(queries, progress):
                query_progress.update(query)
                if error := query.exception():
                    raise error
            if not active_queries:
                return progress
            active_queries[0].awaitTermination(_POLL_SEC)
    finally:
        for query in queries:
            query.stop()


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and outputs in one folder.

    When restarted on the same folder, it resumes from the checkpoint without data loss or double counting.
    """

    name: str

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer that defines the job's transformation and sink."""

    def _trigger(self, trigger_sec: float | None) -> Mapping[str, Any]:
        return (
            {"availableNow": True}
            if trigger_sec is None
            else {"processingTime": format_duration(trigger_sec)}
        )

    def start(
        self, *streams: DataFrame, trigger_sec: float | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``trigger_sec``. If ``None``, process the available data and stop."""
        apply_defaults(streams[0].sparkSession, _STATE_DEFAULTS)
        writer = (
            self._writer(*streams)
            .queryName(self.name)
            .trigger(**self._trigger(trigger_sec))
        )
        return writer.option(
            "checkpointLocation", (self.folder / "progress").path
        ).start()

    def drain(self, *streams: DataFrame) -> Progress:
        """Process all available data and record the input and late row counts under ``runs``."""
        query = self.start(*streams)
        [progress] = supervise([query])
        (self.folder / "runs").report(f"run-{query.runId}", asdict(progress))
        return progress

    def reports(self) -> list[dict[str, Any]]:
        """Return the job's reported metrics, one entry per non-empty batch."""
        reports_folder = self.folder / "reports"
        return [
            reports_folder.read_json(name.removesuffix(".json"))
            for name in reports_folder.names()
        ]

    def _report(self, batch_id: int, metrics: Mapping[str, Any]) -> None:
        logger.info("%s batch %d: %s", self.name, batch_id, metrics)
        with suppress(FileExistsError):
            (self.folder / "reports").write_json(f"batch-{batch_id:08d}", dict(metrics))

    def _once(self, name: str, action: Callable[[], Any]) -> Any:
        """Run ``action`` on the job's first start only, and return the persisted result on restarts."""
        return (self.folder / "setup").once(name, action)


def start_all(
    jobs: Sequence[StreamJob], messages: DataFrame, trigger_sec: float | None
) -> list[StreamingQuery]:
    """Start all jobs on the same message stream. If one fails to start, stop those already started."""
    with ExitStack() as cleanup_stack:
        queries = []
        for job in jobs:
            queries.append(job.start(messages, trigger_sec=trigger_sec))
            cleanup_stack.callback(queries[-1].stop)
        cleanup_stack.pop_all()
    return queries


class AppendOnlyJob(StreamJob):
    """A streaming job with a single append-only output, written exactly once by Spark's built-in file sink."""

    schema: str

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Return the rows to append."""

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            self.transform(*streams)
            .writeStream.format("parquet")
            .option("path", (self.folder / "rows").path)
        )

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(
            (self.folder / "rows").path
        )


def format_duration(seconds: float) -> str:
    """Format seconds as an interval string for triggers, windows and watermarks."""
    return f"{round(seconds * 1_000)} milliseconds"


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across several writes, and unpersist it on exit."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()
