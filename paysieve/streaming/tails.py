"""Streaming jobs that match each micro-batch against state carried over from earlier batches.

Spark's stateful operators pin a key to one partition for the life of a query, load an entire backlog
into state, and let any client's clock drive eviction. Here each micro-batch runs as a regular batch
query that detects and splits its own hot keys, and only rows that later batches may need are retained.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from paysieve.functions.times import seconds_to_micros
from paysieve.sources.batch_tables import CarryoverState
from paysieve.storage import Folder
from paysieve.streaming.runtime import StreamJob, cached

IS_NEW = "is_new"

# A row's capped event time, in epoch microseconds. The maximum across rows is the current stream time.
STREAM_TIME = "clock"


def capped_event_time(time_col: str) -> Column:
    """Cap event time at the broker timestamp, so a future-dated message cannot make other messages late."""
    return F.unix_micros(F.least(time_col, "broker_ts")).alias(STREAM_TIME)


def is_behind(
    time_col: Column | str, stream_time: int | None, delay_sec: float
) -> Column:
    """Check whether ``time_col`` lags ``stream_time`` by more than ``delay_sec``. False without a stream time."""
    return (
        F.lit(False)
        if stream_time is None
        else F.unix_micros(time_col) < stream_time - seconds_to_micros(delay_sec)
    )


class CarryoverJob(StreamJob):
    """Base class for a streaming job that carries state between micro-batches.

    Each batch appends its results before replacing the state, so a retry starts from the same state.
    """

    def __init__(self, folder: Folder, state_schema: str) -> None:
        super().__init__(folder)
        self.tail = CarryoverState(folder / "tail", state_schema)

    @abstractmethod
    def _arrivals(self, *streams: DataFrame) -> DataFrame:
        """Convert incoming messages to rows matching the state schema."""

    @abstractmethod
    def _advance(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's results and return the next state. ``df`` holds the prior state and the ``is_new`` rows."""

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        return self._arrivals(*streams).writeStream.foreachBatch(self._run_batch)

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if batch.count():
                previous_state = self.tail.before(batch_id).withColumn(
                    IS_NEW, F.lit(False)
                )
                combined_df = previous_state.unionByName(
                    batch.withColumn(IS_NEW, F.lit(True))
                )
                self.tail.replace(self._advance(combined_df, batch_id), batch_id)
