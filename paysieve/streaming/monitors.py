"""Sender monitors: per-sender aggregates over event-time windows, upserted into a table."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from paysieve.analytics.activity import (
    PAYMENT_COUNT_COLUMN,
    PAYMENT_WINDOW_SEC,
    RECIPIENT_COUNT_COLUMN,
    RECIPIENT_WINDOW_SEC,
)
from paysieve.analytics.topics import (
    MAX_CLOCK_SKEW_SEC,
    MONITOR_WATERMARK_DELAY_SEC,
    is_future_dated,
)
from paysieve.functions.times import SECONDS_PER_DAY, add_seconds
from paysieve.schemas import PAYMENT
from paysieve.sources.batch_tables import UpsertTable
from paysieve.sources.json_records import decode_objects
from paysieve.storage import Folder
from paysieve.streaming.runtime import StreamJob, format_duration

# Spark's initial watermark is the Unix epoch, so pre-1970 events would be late even in a backlog. Event times
# are shifted forward by about 2,000 years before windowing, in whole weeks to preserve window alignment.
_EPOCH_SHIFT_SEC = 104_358 * 7 * SECONDS_PER_DAY


@dataclass(frozen=True)
class WatermarkPolicy:
    """Controls how a monitor handles late and future-dated payments.

    The watermark trails the maximum event time by ``lateness_sec``. Payments dated more than ``max_lead_sec``
    after their arrival are counted but do not advance it. Set ``max_lead_sec`` to ``None`` to disable this check.
    """

    lateness_sec: float = MONITOR_WATERMARK_DELAY_SEC
    max_lead_sec: float | None = MAX_CLOCK_SKEW_SEC

    def moves_cutoff(self) -> Column:
        return (
            F.lit(True)
            if self.max_lead_sec is None
            else ~is_future_dated(self.max_lead_sec)
        )

    def watermarked(self, payments: DataFrame) -> DataFrame:
        """Add the ``shifted_ts`` windowing column, with a watermark that only trusted timestamps advance."""
        shifted_ts = add_seconds("tx_ts", _EPOCH_SHIFT_SEC)
        trusted_ts = F.when(self.moves_cutoff(), shifted_ts).otherwise(
            F.timestamp_seconds(F.lit(0))
        )
        watermarked_df = payments.withColumn("trusted_ts", trusted_ts).withWatermark(
            "trusted_ts", format_duration(self.lateness_sec)
        )
        # Spark applies the watermark to whichever column carries this metadata.
        event_time_metadata = watermarked_df.schema["trusted_ts"].metadata
        return watermarked_df.select(
            *payments.columns,
            shifted_ts.alias("shifted_ts", metadata=event_time_metadata),
        )


@dataclass(frozen=True)
class Measure:
    """A metric computed per sender and window, defined as a SQL ``aggregate`` over the given payment ``fields``.

    Windows are tumbling unless ``slide_sec`` is set.
    """

    stream_name: str
    column: str
    aggregate: str
    window_sec: int
    slide_sec: int | None = None
    fields: tuple[str, ...] = ()


PAYMENT_COUNTS = Measure(
    "tx_counts_5min", PAYMENT_COUNT_COLUMN, "count(*)", PAYMENT_WINDOW_SEC
)
SLIDING_PAYMENT_COUNTS = Measure(
    "tx_counts_sliding_5min",
    PAYMENT_COUNT_COLUMN,
    "count(*)",
    PAYMENT_WINDOW_SEC,
    slide_sec=60,
)
UNIQUE_RECIPIENTS = Measure(
    "unique_recipients_1h",
    RECIPIENT_COUNT_COLUMN,
    "approx_count_distinct(recipient_id)",
    RECIPIENT_WINDOW_SEC,
    fields=("recipient_id",),
)


class SenderMonitor(StreamJob):
    """Upserts the windows updated by each micro-batch. With ``echo``, also prints the first rows to the console.

    Counts and sketches are partially aggregated before the shuffle, so even a hot sender contributes
    only one row per task and window, and its state has a fixed size.
    """

    def __init__(
        self,
        folder: Folder,
        measure: Measure,
        timeliness: WatermarkPolicy = WatermarkPolicy(),
        echo: bool = False,
    ) -> None:
        super().__init__(folder)
        self.name = measure.stream_name
        self.measure = measure
        self.timeliness = timeliness
        self.echo = echo
        schema = f"window_start timestamp, window_end timestamp, sender_id string, {measure.column} bigint"
        self.windows = UpsertTable(
            folder / "windows", schema, keys=["window_start", "window_end", "sender_id"]
        )

    def feed(self) -> DataFrame:
        """Return the change feed: ``monitor``, ``batch_id``, window bounds, sender and the updated ``metric``."""
        return self.windows.changes.read_batches().select(
            F.lit(self.name).alias("monitor"),
            "batch_id",
            "window_start",
            "window_end",
            "sender_id",
            F.col(self.measure.column).alias("metric"),
        )

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        measure = self.measure
        input_schema = PAYMENT.only("sender_id", "tx_ts", *measure.fields)
        window = F.window(
            "shifted_ts",
            format_duration(measure.window_sec),
            format_duration(measure.slide_sec or measure.window_sec),
        )
        window_bounds = {
            f"window_{bound}": add_seconds(f"window.{bound}", -_EPOCH_SHIFT_SEC)
            for bound in ("start", "end")
        }
        updates = (
            self.timeliness.watermarked(
                decode_objects(messages, input_schema).where(F.isnotnull("tx_ts"))
            )
            .groupBy(window, "sender_id")
            .agg(F.expr(measure.aggregate).alias(measure.column))
            .withColumns(window_bounds)
        )
        return updates.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        self.windows.upsert(updates, batch_id)
        if self.echo:
            self.windows.changes.read_batch(batch_id).show(truncate=False)


class SenderMonitors:
    """The payment count and unique recipient monitors, each in its own subfolder of ``output_folder``."""

    def __init__(
        self,
        output_folder: Folder,
        timeliness: WatermarkPolicy = WatermarkPolicy(),
        echo: bool = False,
    ) -> None:
        self.payment_counts, self.unique_recipients = (
            SenderMonitor(
                output_folder / measure.stream_name, measure, timeliness, echo
            )
            for measure in (PAYMENT_COUNTS, UNIQUE_RECIPIENTS)
        )

    def __iter__(self) -> Iterator[SenderMonitor]:
        return iter((self.payment_counts, self.unique_recipients))

    def feed(self) -> DataFrame:
        """Return the union of both monitors' change feeds."""
        return self.payment_counts.feed().union(self.unique_recipients.feed())
