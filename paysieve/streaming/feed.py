"""Change feed for both sender monitors, emitted per arrival-time interval."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.analytics.activity import RECIPIENT_COUNT_COLUMN
from paysieve.analytics.topics import TRIGGER_SEC
from paysieve.functions.times import seconds_to_micros, period_end, period_start
from paysieve.operators.running import RunningAggregate, running_in_blocks
from paysieve.operators.skew import size_aware_join
from paysieve.schemas import PAYMENT
from paysieve.sources.batch_tables import UpsertTable
from paysieve.sources.json_records import decode_objects
from paysieve.storage import Folder
from paysieve.streaming.monitors import (
    PAYMENT_COUNTS,
    UNIQUE_RECIPIENTS,
    Measure,
    WatermarkPolicy,
)
from paysieve.streaming.tails import STREAM_TIME, IS_NEW, CarryoverJob

_MEASURES = (PAYMENT_COUNTS, UNIQUE_RECIPIENTS)
_WINDOW_KEY = ("query_name", "window_start", "window_end", "sender_id")
_STEP_SCHEMA = (
    "query_name string, batch_ts timestamp, window_start timestamp, window_end timestamp, sender_id string,"
    " n_messages bigint"
)
_BYTES_PER_STEP = 48


class MonitorFeed(CarryoverJob):
    """Emits one row for each window and sender updated in a step, with running totals through that step.

    A step groups the messages that arrived in one aligned ``step_sec`` interval, regardless of micro-batch, so a
    backlog produces the same feed as live traffic. A monitor drops a message if its window ends at or before the
    watermark: the maximum event time of all earlier steps minus the allowed lateness. Open windows are kept as state.
    """

    name = "monitor_feed"

    def __init__(
        self,
        folder: Folder,
        timeliness: WatermarkPolicy = WatermarkPolicy(),
        step_sec: int = TRIGGER_SEC,
    ) -> None:
        super().__init__(
            folder, f"{_STEP_SCHEMA}, recipient_id string, {STREAM_TIME} bigint"
        )
        self.timeliness = timeliness
        self.step_sec = step_sec
        schema = f"{_STEP_SCHEMA}, {RECIPIENT_COUNT_COLUMN} bigint"
        self.changes = UpsertTable(
            folder / "feed", schema, keys=["batch_ts", *_WINDOW_KEY]
        )

    def _arrivals(self, messages: DataFrame) -> DataFrame:
        def build_window_struct(measure: Measure) -> Column:
            return F.struct(
                F.lit(measure.stream_name).alias("query_name"),
                period_start("tx_ts", measure.window_sec).alias("window_start"),
                period_end("tx_ts", measure.window_sec).alias("window_end"),
                F.when(
                    F.lit(measure is UNIQUE_RECIPIENTS), F.col("recipient_id")
                ).alias("recipient_id"),
            )

        payments = decode_objects(
            messages, PAYMENT.only("sender_id", "recipient_id", "tx_ts")
        ).where(F.isnotnull("tx_ts"))
        return payments.select(
            period_start("broker_ts", self.step_sec).alias("batch_ts"),
            "sender_id",
            F.lit(1).cast("bigint").alias("n_messages"),
            F.when(self.timeliness.moves_cutoff(), F.unix_micros("tx_ts")).alias(
                STREAM_TIME
            ),
            F.inline(F.array(*map(build_window_struct, _MEASURES))),
        )

    def _advance(self, df: DataFrame, batch_id: int) -> DataFrame:
        step = F.unix_seconds("batch_ts")
        carryover_step = F.when(~F.col(IS_NEW), step)
        resume_step, latest_step, n_steps = df.agg(
            F.max(carryover_step), F.max(step), F.count_distinct(step)
        ).first()
        # Assign messages from a lagging partition to the last step the feed processed.
        resume_ts = F.timestamp_seconds(F.lit(resume_step).cast("bigint"))
        df = df.withColumn(
            "batch_ts", F.greatest("batch_ts", F.when(F.col(IS_NEW), resume_ts))
        )

        steps = df.groupBy("batch_ts").agg(
            (
                F.max(STREAM_TIME) - seconds_to_micros(self.timeliness.lateness_sec)
            ).alias("sets")
        )
        watermarks = running_in_blocks(
            steps, [], ["batch_ts"], cutoff=RunningAggregate("max", "sets", "before")
        ).drop("sets")
        watermarked = size_aware_join(
            df,
            watermarks,
            ["batch_ts"],
            "inner",
            lookup_bytes=n_steps * _BYTES_PER_STEP,
        )
        is_late = F.col(IS_NEW) & _is_window_closed(F.col("cutoff"))
        late_count_exprs = (
            F.sum(F.when(is_late & _matches_measure(measure), 1).otherwise(0))
            for measure in _MEASURES
        )
        latest_watermark, *late_counts = watermarked.agg(
            F.max("cutoff"), *late_count_exprs
        ).first()

        on_time = watermarked.where(~is_late)
        self.changes.upsert(_compute_window_updates(on_time), batch_id)
        self._report(
            batch_id,
            {
                f"late_for_{measure.stream_name}": n
                for measure, n in zip(_MEASURES, late_counts)
            },
        )
        # Group the latest step separately: it may continue in the next batch and must not advance its own watermark.
        return (
            on_time.where(~_is_window_closed(F.lit(latest_watermark)))
            .groupBy(*_WINDOW_KEY, "recipient_id", step == latest_step)
            .agg(
                F.sum("n_messages").alias("n_messages"),
                *(F.max(name).alias(name) for name in ("batch_ts", STREAM_TIME)),
            )
        )


def _matches_measure(measure: Measure) -> Column:
    return F.col("query_name") == measure.stream_name


def _is_window_closed(watermark: Column) -> Column:
    return (F.unix_micros("window_end") <= watermark).eqNullSafe(True)


def _compute_window_updates(on_time: DataFrame) -> DataFrame:
    """Compute running totals for updated windows, pre-aggregating to one row per step to avoid sender skew."""
    new_recipients = (
        on_time.where(F.isnotnull("recipient_id"))
        .groupBy(*_WINDOW_KEY, "recipient_id")
        .agg(F.min("batch_ts").alias("batch_ts"), F.lit(1).alias("newcomer"))
    )
    running_window = Window.partitionBy(*_WINDOW_KEY).orderBy("batch_ts")
    return (
        on_time.unionByName(new_recipients, allowMissingColumns=True)
        .groupBy(*_WINDOW_KEY, "batch_ts")
        .agg(
            F.sum("n_messages").alias("n"),
            F.count("newcomer").alias("n_newcomers"),
            F.bool_or(IS_NEW).alias(IS_NEW),
        )
        .withColumn("n_messages", F.sum("n").over(running_window))
        .withColumn(
            RECIPIENT_COUNT_COLUMN,
            F.when(
                _matches_measure(UNIQUE_RECIPIENTS),
                F.sum("n_newcomers").over(running_window),
            ),
        )
        .where(IS_NEW)
    )
