"""Stream-stream join of payments and app events on the payment id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.analytics.payments import EVENT_TOLERANCE_SEC
from paysieve.functions.times import align_down, seconds_to_micros, seconds_between
from paysieve.operators.skew import HotKeys, get_shuffle_partitions
from paysieve.schemas import APP_EVENT, PAYMENT, RecordSchema
from paysieve.sources.batch_tables import BATCH_ID, BatchTable
from paysieve.sources.json_records import decode_objects
from paysieve.storage import Folder
from paysieve.streaming.tails import (
    STREAM_TIME,
    IS_NEW,
    CarryoverJob,
    is_behind,
    capped_event_time,
)

JOIN_LATENESS_SEC = 5

_EVENT_SIGNALS = ("pin_failures", "device_changed", "is_offhours_login")
_PAYMENT_SCHEMA = "msg_offset bigint, tx_id string, sender_id string, tx_ts timestamp"
_SIGNAL_SCHEMA = "pin_failures int, device_changed boolean, is_offhours_login boolean"
_PAYMENT_FIELDS = PAYMENT.only("tx_id", "sender_id", "tx_ts")
_EVENT_FIELDS = APP_EVENT.only("tx_id", "event_id", "event_ts", *_EVENT_SIGNALS)

# Width of the join's time buckets as a multiple of the tolerance, large enough that few payments span two buckets.
_TOLERANCES_PER_PERIOD = 16


class PaymentEventJoin(CarryoverJob):
    """Joins each payment message to the event messages with the same payment id within ``tolerance_sec``.

    A row is evicted from state once both streams have advanced so far that only a message over ``lateness_sec``
    late could match it. With ``keep_unmatched``, a payment with no event is written to ``unmatched`` on eviction.
    Messages beyond the allowed lateness are counted as late, but are still joined to any rows left in state.
    """

    name = "payment_event_join"
    _SCHEMA = (
        "payment_offset bigint, event_offset bigint, tx_id string, sender_id string, tx_ts timestamp, event_id string,"
        f" event_delay_sec double, {_SIGNAL_SCHEMA}"
    )
    _TAIL_SCHEMA = f"{_PAYMENT_SCHEMA}, is_waiting boolean, event_id string, event_ts timestamp, {_SIGNAL_SCHEMA}, {STREAM_TIME} bigint"

    def __init__(
        self,
        folder: Folder,
        keep_unmatched: bool = False,
        tolerance_sec: float = EVENT_TOLERANCE_SEC,
        lateness_sec: float = JOIN_LATENESS_SEC,
    ) -> None:
        super().__init__(folder, self._TAIL_SCHEMA)
        self.keep_unmatched = keep_unmatched
        self.tolerance_sec = tolerance_sec
        self.lateness_sec = lateness_sec
        self.pairs = BatchTable(folder / "pairs", self._SCHEMA)
        self.unmatched = BatchTable(folder / "unmatched", _PAYMENT_SCHEMA)

    def read(self) -> DataFrame:
        """Return the pairs joined so far. With ``keep_unmatched``, include unmatched payments, even pending ones."""
        if not self.keep_unmatched:
            return self.pairs.read()
        last_batch_id = self.tail.last_batch()
        is_committed = F.col(BATCH_ID) <= last_batch_id
        pairs, unmatched = (
            table.read_batches().where(is_committed)
            for table in (self.pairs, self.unmatched)
        )
        pending = (
            self.tail.read_batch(last_batch_id)
            .where("is_waiting")
            .select(*self.unmatched.schema.names)
        )
        all_unmatched = (
            unmatched.drop(BATCH_ID)
            .union(pending)
            .withColumnRenamed("msg_offset", "payment_offset")
        )
        return pairs.drop(BATCH_ID).unionByName(all_unmatched, allowMissingColumns=True)

    def _arrivals(
        self, payment_messages: DataFrame, event_messages: DataFrame
    ) -> DataFrame:
        def decode_with_event_time(
            messages: DataFrame, schema: RecordSchema, time_col: str
        ) -> DataFrame:
            decoded = decode_objects(messages, schema).where(F.isnotnull(time_col))
            return decoded.select(
                "msg_offset", *schema.names, capped_event_time(time_col)
            )

        payments = decode_with_event_time(payment_messages, _PAYMENT_FIELDS, "tx_ts")
        payments = payments.withColumn("is_waiting", F.lit(self.keep_unmatched))
        return payments.unionByName(
            decode_with_event_time(event_messages, _EVENT_FIELDS, "event_ts"),
            allowMissingColumns=True,
        )

    def _advance(self, df: DataFrame, batch_id: int) -> DataFrame:
        event_time = F.coalesce("tx_ts", "event_ts")
        stream_time_exprs = _min_stream_time(~F.col(IS_NEW)), _min_stream_time(
            F.lit(True)
        )
        n_rows, previous_stream_time, stream_time = df.agg(
            F.count("*"), *stream_time_exprs
        ).first()
        late_rows = df.where(
            F.col(IS_NEW)
            & is_behind(event_time, previous_stream_time, self.lateness_sec)
        )
        n_pairs = self.pairs.append_and_count(self._new_pairs(df, n_rows), batch_id)
        self._report(batch_id, {"pairs": n_pairs, "late": late_rows.count()})

        is_expired = is_behind(
            event_time, stream_time, self.lateness_sec + self.tolerance_sec
        )
        if self.keep_unmatched:
            pairs = self.pairs.read_batch(batch_id)
            match_counts = pairs.groupBy(
                F.col("payment_offset").alias("msg_offset"), "tx_id"
            ).count()
            df = df.join(match_counts, ["msg_offset", "tx_id"], "left")
            df = df.withColumn("is_waiting", F.col("is_waiting") & F.isnull("count"))
            self.unmatched.append(df.where(F.col("is_waiting") & is_expired), batch_id)
        return df.where(~is_expired)

    def _new_pairs(self, df: DataFrame, n_rows: int) -> DataFrame:
        """Return pairs involving a new row. Hot ids are salted, with the other side's rows replicated to each salt."""
        payments, events = (
            df.dropna(subset=["tx_id", time_col]) for time_col in ("tx_ts", "event_ts")
        )
        n_payment_salts, n_event_salts = (
            F.when(
                HotKeys.find(side, "tx_id", n_rows=n_rows).is_hot,
                get_shuffle_partitions(df.sparkSession),
            ).otherwise(1)
            for side in (payments, events)
        )
        tolerance = seconds_to_micros(self.tolerance_sec)
        payment_micros = F.unix_micros("tx_ts")
        event_micros = F.unix_micros("event_ts")
        bucket_width = _TOLERANCES_PER_PERIOD * tolerance + 1
        buckets = F.array_distinct(
            F.array(
                align_down(payment_micros - tolerance, bucket_width),
                align_down(payment_micros + tolerance, bucket_width),
            )
        )
        payments = payments.select(
            *_PAYMENT_FIELDS.names,
            F.col("msg_offset").alias("payment_offset"),
            F.col(IS_NEW).alias("is_new_payment"),
            F.pmod(F.hash("msg_offset"), n_payment_salts).alias("payment_lane"),
            F.explode(buckets).alias("period"),
        ).withColumn("event_lane", F.explode(F.sequence(F.lit(0), n_event_salts - 1)))
        events = events.select(
            *_EVENT_FIELDS.names,
            F.col("msg_offset").alias("event_offset"),
            F.col(IS_NEW).alias("is_new_event"),
            F.pmod(F.hash("msg_offset"), n_event_salts).alias("event_lane"),
            align_down(event_micros, bucket_width).alias("period"),
        ).withColumn(
            "payment_lane", F.explode(F.sequence(F.lit(0), n_payment_salts - 1))
        )
        return (
            payments.join(events, ["tx_id", "period", "payment_lane", "event_lane"])
            .where(
                (F.abs(event_micros - payment_micros) <= tolerance)
                & (F.col("is_new_payment") | F.col("is_new_event"))
            )
            .withColumn("event_delay_sec", seconds_between("tx_ts", "event_ts"))
        )


def _min_stream_time(condition: Column) -> Column:
    """Return an aggregate for the event time both streams have reached, or null if either has no matching rows."""
    max_payment_time, max_event_time = (
        F.max(F.when(condition & F.isnotnull(time_col), F.col(STREAM_TIME)))
        for time_col in ("tx_ts", "event_ts")
    )
    return F.when(
        max_payment_time.isNotNull() & max_event_time.isNotNull(),
        F.least(max_payment_time, max_event_time),
    )
