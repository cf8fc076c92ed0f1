"""Streaming detection of bursts and round trips, using the same rules and operators as batch detection."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.analytics.payments import TRANSFER_COLUMNS, is_valid
from paysieve.detectors.bursts import BURST_COLUMNS, BURST_KEY, BurstRule
from paysieve.detectors.hops import HopRule
from paysieve.detectors.round_trips import ROUND_TRIP_RULE, find_new_round_trips
from paysieve.operators.sessions import assign_sessions
from paysieve.operators.skew import HotKeys, salted_join
from paysieve.schemas import PAYMENT
from paysieve.sources.batch_tables import (
    BATCH_ID,
    INITIAL_LOAD,
    BatchTable,
    CarryoverState,
)
from paysieve.sources.json_records import decode_objects
from paysieve.storage import Folder, materialize
from paysieve.streaming.tails import (
    STREAM_TIME,
    IS_NEW,
    CarryoverJob,
    is_behind,
    capped_event_time,
)

# Dropping a single payment can hide a whole pattern, so the detectors allow more lateness than the monitors.
PATTERN_LATENESS_SEC = 600


class _PatternStream(CarryoverJob):
    """Base class for detectors that run on valid payments, deduplicated by ID, parties, amount and timestamp.

    Payments more than ``lateness_sec`` behind stream time are dropped and counted, as they could be duplicates
    of evicted rows. The rest are retained in the carryover state for ``lateness_sec + memory_sec``.
    """

    _TRANSFER = "tx_id string, sender_id string, recipient_id string, amount double, tx_ts timestamp"

    def __init__(
        self, folder: Folder, predicate: Column, lateness_sec: float, memory_sec: float
    ) -> None:
        super().__init__(folder, f"{self._TRANSFER}, {STREAM_TIME} bigint")
        self.lateness_sec = lateness_sec
        self._wanted = predicate
        self._memory_sec = memory_sec

    @abstractmethod
    def _detect(self, transfers: DataFrame, stream_time: int, batch_id: int) -> None:
        """Write the incremental results for the ``is_new`` rows of the deduplicated ``transfers``."""

    def _arrivals(self, messages: DataFrame) -> DataFrame:
        transfers = decode_objects(messages, PAYMENT.only(*TRANSFER_COLUMNS))
        eligible_transfers = transfers.where(
            F.isnotnull("tx_id") & is_valid() & self._wanted
        )
        return eligible_transfers.select(*TRANSFER_COLUMNS, capped_event_time("tx_ts"))

    def _advance(self, df: DataFrame, batch_id: int) -> DataFrame:
        previous_stream_time, stream_time = df.agg(
            F.max(F.when(~F.col(IS_NEW), F.col(STREAM_TIME))), F.max(STREAM_TIME)
        ).first()
        is_late = F.col(IS_NEW) & is_behind(
            "tx_ts", previous_stream_time, self.lateness_sec
        )
        grouped = df.where(~is_late).groupBy(*TRANSFER_COLUMNS)
        transfers = materialize(
            grouped.agg(
                F.max(STREAM_TIME).alias(STREAM_TIME), F.bool_and(IS_NEW).alias(IS_NEW)
            )
        )
        self._detect(transfers, stream_time, batch_id)
        self._report(batch_id, {"late": df.where(is_late).count()})
        return transfers.where(
            ~is_behind("tx_ts", stream_time, self.lateness_sec + self._memory_sec)
        )


class RoundTripStream(_PatternStream):
    """Detects round trips by matching each micro-batch against itself and the payments retained in state."""

    name = "round_trips"
    _SCHEMA = (
        "out_tx_id string, back_tx_id string, sender_id string, recipient_id string,"
        " out_ts timestamp, back_ts timestamp, out_amount double, back_amount double"
    )

    def __init__(
        self,
        folder: Folder,
        rule: HopRule = ROUND_TRIP_RULE,
        lateness_sec: float = PATTERN_LATENESS_SEC,
    ) -> None:
        super().__init__(folder, F.lit(True), lateness_sec, memory_sec=rule.max_gap_sec)
        self.rule = rule
        self.pairs = BatchTable(folder / "pairs", self._SCHEMA)

    def read(self) -> DataFrame:
        return self.pairs.read()

    def _detect(self, transfers: DataFrame, stream_time: int, batch_id: int) -> None:
        self.pairs.append(find_new_round_trips(transfers, IS_NEW, self.rule), batch_id)


class BurstStream(_PatternStream):
    """Detects bursts by sessionizing each sender's small payments across micro-batches.

    Spark's session windows would hold all of a sender's payments and distinct recipients in one task.
    Instead, sessions are stored as partial aggregates, one per recipient. Each batch merges the partials
    of open sessions with the new payments, using the same parallel operator as batch detection.
    """

    name = "bursts"
    _SPAN = "sender_id string, burst_start timestamp, burst_end timestamp, n_payments bigint, total_amount double"

    def __init__(
        self,
        folder: Folder,
        rule: BurstRule = BurstRule(),
        lateness_sec: float = PATTERN_LATENESS_SEC,
    ) -> None:
        super().__init__(folder, rule.is_small(), lateness_sec, memory_sec=0)
        self.rule = rule
        self.pieces = CarryoverState(
            folder / "pieces", f"{self._SPAN}, recipient_id string"
        )
        self.sessions = BatchTable(
            folder / "sessions", f"{self._SPAN}, n_recipients bigint, is_open boolean"
        )

    def read(self) -> DataFrame:
        """Return all closed bursts and the latest snapshot of each open burst."""
        latest_batch_id = max(self.sessions.batch_ids(), default=INITIAL_LOAD)
        current_sessions = self.sessions.read_batches().where(
            ~F.col("is_open") | (F.col(BATCH_ID) == latest_batch_id)
        )
        return current_sessions.where(self._is_burst()).select(*BURST_COLUMNS)

    def _is_burst(self) -> Column:
        return F.col("n_payments") >= self.rule.min_payments

    def _detect(self, transfers: DataFrame, stream_time: int, batch_id: int) -> None:
        new_partials = transfers.where(IS_NEW).select(
            "sender_id",
            F.col("tx_ts").alias("burst_start"),
            F.col("tx_ts").alias("burst_end"),
            F.lit(1).alias("n_payments"),
            F.col("amount").alias("total_amount"),
            "recipient_id",
        )
        open_sessions = self.sessions.read_batch(
            self.pieces.last_batch(batch_id)
        ).where("is_open")
        self.pieces.replace(
            self._regroup(new_partials, self.pieces.before(batch_id), open_sessions),
            batch_id,
        )
        sessions = (
            self.pieces.read_batch(batch_id)
            .groupBy(*BURST_KEY)
            .agg(*_burst_aggregates(), F.count("*").alias("n_recipients"))
            .withColumn(
                "is_open",
                ~is_behind(
                    "burst_end", stream_time, self.lateness_sec + self.rule.max_gap_sec
                ),
            )
        )
        self.sessions.append(
            sessions.where(F.col("is_open") | self._is_burst()), batch_id
        )

    def _regroup(
        self,
        new_partials: DataFrame,
        previous_partials: DataFrame,
        open_sessions: DataFrame,
    ) -> DataFrame:
        """Merge new payments with open sessions and return partial aggregates per session and recipient."""
        hot_senders = HotKeys.find(
            new_partials.unionByName(previous_partials), "sender_id"
        )
        open_keys = open_sessions.select(*BURST_KEY)
        open_partials = salted_join(
            previous_partials,
            open_keys,
            BURST_KEY,
            "semi",
            hot=hot_senders,
            spread_by=["recipient_id"],
        )
        sessionized = assign_sessions(
            new_partials.unionByName(open_partials).withColumnRenamed(
                "burst_start", "piece_start"
            ),
            key="sender_id",
            start="piece_start",
            end="burst_end",
            gap_sec=self.rule.max_gap_sec,
            name="burst_start",
            hot=hot_senders,
        )
        return sessionized.groupBy(*BURST_KEY, "recipient_id").agg(*_burst_aggregates())


def _burst_aggregates() -> list[Column]:
    return [
        F.max("burst_end").alias("burst_end"),
        F.sum("n_payments").alias("n_payments"),
        F.sum("total_amount").alias("total_amount"),
    ]
