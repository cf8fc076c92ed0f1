"""Burst detection: many small payments sent in quick succession to stay under per-payment limits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.analytics.payments import is_valid, get_valid_transfers
from paysieve.operators.sessions import assign_sessions
from paysieve.operators.skew import HotKeys, salted_join
from paysieve.operators.trailing import trailing_count
from paysieve.storage import materialize

BURST_KEY = ("sender_id", "burst_start")
BURST_COLUMNS = (*BURST_KEY, "burst_end", "n_payments", "n_recipients", "total_amount")


@dataclass(frozen=True)
class BurstRule:
    """Inclusive burst thresholds. ``window_sec`` applies to the rolling count and ``max_gap_sec`` to sessionization."""

    min_amount: float = 5.0
    max_amount: float = 50.0
    min_payments: int = 8
    window_sec: float = 70.0
    max_gap_sec: float = 5.0

    def is_small(self) -> Column:
        return F.col("amount").between(self.min_amount, self.max_amount)


def detect_rapid_payments(
    payments: DataFrame, rule: BurstRule = BurstRule()
) -> DataFrame:
    """Return small payments whose sender made at least ``min_payments`` of them in the trailing window (no lookahead)."""
    small_payments = payments.where(is_valid() & rule.is_small())
    hot_keys = HotKeys.find(payments.where(rule.is_small()), "sender_id")
    rolling_counts = trailing_count(
        small_payments,
        row_id="tx_id",
        key="sender_id",
        time="tx_ts",
        seconds=rule.window_sec,
        name="n_recent",
        hot=hot_keys,
    )
    return rolling_counts.where(F.col("n_recent") >= rule.min_payments)


def detect_burst_payments(
    payments: DataFrame, rule: BurstRule = BurstRule()
) -> DataFrame:
    """Return every payment in each burst, including the earliest ones, with its ``tx_ts`` and burst aggregates."""
    small_payments = payments.where(rule.is_small())
    hot_keys = HotKeys.find(small_payments, "sender_id")
    sessionized = materialize(
        assign_sessions(
            get_valid_transfers(small_payments),
            key="sender_id",
            start="tx_ts",
            end="tx_ts",
            gap_sec=rule.max_gap_sec,
            name="burst_start",
            hot=hot_keys,
        )
    )
    bursts = (
        sessionized.groupBy(*BURST_KEY)
        .agg(
            F.max("tx_ts").alias("burst_end"),
            F.count("*").alias("n_payments"),
            F.count_distinct("recipient_id").alias("n_recipients"),
            F.sum("amount").alias("total_amount"),
        )
        .where(F.col("n_payments") >= rule.min_payments)
    )
    burst_payments = salted_join(
        sessionized, bursts, BURST_KEY, "inner", hot=hot_keys, spread_by=["tx_id"]
    )
    return burst_payments.select("tx_id", *BURST_COLUMNS, "tx_ts")
