"""Sender velocity metrics: exact batch equivalents of the two streaming monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.times import seconds_to_interval, period_start
from paysieve.operators.skew import HotKeys
from paysieve.operators.trailing import trailing_count, trailing_distinct_count

PAYMENT_COUNT_COLUMN = "tx_count_last_5min"
RECIPIENT_COUNT_COLUMN = "unique_recipients_1h"
PAYMENT_WINDOW_SEC = 300
RECIPIENT_WINDOW_SEC = 3_600


def compute_rolling_payment_counts(
    payments: DataFrame, window_sec: float = PAYMENT_WINDOW_SEC
) -> DataFrame:
    """For each payment with a sender and timestamp, count the sender's payments in the trailing window."""
    timestamped = payments.dropna(subset=["sender_id", "tx_ts"])
    hot_keys = HotKeys.find(timestamped, "sender_id")
    return trailing_count(
        timestamped,
        row_id="tx_id",
        key="sender_id",
        time="tx_ts",
        seconds=window_sec,
        name=PAYMENT_COUNT_COLUMN,
        hot=hot_keys,
    )


def compute_rolling_recipient_counts(
    payments: DataFrame, window_sec: float = RECIPIENT_WINDOW_SEC
) -> DataFrame:
    """For each payment with a sender and timestamp, count the sender's distinct recipients in the trailing window."""
    timestamped = payments.dropna(subset=["sender_id", "tx_ts"])
    return trailing_distinct_count(
        timestamped,
        row_id="tx_id",
        key="sender_id",
        time="tx_ts",
        value="recipient_id",
        seconds=window_sec,
        name=RECIPIENT_COUNT_COLUMN,
        hot=HotKeys.find(timestamped, "sender_id"),
    )


def aggregate_hourly_activity(payments: DataFrame) -> DataFrame:
    """Compute the payment count, distinct recipient count and peak five-minute count per sender and UTC hour."""
    n_slots = RECIPIENT_WINDOW_SEC // PAYMENT_WINDOW_SEC
    slot = F.floor(
        F.pmod(F.unix_seconds("tx_ts"), F.lit(RECIPIENT_WINDOW_SEC))
        / PAYMENT_WINDOW_SEC
    )
    window_start = period_start("tx_ts", RECIPIENT_WINDOW_SEC).alias("window_start")

    def aggregate_by_hour(df: DataFrame) -> DataFrame:
        # One counter per five-minute slot lets a single aggregation cover both window sizes.
        grouped = df.withColumn("slot", slot).groupBy(window_start, "sender_id")
        return grouped.agg(
            F.count("*").alias("n_payments"),
            F.count_distinct("recipient_id").alias(RECIPIENT_COUNT_COLUMN),
            F.greatest(
                *(F.count_if(F.col("slot") == index) for index in range(n_slots))
            ).alias("max_tx_count_5min"),
        )

    timestamped = payments.where(F.isnotnull("tx_ts")).select(
        "tx_id", "sender_id", "recipient_id", "tx_ts"
    )
    hourly_stats = HotKeys.find(payments, "sender_id").route_distinct(
        timestamped, aggregate_by_hour
    )
    window_end = (
        F.col("window_start") + seconds_to_interval(RECIPIENT_WINDOW_SEC)
    ).alias("window_end")
    return hourly_stats.select("window_start", window_end, *hourly_stats.columns[1:])
