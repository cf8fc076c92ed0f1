"""Detect round trips: funds sent to an account and quickly returned to disguise their origin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.analytics.payments import TRANSFER_COLUMNS, is_valid
from paysieve.detectors.hops import HopRule, AdaptiveHopGrid
from paysieve.functions.times import align_down, seconds_to_micros
from paysieve.operators.skew import size_aware_join
from paysieve.storage import materialize

ROUND_TRIP_RULE = HopRule(
    min_gap_sec=30, max_gap_sec=120, min_ratio=0.90, max_ratio=0.99
)

_REVERSE_JOIN_KEYS = {"sender_id": "recipient_id", "recipient_id": "sender_id"}
_PAIR_COLUMNS = {
    "out_tx_id": "prev_tx_id",
    "back_tx_id": "next_tx_id",
    "sender_id": "prev_sender_id",
    "recipient_id": "prev_recipient_id",
    "out_ts": "prev_tx_ts",
    "back_ts": "next_tx_ts",
    "out_amount": "prev_amount",
    "back_amount": "next_amount",
}

# Time bucket width as a multiple of the maximum gap, wide enough that few search ranges span two buckets.
_GAPS_PER_PERIOD = 16
_BYTES_PER_CHANNEL = 32


def find_new_round_trips(
    payments: DataFrame, is_new_col: str, rule: HopRule = ROUND_TRIP_RULE
) -> DataFrame:
    """Return the round trips in which ``is_new_col`` is true for at least one payment."""
    transfers = _find_bidirectional_transfers(payments, rule, is_new_col)
    grid = AdaptiveHopGrid(transfers, rule, _REVERSE_JOIN_KEYS)
    new_transfers = transfers.where(is_new_col)
    old_transfers = transfers.where(~F.col(is_new_col))
    return _select_round_trip_columns(
        grid.pairs(new_transfers, transfers).union(
            grid.pairs(old_transfers, new_transfers)
        )
    )


def round_trips(payments: DataFrame, rule: HopRule = ROUND_TRIP_RULE) -> DataFrame:
    """Return every pair of an archived outgoing payment and a matching return payment."""
    transfers = _find_bidirectional_transfers(payments, rule)
    return _select_round_trip_columns(
        AdaptiveHopGrid(transfers, rule, _REVERSE_JOIN_KEYS).pairs(transfers, transfers)
    )


def detect_round_trip_payments(
    payments: DataFrame, rule: HopRule = ROUND_TRIP_RULE
) -> DataFrame:
    """Return each archived payment that is either leg of a round trip, without enumerating the pairs."""
    return (
        AdaptiveHopGrid(
            _find_bidirectional_transfers(payments, rule), rule, _REVERSE_JOIN_KEYS
        )
        .members()
        .select(*TRANSFER_COLUMNS)
    )


def _select_round_trip_columns(hops: DataFrame) -> DataFrame:
    return hops.select(
        *(F.col(source).alias(name) for name, source in _PAIR_COLUMNS.items())
    )


def _find_bidirectional_transfers(
    payments: DataFrame, rule: HopRule, *extra_cols: str
) -> DataFrame:
    """Return the distinct, valid payments between accounts that pay each other at about the same time.

    The ``channel`` key is a 64-bit hash of an account pair and a time bucket. Few channels are bidirectional, so
    prefiltering on them removes nearly all payments before the join. Hash collisions only add extra candidates.
    """
    valid_payments = payments.where(is_valid()).select(*TRANSFER_COLUMNS, *extra_cols)
    tx_micros = F.unix_micros("tx_ts")
    max_gap_micros = seconds_to_micros(rule.max_gap_sec)
    account_pair_hash = F.xxhash64(
        F.least("sender_id", "recipient_id"), F.greatest("sender_id", "recipient_id")
    )

    def build_channel_key(micros: Column) -> Column:
        return F.xxhash64(
            account_pair_hash, align_down(micros, _GAPS_PER_PERIOD * max_gap_micros)
        )

    channels_in_range = F.explode(
        F.array_distinct(
            F.array(
                build_channel_key(tx_micros - max_gap_micros),
                build_channel_key(tx_micros + max_gap_micros),
            )
        )
    )
    bidirectional_channels = materialize(
        valid_payments.select(
            channels_in_range.alias("channel"),
            (F.col("sender_id") < F.col("recipient_id")).alias("direction"),
        )
        .groupBy("channel")
        .agg((F.min("direction") != F.max("direction")).alias("both_ways"))
        .where("both_ways")
        .select("channel")
    )
    n_bytes = bidirectional_channels.count() * _BYTES_PER_CHANNEL
    keyed = valid_payments.withColumn("channel", build_channel_key(tx_micros))
    candidates = size_aware_join(
        keyed, bidirectional_channels, ["channel"], "semi", lookup_bytes=n_bytes
    )
    return materialize(candidates.drop("channel").distinct())
