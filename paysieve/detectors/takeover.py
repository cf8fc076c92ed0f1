"""Detect account takeover: payments made by a third party from an unknown device in a high-risk location."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.analytics.payments import get_earliest_events, is_valid
from paysieve.detectors.places import CityGridIndex
from paysieve.operators.dedup import drop_duplicates_by_key
from paysieve.operators.skew import prefilter_by_keys
from paysieve.storage import materialize

_N_EVENT_ONLY_INDICATORS = 3


@dataclass(frozen=True)
class TakeoverRule:
    min_pin_failures: int = 3
    unknown_device_prefix: str = "unknown-"
    min_signs: int = 6


def compute_takeover_indicators(
    payments: DataFrame,
    events: DataFrame,
    city_index: CityGridIndex,
    rule: TakeoverRule = TakeoverRule(),
) -> DataFrame:
    """Return valid payments with any of the six takeover indicators, using each payment's earliest app event.

    An indicator is false if its inputs are missing.
    """
    return _with_event_indicators(
        _compute_payment_indicators(payments, city_index, rule), events, rule
    ).where(F.col("n_signs") > 0)


def detect_takeovers(
    payments: DataFrame,
    events: DataFrame,
    city_index: CityGridIndex,
    rule: TakeoverRule = TakeoverRule(),
) -> DataFrame:
    """Return the rows of :func:`compute_takeover_indicators` with at least ``rule.min_signs`` indicators.

    Most payments are filtered out on their own columns, which avoids shuffling them or their events.
    """
    payment_indicators = (
        F.col("risky_place"),
        F.col("untrusted_device"),
        F.isnotnull("strange_device"),
    )
    max_possible_indicators = (
        sum(indicator.eqNullSafe(True).cast("int") for indicator in payment_indicators)
        + _N_EVENT_ONLY_INDICATORS
    )
    candidates = materialize(
        _compute_payment_indicators(payments, city_index, rule)
        .where(max_possible_indicators >= rule.min_signs)
        .distinct()
    )
    return _with_event_indicators(
        candidates, prefilter_by_keys(events, candidates, "tx_id"), rule
    ).where("is_takeover")


def _compute_payment_indicators(
    payments: DataFrame, city_index: CityGridIndex, rule: TakeoverRule
) -> DataFrame:
    device_id = F.col("device_id")
    return city_index.with_places(payments.where(is_valid())).select(
        "tx_id",
        "sender_id",
        "tx_ts",
        F.exists(
            "places",
            lambda bbox: bbox["high_risk"] & (bbox["city"] != F.col("sender_city")),
        ).alias("risky_place"),
        (~F.col("device_trusted")).alias("untrusted_device"),
        F.when(device_id.startswith(rule.unknown_device_prefix), device_id).alias(
            "strange_device"
        ),
    )


def _with_event_indicators(
    payments: DataFrame, events: DataFrame, rule: TakeoverRule
) -> DataFrame:
    logins = get_earliest_events(
        events, "pin_failures", "device_changed", "new_device_id", "is_offhours_login"
    )
    indicators = {
        "risky_place": F.col("risky_place"),
        "untrusted_device": F.col("untrusted_device"),
        "changed_device": F.col("device_changed"),
        "offhours": F.col("is_offhours_login"),
        "unknown_device": F.col("new_device_id") == F.col("strange_device"),
        "many_pin_failures": F.col("pin_failures") >= rule.min_pin_failures,
    }
    return (
        drop_duplicates_by_key(payments, "tx_id")
        .join(logins, "tx_id")
        .select(
            "tx_id",
            "sender_id",
            "tx_ts",
            *(
                indicator.eqNullSafe(True).alias(name)
                for name, indicator in indicators.items()
            ),
        )
        .withColumn("n_signs", sum(F.col(name).cast("int") for name in indicators))
        .withColumn("is_takeover", F.col("n_signs") >= rule.min_signs)
    )
