"""Run the fraud detectors and evaluate them against the reported labels."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.concurrency import map_concurrently
from paysieve.detectors.bursts import BurstRule, detect_burst_payments
from paysieve.detectors.hops import HopRule
from paysieve.detectors.layering import LayeringRule, detect_chain_payments
from paysieve.detectors.places import CityGridIndex, detect_payments_outside_home_city
from paysieve.detectors.round_trips import ROUND_TRIP_RULE, detect_round_trip_payments
from paysieve.detectors.takeover import TakeoverRule, detect_takeovers
from paysieve.operators.totals import create_placeholder_rows
from paysieve.schemas import SCENARIOS


@dataclass(frozen=True)
class DetectorRules:
    """Thresholds for each detector. The geo anomaly detector needs only the city bounding boxes."""

    account_takeover: TakeoverRule = TakeoverRule()
    rapid_fire: BurstRule = BurstRule()
    round_trip: HopRule = ROUND_TRIP_RULE
    layering: LayeringRule = LayeringRule()


@dataclass(frozen=True)
class DetectorInputs:
    """Input tables for the detectors."""

    payments: DataFrame
    app_events: DataFrame
    accounts: DataFrame
    city_boxes: DataFrame

    @cached_property
    def cities(self) -> CityGridIndex:
        return CityGridIndex(self.city_boxes)


# Each detector returns one row per flagged payment, including tx_id, sender_id and tx_ts.
DETECTORS: dict[str, Callable[[DetectorInputs, DetectorRules], DataFrame]] = {
    "account_takeover": lambda inputs, rules: detect_takeovers(
        inputs.payments, inputs.app_events, inputs.cities, rules.account_takeover
    ),
    "rapid_fire": lambda inputs, rules: detect_burst_payments(
        inputs.payments, rules.rapid_fire
    ),
    "geo_anomaly": lambda inputs, rules: detect_payments_outside_home_city(
        inputs.payments, inputs.cities
    ),
    "round_trip": lambda inputs, rules: detect_round_trip_payments(
        inputs.payments, rules.round_trip
    ),
    "layering": lambda inputs, rules: detect_chain_payments(
        inputs.payments, inputs.accounts, rules.layering
    ),
}


def run_detectors(
    inputs: DetectorInputs,
    scenarios: Sequence[str] = SCENARIOS,
    rules: DetectorRules = DetectorRules(),
) -> DataFrame:
    """Run the selected detectors and return one row per flagged payment and scenario."""
    if not scenarios or not set(scenarios) <= set(DETECTORS):
        raise ValueError(
            f"choose one or more of the detectors {list(DETECTORS)}, not {list(scenarios)}"
        )

    def run_detector(name: str) -> DataFrame:
        return DETECTORS[name](inputs, rules).select(
            "tx_id", F.lit(name).alias("scenario"), "sender_id", "tx_ts"
        )

    # Some detectors eagerly materialize intermediate results, so build them concurrently.
    return reduce(
        DataFrame.union,
        map_concurrently(
            inputs.payments.sparkSession, run_detector, dict.fromkeys(scenarios)
        ),
    )


def compute_precision_recall(detections: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute per-scenario precision and recall of ``detections`` against the reported ``fraud_type`` labels."""
    labelled = payments.where(F.col("fraud_type").isin(*SCENARIOS))
    detections_and_labels = (
        detections.select("scenario", "tx_id", F.lit(True), F.lit(False))
        .union(labelled.select("fraud_type", "tx_id", F.lit(False), F.lit(True)))
        .toDF("scenario", "tx_id", "flagged", "labelled")
    )
    return (
        detections_and_labels.groupBy("scenario", "tx_id")
        .agg(
            F.bool_or("flagged").alias("flagged"),
            F.bool_or("labelled").alias("labelled"),
        )
        .unionByName(
            create_placeholder_rows(detections.sparkSession, "scenario", SCENARIOS),
            allowMissingColumns=True,
        )
        .groupBy("scenario")
        .agg(
            F.count_if("flagged").alias("n_flagged"),
            F.count_if("labelled").alias("n_labelled"),
            F.count_if(F.col("flagged") & F.col("labelled")).alias("n_both"),
        )
        .withColumns(
            {
                "precision": F.try_divide("n_both", "n_flagged"),
                "recall": F.try_divide("n_both", "n_labelled"),
            }
        )
    )
