"""Jobs that run the fraud detectors over the archive. Each detector's thresholds are configured through ``rule``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.concurrency import run_concurrently
from paysieve.detectors import (
    bursts,
    layering,
    places,
    rings,
    round_trips,
    suite,
    takeover,
)
from paysieve.detectors.bursts import BurstRule
from paysieve.detectors.hops import HopRule
from paysieve.detectors.layering import LayeringRule
from paysieve.detectors.suite import DetectorRules
from paysieve.detectors.takeover import TakeoverRule
from paysieve.functions.times import seconds_between
from paysieve.schemas import SCENARIOS
from paysieve.sources.tables import read_table, read_tables
from paysieve.storage import resolve_job_folder


def _read_archive(spark: SparkSession, data_dir: str) -> suite.DetectorInputs:
    return suite.DetectorInputs(
        *read_tables(
            spark, data_dir, "payments", "app_events", "accounts", "city_boxes"
        )
    )


def account_takeover(
    spark: SparkSession, data_dir: str, rule: TakeoverRule = TakeoverRule()
) -> DataFrame:
    """Score payments on six account takeover indicators and flag those that match all six."""
    archive = _read_archive(spark, data_dir)
    return takeover.compute_takeover_indicators(
        archive.payments, archive.app_events, archive.cities, rule
    ).drop("tx_ts")


def rapid_fire(
    spark: SparkSession, data_dir: str, rule: BurstRule = BurstRule()
) -> DataFrame:
    """Flag small payments whose sender made at least eight of them in the trailing 70-second window."""
    return bursts.detect_rapid_payments(read_table(spark, data_dir, "payments"), rule)


def rapid_fire_sessions(
    spark: SparkSession, data_dir: str, rule: BurstRule = BurstRule()
) -> DataFrame:
    """Detect bursts of small payments per sender and return every payment in each burst."""
    return bursts.detect_burst_payments(
        read_table(spark, data_dir, "payments"), rule
    ).drop("tx_ts")


def geo_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments made outside the sender's home city, with their location and distance from home."""
    payments_df, city_boxes_df = read_tables(spark, data_dir, "payments", "city_boxes")
    return places.detect_payments_outside_home_city(
        payments_df, places.CityGridIndex(city_boxes_df)
    ).drop("tx_ts")


def round_trip(
    spark: SparkSession, data_dir: str, rule: HopRule = round_trips.ROUND_TRIP_RULE
) -> DataFrame:
    """Find payment pairs where the recipient returns a slightly smaller amount within two minutes."""
    return round_trips.round_trips(
        read_table(spark, data_dir, "payments"), rule
    ).select(
        "out_tx_id",
        "back_tx_id",
        "sender_id",
        "recipient_id",
        seconds_between("out_ts", "back_ts").alias("gap_sec"),
        (F.col("back_amount") / F.col("out_amount")).alias("amount_ratio"),
    )


def layering_chains(
    spark: SparkSession, data_dir: str, rule: LayeringRule = LayeringRule()
) -> DataFrame:
    """Find rapid payment chains through three to five mule accounts, with a slightly smaller amount at each hop."""
    return layering.find_chains(
        *read_tables(spark, data_dir, "payments", "accounts"), rule
    )


def layering_depth(
    spark: SparkSession, data_dir: str, rule: LayeringRule = LayeringRule()
) -> DataFrame:
    """Trace each layering payment back to its origin through chains of any length."""
    return layering.trace_to_origin(
        *read_tables(spark, data_dir, "payments", "accounts"), rule
    )


def mule_rings(
    spark: SparkSession, data_dir: str, rules: DetectorRules = DetectorRules()
) -> DataFrame:
    """Group accounts linked by layering or round-trip payments into connected components, one case per ring."""
    payments_df, accounts_df = read_tables(spark, data_dir, "payments", "accounts")
    layering_df, round_trip_df = run_concurrently(
        spark,
        lambda: layering.detect_chain_payments(
            payments_df, accounts_df, rules.layering
        ),
        lambda: round_trips.detect_round_trip_payments(payments_df, rules.round_trip),
    )
    return rings.find_account_rings(layering_df.unionByName(round_trip_df))


def all_detectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scenarios: Sequence[str] = SCENARIOS,
    rules: DetectorRules = DetectorRules(),
) -> DataFrame:
    """Run the selected detectors (default: all five) and save their hits to a table partitioned by scenario."""
    hits_df = suite.run_detectors(_read_archive(spark, data_dir), scenarios, rules)
    return (resolve_job_folder(spark, "all_detectors", output_dir) / "hits").save_table(
        hits_df, divide_by=["scenario"]
    )


def detector_quality(
    spark: SparkSession, data_dir: str, rules: DetectorRules = DetectorRules()
) -> DataFrame:
    """Measure each detector's precision and recall against the reported fraud types."""
    archive = _read_archive(spark, data_dir)
    return suite.compute_precision_recall(
        suite.run_detectors(archive, rules=rules), archive.payments
    )
