"""Decode alert messages, convert them to dashboard points, and audit their coverage and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.analytics.dashboard import is_flagged
from paysieve.analytics.payments import get_reported_scenario
from paysieve.functions.times import utc_date
from paysieve.operators.dedup import drop_duplicates_by_key, first_per_key
from paysieve.schemas import ALERT
from paysieve.sources.json_records import (
    IS_OBJECT,
    decode_json,
    decode_objects,
    json_number,
)
from paysieve.sources.point_store import POINT_DATE

IS_USABLE_COLUMN = "is_usable"
LATENCY_TARGET_MS = 200

_LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
_QUANTILE_ACCURACY = 2_000


def decode_alerts(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode the prediction and any extra ``fields`` from each alert message, and add ``is_usable``.

    A message is unusable if it is not a JSON object, or if its probability is present but not a finite
    number. A missing probability defaults to 0, and only JSON ``true`` counts as a fraud prediction.
    """
    schema = ALERT.only("fraud_probability", "predicted_fraud", *fields).retyped(
        "variant", "fraud_probability"
    )
    raw_probability = F.col("fraud_probability")
    probability = F.when(raw_probability.isNull(), 0.0).otherwise(
        json_number(raw_probability)
    )
    return (
        decode_json(messages, schema)
        .withColumns(
            {
                "fraud_probability": probability,
                "predicted_fraud": F.col("predicted_fraud").eqNullSafe(True),
            }
        )
        .withColumn(
            IS_USABLE_COLUMN, F.col(IS_OBJECT) & F.isnotnull("fraud_probability")
        )
        .drop(IS_OBJECT)
    )


def to_dashboard_points(alerts: DataFrame) -> DataFrame:
    """Convert usable decoded alerts to dashboard points at their arrival time. A location requires both coordinates."""
    has_location = F.isnotnull("sender_lat") & F.isnotnull("sender_lon")
    return alerts.select(
        "msg_offset",
        F.col("broker_ts").alias("point_ts"),
        utc_date("broker_ts").alias(POINT_DATE),
        F.coalesce("tx_id", F.lit("")).alias("tx_id"),
        F.col("predicted_fraud").cast("string").alias("predicted_fraud"),
        get_reported_scenario().alias("fraud_type"),
        "fraud_probability",
        F.col("predicted_fraud").cast("int").alias("is_fraud"),
        F.when(has_location, F.col("sender_lat")).alias("sender_lat"),
        F.when(has_location, F.col("sender_lon")).alias("sender_lon"),
        F.when(has_location, F.coalesce("sender_city", F.lit(""))).alias("sender_city"),
    )


def get_alert_timestamps(points: DataFrame, messages: DataFrame) -> DataFrame:
    """Return ``tx_id`` and ``alert_ts`` for every alert with a payment id, whether stored or still on the topic."""
    topic_alerts = decode_objects(messages, ALERT.only("tx_id")).select(
        "tx_id", "broker_ts"
    )
    return (
        points.select("tx_id", "point_ts")
        .union(topic_alerts)
        .toDF("tx_id", "alert_ts")
        .where(F.col("tx_id") != "")
    )


def find_payments_without_alerts(payments: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the deduplicated payments whose ``tx_id`` is not in ``alerts``."""
    return drop_duplicates_by_key(payments, "tx_id").join(
        alerts.select("tx_id").distinct(), "tx_id", "anti"
    )


def compute_daily_latency(
    payments: DataFrame, alerts: DataFrame, target_ms: float = LATENCY_TARGET_MS
) -> DataFrame:
    """Compute first-alert latency per payment date. Counts and the maximum are exact; quantiles are approximate."""
    payment_times = (
        payments.where(F.isnotnull("tx_ts"))
        .groupBy("tx_id")
        .agg(F.min("tx_ts").alias("tx_ts"))
    )
    first_alerts = alerts.groupBy("tx_id").agg(F.min("alert_ts").alias("alert_ts"))
    latency_ms = (F.unix_micros("alert_ts") - F.unix_micros("tx_ts")) / 1_000
    quantiles = F.percentile_approx(
        latency_ms, list(_LATENCY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        payment_times.join(first_alerts, "tx_id")
        .groupBy(utc_date("tx_ts").alias("tx_date"))
        .agg(
            F.count("*").alias("n_scored"),
            F.count_if(latency_ms < target_ms).alias("n_within_goal"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_LATENCY_QUANTILES)
            ),
            F.max(latency_ms).alias("max_ms"),
        )
    )


def compute_recall_by_scenario(points: DataFrame) -> DataFrame:
    """Compute recall per reported scenario, using each payment's latest point.

    For the ``none`` scenario, the flagged share is the false positive rate.
    """
    predictions = points.where(F.col("tx_id") != "").select(
        "tx_id",
        "point_ts",
        get_reported_scenario().alias("scenario"),
        is_flagged().alias("flagged"),
    )
    return (
        first_per_key(predictions, ["tx_id"], [F.desc("point_ts")])
        .groupBy("scenario")
        .agg(F.count("*").alias("n_payments"), F.count_if("flagged").alias("n_flagged"))
        .withColumn("flagged_share", F.col("n_flagged") / F.col("n_payments"))
    )
