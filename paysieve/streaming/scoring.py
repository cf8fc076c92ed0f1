"""Streaming jobs that score payment messages and publish an alert for each."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from paysieve.functions.cells import null_if_empty
from paysieve.functions.times import wall_clock_millis
from paysieve.schemas import (
    ALERT,
    ALERT_TOPIC,
    MESSAGE_COLUMNS,
    MESSAGE_SCHEMA,
    PAYMENT,
    RISK,
    RISK_TOPIC,
    RecordSchema,
)
from paysieve.sources.batch_tables import BatchTable
from paysieve.sources.brokers import Broker, delivery_name
from paysieve.sources.json_records import (
    IS_OBJECT,
    decode_json,
    decode_objects,
    encode_json,
)
from paysieve.storage import Folder
from paysieve.streaming.runtime import AppendOnlyJob, StreamJob, cached
from paysieve.training.features import FEATURE_SOURCES, FEATURES, online_features
from paysieve.training.metrics import ALERT_THRESHOLD
from paysieve.training.models import FraudModel


def extract_message_features(messages: DataFrame) -> DataFrame:
    """Return ``msg_offset`` and the features of each payment message that is a JSON object."""
    return online_features(
        decode_objects(messages, FEATURE_SOURCES), keep=["msg_offset"]
    )


def build_payment_alerts(
    payments: DataFrame, model: FraudModel, threshold: float, keep: Sequence[str] = ()
) -> DataFrame:
    """Score decoded payments and return the ``keep`` columns and alert fields. Null strings become empty."""
    features = online_features(payments, keep=[*keep, "tx_id", "fraud_type"])
    alerts = model.decide(features, threshold).fillna(
        "", ["tx_id", "fraud_type", "sender_city"]
    )
    return alerts.select(*keep, *ALERT.names)


def alert_messages(
    messages: DataFrame, model: FraudModel, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Replace each payment message's key and value with its alert fields, which are more compact than JSON.

    Messages that are not JSON objects keep their key and value, with ``is_object`` set to false.
    """
    alerts = _score_messages(messages, model, threshold)
    return alerts.withColumns(
        {
            name: F.when(~F.col(IS_OBJECT), F.col(name))
            for name in ("msg_key", "msg_value")
        }
    )


def risk_replies(
    messages: DataFrame, model: FraudModel, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Build a risk reply, keyed by ``tx_id``, for each payment message that is a JSON object.

    The query plan contains only projections and a filter, as required by continuous processing.
    """
    latency_ms = (wall_clock_millis() - F.unix_millis("broker_ts")).cast("double")
    replies = (
        _score_messages(messages, model, threshold)
        .withColumn("latency_ms", latency_ms)
        .where(IS_OBJECT)
    )
    return _encode_messages(replies, RISK)


def _encode_messages(alerts: DataFrame, schema: RecordSchema) -> DataFrame:
    encoded_columns = {
        "msg_key": null_if_empty("tx_id"),
        "msg_value": encode_json(schema),
    }
    return alerts.withColumns(encoded_columns).select(*MESSAGE_COLUMNS)


def _score_messages(
    messages: DataFrame, model: FraudModel, threshold: float
) -> DataFrame:
    payments = decode_json(messages, PAYMENT, to_filter=False)
    return build_payment_alerts(
        payments, model, threshold, keep=[*MESSAGE_COLUMNS, IS_OBJECT]
    )


def _new_publisher_id() -> str:
    return f"scoring-{uuid.uuid4().hex[:12]}"


class FeatureStream(AppendOnlyJob):
    """Stores the model features of every payment message."""

    name = "online_features"
    schema = ", ".join(
        [
            "msg_offset bigint",
            *(f"{name} {data_type}" for name, data_type in FEATURES.kinds),
        ]
    )

    def transform(self, messages: DataFrame) -> DataFrame:
        return extract_message_features(messages)


class ScoringStream(StreamJob):
    """Publishes one alert per payment message and quarantines messages that are not JSON objects.

    A batch is committed only after it is published. If scoring or publishing fails, the query
    fails and the batch is retried on restart.
    """

    name = "fraud_scoring"

    def __init__(
        self,
        folder: Folder,
        model: FraudModel,
        broker: Broker,
        threshold: float = ALERT_THRESHOLD,
        topic: str = ALERT_TOPIC,
    ) -> None:
        super().__init__(folder)
        self.model = model
        self.broker = broker
        self.threshold = threshold
        self.topic = topic
        self.quarantine = BatchTable(folder / "quarantine", MESSAGE_SCHEMA)
        self._publisher = self._once("publisher", _new_publisher_id)

    def published_alerts(self) -> DataFrame:
        """Read and decode the alerts published to the topic."""
        return decode_objects(self.broker.read(self.topic), ALERT).select(
            "msg_offset", *ALERT.names
        )

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        return alert_messages(
            messages, self.model, self.threshold
        ).writeStream.foreachBatch(self._publish)

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        is_alert = F.col(IS_OBJECT)
        with cached(batch):
            counts = batch.agg(
                F.count_if(is_alert).alias("rows"),
                F.count_if(is_alert & F.col("predicted_fraud")).alias("flagged"),
                F.count_if(~is_alert).alias("quarantined"),
            ).first()
            if counts.rows:
                alerts = _encode_messages(batch.where(is_alert), ALERT)
                self.broker.publish(
                    self.topic, alerts, delivery_name(self._publisher, batch_id)
                )
            if counts.quarantined:
                self.quarantine.append(batch.where(~is_alert), batch_id)
        if counts.rows or counts.quarantined:
            flagged_pct = 100 * counts.flagged / counts.rows if counts.rows else 0.0
            self._report(batch_id, {**counts.asDict(), "flagged_pct": flagged_pct})


class RiskResponder(StreamJob):
    """Publishes a risk reply for each payment while the transfer is pending approval.

    Quarantine and batch reports are handled by :class:`ScoringStream`. With ``trigger_sec=0`` the job
    uses the broker's lowest-latency trigger: continuous processing on Kafka, which occupies one core
    per topic partition, or back-to-back micro-batches on a folder broker.
    """

    name = "risk_responder"

    def __init__(
        self,
        folder: Folder,
        model: FraudModel,
        broker: Broker,
        threshold: float = ALERT_THRESHOLD,
        topic: str = RISK_TOPIC,
    ) -> None:
        super().__init__(folder)
        self.model = model
        self.broker = broker
        self.threshold = threshold
        self.topic = topic
        self._publisher = self._once("publisher", _new_publisher_id)

    def replies(self) -> DataFrame:
        """Read and decode the replies published to the topic."""
        return decode_objects(self.broker.read(self.topic), RISK).select(
            "msg_offset", *RISK.names
        )

    def _trigger(self, trigger_sec: float | None) -> Mapping[str, Any]:
        return (
            self.broker.fastest_trigger
            if trigger_sec == 0
            else super()._trigger(trigger_sec)
        )

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        return self.broker.relay(
            self.topic,
            risk_replies(messages, self.model, self.threshold),
            self._publisher,
        )
