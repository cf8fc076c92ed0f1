"""Explicit schemas for all messages and files. The library never uses schema inference."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

SPARK_TYPES = {
    "string": StringType(),
    "double": DoubleType(),
    "int": IntegerType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
    "variant": VariantType(),
}


@dataclass(frozen=True)
class Field:
    """A field's column name, data type and serialized name in messages and files."""

    name: str
    kind: str
    wire_name: str


@dataclass(frozen=True)
class RecordSchema:
    """An ordered list of nullable fields."""

    fields: tuple[Field, ...]

    @classmethod
    def declare(
        cls,
        column_types: Mapping[str, str],
        wire_names: Mapping[str, str] | None = None,
    ) -> RecordSchema:
        """Build a schema from ``{column: type}``; ``wire_names`` overrides the serialized names of columns."""
        unknown_types = set(column_types.values()) - set(SPARK_TYPES)
        if unknown_types:
            raise ValueError(
                f"unknown field types {sorted(unknown_types)}; choose from {sorted(SPARK_TYPES)}"
            )
        wire_names = wire_names or {}
        return cls(
            tuple(
                Field(name, dtype, wire_names.get(name, name))
                for name, dtype in column_types.items()
            )
        )

    def __iter__(self) -> Iterator[Field]:
        return iter(self.fields)

    @property
    def names(self) -> list[str]:
        return [field.name for field in self]

    @property
    def kinds(self) -> dict[str, str]:
        return {field.name: field.kind for field in self}

    @property
    def struct(self) -> StructType:
        """The Spark schema using column names."""
        return StructType(
            [StructField(field.name, SPARK_TYPES[field.kind]) for field in self]
        )

    @property
    def wire_struct(self) -> StructType:
        """The Spark schema using the serialized field names in messages and files."""
        return StructType(
            [StructField(field.wire_name, SPARK_TYPES[field.kind]) for field in self]
        )

    def only(self, *names: str) -> RecordSchema:
        """Return a schema with only the named fields, in the given order. Decoding fewer fields is cheaper."""
        fields_by_name = {field.name: field for field in self}
        return RecordSchema(tuple(fields_by_name[name] for name in names))

    def without(self, *names: str) -> RecordSchema:
        return RecordSchema(tuple(field for field in self if field.name not in names))

    def retyped(self, dtype: str, *names: str) -> RecordSchema:
        """Return a copy of the schema with the named fields' type set to ``dtype``."""
        return RecordSchema(
            tuple(
                replace(field, kind=dtype) if field.name in names else field
                for field in self
            )
        )


PAYMENT_TOPIC = "transactions"
APP_EVENT_TOPIC = "app_events"
ALERT_TOPIC = "alerts"
RISK_TOPIC = "risk_replies"

# The five fraud patterns, as named in labels and dashboards.
SCENARIOS = ("account_takeover", "rapid_fire", "geo_anomaly", "round_trip", "layering")

# The fields of a payment message, in wire order.
PAYMENT = RecordSchema.declare(
    {
        "tx_id": "string",
        "sender_id": "string",
        "recipient_id": "string",
        "amount": "double",
        "currency": "string",
        "device_id": "string",
        "device_type": "string",
        "device_trusted": "boolean",
        "sender_ip": "string",
        "sender_lat": "double",
        "sender_lon": "double",
        "sender_city": "string",
        "tx_ts": "timestamp",
        "is_fraud": "boolean",
        "fraud_type": "string",
        "sender_account_age_days": "int",
        "sender_monthly_tx_count": "int",
        "sender_avg_amount": "double",
        "pin_failures": "int",
        "device_changed": "boolean",
        "is_offhours_login": "boolean",
        "session_duration_sec": "int",
        "app_version": "string",
    },
    wire_names={"tx_ts": "timestamp"},
)

# The fields of an app telemetry message, in wire order.
APP_EVENT = RecordSchema.declare(
    {
        "event_id": "string",
        "user_id": "string",
        "tx_id": "string",
        "event_ts": "timestamp",
        "pin_failures": "int",
        "device_changed": "boolean",
        "new_device_id": "string",
        "is_offhours_login": "boolean",
        "session_duration_sec": "int",
        "app_version": "string",
    },
    wire_names={"event_ts": "timestamp"},
)

# The fields of an alert message. fraud_type is the reported label passed through, not a prediction.
ALERT = RecordSchema.declare(
    {
        "tx_id": "string",
        "fraud_probability": "double",
        "predicted_fraud": "boolean",
        "fraud_type": "string",
        "sender_lat": "double",
        "sender_lon": "double",
        "sender_city": "string",
    }
)

# The risk response that a transfer blocks on. latency_ms is the time from payment arrival to scoring.
RISK = RecordSchema.declare(
    {
        **ALERT.only("tx_id", "fraud_probability", "predicted_fraud").kinds,
        "latency_ms": "double",
    }
)

# App event fields that are denormalized into the payment.
APP_SIGNALS = (
    "pin_failures",
    "device_changed",
    "is_offhours_login",
    "session_duration_sec",
    "app_version",
)

# A training dataset row: a payment's own fields, its label, and its app event.
DATASET = RecordSchema.declare(
    {
        **PAYMENT.without(*APP_SIGNALS).kinds,
        "label": "int",
        **APP_EVENT.without("user_id", "tx_id").kinds,
    },
    wire_names={"tx_ts": "timestamp", "event_ts": "event_timestamp"},
)

# The raw message schema shared by all topics. broker_ts is the arrival time.
MESSAGE_SCHEMA = "msg_offset bigint, partition_no int, broker_ts timestamp, msg_key string, msg_value string"
MESSAGE_COLUMNS = ("msg_offset", "partition_no", "broker_ts", "msg_key", "msg_value")

# The time-series measurement name for alert points.
MEASUREMENT = "fraud_alert"

# An alert as the dashboard stores it. is_fraud is the prediction as 1 or 0, not the label.
POINT = RecordSchema.declare(
    {
        "tx_id": "string",
        "point_ts": "timestamp",
        "predicted_fraud": "string",
        "fraud_type": "string",
        "fraud_probability": "double",
        "is_fraud": "int",
        "sender_lat": "double",
        "sender_lon": "double",
        "sender_city": "string",
    }
)
