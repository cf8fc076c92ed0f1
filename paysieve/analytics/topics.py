"""Raw topic diagnostics: message inspection, schema validation and late data auditing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.analytics.activity import PAYMENT_WINDOW_SEC
from paysieve.functions.cells import is_finite, null_if_empty
from paysieve.functions.times import (
    seconds_to_interval,
    parse_iso_time,
    period_end,
    period_start,
)
from paysieve.operators.dedup import drop_duplicates_by_key
from paysieve.operators.running import RunningAggregate, running_in_blocks
from paysieve.operators.skew import HotKeys, salted_join
from paysieve.operators.totals import create_placeholder_rows
from paysieve.schemas import PAYMENT, RecordSchema
from paysieve.sources.json_records import (
    decode_json,
    decode_objects,
    encode_json,
    json_text,
)
from paysieve.storage import materialize

TRIGGER_SEC = 10
MONITOR_WATERMARK_DELAY_SEC = 30

# How far a payment's event time may exceed its arrival time before it counts as future-dated.
MAX_CLOCK_SKEW_SEC = 30

_PARTIAL_MESSAGE_SCHEMA = RecordSchema.declare(
    {"tx_id": "variant", "event_id": "variant", "is_fraud": "boolean"}
)


def is_future_dated(max_clock_skew_sec: float = MAX_CLOCK_SKEW_SEC) -> Column:
    return F.col("tx_ts") > F.col("broker_ts") + seconds_to_interval(max_clock_skew_sec)


def to_json_messages(
    df: DataFrame, schema: RecordSchema, row_id: str, key: str
) -> DataFrame:
    """Deduplicate archived rows and serialize them as JSON messages keyed by ``key``. Empty keys become null."""
    return drop_duplicates_by_key(df, row_id).select(
        null_if_empty(key).alias("msg_key"), encode_json(schema).alias("msg_value")
    )


def peek(messages: DataFrame, n_messages: int = 10, latest: bool = False) -> DataFrame:
    """Return the earliest or latest messages of a topic, with their record id and fraud flag."""
    preview = messages.orderBy(
        F.desc("msg_offset") if latest else "msg_offset", "partition_no"
    ).limit(n_messages)
    id_columns = (
        null_if_empty(json_text(F.col(name))) for name in ("tx_id", "event_id")
    )
    return decode_json(preview, _PARTIAL_MESSAGE_SCHEMA).select(
        "msg_offset",
        "partition_no",
        "msg_key",
        F.coalesce(*id_columns).alias("record_id"),
        F.col("is_fraud").eqNullSafe(True).alias("marked_fraud"),
        "msg_value",
    )


def compute_partition_stats(messages: DataFrame) -> DataFrame:
    """Compute message counts, offset and time ranges, and the most frequent key's count per ``topic`` and partition."""
    key_stats = messages.groupBy("topic", "partition_no", "msg_key").agg(
        F.count("*").alias("n"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.min("broker_ts").alias("first_ts"),
        F.max("broker_ts").alias("last_ts"),
    )
    n_keyed = F.when(F.isnotnull("msg_key"), F.col("n")).otherwise(0)
    return key_stats.groupBy("topic", "partition_no").agg(
        F.sum("n").alias("n_messages"),
        F.sum(F.col("n") - n_keyed).alias("n_keyless"),
        F.min("min_offset").alias("min_offset"),
        F.max("max_offset").alias("max_offset"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.max(n_keyed).alias("top_key_messages"),
    )


def count_schema_violations(messages: DataFrame, schema: RecordSchema) -> DataFrame:
    """Count valid, missing and mistyped values per schema field, across the messages that are JSON objects."""
    raw_records = decode_objects(
        messages.select("msg_value"), schema.retyped("variant", *schema.names)
    )
    declared_types = F.create_map(
        *(F.lit(item) for field in schema for item in (field.wire_name, field.kind))
    )
    checks = (
        raw_records.unpivot(
            [],
            [F.col(field.name).alias(field.wire_name) for field in schema],
            "field_name",
            "value",
        )
        .withColumns(
            {
                "json_kind": F.schema_of_variant("value"),
                "kind": declared_types[F.col("field_name")],
            }
        )
        .select(
            "field_name",
            _matches_declared_type(
                F.col("value"), F.col("json_kind"), F.col("kind")
            ).alias("fits"),
        )
        .withColumn("is_missing", F.isnull("fits"))
    )
    placeholders = create_placeholder_rows(
        messages.sparkSession, "field_name", [field.wire_name for field in schema]
    )
    return (
        checks.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            F.count_if("fits").alias("n_valid"),
            F.count_if("is_missing").alias("n_missing"),
            F.count_if(~F.col("fits")).alias("n_mistyped"),
        )
    )


def _matches_declared_type(
    value: Column, json_type: Column, declared_type: Column
) -> Column:
    """Return whether a JSON value matches the declared type, or null if the value is missing, null or NaN."""
    is_number = (
        (json_type == "BIGINT")
        | json_type.startswith("DECIMAL")
        | (json_type == "DOUBLE")
    )
    matches_type = (
        F.when(
            declared_type == "double", is_number & is_finite(value.try_cast("double"))
        )
        .when(
            declared_type == "int",
            (json_type == "BIGINT") & value.try_cast("int").isNotNull(),
        )
        .when(
            declared_type == "timestamp",
            (json_type == "STRING")
            & parse_iso_time(value.try_cast("string")).isNotNull(),
        )
        .when(declared_type == "boolean", json_type == "BOOLEAN")
        .otherwise(json_type == "STRING")
    )
    is_nan = (json_type == "DOUBLE") & F.isnan(value.try_cast("double"))
    return F.when((json_type != "VOID") & ~is_nan, matches_type)


def audit_late_messages(
    messages: DataFrame,
    watermark_delay_sec: float = MONITOR_WATERMARK_DELAY_SEC,
    max_clock_skew_sec: float = MAX_CLOCK_SKEW_SEC,
    trigger_sec: int = TRIGGER_SEC,
) -> DataFrame:
    """Flag payment messages the five-minute monitor would drop as late, with and without the future-date guard.

    Messages that arrive in the same trigger interval form a micro-batch. A batch's watermark is the
    maximum event time of all earlier batches minus the watermark delay, and a message is dropped if its
    window ends at or before the watermark. The guard stops future-dated payments from advancing the watermark.
    """
    timestamped = materialize(
        decode_objects(messages, PAYMENT.only("tx_ts"))
        .where(F.isnotnull("tx_ts"))
        .select(
            "msg_offset",
            "tx_ts",
            period_start("broker_ts", trigger_sec).alias("batch"),
            is_future_dated(max_clock_skew_sec).alias("future_dated"),
        )
    )
    candidate_watermark = F.col("tx_ts") - seconds_to_interval(watermark_delay_sec)
    batches = timestamped.groupBy("batch").agg(
        F.max(candidate_watermark).alias("sets"),
        F.max(F.when(~F.col("future_dated"), candidate_watermark)).alias(
            "sets_guarded"
        ),
    )
    watermarks = running_in_blocks(
        batches,
        [],
        ["batch"],
        cutoff_ts=RunningAggregate("max", "sets", "before"),
        guarded_cutoff_ts=RunningAggregate("max", "sets_guarded", "before"),
    )
    hot_keys = HotKeys.find(timestamped, "batch")
    window_end = period_end("tx_ts", PAYMENT_WINDOW_SEC)
    return salted_join(
        timestamped,
        watermarks,
        ["batch"],
        "inner",
        hot=hot_keys,
        spread_by=["msg_offset"],
    ).select(
        "msg_offset",
        "tx_ts",
        "cutoff_ts",
        "guarded_cutoff_ts",
        (window_end <= F.col("cutoff_ts")).eqNullSafe(True).alias("is_lost"),
        (window_end <= F.col("guarded_cutoff_ts"))
        .eqNullSafe(True)
        .alias("is_lost_guarded"),
    )
