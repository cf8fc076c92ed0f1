"""Message ingestion jobs: dead-letter routing, the future-date guard and deduplication."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from paysieve.analytics.payments import deduplicate_and_sort_by_time
from paysieve.analytics.topics import MAX_CLOCK_SKEW_SEC, is_future_dated
from paysieve.functions.cells import null_if_empty
from paysieve.functions.times import seconds_between, utc_date
from paysieve.operators.dedup import first_per_key
from paysieve.operators.skew import estimate_key_bytes, prefilter_by_keys
from paysieve.schemas import (
    ALERT,
    ALERT_TOPIC,
    APP_EVENT,
    APP_EVENT_TOPIC,
    MESSAGE_SCHEMA,
    PAYMENT,
    PAYMENT_TOPIC,
    RecordSchema,
)
from paysieve.sources.batch_tables import BATCH_ID, INITIAL_LOAD, BatchTable
from paysieve.sources.json_records import IS_OBJECT, decode_json
from paysieve.storage import Folder
from paysieve.streaming.runtime import AppendOnlyJob, StreamJob, cached


class DeadLetterStream(AppendOnlyJob):
    """Collects invalid messages from all three topics, unchanged, with the first validation check each one fails."""

    name = "dead_letters"
    schema = "topic string, msg_offset bigint, broker_ts timestamp, reason string, msg_value string"

    def transform(
        self, payments: DataFrame, app_events: DataFrame, alerts: DataFrame
    ) -> DataFrame:
        validated = [
            _with_failure_reason(payments, PAYMENT_TOPIC, PAYMENT, "tx_id", "tx_ts"),
            _with_failure_reason(
                app_events, APP_EVENT_TOPIC, APP_EVENT, "event_id", "event_ts"
            ),
            _with_failure_reason(alerts, ALERT_TOPIC, ALERT, "tx_id"),
        ]
        return reduce(DataFrame.union, validated).where(F.isnotnull("reason"))

    def counts(self) -> DataFrame:
        return (
            self.read().groupBy("topic", "reason").agg(F.count("*").alias("n_messages"))
        )


def _with_failure_reason(
    messages: DataFrame,
    topic: str,
    schema: RecordSchema,
    id_field: str,
    *time_fields: str,
) -> DataFrame:
    reason = (
        F.when(
            F.isnull("msg_value") | F.col("msg_value").rlike(r"(?U)\A\s*\z"), "empty"
        )
        .when(~F.col(IS_OBJECT), "not_an_object")
        .when(null_if_empty(id_field).isNull(), "missing_id")
    )
    for time_field in time_fields:
        reason = reason.when(F.isnull(time_field), "bad_time")
    decoded = decode_json(messages, schema.only(id_field, *time_fields))
    return decoded.select(
        F.lit(topic).alias("topic"),
        "msg_offset",
        "broker_ts",
        reason.alias("reason"),
        "msg_value",
    )


class FutureDateGuard(StreamJob):
    """Filters out payments timestamped ahead of their arrival before they reach the monitors.

    One such payment would advance the watermark and make on-time payments look late. Both
    outputs keep the whole message, so ``accepted`` can feed the monitors and ``diverted`` can be replayed.
    """

    name = "future_date_guard"
    _SCHEMA = f"{MESSAGE_SCHEMA}, tx_id string, tx_ts timestamp, lead_sec double, route string"

    def __init__(
        self, folder: Folder, max_lead_sec: float = MAX_CLOCK_SKEW_SEC
    ) -> None:
        super().__init__(folder)
        self.max_lead_sec = max_lead_sec
        self.accepted = BatchTable(folder / "accepted", self._SCHEMA)
        self.diverted = BatchTable(folder / "dead_letters", self._SCHEMA)

    def routes(self) -> DataFrame:
        """Return the route assigned to each decodable message."""
        decodable = (
            self.accepted.read()
            .union(self.diverted.read())
            .where(F.col("route") != "not_an_object")
        )
        return decodable.select("msg_offset", "tx_id", "tx_ts", "lead_sec", "route")

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        route = (
            F.when(~F.col(IS_OBJECT), "not_an_object")
            .when(F.isnull("tx_ts"), "no_time")
            .when(is_future_dated(self.max_lead_sec), "future")
            .otherwise("accepted")
        )
        routed = decode_json(messages, PAYMENT.only("tx_id", "tx_ts")).withColumns(
            {"lead_sec": seconds_between("broker_ts", "tx_ts"), "route": route}
        )
        return routed.writeStream.foreachBatch(self._write)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.accepted.append(batch.where(F.col("route") == "accepted"), batch_id)
            self.diverted.append(batch.where(F.col("route") != "accepted"), batch_id)


@dataclass(frozen=True)
class _BatchStats:
    """Statistics needed before writing a batch of messages, computed in a single pass."""

    n_with_id: int
    n_without_id: int
    id_bytes: int

    @classmethod
    def of(cls, batch: DataFrame) -> _BatchStats:
        return cls(
            *batch.agg(
                F.count("tx_id"),
                F.count_if(F.isnull("tx_id")),
                estimate_key_bytes("tx_id"),
            ).first()
        )


class _PaymentDedupJob(StreamJob):
    """Deduplicates payments by id, keeping the earliest message. Messages without an id go to ``quarantine``."""

    def __init__(self, folder: Folder, payments: BatchTable) -> None:
        super().__init__(folder)
        self.payments = payments
        self.quarantine = BatchTable(folder / "quarantine", MESSAGE_SCHEMA)

    def _decode(self, messages: DataFrame) -> DataFrame:
        decoded = decode_json(messages, PAYMENT, to_filter=False).withColumn(
            "tx_id", null_if_empty("tx_id")
        )
        # Keep the raw value only for messages that will be quarantined.
        return decoded.withColumn(
            "msg_value", F.when(F.isnull("tx_id"), F.col("msg_value"))
        )

    def _insert(
        self, batch: DataFrame, batch_id: int, stats: _BatchStats, seen_ids: DataFrame
    ) -> None:
        """Insert the payments of a cached batch whose ``tx_id`` is not in ``seen_ids``."""
        n_with_id = stats.n_with_id
        n_without_id = stats.n_without_id
        if not (n_with_id or n_without_id):
            return
        if n_without_id:
            self.quarantine.append(batch.where(F.isnull("tx_id")), batch_id)
        deduplicated = first_per_key(
            batch.where(F.isnotnull("tx_id")), ["tx_id"], ["msg_offset", "partition_no"]
        )
        n_new = self.payments.append_and_count(
            deduplicated.join(seen_ids, "tx_id", "anti"), batch_id
        )
        self._report(
            batch_id,
            {
                "stored": n_new,
                "repeats": n_with_id - n_new,
                "quarantined": n_without_id,
            },
        )


class PaymentDeduplicator(_PaymentDedupJob):
    """Drops duplicates however late they arrive, at a per-batch cost that does not grow with the history.

    ``dropDuplicates`` would keep an arbitrary message within a batch and shuffle all messages for an id to one task.
    The state store holds a count per id instead: an id is new if the current batch accounts for its entire count.
    """

    name = "first_deliveries"

    def __init__(self, folder: Folder) -> None:
        schema = StructType([StructField("msg_offset", LongType()), *PAYMENT.struct])
        super().__init__(folder, BatchTable(folder / "payments", schema))

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        ids = decode_json(messages, PAYMENT.only("tx_id")).where(F.col("tx_id") != "")
        id_counts = ids.groupBy("tx_id").agg(F.count("*").alias("n_so_far"))
        messages_and_counts = self._decode(messages).unionByName(
            id_counts, allowMissingColumns=True
        )
        return messages_and_counts.writeStream.outputMode("update").foreachBatch(
            self._write
        )

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            n_previous = F.sum("n_so_far") - F.count("msg_offset")
            seen_ids = (
                batch.groupBy("tx_id").agg((n_previous > 0).alias("seen")).where("seen")
            )
            messages = batch.where(F.isnotnull("msg_offset"))
            self._insert(messages, batch_id, _BatchStats.of(messages), seen_ids)


class ArchiveMerge(_PaymentDedupJob):
    """Merges new payments into the archive, partitioned by payment date. Existing rows are never updated.

    Every batch scans the archive's ids, so run this job occasionally rather than every few seconds.
    """

    name = "archive_merge"

    def __init__(self, folder: Folder) -> None:
        schema = PAYMENT.struct.add("origin", "string").add("tx_date", "date")
        super().__init__(
            folder, BatchTable(folder / "payments", schema, divide_by="tx_date")
        )

    def load(self, archive: DataFrame) -> None:
        """Bootstrap the table from the archived payments, unless a previous run already did."""
        self._once(
            "loaded",
            lambda: self.payments.append(
                _with_origin_and_date(deduplicate_and_sort_by_time(archive), "archive"),
                INITIAL_LOAD,
            ),
        )

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        return _with_origin_and_date(
            self._decode(messages), "topic"
        ).writeStream.foreachBatch(self._write)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        # Compare against earlier batches only, so that retrying this batch is idempotent.
        existing_ids = (
            self.payments.read_batches()
            .where(F.col(BATCH_ID) < batch_id)
            .select("tx_id")
        )
        with cached(batch):
            stats = _BatchStats.of(batch)
            self._insert(
                batch,
                batch_id,
                stats,
                prefilter_by_keys(existing_ids, batch, "tx_id", stats.id_bytes),
            )


def _with_origin_and_date(payments: DataFrame, origin: str) -> DataFrame:
    return payments.withColumns({"origin": F.lit(origin), "tx_date": utc_date("tx_ts")})
