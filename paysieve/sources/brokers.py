"""Message brokers backed by a Kafka cluster or a filesystem directory.

Both return messages in ``MESSAGE_SCHEMA``, so jobs are independent of the backend.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar, Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from paysieve.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from paysieve.sources.tables import get_max_batch_bytes
from paysieve.storage import Folder

_BYTES_PER_MESSAGE = 1_000
_INITIAL_LOOKBACK_MS = 1_000
_LOOKBACK_GROWTH_FACTOR = 4


class Broker(Protocol):
    # The streaming trigger with the lowest topic-to-topic latency for this broker.
    fastest_trigger: ClassVar[Mapping[str, str]]

    def read(self, topic: str) -> DataFrame:
        """Read all retained messages in the topic."""

    def read_end(self, topic: str, n_messages: int, newest: bool) -> DataFrame:
        """Read at least ``n_messages``, if available, from the start of the topic, or from its end if ``newest``."""

    def subscribe(
        self, topic: str, newest_for: Folder | None = None, in_parts: bool = False
    ) -> DataFrame:
        """Read the topic as a stream, skipping messages that expire before they are consumed.

        If ``newest_for`` is set to the consuming job's directory, the job starts from the latest offsets
        when it first subscribes. A restart always resumes where it stopped.
        With ``in_parts``, a backlog is processed in size-limited micro-batches.
        """

    def publish(self, topic: str, messages: DataFrame, delivery: str) -> None:
        """Publish ``msg_key`` and ``msg_value`` from the executors. Retries must reuse the ``delivery`` name."""

    def relay(
        self, topic: str, messages: DataFrame, publisher: str
    ) -> DataStreamWriter:
        """Return a streaming writer for the topic. Restarts must reuse the ``publisher`` name."""


def open_broker(spark: SparkSession, address: str) -> Broker:
    """Return a Kafka broker for ``kafka://host:port[,host:port][?option=value&...]``, otherwise a folder broker."""
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaBroker(spark, url.netloc, dict(parse_qsl(url.query)))
    return FolderBroker(Folder(spark, address))


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by Kafka through Spark's ``spark-sql-kafka-0-10`` connector.

    Publishing is at-least-once: a retry resends the messages with the same keys. ``options``, such as
    security settings, are passed to the connector unchanged.
    """

    spark: SparkSession
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    # Continuous processing handles records as they arrive; the interval only controls offset checkpointing.
    fastest_trigger: ClassVar[Mapping[str, str]] = {"continuous": "1 second"}

    def read(self, topic: str, **options: str) -> DataFrame:
        options = {**self._consumer_options(topic, "earliest"), **options}
        return _from_kafka_records(
            self.spark.read.format("kafka").options(**options).load()
        )

    def read_end(self, topic: str, n_messages: int, newest: bool) -> DataFrame:
        """Read each partition from its start up to the limit, or use an expanding lookback window if ``newest``."""
        if not newest:
            return self.read(topic, minPartitions="1").limit(n_messages)
        now_ms = int(time.time() * 1_000)
        lookback_ms = _INITIAL_LOOKBACK_MS
        while lookback_ms < now_ms:
            options = {
                "startingTimestamp": str(now_ms - lookback_ms),
                "startingOffsetsByTimestampStrategy": "latest",
            }
            recent_df = self.read(topic, **options)
            if recent_df.limit(n_messages).count() == n_messages:
                return recent_df
            lookback_ms *= _LOOKBACK_GROWTH_FACTOR
        return self.read(topic)

    def subscribe(
        self, topic: str, newest_for: Folder | None = None, in_parts: bool = False
    ) -> DataFrame:
        limits = (
            {
                "maxOffsetsPerTrigger": get_max_batch_bytes(self.spark)
                // _BYTES_PER_MESSAGE
                + 1
            }
            if in_parts
            else {}
        )
        options = {
            **limits,
            **self._consumer_options(topic, "latest" if newest_for else "earliest"),
        }
        return _from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, topic: str, messages: DataFrame, delivery: str) -> None:
        _to_kafka_records(messages).write.format("kafka").mode("append").options(
            **self._producer_options(topic)
        ).save()

    def relay(
        self, topic: str, messages: DataFrame, publisher: str
    ) -> DataStreamWriter:
        return (
            _to_kafka_records(messages)
            .writeStream.format("kafka")
            .options(**self._producer_options(topic))
        )

    def _producer_options(self, topic: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": topic,
            "kafka.acks": "all",
            "kafka.compression.type": "gzip",
            "kafka.linger.ms": "20",
            **self.options,
        }

    def _consumer_options(self, topic: str, starting_offsets: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": topic,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
            # Topics are keyed by sender, so Kafka partitions can be heavily skewed.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }


def _from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("partition_no"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def _to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


@dataclass(frozen=True)
class FolderBroker:
    """A broker backed by Parquet files in ``<topic>/<delivery>/``. Each delivery commits atomically, exactly once."""

    root: Folder

    fastest_trigger: ClassVar[Mapping[str, str]] = {"processingTime": "0 seconds"}

    def read(self, topic: str) -> DataFrame:
        reader = self.root.spark.read.schema(MESSAGE_SCHEMA).options(
            recursiveFileLookup=True
        )
        return reader.parquet((self.root / topic).create().path)

    def read_end(self, topic: str, n_messages: int, newest: bool) -> DataFrame:
        """Scan only the offset column to find the range, then skip other messages through predicate pushdown."""
        messages = self.read(topic)
        offset = F.col("msg_offset")
        offsets_df = (
            messages.select(offset)
            .orderBy(offset.desc() if newest else offset)
            .limit(n_messages)
        )
        return messages.where(
            offset.between(*offsets_df.agg(F.min(offset), F.max(offset)).first())
        )

    def subscribe(
        self, topic: str, newest_for: Folder | None = None, in_parts: bool = False
    ) -> DataFrame:
        limits = (
            {"maxBytesPerTrigger": get_max_batch_bytes(self.root.spark)}
            if in_parts
            else {}
        )
        reader = self.root.spark.readStream.options(
            recursiveFileLookup=True, ignoreMissingFiles=True, **limits
        )
        messages = reader.schema(MESSAGE_SCHEMA).parquet(
            (self.root / topic).create().path
        )
        if newest_for is None:
            return messages
        starting_offset = (newest_for / "first_offsets").once(
            topic, lambda: self._next_offset(topic)
        )
        return messages.where(F.col("msg_offset") >= starting_offset)

    def publish(self, topic: str, messages: DataFrame, delivery: str) -> None:
        """Publish messages, generating the offset, partition and arrival time columns only if they are missing."""
        defaults = {
            "msg_offset": lambda: F.monotonically_increasing_id()
            + self._next_offset(topic),
            "partition_no": F.spark_partition_id,
            "broker_ts": F.current_timestamp,
        }
        cols = (
            F.col(name) if name in messages.columns else defaults[name]().alias(name)
            for name in MESSAGE_COLUMNS
        )
        with self.root.scratch() as temp_dir:
            staging_dir = temp_dir / "draft"
            staging_dir.write_table(messages.select(*cols))
            staging_dir.publish_as(self.root / topic / delivery)

    def relay(
        self, topic: str, messages: DataFrame, publisher: str
    ) -> DataStreamWriter:
        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.publish(topic, batch_df, delivery_name(publisher, batch_id))

        return messages.writeStream.foreachBatch(publish_batch)

    def _next_offset(self, topic: str) -> int:
        return (
            self.read(topic)
            .agg(F.coalesce(F.max("msg_offset") + 1, F.lit(0)))
            .first()[0]
        )


def delivery_name(publisher: str, batch_id: int) -> str:
    return f"{publisher}-{batch_id:08d}"
