"""Ingestion jobs for raw topics and delivered files.

File ingestion jobs read from ``files`` if provided, and otherwise from the lines stored in ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.analytics import topics
from paysieve.concurrency import run_concurrently
from paysieve.schemas import (
    APP_EVENT,
    APP_EVENT_TOPIC,
    PAYMENT,
    PAYMENT_TOPIC,
    RecordSchema,
)
from paysieve.sources.deliveries import CsvDelivery, JsonlDelivery, load_delivery_lines
from paysieve.sources.json_records import decode_objects, filter_non_objects
from paysieve.sources.tables import TOPIC_TABLES, read_table
from paysieve.storage import Folder, resolve_job_folder

_INPUT_RECORDS = {PAYMENT_TOPIC: PAYMENT, APP_EVENT_TOPIC: APP_EVENT}


def payment_decode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the raw payment messages into typed columns, and quarantine those that are not JSON objects."""
    messages_df = read_table(spark, data_dir, "payment_messages")
    return _decode(
        messages_df, PAYMENT, resolve_job_folder(spark, "payment_decode", output_dir)
    )


def app_event_decode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the raw app telemetry into typed columns, and quarantine messages that are not JSON objects."""
    messages_df = read_table(spark, data_dir, "app_event_messages")
    return _decode(
        messages_df,
        APP_EVENT,
        resolve_job_folder(spark, "app_event_decode", output_dir),
    )


def _decode(
    messages: DataFrame, record: RecordSchema, output_folder: Folder
) -> DataFrame:
    (output_folder / "quarantine").write_table(filter_non_objects(messages))
    return decode_objects(messages, record).select("msg_offset", *record.names)


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, missing and wrong-type values per field in both input topics to detect producer schema drift."""
    return _union_topics(
        spark,
        data_dir,
        _INPUT_RECORDS,
        lambda topic, df: topics.count_schema_violations(df, _INPUT_RECORDS[topic]),
    )


def topic_peek(
    spark: SparkSession, data_dir: str, n_messages: int = 10, newest: bool = False
) -> DataFrame:
    """Preview the first (or newest) ``n_messages`` of each input topic to verify that data is arriving."""
    return _union_topics(
        spark,
        data_dir,
        _INPUT_RECORDS,
        lambda _, df: topics.peek(df, n_messages, newest),
    )


def topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the message count, offset range and largest key's size for each topic partition."""
    return topics.compute_partition_stats(
        _union_topics(spark, data_dir, TOPIC_TABLES, lambda _, df: df)
    )


def _union_topics(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str],
    step: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``step`` to the messages of each named topic, add a ``topic`` column, and union the results."""
    topic_dfs = (
        step(topic, read_table(spark, data_dir, TOPIC_TABLES[topic])).select(
            F.lit(topic).alias("topic"), "*"
        )
        for topic in names
    )
    return reduce(DataFrame.union, topic_dfs)


def late_payment_audit(
    spark: SparkSession,
    data_dir: str,
    lateness_sec: float = topics.MONITOR_WATERMARK_DELAY_SEC,
    max_lead_sec: float = topics.MAX_CLOCK_SKEW_SEC,
) -> DataFrame:
    """Identify payment messages the monitors would drop as late, with and without the future-timestamp guard."""
    return topics.audit_late_messages(
        read_table(spark, data_dir, "payment_messages"), lateness_sec, max_lead_sec
    )


def dataset_csv_ingest(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load delivered CSV files with varying headers into one typed table, and quarantine rejected lines."""
    delivery = CsvDelivery(load_delivery_lines(spark, data_dir, files))
    return _ingest(
        delivery, resolve_job_folder(spark, "dataset_csv_ingest", output_dir)
    )


def dataset_jsonl_ingest(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load delivered JSON Lines files into one typed table, and quarantine rejected lines."""
    delivery = JsonlDelivery(load_delivery_lines(spark, data_dir, files))
    return _ingest(
        delivery, resolve_job_folder(spark, "dataset_jsonl_ingest", output_dir)
    )


def _ingest(delivery: CsvDelivery | JsonlDelivery, output_folder: Folder) -> DataFrame:
    ingested_df, _ = run_concurrently(
        output_folder.spark,
        lambda: (output_folder / "rows").save_table(delivery.rows()),
        lambda: (output_folder / "quarantine").write_table(delivery.rejected_lines()),
    )
    return ingested_df


def dataset_target_discovery(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Label each delivered CSV line using its file's detected target column, and record the files without one."""
    delivery = CsvDelivery(load_delivery_lines(spark, data_dir, files))
    output_folder = resolve_job_folder(spark, "dataset_target_discovery", output_dir)
    rejected_files_df = (output_folder / "rejected_files").save_table(
        delivery.files_without_target()
    )
    output_folder.report(
        "target_discovery", {"files_without_target": rejected_files_df.count()}
    )
    return delivery.labels()
