"""Readers for the input tables in a data folder. Each ``<name>.parquet`` is a single file or a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.schemas import (
    ALERT_TOPIC,
    APP_EVENT,
    APP_EVENT_TOPIC,
    DATASET,
    MESSAGE_SCHEMA,
    PAYMENT,
    PAYMENT_TOPIC,
    POINT,
)
from paysieve.storage import Folder

TABLE_SCHEMAS = {
    "payments": PAYMENT.struct,
    "app_events": APP_EVENT.struct,
    "payment_messages": MESSAGE_SCHEMA,
    "app_event_messages": MESSAGE_SCHEMA,
    "alert_messages": MESSAGE_SCHEMA,
    "alert_points": POINT.struct,
    "training_rows": ", ".join(
        ["row_no bigint", *(f"{name} string" for name in DATASET.names)]
    ),
    "dataset_lines": "file_name string, line_no bigint, line_text string",
    "holdout_scores": "tx_id string, model_name string, label int, score double",
    "accounts": (
        "user_id string, home_city string, preferred_currency string, avg_tx_amount double, monthly_tx_count int,"
        " account_age_days int, devices array<struct<device_id string, device_type string, os_version string,"
        " trusted boolean>>"
    ),
    "city_boxes": (
        "city string, lat_min double, lat_max double, lon_min double, lon_max double, country string, high_risk boolean"
    ),
}

# The table that holds each topic's raw records.
TOPIC_TABLES = {
    PAYMENT_TOPIC: "payment_messages",
    APP_EVENT_TOPIC: "app_event_messages",
    ALERT_TOPIC: "alert_messages",
}

# Text tables that are expensive to parse, each mapped to an evenly distributed repartition key.
_TEXT_TABLES = {
    **dict.fromkeys(TOPIC_TABLES.values(), "msg_offset"),
    "training_rows": "row_no",
    "dataset_lines": "line_no",
}
_MIN_BYTES_TO_REPARTITION = 2 << 20
_MAX_BYTES_PER_ROW_GROUP = 256 << 20

BATCH_BYTES_SETTING = "spark.paysieve.batchBytes"
_BATCH_BYTES_PER_CORE = 128 << 20


def read_table(spark: SparkSession, data_dir: str | None, name: str) -> DataFrame:
    table = _read_parquet(spark, data_dir, name)
    return (
        _repartition(table, name)
        if _needs_repartition(table, data_dir, name)
        else table
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size limit for stateless streams, which bounds reprocessing after a failure."""
    return int(
        spark.conf.get(
            BATCH_BYTES_SETTING,
            str(_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism),
        )
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, limit_batch_size: bool = False
) -> DataFrame:
    """Read the table as a stream. Existing files form the first micro-batch and new files form later ones.

    With ``limit_batch_size``, each micro-batch reads whole files only up to :func:`get_max_batch_bytes`.
    Use it only for jobs that never treat data as late.
    """
    # The file stream source rejects a single-file path but accepts a glob that matches one. A glob can also
    # match nothing, so open the table first to fail on a wrong path rather than mistake it for an idle topic.
    table = _read_parquet(spark, data_dir, name)
    options = (
        {"maxBytesPerTrigger": get_max_batch_bytes(spark)} if limit_batch_size else {}
    )
    stream = (
        spark.readStream.schema(table.schema)
        .options(**options)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
    return (
        _repartition(stream, name)
        if _needs_repartition(table, data_dir, name)
        else stream
    )


def _read_parquet(spark: SparkSession, data_dir: str | None, name: str) -> DataFrame:
    if data_dir is None:
        raise ValueError(f"the table {name} is needed, but no data folder was given")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def _needs_repartition(table: DataFrame, data_dir: str, name: str) -> bool:
    """Return whether too few tasks would parse a text table, as Parquet only splits at row group boundaries."""
    if name not in _TEXT_TABLES:
        return False
    n_cores = table.sparkSession.sparkContext.defaultParallelism
    n_bytes = Folder(table.sparkSession, f"{data_dir}/{name}.parquet").size()
    if not _MIN_BYTES_TO_REPARTITION < n_bytes < n_cores * _MAX_BYTES_PER_ROW_GROUP:
        return False
    return table.select(F.spark_partition_id()).distinct().count() < n_cores / 2


def _repartition(df: DataFrame, name: str) -> DataFrame:
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, _TEXT_TABLES[name]
    )
