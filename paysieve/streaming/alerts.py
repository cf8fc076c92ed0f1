"""Streaming jobs that derive dashboard points, per-minute totals and latest verdicts from alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from paysieve.analytics.alerts import (
    IS_USABLE_COLUMN,
    decode_alerts,
    to_dashboard_points,
)
from paysieve.analytics.dashboard import is_flagged, aggregate_by_minute
from paysieve.operators.dedup import last_per_key
from paysieve.schemas import MESSAGE_SCHEMA
from paysieve.sources.batch_tables import INITIAL_LOAD, BatchTable, UpsertTable
from paysieve.sources.point_store import POINT_DATE
from paysieve.storage import Folder
from paysieve.streaming.runtime import StreamJob, cached, format_duration

# Arrival times are only out of order across partitions, for example when one has consumer lag.
ARRIVAL_LATENESS_SEC = 3_600


class AlertBridge(StreamJob):
    """Writes valid alerts as date-partitioned points and quarantines the rest in ``broken``."""

    name = "alert_bridge"
    _POINT_SCHEMA = (
        "msg_offset bigint, point_ts timestamp, point_date date, tx_id string, predicted_fraud string,"
        " fraud_type string, fraud_probability double, is_fraud int, sender_lat double, sender_lon double,"
        " sender_city string"
    )

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.points = BatchTable(
            folder / "points", self._POINT_SCHEMA, divide_by=POINT_DATE
        )
        self.broken = BatchTable(folder / "broken", MESSAGE_SCHEMA)

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        alerts = decode_alerts(
            messages, "tx_id", "fraud_type", "sender_lat", "sender_lon", "sender_city"
        )
        # Keep the raw key and value only for messages that will be quarantined.
        pruned = alerts.withColumns(
            {
                name: F.when(~F.col(IS_USABLE_COLUMN), F.col(name))
                for name in ("msg_key", "msg_value")
            }
        )
        return pruned.writeStream.foreachBatch(self._store)

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        is_usable = F.col(IS_USABLE_COLUMN)
        with cached(batch):
            n_points, n_invalid = batch.agg(
                F.count_if(is_usable), F.count_if(~is_usable)
            ).first()
            if n_points:
                self.points.append(
                    to_dashboard_points(batch.where(is_usable)), batch_id
                )
            if n_invalid:
                self.broken.append(batch.where(~is_usable), batch_id)
        if n_points or n_invalid:
            self._report(batch_id, {"points": n_points, "broken": n_invalid})


class MinuteRollup(StreamJob):
    """Maintains the dashboard's per-minute totals without storing individual points."""

    name = "minute_rollup"
    _SCHEMA = (
        "window_start timestamp, window_end timestamp, tx_per_min bigint, n_fraud bigint, n_normal bigint,"
        " fraud_rate_pct double"
    )

    def __init__(
        self, folder: Folder, lateness_sec: float = ARRIVAL_LATENESS_SEC
    ) -> None:
        super().__init__(folder)
        self.lateness_sec = lateness_sec
        self.minutes = UpsertTable(
            folder / "minutes", self._SCHEMA, keys=["window_start"]
        )

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        verdicts = (
            decode_alerts(messages)
            .where(IS_USABLE_COLUMN)
            .select(
                F.col("broker_ts").alias("point_ts"),
                F.col("predicted_fraud").cast("int").alias("is_fraud"),
            )
            .withWatermark("point_ts", format_duration(self.lateness_sec))
        )
        n_flagged = F.col("flagged")
        updates = aggregate_by_minute(verdicts).withColumns(
            {"n_fraud": n_flagged, "n_normal": F.col("tx_per_min") - n_flagged}
        )
        return updates.writeStream.outputMode("update").foreachBatch(
            self.minutes.upsert
        )


class LatestVerdicts(StreamJob):
    """Maintains each payment's latest verdict and alert count, ordering by alert time rather than arrival order."""

    name = "current_verdicts"
    _SCHEMA = (
        "tx_id string, verdict_ts timestamp, origin string, fraud_probability double, predicted_fraud boolean,"
        " n_alerts bigint, msg_offset bigint"
    )

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self._verdicts = UpsertTable(
            folder / "verdicts",
            self._SCHEMA,
            keys=["tx_id"],
            merge=_get_latest_verdicts,
        )

    def load(self, points: DataFrame) -> None:
        """Bootstrap the table from the stored points, unless a previous run already did."""
        alerts = points.withColumns(
            {"predicted_fraud": is_flagged(), "msg_offset": F.lit(None).cast("bigint")}
        )
        self._once(
            "initial_load",
            lambda: self._upsert(
                _to_verdicts(alerts, "point_ts", "store"), INITIAL_LOAD
            ),
        )

    def read(self) -> DataFrame:
        return self._verdicts.read().drop("msg_offset")

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        alerts = decode_alerts(messages, "tx_id").where(IS_USABLE_COLUMN)
        return _to_verdicts(alerts, "broker_ts", "topic").writeStream.foreachBatch(
            self._upsert
        )

    def _upsert(self, verdicts: DataFrame, batch_id: int) -> None:
        self._verdicts.upsert(_get_latest_verdicts(verdicts), batch_id)


def _to_verdicts(alerts: DataFrame, time_col: str, origin: str) -> DataFrame:
    return alerts.where(F.col("tx_id") != "").select(
        "tx_id",
        F.col(time_col).alias("verdict_ts"),
        F.lit(origin).alias("origin"),
        "fraud_probability",
        "predicted_fraud",
        F.lit(1).alias("n_alerts"),
        "msg_offset",
    )


def _get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest verdict per payment. On ties, prefer messages over stored points, then the highest offset."""
    order_by = ["verdict_ts", F.col("origin") == "topic", "msg_offset"]
    return last_per_key(verdicts, ["tx_id"], order_by, n_alerts=F.sum("n_alerts"))
