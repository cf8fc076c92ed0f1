"""Jobs on stored alerts: dashboard panels and audits of the production model.

Individual panel jobs read all stored alerts unless ``start`` or ``stop`` limits the time range.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paysieve.analytics import alerts, dashboard
from paysieve.schemas import POINT
from paysieve.sources.line_protocol import export_lines
from paysieve.sources.point_store import (
    DASHBOARD_MINUTES,
    POINT_DATE,
    TimeRange,
    read_range,
    save_points,
)
from paysieve.sources.tables import read_table, read_tables
from paysieve.storage import resolve_job_folder

Bound = datetime | None


def _read_alert_points(
    spark: SparkSession, data_dir: str, start: Bound = None, stop: Bound = None
) -> DataFrame:
    return TimeRange(start, stop).select(read_table(spark, data_dir, "alert_points"))


def alert_range_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: Bound = None,
    stop: Bound = None,
) -> DataFrame:
    """Write alert points partitioned by date and read back a time range (default: the latest 15 minutes)."""
    points_folder = resolve_job_folder(spark, "alert_range_scan", output_dir) / "points"
    save_points(_read_alert_points(spark, data_dir), points_folder)
    in_range_df = read_range(points_folder, TimeRange(start, stop))
    return in_range_df.select(
        "tx_id", "point_ts", POINT_DATE, *POINT.without("tx_id", "point_ts").names
    )


def throughput_1m(
    spark: SparkSession, data_dir: str, start: Bound = None, stop: Bound = None
) -> DataFrame:
    """Count scored payments per minute."""
    return dashboard.throughput(_read_alert_points(spark, data_dir, start, stop))


def fraud_rate_1m(
    spark: SparkSession, data_dir: str, start: Bound = None, stop: Bound = None
) -> DataFrame:
    """Compute the percentage of payments predicted as fraud per minute, with its warning level."""
    return dashboard.fraud_rate(_read_alert_points(spark, data_dir, start, stop))


def scenario_counts(
    spark: SparkSession, data_dir: str, start: Bound = None, stop: Bound = None
) -> DataFrame:
    """Count flagged payments by reported scenario."""
    return dashboard.compute_scenario_breakdown(
        _read_alert_points(spark, data_dir, start, stop)
    )


def scenario_pivot(
    spark: SparkSession, data_dir: str, start: Bound = None, stop: Bound = None
) -> DataFrame:
    """Pivot flagged payment counts by scenario into a single wide row for a pie chart."""
    return dashboard.pivot_scenario_counts(
        _read_alert_points(spark, data_dir, start, stop)
    )


def gps_points(
    spark: SparkSession, data_dir: str, start: Bound = None, stop: Bound = None
) -> DataFrame:
    """Return the coordinates of flagged payments for the map panel."""
    return dashboard.get_map_points(_read_alert_points(spark, data_dir, start, stop))


def points_unpivot(
    spark: SparkSession, data_dir: str, start: Bound = None, stop: Bound = None
) -> DataFrame:
    """Unpivot stored alerts into long time-series format: one row per point and numeric field."""
    return dashboard.unpivot_numeric_fields(
        _read_alert_points(spark, data_dir, start, stop)
    )


def points_line_protocol(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: Bound = None,
    stop: Bound = None,
) -> DataFrame:
    """Export stored alerts as line protocol, partitioned by date, for loading into a time-series database."""
    folder = resolve_job_folder(spark, "points_line_protocol", output_dir) / "lines"
    return export_lines(_read_alert_points(spark, data_dir, start, stop), folder)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    minutes: float = DASHBOARD_MINUTES,
    stop: Bound = None,
) -> DataFrame:
    """Compute all four panels over a window of ``minutes`` ending at ``stop`` (default: the latest 15 minutes)."""
    points_df = _read_alert_points(spark, data_dir)
    return dashboard.build_dashboard_panels(
        TimeRange(stop=stop).or_latest(points_df, minutes).select(points_df)
    )


def alert_recall_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's recall per reported scenario and its false positive rate."""
    return alerts.compute_recall_by_scenario(_read_alert_points(spark, data_dir))


def alert_latency(
    spark: SparkSession, data_dir: str, goal_ms: float = alerts.LATENCY_TARGET_MS
) -> DataFrame:
    """Compute daily latency from payment to first alert and compare it with the latency target."""
    return alerts.compute_daily_latency(
        read_table(spark, data_dir, "payments"),
        _read_alert_times(spark, data_dir),
        goal_ms,
    )


def unscored_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived payments with no matching alert so they can be resubmitted for scoring."""
    payments_df = read_table(spark, data_dir, "payments").select(
        "tx_id", "sender_id", "tx_ts", "is_fraud"
    )
    return alerts.find_payments_without_alerts(
        payments_df, _read_alert_times(spark, data_dir)
    )


def _read_alert_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.get_alert_timestamps(
        *read_tables(spark, data_dir, "alert_points", "alert_messages")
    )
