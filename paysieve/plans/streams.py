"""Streaming jobs that process all available data in the message tables and then stop.

On the first run, stateful jobs read the existing data as a single micro-batch, so no records are late.
Stateless jobs read it in bounded micro-batches. When rerun with the same ``output_dir``, a job resumes
from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.analytics.dashboard import aggregate_by_minute
from paysieve.analytics.topics import MAX_CLOCK_SKEW_SEC
from paysieve.detectors.bursts import BurstRule
from paysieve.detectors.hops import HopRule
from paysieve.detectors.round_trips import ROUND_TRIP_RULE
from paysieve.plans.modelling import resolve_scoring_registry
from paysieve.sources.brokers import FolderBroker
from paysieve.sources.tables import read_table, stream_table
from paysieve.storage import Folder, VersionedStore, resolve_job_folder
from paysieve.streaming import monitors
from paysieve.streaming.alerts import AlertBridge, LatestVerdicts, MinuteRollup
from paysieve.streaming.feed import MonitorFeed
from paysieve.streaming.intake import (
    ArchiveMerge,
    DeadLetterStream,
    PaymentDeduplicator,
    FutureDateGuard,
)
from paysieve.streaming.joins import PaymentEventJoin
from paysieve.streaming.monitors import WatermarkPolicy
from paysieve.streaming.patterns import (
    PATTERN_LATENESS_SEC,
    BurstStream,
    RoundTripStream,
)
from paysieve.streaming.scoring import FeatureStream, ScoringStream
from paysieve.streaming.service import DetectorService, ServiceSettings
from paysieve.training.metrics import ALERT_THRESHOLD
from paysieve.training.models import COMPACT_BOOSTING, Boosting
from paysieve.training.registry import load_current_model


def _payments(spark: SparkSession, data_dir: str, in_parts: bool = False) -> DataFrame:
    return stream_table(spark, data_dir, "payment_messages", in_parts)


def _app_events(
    spark: SparkSession, data_dir: str, in_parts: bool = False
) -> DataFrame:
    return stream_table(spark, data_dir, "app_event_messages", in_parts)


def _alerts(spark: SparkSession, data_dir: str, in_parts: bool = False) -> DataFrame:
    return stream_table(spark, data_dir, "alert_messages", in_parts)


def dead_letter_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route invalid messages from all three topics to one dead-letter table and report counts by reason."""
    job = DeadLetterStream(resolve_job_folder(spark, "dead_letter_stream", output_dir))
    job.drain(
        *(
            read_stream(spark, data_dir, in_parts=True)
            for read_stream in (_payments, _app_events, _alerts)
        )
    )
    with VersionedStore(job.folder / "counts").next() as version:
        version.report(
            "dead_letters", [row.asDict() for row in sorted(job.counts().collect())]
        )
    return job.read()


def future_dated_guard_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_lead_sec: float = MAX_CLOCK_SKEW_SEC,
) -> DataFrame:
    """Quarantine future-dated payments so they cannot advance the watermark and close monitor windows early."""
    job = FutureDateGuard(
        resolve_job_folder(spark, "future_dated_guard_stream", output_dir), max_lead_sec
    )
    job.drain(_payments(spark, data_dir, in_parts=True))
    return job.routes()


def payment_dedup_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the payment stream so that redelivered payments are emitted only once."""
    job = PaymentDeduplicator(
        resolve_job_folder(spark, "payment_dedup_stream", output_dir)
    )
    job.drain(_payments(spark, data_dir))
    return job.payments.read()


def payment_archive_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new payments into a deduplicated copy of the archive."""
    job = ArchiveMerge(resolve_job_folder(spark, "payment_archive_merge", output_dir))
    job.load(read_table(spark, data_dir, "payments"))
    job.drain(_payments(spark, data_dir))
    return job.payments.read().drop("tx_date")


def online_features_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and store the 22 model features for each incoming payment message."""
    job = FeatureStream(resolve_job_folder(spark, "online_features_stream", output_dir))
    job.drain(_payments(spark, data_dir, in_parts=True))
    return job.read()


def tx_count_5min_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeliness: WatermarkPolicy = WatermarkPolicy(),
) -> DataFrame:
    """Count payments per sender in five-minute tumbling windows."""
    return _monitor(spark, data_dir, output_dir, monitors.PAYMENT_COUNTS, timeliness)


def tx_count_sliding_5min_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeliness: WatermarkPolicy = WatermarkPolicy(),
) -> DataFrame:
    """Count payments per sender in five-minute sliding windows with a one-minute slide."""
    return _monitor(
        spark, data_dir, output_dir, monitors.SLIDING_PAYMENT_COUNTS, timeliness
    )


def unique_recipients_1h_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeliness: WatermarkPolicy = WatermarkPolicy(),
) -> DataFrame:
    """Compute the approximate distinct count of recipients per sender in one-hour tumbling windows."""
    return _monitor(spark, data_dir, output_dir, monitors.UNIQUE_RECIPIENTS, timeliness)


def _monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    measure: monitors.Measure,
    timeliness: WatermarkPolicy,
) -> DataFrame:
    job = monitors.SenderMonitor(
        resolve_job_folder(spark, measure.stream_name, output_dir), measure, timeliness
    )
    job.drain(_payments(spark, data_dir))
    return job.windows.read()


def monitor_update_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeliness: WatermarkPolicy = WatermarkPolicy(),
) -> DataFrame:
    """Emit both sender monitors' window updates per 10-second arrival interval and report dropped late records."""
    job = MonitorFeed(
        resolve_job_folder(spark, "monitor_update_feed", output_dir), timeliness
    )
    job.drain(_payments(spark, data_dir))
    return job.changes.read()


def payment_event_join_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inner join the payment and app event streams on transaction ID, with a 10-second time tolerance."""
    job = PaymentEventJoin(
        resolve_job_folder(spark, "payment_event_join_stream", output_dir)
    )
    job.drain(_payments(spark, data_dir), _app_events(spark, data_dir))
    return job.read()


def payment_event_outer_join_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Left outer join the payment stream with app events, keeping unmatched payments.

    Recent payments still awaiting a match are returned without an event. They may be matched in a later run.
    """
    job = PaymentEventJoin(
        resolve_job_folder(spark, "payment_event_outer_join_stream", output_dir),
        keep_unmatched=True,
    )
    job.drain(_payments(spark, data_dir), _app_events(spark, data_dir))
    return job.read()


def rapid_fire_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: BurstRule = BurstRule(),
    lateness_sec: float = PATTERN_LATENESS_SEC,
) -> DataFrame:
    """Detect bursts of small payments from a single sender in the payment stream."""
    folder = resolve_job_folder(spark, "rapid_fire_sessions_stream", output_dir)
    job = BurstStream(folder, rule, lateness_sec)
    job.drain(_payments(spark, data_dir))
    return job.read()


def round_trip_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: HopRule = ROUND_TRIP_RULE,
    lateness_sec: float = PATTERN_LATENESS_SEC,
) -> DataFrame:
    """Detect round-trip transfers between two accounts in the payment stream."""
    folder = resolve_job_folder(spark, "round_trip_stream", output_dir)
    job = RoundTripStream(folder, rule, lateness_sec)
    job.drain(_payments(spark, data_dir))
    return job.read()


def alert_bridge_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the alert stream to the dashboard's time-series store, quarantining invalid alerts."""
    job = AlertBridge(resolve_job_folder(spark, "alert_bridge_stream", output_dir))
    job.drain(_alerts(spark, data_dir, in_parts=True))
    return job.points.read()


def dashboard_rollup_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain per-minute counts of fraud and normal predictions directly from the alert stream."""
    job = MinuteRollup(resolve_job_folder(spark, "dashboard_rollup_stream", output_dir))
    job.drain(_alerts(spark, data_dir))
    return job.minutes.read()


def alert_verdict_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new alerts into the stored alerts, keeping the latest verdict per payment."""
    job = LatestVerdicts(resolve_job_folder(spark, "alert_verdict_upsert", output_dir))
    job.load(read_table(spark, data_dir, "alert_points"))
    job.drain(_alerts(spark, data_dir))
    return job.read()


def fraud_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float = ALERT_THRESHOLD,
    algorithm: Boosting = COMPACT_BOOSTING,
) -> DataFrame:
    """Score every payment message with the saved model and publish an alert for each.

    If ``model_dir`` is not set, the first run fits ``algorithm`` on the training rows and saves the model.
    """
    output = resolve_job_folder(spark, "fraud_scoring_stream", output_dir)
    registry = resolve_scoring_registry(output, data_dir, model_dir, algorithm)
    return _score_backlog(output, data_dir, registry, threshold).published_alerts()


def payments_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float = ALERT_THRESHOLD,
    algorithm: Boosting = COMPACT_BOOSTING,
) -> DataFrame:
    """Run the end-to-end pipeline: score payments, publish alerts, store them as points, and aggregate by minute."""
    output = resolve_job_folder(spark, "payments_to_dashboard", output_dir)
    scoring = _score_backlog(
        output,
        data_dir,
        resolve_scoring_registry(output, data_dir, model_dir, algorithm),
        threshold,
    )
    bridge = AlertBridge(output / AlertBridge.name)
    bridge.drain(scoring.broker.subscribe(scoring.topic, in_parts=True))
    return aggregate_by_minute(bridge.points.read())


def _score_backlog(
    output: Folder, data_dir: str, registry: Folder, threshold: float
) -> ScoringStream:
    model = load_current_model(registry)
    job = ScoringStream(
        output / ScoringStream.name, model, FolderBroker(output / "topics"), threshold
    )
    job.drain(_payments(output.spark, data_dir, in_parts=True))
    return job


def detector_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float = ALERT_THRESHOLD,
    algorithm: Boosting = COMPACT_BOOSTING,
    restarts: int = 1,
) -> DataFrame:
    """Run scoring and both monitors together, restart them from their checkpoints, and summarise the outputs."""
    output = resolve_job_folder(spark, "detector_service", output_dir)
    registry = resolve_scoring_registry(output, data_dir, model_dir, algorithm)
    settings = ServiceSettings(registry.path, output.path, threshold, trigger_sec=None)
    for _ in range(1 + restarts):
        service = DetectorService(spark, settings)
        service.run(_payments(spark, data_dir))
    return service.account()
