"""Long-running streaming services, plus two utilities for inspecting topics and dashboard data.

``broker`` is ``kafka://host:port`` or a directory. On its first run, a service starts from the latest
offsets unless ``from_earliest`` is set. Later runs with the same ``output_dir`` resume from the checkpoint.
A service runs until it is stopped or fails; with ``once``, it exits after processing all available messages.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paysieve.analytics import topics
from paysieve.analytics.dashboard import build_dashboard_panels
from paysieve.analytics.topics import TRIGGER_SEC
from paysieve.schemas import ALERT_TOPIC, PAYMENT_TOPIC
from paysieve.sources.brokers import Broker, open_broker
from paysieve.sources.point_store import DASHBOARD_MINUTES, TimeRange, read_range
from paysieve.storage import Folder
from paysieve.streaming.alerts import AlertBridge
from paysieve.streaming.feed import MonitorFeed
from paysieve.streaming.monitors import SenderMonitors, WatermarkPolicy
from paysieve.streaming.runtime import start_all, supervise
from paysieve.streaming.scoring import RiskResponder
from paysieve.streaming.service import DetectorService, ServiceSettings
from paysieve.training.metrics import ALERT_THRESHOLD
from paysieve.training.registry import load_current_selection, load_current_model

DASHBOARD_REFRESH_SEC = 5


def serve(
    spark: SparkSession,
    broker: str,
    model_dir: str,
    output_dir: str,
    threshold: float = ALERT_THRESHOLD,
    threshold_from: str | None = None,
    trigger_sec: float = TRIGGER_SEC,
    timeliness: WatermarkPolicy = WatermarkPolicy(),
    echo: bool = False,
    from_earliest: bool = False,
    once: bool = False,
) -> DataFrame:
    """Score the payment topic, publish the alerts back to the broker, and run both sender monitors.

    ``threshold_from`` is a directory containing a threshold saved by training or tuning, which overrides
    ``threshold``. Raises ``ValueError`` if it was tuned for a different model than the one being served.
    """
    if threshold_from is not None:
        tuned, served = (
            load_current_selection(Folder(spark, path))
            for path in (threshold_from, model_dir)
        )
        if tuned.model_name != served.model_name:
            raise ValueError(
                f"the threshold was tuned for {tuned.model_name}, but the model is {served.model_name}"
            )
        threshold = tuned.threshold
    settings = ServiceSettings(
        model_dir,
        output_dir,
        threshold,
        None if once else trigger_sec,
        timeliness,
        echo_monitors=echo,
    )
    service = DetectorService(spark, settings, open_broker(spark, broker))
    service.run(
        _subscribe(
            service.broker, PAYMENT_TOPIC, Folder(spark, output_dir), from_earliest
        )
    )
    return service.account()


def monitor(
    spark: SparkSession,
    broker: str,
    output_dir: str,
    trigger_sec: float = TRIGGER_SEC,
    timeliness: WatermarkPolicy = WatermarkPolicy(),
    echo: bool = False,
    from_earliest: bool = False,
    once: bool = False,
) -> DataFrame:
    """Maintain both sender monitor tables and return the changes per micro-batch. No model is required."""
    output = Folder(spark, output_dir)
    monitors = SenderMonitors(output, timeliness, echo)
    messages = _subscribe(
        open_broker(spark, broker), PAYMENT_TOPIC, output, from_earliest
    )
    supervise(start_all(list(monitors), messages, None if once else trigger_sec))
    return monitors.feed()


def feed(
    spark: SparkSession,
    broker: str,
    output_dir: str,
    trigger_sec: int = TRIGGER_SEC,
    timeliness: WatermarkPolicy = WatermarkPolicy(),
    from_earliest: bool = False,
    once: bool = False,
) -> DataFrame:
    """Emit both sender monitors' window updates per arrival interval (default 10 seconds), including any backlog."""
    job = MonitorFeed(Folder(spark, output_dir), timeliness, trigger_sec)
    messages = _subscribe(
        open_broker(spark, broker), PAYMENT_TOPIC, job.folder, from_earliest
    )
    supervise([job.start(messages, trigger_sec=None if once else trigger_sec)])
    return job.changes.read()


def respond(
    spark: SparkSession,
    broker: str,
    model_dir: str,
    output_dir: str,
    threshold: float = ALERT_THRESHOLD,
    from_earliest: bool = False,
    once: bool = False,
) -> DataFrame:
    """Publish a risk score for each payment with minimal latency, before the transfer is approved."""
    output = Folder(spark, output_dir)
    job = RiskResponder(
        output,
        load_current_model(Folder(spark, model_dir)),
        open_broker(spark, broker),
        threshold,
    )
    supervise(
        [
            job.start(
                _subscribe(job.broker, PAYMENT_TOPIC, output, from_earliest),
                trigger_sec=None if once else 0,
            )
        ]
    )
    return job.replies()


def bridge(
    spark: SparkSession,
    broker: str,
    output_dir: str,
    trigger_sec: float = DASHBOARD_REFRESH_SEC,
    from_earliest: bool = False,
    once: bool = False,
) -> DataFrame:
    """Stream the alert topic into the dashboard's time-series store at ``<output_dir>/points``."""
    job = AlertBridge(Folder(spark, output_dir))
    alerts = _subscribe(
        open_broker(spark, broker),
        ALERT_TOPIC,
        job.folder,
        from_earliest,
        in_parts=True,
    )
    supervise([job.start(alerts, trigger_sec=None if once else trigger_sec)])
    return job.points.read()


def peek(
    spark: SparkSession,
    broker: str,
    topic: str = PAYMENT_TOPIC,
    n_messages: int = 10,
    newest: bool = False,
) -> DataFrame:
    """Preview a topic's earliest or latest messages to verify that data is arriving."""
    return topics.peek(
        open_broker(spark, broker).read_end(topic, n_messages, newest),
        n_messages,
        newest,
    )


def panels(
    spark: SparkSession,
    store: str,
    minutes: float = DASHBOARD_MINUTES,
    stop: datetime | None = None,
) -> DataFrame:
    """Compute the four dashboard panels from the alert bridge's store, reading only the date partitions in range."""
    return build_dashboard_panels(
        read_range(Folder(spark, store), TimeRange(stop=stop), minutes)
    )


def _subscribe(
    broker: Broker,
    topic: str,
    output: Folder,
    from_earliest: bool,
    in_parts: bool = False,
) -> DataFrame:
    return broker.subscribe(topic, None if from_earliest else output, in_parts)
