"""The detector service, which runs scoring and both sender monitors concurrently on the payment topic."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysieve.analytics.activity import PAYMENT_COUNT_COLUMN
from paysieve.analytics.topics import TRIGGER_SEC
from paysieve.schemas import ALERT_TOPIC
from paysieve.sources.brokers import Broker, FolderBroker
from paysieve.storage import Folder
from paysieve.streaming.monitors import SenderMonitors, WatermarkPolicy
from paysieve.streaming.runtime import Progress, start_all, supervise
from paysieve.streaming.scoring import ScoringStream
from paysieve.training.metrics import ALERT_THRESHOLD
from paysieve.training.registry import load_current_model


@dataclass(frozen=True)
class ServiceSettings:
    """Configuration for the detector service.

    ``model_dir`` points to a model registry. If ``trigger_sec`` is ``None``, the service processes
    its backlog and stops.
    """

    model_dir: str
    output_dir: str
    threshold: float = ALERT_THRESHOLD
    trigger_sec: float | None = TRIGGER_SEC
    timeliness: WatermarkPolicy = WatermarkPolicy()
    alert_topic: str = ALERT_TOPIC
    echo_monitors: bool = False


class DetectorService:
    """Runs three named streaming queries, each with its own checkpoint and output under ``output_dir``.

    The latest saved model is loaded at construction, so a missing model raises an error before
    any query starts, and a restart picks up a retrained model. Alerts are published to ``broker``,
    which defaults to a folder broker under ``output_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: ServiceSettings,
        broker: Broker | None = None,
    ) -> None:
        model = load_current_model(Folder(spark, settings.model_dir))
        output_folder = Folder(spark, settings.output_dir)
        self.settings = settings
        self.broker = broker or FolderBroker(output_folder / "topics")
        self.scoring = ScoringStream(
            output_folder / ScoringStream.name,
            model,
            self.broker,
            settings.threshold,
            settings.alert_topic,
        )
        self.monitors = SenderMonitors(
            output_folder, settings.timeliness, settings.echo_monitors
        )

    def start(self, messages: DataFrame) -> list[StreamingQuery]:
        """Start all three queries on a stream of payment messages. If one fails to start, stop the others."""
        return start_all(
            [self.scoring, *self.monitors], messages, self.settings.trigger_sec
        )

    def run(self, messages: DataFrame) -> list[Progress]:
        """Run until all queries terminate. If one fails, stop the service and raise its error."""
        return supervise(self.start(messages))

    def account(self) -> DataFrame:
        """Return each query's output row count and the number of messages those rows represent."""

        def summarize_output(
            query_name: str, output_df: DataFrame, message_count: Column
        ) -> DataFrame:
            aggregates = F.count("*").alias("output_rows"), message_count.cast(
                "bigint"
            ).alias("messages")
            return output_df.agg(F.lit(query_name).alias("query_name"), *aggregates)

        count_monitor, recipient_monitor = self.monitors
        summaries = [
            summarize_output(
                self.scoring.name,
                self.broker.read(self.settings.alert_topic),
                F.count("*"),
            ),
            summarize_output(
                count_monitor.name,
                count_monitor.windows.read(),
                F.zeroifnull(F.sum(PAYMENT_COUNT_COLUMN)),
            ),
            summarize_output(
                recipient_monitor.name, recipient_monitor.windows.read(), F.lit(None)
            ),
        ]
        return reduce(DataFrame.union, summaries)
