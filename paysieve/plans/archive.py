"""Jobs on the archive of payments, app events and accounts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paysieve.analytics import accounts, activity, payments, topics
from paysieve.analytics.accounts import SegmentRule
from paysieve.concurrency import map_concurrently
from paysieve.operators.ordering import write_with_row_numbers
from paysieve.operators.profiling import sketch_columns
from paysieve.schemas import APP_EVENT, APP_EVENT_TOPIC, PAYMENT, PAYMENT_TOPIC
from paysieve.sources.brokers import open_broker
from paysieve.sources.exports import DEFAULT_BASE_NAME, DatasetExport
from paysieve.sources.tables import read_table, read_tables
from paysieve.storage import resolve_job_folder, materialize


def profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payment archive in a single pass, using approximate distinct counts and quartiles."""
    return sketch_columns(
        read_table(spark, data_dir, "payments"),
        texts=["tx_id", "sender_id", "recipient_id", "device_id", "sender_ip"],
        numbers=[
            "amount",
            "sender_lat",
            "sender_lon",
            "sender_avg_amount",
            "session_duration_sec",
        ],
    )


def scenario_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived payments and distinct senders per reported fraud scenario."""
    return payments.compute_scenario_distribution(
        read_table(spark, data_dir, "payments")
    )


def payments_time_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate payments, sort them by event time to reorder late arrivals, and write them with row numbers."""
    sorted_df = payments.deduplicate_and_sort_by_time(
        read_table(spark, data_dir, "payments")
    )
    folder = resolve_job_folder(spark, "payments_time_order", output_dir) / "payments"
    return write_with_row_numbers(sorted_df, folder, number_as="seq_no").select(
        "tx_id", "seq_no", "tx_ts", "sender_id"
    )


def ip_public(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each payment's sender IP and flag whether it is publicly routable."""
    return payments.classify_payment_ips(read_table(spark, data_dir, "payments"))


def embed_app_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with the five signals from its app event to avoid a join at scoring time."""
    return payments.enrich_with_app_signals(
        *read_tables(spark, data_dir, "payments", "app_events")
    )


def payment_event_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments with app events and return the transaction IDs that do not match one-to-one."""
    return payments.reconcile(*read_tables(spark, data_dir, "payments", "app_events"))


def account_segment(
    spark: SparkSession, data_dir: str, rule: SegmentRule = SegmentRule()
) -> DataFrame:
    """Classify accounts as fraudster-like, mule-like or normal based on their registered profile."""
    return accounts.segments(read_table(spark, data_dir, "accounts"), rule)


def mule_inflow(
    spark: SparkSession, data_dir: str, rule: SegmentRule = SegmentRule()
) -> DataFrame:
    """Return payments to mule-like accounts, with each sender's segment."""
    return accounts.get_mule_payments(
        *read_tables(spark, data_dir, "payments", "accounts"), rule
    )


def sender_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save each sender's observed average amount, payment rate and activity period."""
    profiles_df = accounts.compute_observed_profiles(
        read_table(spark, data_dir, "payments")
    )
    return (
        resolve_job_folder(spark, "sender_profile", output_dir) / "profiles"
    ).save_table(profiles_df)


def profile_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid payment with the sender's registered and observed profiles."""
    return accounts.with_sender_profiles(
        *read_tables(spark, data_dir, "payments", "accounts")
    )


def unknown_device_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments from devices that the sender's account does not list as trusted."""
    return accounts.find_untrusted_device_payments(
        *read_tables(spark, data_dir, "payments", "accounts")
    )


def tx_count_trailing_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each payment, count the sender's payments over a trailing five-minute window."""
    return activity.compute_rolling_payment_counts(
        read_table(spark, data_dir, "payments")
    )


def unique_recipients_trailing_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each payment, compute the sender's exact distinct recipient count over a trailing one-hour window."""
    return activity.compute_rolling_recipient_counts(
        read_table(spark, data_dir, "payments")
    )


def unique_recipients_1h_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both sender monitors with exact hourly counts: distinct recipients and peak five-minute payments."""
    return activity.aggregate_hourly_activity(read_table(spark, data_dir, "payments"))


def dataset_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_name: str = DEFAULT_BASE_NAME,
) -> DataFrame:
    """Export the labelled training dataset as CSV and JSON Lines, then read both back and return their union."""
    dataset_df = payments.build_labelled_dataset(
        *read_tables(spark, data_dir, "payments", "app_events")
    )
    export = DatasetExport(
        resolve_job_folder(spark, "dataset_export", output_dir), base_name
    )
    export.write(materialize(dataset_df))
    csv_df = export.read_csv().select(F.lit("csv").alias("file_format"), "*")
    return csv_df.union(export.read_jsonl().select(F.lit("jsonl"), "*"))


def topic_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    payment_topic: str = PAYMENT_TOPIC,
    event_topic: str = APP_EVENT_TOPIC,
    destination: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Publish archived payments and app events as keyed JSON messages and return the resulting topic contents.

    ``destination`` is the broker address and defaults to a folder under ``output_dir``. A dry run writes
    nothing and returns the messages that would have been published.
    """
    output_folder = resolve_job_folder(spark, "topic_replay", output_dir)
    payments_df, events_df = read_tables(spark, data_dir, "payments", "app_events")
    messages_by_topic = {
        payment_topic: topics.to_json_messages(
            payments_df, PAYMENT, row_id="tx_id", key="sender_id"
        ),
        event_topic: topics.to_json_messages(
            events_df, APP_EVENT, row_id="event_id", key="user_id"
        ),
    }
    if not dry_run:
        broker = open_broker(spark, destination or (output_folder / "topics").path)
        delivery_id = f"replay-{uuid.uuid4().hex[:12]}"

        def publish(topic: str) -> tuple[str, dict[str, int]]:
            observation = Observation()
            broker.publish(
                topic,
                messages_by_topic[topic].observe(
                    observation, F.count("*").alias("messages")
                ),
                delivery_id,
            )
            return topic, observation.get

        output_folder.report(
            delivery_id, dict(map_concurrently(spark, publish, messages_by_topic))
        )
        messages_by_topic = {topic: broker.read(topic) for topic in messages_by_topic}

    def select_topic_messages(topic: str, id_field: str) -> DataFrame:
        record_id = F.get_json_object("msg_value", f"$.{id_field}").alias("record_id")
        return messages_by_topic[topic].select(
            F.lit(topic).alias("topic"), record_id, "msg_key", "msg_value"
        )

    return select_topic_messages(payment_topic, "tx_id").union(
        select_topic_messages(event_topic, "event_id")
    )
