"""Validate payments, join them to their app events, and reconcile the two.

Archived rows that share an id are exact duplicates, so ``distinct`` over just the columns a job
needs deduplicates the payments and collapses heavily duplicated rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.cells import is_finite, null_if_empty
from paysieve.functions.network import classify_ip, ip_number
from paysieve.functions.times import seconds_to_micros
from paysieve.operators.dedup import drop_duplicates_by_key, first_per_key
from paysieve.operators.ordering import sort_and_deduplicate
from paysieve.operators.skew import HotKeys
from paysieve.operators.totals import with_share
from paysieve.schemas import APP_EVENT, APP_SIGNALS, DATASET, PAYMENT

TRANSFER_COLUMNS = ("tx_id", "sender_id", "recipient_id", "amount", "tx_ts")

# Maximum allowed time difference between a payment and its app event.
EVENT_TOLERANCE_SEC = 10

NO_SCENARIO = "none"


def is_valid() -> Column:
    """Check that a payment has a timestamp, a sender other than its recipient, and a positive, finite amount."""
    amount = F.col("amount")
    return (
        F.col("tx_ts").isNotNull()
        & (F.col("sender_id") != F.col("recipient_id"))
        & (amount > 0)
        & is_finite(amount)
    )


def get_reported_scenario() -> Column:
    return F.coalesce(null_if_empty("fraud_type"), F.lit(NO_SCENARIO))


def get_valid_transfers(payments: DataFrame) -> DataFrame:
    """Return one row per valid payment, with only the ``TRANSFER_COLUMNS``."""
    return payments.where(is_valid()).select(*TRANSFER_COLUMNS).distinct()


def deduplicate_and_sort_by_time(payments: DataFrame) -> DataFrame:
    """Deduplicate payments and sort them by timestamp (nulls last), then by id."""
    with_null_flag = payments.withColumn("untimed", F.isnull("tx_ts"))
    return sort_and_deduplicate(with_null_flag, ["untimed", "tx_ts"], "tx_id").drop(
        "untimed"
    )


def get_earliest_events(events: DataFrame, *columns: str) -> DataFrame:
    """Return ``tx_id`` and the given columns of each payment's earliest app event. Null timestamps sort last."""
    order_by = [F.asc_nulls_last("event_ts"), "event_id"]
    return first_per_key(
        events.where(F.isnotnull("tx_id")), ["tx_id"], order_by
    ).select("tx_id", *columns)


def enrich_with_app_signals(payments: DataFrame, events: DataFrame) -> DataFrame:
    """Add the first event's app signals and ``event_id`` to each payment. Unmatched payments keep their own signals."""
    signals = get_earliest_events(events, "event_id", *APP_SIGNALS).select(
        "tx_id", "event_id", F.struct(*APP_SIGNALS).alias("event")
    )
    has_event = F.isnotnull("event_id")
    return (
        drop_duplicates_by_key(payments, "tx_id")
        .join(signals, "tx_id", "left")
        .withColumns(
            {
                name: F.when(has_event, F.col("event")[name]).otherwise(F.col(name))
                for name in APP_SIGNALS
            }
        )
        .select(*PAYMENT.names, "event_id")
    )


def build_labelled_dataset(payments: DataFrame, events: DataFrame) -> DataFrame:
    """Build the training dataset by inner joining each payment to its first app event and adding the label."""
    return (
        drop_duplicates_by_key(payments.drop(*APP_SIGNALS), "tx_id")
        .join(
            get_earliest_events(events, *APP_EVENT.without("tx_id", "user_id").names),
            "tx_id",
        )
        .withColumn("label", F.col("is_fraud").cast("int"))
        .select(*DATASET.names)
    )


def reconcile(
    payments: DataFrame, events: DataFrame, tolerance_sec: float = EVENT_TOLERANCE_SEC
) -> DataFrame:
    """Return the ids whose payments and app events do not match one to one, each with the first ``problem`` found."""
    signals = F.struct(*APP_SIGNALS).alias("signals")
    payments_by_tx = drop_duplicates_by_key(payments, "tx_id").select(
        "tx_id", F.struct("sender_id", "tx_ts", signals).alias("payment")
    )
    tx_events = events.where(F.isnotnull("tx_id")).select(
        "tx_id", "event_id", "user_id", "event_ts", *APP_SIGNALS
    )
    event_aggs = F.count("*").alias("n_events"), F.first(
        F.struct("user_id", "event_ts", signals)
    ).alias("event")
    events_by_tx = HotKeys.find(tx_events, "tx_id").route_distinct(
        tx_events, lambda df: df.groupBy("tx_id").agg(*event_aggs)
    )
    time_diff_micros = F.abs(
        F.unix_micros("event.event_ts") - F.unix_micros("payment.tx_ts")
    )
    problem = (
        F.when(F.isnull("payment"), "no_payment")
        .when(F.isnull("event"), "no_event")
        .when(F.col("n_events") > 1, "many_events")
        .when(~F.equal_null("event.user_id", "payment.sender_id"), "user_mismatch")
        .when(
            time_diff_micros.isNull()
            | (time_diff_micros > seconds_to_micros(tolerance_sec)),
            "time_mismatch",
        )
        .when(F.col("event.signals") != F.col("payment.signals"), "field_mismatch")
    )
    return (
        payments_by_tx.join(events_by_tx, "tx_id", "full")
        .select(
            "tx_id",
            problem.alias("problem"),
            F.coalesce("n_events", F.lit(0)).alias("n_events"),
        )
        .where(F.isnotnull("problem"))
    )


def compute_scenario_distribution(payments: DataFrame) -> DataFrame:
    """Compute the payment count, sender count and share of all payments per reported fraud scenario."""
    sender_counts = HotKeys.find(payments, "sender_id").route_distinct(
        payments.select(
            "tx_id", "sender_id", get_reported_scenario().alias("scenario")
        ),
        lambda df: df.groupBy("sender_id", "scenario").count(),
    )
    scenario_counts = sender_counts.groupBy("scenario").agg(
        F.sum("count").alias("n_payments"), F.count("sender_id").alias("n_senders")
    )
    return with_share(scenario_counts, "n_payments", "share")


def classify_payment_ips(payments: DataFrame) -> DataFrame:
    """Classify each payment's sender IP address and flag whether it is publicly routable."""
    return (
        payments.select("tx_id", "sender_ip")
        .distinct()
        .withColumn("ip_number", ip_number(F.col("sender_ip")))
        .select(
            "tx_id",
            "sender_ip",
            classify_ip(F.col("sender_ip"), F.col("ip_number")).alias("ip_class"),
        )
        .withColumn("is_public", F.col("ip_class") == "public")
    )
