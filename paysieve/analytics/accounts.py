"""Account segmentation and profiling based on registration data and payment history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.analytics.payments import TRANSFER_COLUMNS, is_valid
from paysieve.functions.times import utc_date
from paysieve.operators.skew import HotKeys, salted_join, split_join

_ACCOUNT_PROFILE_COLUMNS = (
    "home_city",
    "account_age_days",
    "monthly_tx_count",
    "avg_tx_amount",
)


@dataclass(frozen=True)
class SegmentRule:
    """Inclusive thresholds for the fraudster (new, high-value) and mule (recent, high-frequency) segments."""

    fraudster_age_days: tuple[int, int] = (1, 30)
    fraudster_min_avg_amount: float = 500.0
    mule_age_days: tuple[int, int] = (1, 90)
    mule_monthly_count: tuple[int, int] = (30, 200)

    def segment(self) -> Column:
        """Classify an ``accounts`` row as fraudster, mule or normal. Null and NaN never satisfy a condition."""
        age_days = F.col("account_age_days")
        avg_amount = F.col("avg_tx_amount")
        is_high_value = (avg_amount >= self.fraudster_min_avg_amount) & ~F.isnan(
            avg_amount
        )
        is_high_frequency = F.col("monthly_tx_count").between(*self.mule_monthly_count)
        return (
            F.when(
                age_days.between(*self.fraudster_age_days) & is_high_value, "fraudster"
            )
            .when(age_days.between(*self.mule_age_days) & is_high_frequency, "mule")
            .otherwise("normal")
        )


def segments(accounts: DataFrame, rule: SegmentRule = SegmentRule()) -> DataFrame:
    return accounts.select("user_id", rule.segment().alias("segment"))


def filter_transfers_to_mules(
    payments: DataFrame, accounts: DataFrame, rule: SegmentRule = SegmentRule()
) -> DataFrame:
    """Return the valid payments whose recipient is in the mule segment."""
    mules = accounts.where(rule.segment() == "mule").select(
        F.col("user_id").alias("recipient_id")
    )
    valid_payments = payments.where(is_valid()).select(*TRANSFER_COLUMNS)
    mule_transfers = split_join(
        valid_payments, mules, "semi", hot=HotKeys.find(payments, "recipient_id")
    )
    return mule_transfers.select(*TRANSFER_COLUMNS).distinct()


def get_mule_payments(
    payments: DataFrame, accounts: DataFrame, rule: SegmentRule = SegmentRule()
) -> DataFrame:
    """Return :func:`filter_transfers_to_mules` with each sender's segment, or ``unknown`` if they have no account."""
    senders = segments(accounts, rule).toDF("sender_id", "sender_segment")
    mule_transfers = filter_transfers_to_mules(payments, accounts, rule)
    hot_keys = HotKeys.find(payments, "sender_id")
    joined = salted_join(
        mule_transfers,
        senders,
        ["sender_id"],
        "left",
        hot=hot_keys,
        spread_by=["tx_id"],
    )
    return joined.select(
        *TRANSFER_COLUMNS,
        F.coalesce("sender_segment", F.lit("unknown")).alias("sender_segment"),
    )


def compute_observed_profiles(payments: DataFrame) -> DataFrame:
    """Compute each sender's valid payment count, average amount, activity span and payment rate."""

    def aggregate_by_sender(df: DataFrame) -> DataFrame:
        return df.groupBy("sender_id").agg(
            F.count("*").alias("n_payments"),
            F.avg("amount").alias("avg_amount"),
            F.min("tx_ts").alias("first_ts"),
            F.max("tx_ts").alias("last_ts"),
        )

    valid_payments = payments.where(is_valid()).select(
        "tx_id", "sender_id", "amount", "tx_ts"
    )
    return (
        HotKeys.find(payments, "sender_id")
        .route_distinct(valid_payments, aggregate_by_sender)
        .withColumn("age_days", F.datediff(utc_date("last_ts"), utc_date("first_ts")))
        .withColumn(
            "tx_per_30_days", 30 * F.col("n_payments") / (F.col("age_days") + 1)
        )
    )


def with_sender_profiles(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Enrich each valid payment with its sender's registered and observed profiles."""
    valid_payments = payments.where(is_valid()).select("tx_id", "sender_id", "amount")
    registered_profiles = accounts.select(
        F.col("user_id").alias("sender_id"),
        F.lit(True).alias("has_account"),
        *_ACCOUNT_PROFILE_COLUMNS,
    )
    observed_aggs = {
        "observed_count": F.count("*"),
        "observed_avg_amount": F.avg("amount"),
    }
    hot_keys = HotKeys.find(payments, "sender_id")

    def enrich_via_window(df: DataFrame) -> DataFrame:
        window_columns = {
            name: expr.over(Window.partitionBy("sender_id"))
            for name, expr in observed_aggs.items()
        }
        return df.withColumns(window_columns).join(
            registered_profiles, "sender_id", "left"
        )

    def enrich_via_broadcast(df: DataFrame) -> DataFrame:
        sender_stats = df.groupBy("sender_id").agg(
            *(expr.alias(name) for name, expr in observed_aggs.items())
        )
        # Safe to broadcast: one row per hot sender, and there are at most 1,000 of them.
        profiles = sender_stats.join(
            registered_profiles.where(hot_keys.is_hot), "sender_id", "left"
        )
        return df.join(F.broadcast(profiles), "sender_id")

    return hot_keys.route_distinct(
        valid_payments, ordinary=enrich_via_window, hot=enrich_via_broadcast
    ).select(
        *valid_payments.columns,
        F.isnotnull("has_account").alias("has_account"),
        *_ACCOUNT_PROFILE_COLUMNS,
        *observed_aggs,
        F.try_divide("amount", "observed_avg_amount").alias("amount_to_observed_avg"),
    )


def find_untrusted_device_payments(
    payments: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return payments from devices that are unregistered or never marked as trusted on the sender's account."""
    devices = accounts.select(
        F.col("user_id").alias("sender_id"),
        F.col("devices.device_id").alias("listed"),
        F.filter("devices", lambda device: device["trusted"])["device_id"].alias(
            "trusted"
        ),
    )
    device_payments = payments.dropna(subset=["sender_id", "device_id"])
    device_id = F.col("device_id")
    status = F.when(F.array_contains("listed", device_id), "untrusted").otherwise(
        "unregistered"
    )
    return (
        split_join(
            device_payments, devices, "inner", hot=HotKeys.find(payments, "sender_id")
        )
        .where(~F.array_contains("trusted", device_id).eqNullSafe(True))
        .withColumnRenamed("device_trusted", "claimed_trusted")
        .select(
            "tx_id",
            "sender_id",
            device_id,
            status.alias("device_status"),
            "claimed_trusted",
        )
        .distinct()
    )
