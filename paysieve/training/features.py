"""Feature definitions and expressions shared by training and scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.times import seconds_between, utc_date, utc_hour
from paysieve.schemas import DATASET
from paysieve.training.cleaning import clean_rows


@dataclass(frozen=True)
class FeatureSet:
    """Ordered feature names and data types. String features are categorical; the rest are numeric."""

    kinds: tuple[tuple[str, str], ...]

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.kinds)

    @property
    def categorical(self) -> tuple[str, ...]:
        return tuple(name for name, dtype in self.kinds if dtype == "string")

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(name for name, dtype in self.kinds if dtype != "string")

    def plus(self, *numeric_names: str) -> FeatureSet:
        return FeatureSet((*self.kinds, *((name, "double") for name in numeric_names)))


# The 22 features in model order. IDs, raw timestamps and all label columns are deliberately excluded.
FEATURES = FeatureSet(
    (
        ("amount", "double"),
        ("currency", "string"),
        ("device_type", "string"),
        ("device_trusted", "int"),
        ("sender_lat", "double"),
        ("sender_lon", "double"),
        ("sender_city", "string"),
        ("sender_account_age_days", "double"),
        ("sender_monthly_tx_count", "double"),
        ("sender_avg_amount", "double"),
        ("pin_failures", "double"),
        ("device_changed", "int"),
        ("is_offhours_login", "int"),
        ("session_duration_sec", "double"),
        ("app_version", "string"),
        ("hour", "int"),
        ("dayofweek", "int"),
        ("is_weekend", "int"),
        ("amount_log1p", "double"),
        ("amount_to_sender_avg", "double"),
        ("event_delay_sec", "double"),
        ("sender_recipient_pair", "string"),
    )
)

# The payment fields that the features are derived from at scoring time.
FEATURE_SOURCES = DATASET.only(
    *(
        name
        for name in DATASET.names
        if name in (*FEATURES.names, "sender_id", "recipient_id", "tx_ts")
    )
)


def build_offline_features(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns and the features for payments already joined to their app event."""
    return _features(
        df, keep, F.col("sender_avg_amount") != 0, seconds_between("tx_ts", "event_ts")
    )


def online_features(payments_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns and the features for incoming payments, batch or streaming.

    The app event is not available yet, so the event delay is 0. The amount ratio requires a positive
    sender average. Source columns missing from ``payments_df`` are added as nulls of their declared type.
    """
    null_cols = {
        field.name: F.lit(None).cast(field.kind)
        for field in FEATURE_SOURCES.without(*payments_df.columns)
    }
    return _features(
        payments_df.withColumns(null_cols),
        keep,
        F.col("sender_avg_amount") > 0,
        F.lit(0.0),
    )


def _features(
    df: DataFrame, keep: Sequence[str], has_average: Column, event_delay: Column
) -> DataFrame:
    weekday = F.weekday(utc_date("tx_ts"))
    derived_cols = {
        "hour": utc_hour("tx_ts"),
        "dayofweek": weekday,
        "is_weekend": weekday >= 5,
        "amount_log1p": F.log1p("amount"),
        "amount_to_sender_avg": F.when(
            has_average, F.try_divide("amount", "sender_avg_amount")
        ),
        "event_delay_sec": event_delay,
        "sender_recipient_pair": F.concat("sender_id", F.lit("->"), "recipient_id"),
    }
    feature_cols = (
        derived_cols.get(name, F.col(name)).cast(dtype).alias(name)
        for name, dtype in FEATURES.kinds
    )
    return df.select(*keep, *feature_cols)


def build_training_examples(
    raw_df: DataFrame, feature_names: Sequence[str] = FEATURES.names
) -> DataFrame:
    """Clean the raw training rows and return ``row_no``, the requested features and ``label``."""
    clean_df = clean_rows(
        raw_df, DATASET.only(*FEATURE_SOURCES.names, "event_ts", "label")
    )
    return build_offline_features(clean_df, keep=["row_no", "label"]).select(
        "row_no", *feature_names, "label"
    )
