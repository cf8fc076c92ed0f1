"""A distributed one-hot encoding vocabulary for features of any cardinality.

The account pair has almost one category per row, so the vocabulary is never collected onto a single node:
indices (slots) are assigned in parallel and looked up with joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.profiling import summarize_counts, value_counts
from paysieve.operators.running import RunningAggregate, running_in_blocks
from paysieve.operators.skew import HotKeys, fits_broadcast, salted_join
from paysieve.storage import materialize

_BYTES_PER_ENTRY = 48


def fit_vocabulary(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per ``feature`` and ``category``, with its index (``slot``) and frequency after imputation.

    ``is_fill`` marks the most frequent category, which is used to impute nulls. Indices start at 0 and follow
    the given feature order, then category order within each feature.
    """
    counts_df = materialize(value_counts(df, features))
    feature_stats_df = summarize_counts(counts_df).select(
        "column_name", "top_value", "n_missing"
    )
    is_mode = F.col("value") == F.col("top_value")
    categories_df = (
        counts_df.where(F.isnotnull("value"))
        .join(F.broadcast(feature_stats_df), "column_name")
        .select(
            F.col("column_name").alias("feature"),
            F.col("value").alias("category"),
            (F.col("n_rows") + F.when(is_mode, F.col("n_missing")).otherwise(0)).alias(
                "n_rows"
            ),
            is_mode.alias("is_fill"),
            F.array_position(F.lit(list(features)), F.col("column_name")).alias(
                "feature_no"
            ),
            F.lit(1).alias("one"),
        )
    )
    indexed_df = running_in_blocks(
        categories_df,
        [],
        ["feature_no", "category"],
        place=RunningAggregate("sum", "one"),
    )
    return indexed_df.select(
        "feature", "category", "n_rows", "is_fill", (F.col("place") - 1).alias("slot")
    )


def encode_slots(
    df: DataFrame, vocab_df: DataFrame, features: Sequence[str], row_id: str
) -> DataFrame:
    """Return ``row_id``, a ``<feature>_slot`` index per feature, and ``vector_size``. Unseen categories map to null.

    ``vocab_df`` should be materialized. A feature's lookup table is broadcast only if its estimated size is small.
    """
    feature_stats_df = vocab_df.groupBy("feature").agg(
        F.count("*").alias("n_slots"),
        F.sum(F.octet_length("category") + _BYTES_PER_ENTRY).alias("n_bytes"),
        F.max(F.when(F.col("is_fill"), F.col("category"))).alias("fill"),
    )
    feature_stats = {stats.feature: stats for stats in feature_stats_df.collect()}
    large_features = [
        name
        for name, stats in feature_stats.items()
        if not fits_broadcast(df.sparkSession, stats.n_bytes)
    ]

    imputed_df = df.select(row_id, *features).fillna(
        {name: stats.fill for name, stats in feature_stats.items()}
    )
    if large_features:
        imputed_df = materialize(imputed_df)
    encoded_df = imputed_df
    for name in features:
        lookup_df = (
            vocab_df.where(F.col("feature") == name)
            .select("category", "slot")
            .toDF(name, f"{name}_slot")
        )
        if name in large_features:
            encoded_df = salted_join(
                encoded_df,
                lookup_df,
                [name],
                "left",
                hot=HotKeys.find(imputed_df, name),
                spread_by=[row_id],
            )
        else:
            encoded_df = encoded_df.join(F.broadcast(lookup_df), name, "left")
    vector_size = F.lit(sum(stats.n_slots for stats in feature_stats.values())).cast(
        "bigint"
    )
    return encoded_df.select(
        row_id, *(f"{name}_slot" for name in features), vector_size.alias("vector_size")
    )
