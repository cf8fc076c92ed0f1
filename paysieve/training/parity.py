"""Feature parity statistics for detecting training-serving skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.operators.totals import create_placeholder_rows
from paysieve.training.features import FEATURES, FeatureSet

_SIDES = ("train", "serve")


def compute_feature_parity(
    train_df: DataFrame, serve_df: DataFrame, features: FeatureSet = FEATURES
) -> DataFrame:
    """Return each feature's null rate and mean in training and serving, and its unseen category rate in serving."""

    def ratio_of_sums(numerator: Column | str, denominator: str) -> Column:
        return F.try_divide(F.sum(numerator), F.sum(denominator))

    def null_count(side: str) -> Column:
        return F.col(f"{side}_rows") - F.col(f"{side}_filled")

    unseen_count = F.when(
        F.isnotnull("text"),
        F.when(F.col("train_rows") == 0, F.col("serve_rows")).otherwise(0),
    )
    return (
        _cells(train_df, "train", features)
        .union(_cells(serve_df, "serve", features))
        .unionByName(
            create_placeholder_rows(train_df.sparkSession, "feature", features.names),
            allowMissingColumns=True,
        )
        .groupBy("feature", "text")
        .agg(*_totals("train"), *_totals("serve"))
        .groupBy("feature")
        .agg(
            *(
                ratio_of_sums(null_count(side), f"{side}_rows").alias(
                    f"{side}_missing_share"
                )
                for side in _SIDES
            ),
            *(
                ratio_of_sums(f"{side}_sum", f"{side}_filled").alias(f"{side}_mean")
                for side in _SIDES
            ),
            ratio_of_sums(unseen_count, "serve_filled").alias("unseen_share"),
        )
    )


def _cells(df: DataFrame, side: str, features: FeatureSet) -> DataFrame:
    """Unpivot to one row per input row and ``feature``, with the value in either ``number`` or ``text``."""

    def to_value_struct(name: str) -> Column:
        number, text = (
            (F.lit(None), F.col(name))
            if name in features.categorical
            else (F.col(name), F.lit(None))
        )
        return F.struct(
            number.cast("double").alias("number"), text.cast("string").alias("text")
        ).alias(name)

    unpivoted_df = df.unpivot(
        [], [to_value_struct(name) for name in features.names], "feature", "cell"
    )
    return unpivoted_df.select(F.lit(side).alias("side"), "feature", "cell.*")


def _totals(side: str) -> list[Column]:
    matches_side = F.col("side") == side
    return [
        F.count_if(matches_side).alias(f"{side}_rows"),
        F.count_if(matches_side & (F.isnotnull("number") | F.isnotnull("text"))).alias(
            f"{side}_filled"
        ),
        F.sum(F.when(matches_side, F.col("number"))).alias(f"{side}_sum"),
    ]
