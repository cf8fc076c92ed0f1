"""Helpers for summary tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.storage import materialize


def create_placeholder_rows(
    spark: SparkSession, column: str, values: Sequence[str]
) -> DataFrame:
    """Create one row per value. Union these with an aggregation's input to keep empty groups in the result."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )


def with_share(
    counts: DataFrame, count_col: str, output_col: str, scale: float = 1.0
) -> DataFrame:
    """Add ``output_col`` with each row's fraction of the ``count_col`` total, multiplied by ``scale``.

    The counts are materialized first, so computing the total needs neither a second scan of the
    source data nor a single-partition window.
    """
    materialized = materialize(counts)
    return materialized.withColumn(
        output_col,
        F.col(count_col) * scale / materialized.agg(F.sum(count_col)).scalar(),
    )
