"""Deduplication by key. Each task reduces its input to one row per key before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key when sorted by ``order``.

    Spark plans this as a window group limit on both sides of the shuffle, so a hot key shuffles only one row
    per task. Unlike a struct aggregate, it allows unused columns to be pruned from the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def drop_duplicates_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate identical rows by key, leaving them partitioned and sorted so a join on the key needs no shuffle."""
    return first_per_key(df, [key], [key])


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the last row for each key by ``order``, with the named aggregates over all rows of that key."""
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    aggregated = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_chosen"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    output_cols = dict.fromkeys([*df.columns, *aggregates])
    return aggregated.select(
        *(f"_chosen.{name}" if name in value_cols else name for name in output_cols)
    )
