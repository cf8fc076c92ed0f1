"""Sessionization: group each key's rows into sessions separated by an inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.times import align_down, seconds_to_micros
from paysieve.operators.running import (
    RunningAggregate,
    RunningAggregatePlan,
    running_in_blocks,
    running_in_window,
)
from paysieve.operators.skew import HotKeys, salted_join
from paysieve.storage import materialize


def assign_sessions(
    df: DataFrame,
    *,
    key: str,
    start: str,
    end: str,
    gap_sec: float,
    name: str,
    hot: HotKeys,
) -> DataFrame:
    """Add each row's session start time as column ``name``.

    Each row spans ``start`` to ``end``; for point-in-time events, pass the same column for both.
    A gap of exactly ``gap_sec`` does not end a session.
    """
    gap_micros = seconds_to_micros(gap_sec)

    def sessionize(
        intervals: DataFrame,
        start_col: str,
        end_col: str,
        running_plan: RunningAggregatePlan,
    ) -> DataFrame:
        intervals = running_plan(
            intervals,
            [key],
            [start_col],
            _reached=RunningAggregate("max", end_col, "before"),
        )
        is_same_session = (
            F.unix_micros(start_col) - F.unix_micros("_reached") <= gap_micros
        )
        intervals = intervals.withColumn(
            "_opens", F.when(is_same_session, None).otherwise(F.col(start_col))
        )
        # Among rows with the same start time, the one that starts the session must sort first.
        labelled = running_plan(
            intervals,
            [key],
            [start_col, F.desc_nulls_last("_opens")],
            **{name: RunningAggregate("max", "_opens")},
        )
        return labelled.drop("_reached", "_opens")

    def sessionize_by_bucket(subset: DataFrame) -> DataFrame:
        # Rows that start within one gap of each other share a session, so pre-aggregate each hot key
        # to one row per gap-sized time bucket before sorting.
        bucketed = materialize(
            subset.withColumn("_slot", align_down(F.unix_micros(start), gap_micros + 1))
        )
        buckets = bucketed.groupBy(key, "_slot").agg(
            F.min(start).alias("_first"), F.max(end).alias("_last")
        )
        sessions = sessionize(buckets, "_first", "_last", running_in_blocks).select(
            key, "_slot", name
        )
        hot_buckets = HotKeys.find(bucketed, key, "_slot")
        joined = salted_join(
            bucketed,
            sessions,
            [key, "_slot"],
            "inner",
            hot=hot_buckets,
            spread_by=subset.columns,
        )
        return joined.select(*subset.columns, name)

    return hot.route(
        df,
        ordinary=lambda subset: sessionize(subset, start, end, running_in_window),
        hot=sessionize_by_bucket,
    )
