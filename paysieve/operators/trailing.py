"""Exact counts over the trailing time window that ends at each row.

Both counts use a sweep line: an item emits a +1 delta when it enters the window and a -1 delta
when it leaves, and the running sum of the deltas gives the count at each row. The cost per row
does not depend on the number of rows in its window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.times import seconds_to_micros
from paysieve.operators.running import (
    RunningAggregate,
    RunningAggregatePlan,
    running_in_blocks,
    running_in_window,
)
from paysieve.operators.skew import HotKeys

# Deltas with the same timestamp are applied in descending order, which makes both window bounds inclusive.
_ENTER, _READ, _LEAVE = 1, 0, -1


def trailing_count(
    rows: DataFrame,
    *,
    row_id: str,
    key: str,
    time: str,
    seconds: float,
    name: str,
    hot: HotKeys,
) -> DataFrame:
    """Count the rows with the same key in each row's trailing window of ``seconds``, bounds inclusive.

    Duplicate rows count once. Returns ``row_id``, ``key``, ``time`` and the count as ``name``.
    """
    event_time = F.unix_micros(time)

    def to_deltas(distinct_rows: DataFrame, _: RunningAggregatePlan) -> DataFrame:
        deltas = _build_deltas(
            (event_time, _ENTER),
            (event_time, _READ),
            (event_time + seconds_to_micros(seconds), _LEAVE),
        )
        return distinct_rows.select(key, row_id, F.inline(deltas))

    return _sweep(
        rows.select(row_id, key, time), to_deltas, row_id, key, time, name, hot
    )


def trailing_distinct_count(
    rows: DataFrame,
    *,
    row_id: str,
    key: str,
    time: str,
    value: str,
    seconds: float,
    name: str,
    hot: HotKeys,
) -> DataFrame:
    """Like :func:`trailing_count`, but count the distinct non-null values of ``value``."""
    event_time = F.unix_micros(time)
    window_micros = seconds_to_micros(seconds)

    def to_deltas(
        distinct_rows: DataFrame, running_plan: RunningAggregatePlan
    ) -> DataFrame:
        occurrences = running_plan(
            distinct_rows,
            [key, value],
            [time, row_id],
            _previous=RunningAggregate("max", time, "before"),
        )
        # An occurrence enters the window only after the value's previous one has left, to avoid double counting.
        entry_time = F.greatest(
            event_time, F.unix_micros("_previous") + window_micros + 1
        )
        non_null_deltas = _build_deltas(
            (entry_time, _ENTER),
            (event_time, _READ),
            (event_time + window_micros, _LEAVE),
        )
        deltas = F.when(F.isnull(value), _build_deltas((event_time, _READ))).otherwise(
            non_null_deltas
        )
        return occurrences.select(key, row_id, F.inline(deltas))

    return _sweep(
        rows.select(row_id, key, time, value), to_deltas, row_id, key, time, name, hot
    )


def _build_deltas(*deltas: tuple[Column, int]) -> Column:
    return F.array(
        *(
            F.struct(timestamp.alias("_at"), F.lit(delta).alias("_step"))
            for timestamp, delta in deltas
        )
    )


def _sweep(
    rows: DataFrame,
    to_deltas: Callable[[DataFrame, RunningAggregatePlan], DataFrame],
    row_id: str,
    key: str,
    time: str,
    name: str,
    hot: HotKeys,
) -> DataFrame:
    def sum_deltas(subset: DataFrame, running_plan: RunningAggregatePlan) -> DataFrame:
        # row_id is only a tiebreaker, so that many rows with the same timestamp can still be split into blocks.
        order = ["_at", F.desc("_step"), row_id]
        counts = running_plan(
            to_deltas(subset, running_plan),
            [key],
            order,
            **{name: RunningAggregate("sum", "_step")},
        )
        return counts.where(F.col("_step") == _READ).select(
            row_id, key, F.timestamp_micros("_at").alias(time), name
        )

    return hot.route_distinct(
        rows,
        ordinary=lambda subset: sum_deltas(subset, running_in_window),
        hot=lambda subset: sum_deltas(subset, running_in_blocks),
    )
