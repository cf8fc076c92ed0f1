"""Find the maximum value among the boxes covering each point, without a point-to-box range join.

A box is a time range and an amount range, and all boxes have the same duration. With time bucketed into periods
of that length, a box covers a suffix of one period and a prefix of the next, so a running maximum per period
handles the time dimension. Amounts are ranked, and each box is decomposed into a few aligned blocks of ranks,
as in a segment tree. This produces O(n log n) rows instead of O(n^2) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.times import align_down
from paysieve.operators.running import RunningAggregate, running_in_blocks
from paysieve.storage import materialize

_SWEEP_KEYS = ("key", "period", "direction")
_OPENS, _POINT, _CLOSES = range(3)


def max_covering_value(boxes: DataFrame, points: DataFrame, duration: int) -> DataFrame:
    """Return each covered point's ``id`` and the maximum ``value`` of the covering boxes with the same key.

    ``points`` have a unique ``id``, a ``key``, an integer ``time`` and an ``amount``. ``boxes`` have a ``key`` and a
    unique ``value``, and cover times from ``start`` to ``start + duration`` and amounts from ``least`` to ``most``.
    All bounds are inclusive.
    """
    ranked = materialize(_rank_by_amount(boxes, points, duration))
    levels = F.explode(F.sequence(F.lit(0), F.length(F.bin("n_points")) - 1))
    point_blocks = (
        ranked.where(F.col("event") == _POINT)
        .withColumn("level", levels)
        .select(
            *_SWEEP_KEYS,
            "position",
            "event",
            "id",
            "level",
            _block(F.col("rank") - 1).alias("block"),
        )
    )
    start = _block(F.col("first_rank") - 1) + 1
    end = _block(F.col("end_rank"))
    # Sibling blocks are covered by their parent at the next level, so each level emits at most one block per end.
    unpaired = F.array_compact(
        F.array(F.when(start % 2 == 1, start), F.when(end % 2 == 1, end - 1))
    )
    box_blocks = (
        ranked.where(F.col("event") != _POINT)
        .groupBy(*_SWEEP_KEYS, "position", "value", "n_points")
        .agg(F.min("rank").alias("first_rank"), F.max("rank").alias("end_rank"))
        .withColumn("level", levels)
        .where(start < end)
        .select(
            *_SWEEP_KEYS,
            "position",
            F.lit(_OPENS).alias("event"),
            "value",
            "level",
            F.explode(unpaired).alias("block"),
        )
    )
    blocks = point_blocks.unionByName(box_blocks, allowMissingColumns=True)
    maxima = running_in_blocks(
        blocks,
        ["block", "level", *_SWEEP_KEYS],
        ["position", "event"],
        best=RunningAggregate("max", "value"),
    )
    return (
        maxima.where((F.col("event") == _POINT) & F.isnotnull("best"))
        .groupBy("id")
        .agg(F.max("best").alias("value"))
    )


def _block(rank: Column) -> Column:
    return F.call_function("shiftright", rank, F.col("level"))


def _rank_by_amount(boxes: DataFrame, points: DataFrame, duration: int) -> DataFrame:
    """Return point and box-boundary events per sweep, with the cumulative point count by amount as ``rank``."""

    def build_sweep(time: Column, direction: int) -> Column:
        period = align_down(time, duration + 1).alias("period")
        return F.struct(
            period,
            F.lit(direction).alias("direction"),
            (time * direction).alias("position"),
        )

    def build_event(amount_col: str, event_type: int) -> Column:
        return F.struct(
            F.col(amount_col).alias("amount"), F.lit(event_type).alias("event")
        )

    forward = build_sweep(F.col("start"), 1)
    backward = build_sweep(F.col("start") + duration, -1)
    box_sweeps = F.when(
        forward["period"] == backward["period"], F.array(forward)
    ).otherwise(F.array(forward, backward))
    boundary_events = F.inline(
        F.array(build_event("least", _OPENS), build_event("most", _CLOSES))
    )
    box_events = boxes.select("*", F.inline(box_sweeps)).select(
        *_SWEEP_KEYS, "position", "value", boundary_events
    )
    point_sweeps = F.inline(
        F.array(build_sweep(F.col("time"), 1), build_sweep(F.col("time"), -1))
    )
    point_events = points.select(
        "key", "id", "amount", F.lit(_POINT).alias("event"), point_sweeps
    )
    events = box_events.unionByName(point_events, allowMissingColumns=True)
    return running_in_blocks(
        events.withColumn("is_point", (F.col("event") == _POINT).cast("int")),
        _SWEEP_KEYS,
        ["amount", "event"],
        rank=RunningAggregate("sum", "is_point"),
        n_points=RunningAggregate("sum", "is_point", "all"),
    )
