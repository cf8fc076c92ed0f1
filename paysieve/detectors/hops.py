"""Match each payment to later payments that forward a slightly smaller amount. Each such pair is a hop.

Joining on the account alone would produce the Cartesian product of a high-volume account's incoming
and outgoing payments. Payments are therefore bucketed on a grid of time and log amount, and each is
compared only with those in the few cells that its search range overlaps.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from copy import copy
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.analytics.payments import TRANSFER_COLUMNS
from paysieve.functions.times import seconds_to_interval, seconds_to_micros
from paysieve.operators.covering import max_covering_value
from paysieve.operators.skew import (
    get_hot_key_threshold,
    size_aware_join,
    get_shuffle_partitions,
)
from paysieve.storage import materialize

# With cells twice as wide as the search range, a range overlaps 1.5 cells per axis on average.
_CELL_SIZE_FACTOR = 2
_MIN_TIME_CELL_SEC = 1.0
_MIN_AMOUNT_CELL = 0.01
_GRID_COLUMNS = ("time_cell", "amount_cell")
_BYTES_PER_CELL = 160
# Comparing this many pairs costs a task about as much as processing one row.
_PAIRS_PER_ROW = 40
_SAMPLES_PER_CELL = 16


@dataclass(frozen=True)
class HopRule:
    """Inclusive bounds on the time gap and amount ratio between consecutive payments.

    ``cent_slack`` is a tolerance on the amount bounds, since the reduced amount is rounded to cents.
    """

    min_gap_sec: float
    max_gap_sec: float
    min_ratio: float
    max_ratio: float
    cent_slack: float = 0.00505

    def __post_init__(self) -> None:
        if not (
            0 < self.min_gap_sec <= self.max_gap_sec
            and 0 < self.min_ratio <= self.max_ratio
        ):
            raise ValueError(
                f"gaps and ratios must be positive, with each minimum at most its maximum: {self}"
            )


class HopGrid:
    """Bucketed range join that finds hops between DataFrames of deduplicated, valid payments.

    ``join_keys`` maps account columns of the earlier payment to the later payment's columns they must equal.
    The columns of the two payments are prefixed ``prev_`` and ``next_``.
    """

    def __init__(self, rule: HopRule, join_keys: Mapping[str, str]) -> None:
        self._time_width = seconds_to_micros(
            max(
                _CELL_SIZE_FACTOR * (rule.max_gap_sec - rule.min_gap_sec),
                _MIN_TIME_CELL_SEC,
            )
        )
        self._amount_width = max(
            _CELL_SIZE_FACTOR * math.log(rule.max_ratio / rule.min_ratio),
            _MIN_AMOUNT_CELL,
        )
        self._keys = {
            "prev": [*join_keys, *_GRID_COLUMNS],
            "next": [*join_keys.values(), *_GRID_COLUMNS],
        }
        timestamp = F.col("prev_tx_ts")
        amount = F.col("prev_amount")
        self._reach = _BoundingBox(
            timestamp + seconds_to_interval(rule.min_gap_sec),
            timestamp + seconds_to_interval(rule.max_gap_sec),
            amount * rule.min_ratio - rule.cent_slack,
            amount * rule.max_ratio + rule.cent_slack,
        )
        self._spot = _BoundingBox(
            F.col("next_tx_ts"),
            F.col("next_tx_ts"),
            F.col("next_amount"),
            F.col("next_amount"),
        )

    def pairs(self, prev_df: DataFrame, next_df: DataFrame) -> DataFrame:
        """Return one row per hop from a payment in ``prev_df`` to a payment in ``next_df``."""
        columns = [
            f"{side}_{name}" for side in ("prev", "next") for name in TRANSFER_COLUMNS
        ]
        return (
            self._place_earlier(prev_df)
            .join(self._place_later(next_df), self._is_hop())
            .select(*columns)
        )

    def _is_hop(self) -> list[Column]:
        same_cell = (
            prev_key == next_key
            for prev_key, next_key in zip(
                self._cell_key("prev"), self._cell_key("next")
            )
        )
        return [*same_cell, self._reach.meets(self._spot)]

    def _place_earlier(self, payments: DataFrame) -> DataFrame:
        """Explode each payment into one row per grid cell that its search range overlaps."""
        search_range = self._reach
        time_cells = F.sequence(
            self._time_cell(search_range.soonest), self._time_cell(search_range.latest)
        )
        amount_cells = F.sequence(
            self._amount_cell(search_range.least), self._amount_cell(search_range.most)
        )
        bucketed = _prefix_columns(payments, "prev").withColumn(
            "prev_time_cell", F.explode(time_cells)
        )
        return bucketed.withColumn("prev_amount_cell", F.explode(amount_cells))

    def _place_later(self, payments: DataFrame) -> DataFrame:
        bucketed = _prefix_columns(payments, "next").withColumn(
            "next_time_cell", self._time_cell(F.col("next_tx_ts"))
        )
        return bucketed.withColumn(
            "next_amount_cell", self._amount_cell(F.col("next_amount"))
        )

    def _cell_key(self, side: str) -> list[Column]:
        return [F.col(f"{side}_{name}") for name in self._keys[side]]

    def _time_cell(self, timestamp: Column) -> Column:
        return F.floor(F.unix_micros(timestamp) / self._time_width)

    def _amount_cell(self, amount: Column) -> Column:
        return F.floor(F.log1p(F.greatest(amount, F.lit(0.0))) / self._amount_width)


class AdaptiveHopGrid(HopGrid):
    """Skew-aware grid for the materialized ``transfers`` and its subsets, using precomputed per-cell statistics.

    A payment is kept in a cell only if it intersects the bounding box of the other join side in that cell. This prunes
    most payments before the join, including large groups with identical amounts or timestamps that match nothing.
    A side with many payments is salted, and the other side is replicated for each salt value. In a
    *dense* cell, which has more pairs than one task should compare, salt buckets are sized by pair count.
    """

    def __init__(
        self, transfers: DataFrame, rule: HopRule, join_keys: Mapping[str, str]
    ) -> None:
        super().__init__(rule, join_keys)
        self._transfers = transfers
        prev_df = (
            super()
            ._place_earlier(transfers)
            .withColumn("cell", F.xxhash64(*self._cell_key("prev")))
        )
        next_df = (
            super()
            ._place_later(transfers)
            .withColumn("cell", F.xxhash64(*self._cell_key("next")))
        )
        self._cells = materialize(
            prev_df.unionByName(next_df, allowMissingColumns=True)
            .groupBy("cell")
            .agg(
                F.count("prev_amount").alias("n_prev"),
                F.count("next_amount").alias("n_next"),
                self._reach.around_all("reaches"),
                self._spot.around_all("spots"),
            )
            .where(
                _BoundingBox.stored_as("reaches").meets(_BoundingBox.stored_as("spots"))
            )
        )
        n_pairs = F.col("n_prev").cast("double") * F.col("n_next")
        n_cells, max_pairs = self._cells.agg(
            F.count("*"), F.zeroifnull(F.max(n_pairs))
        ).first()
        self._n_bytes = n_cells * _BYTES_PER_CELL
        self._lane_rows = get_hot_key_threshold(transfers.sparkSession)
        self._is_dense = n_pairs >= self._lane_rows * _PAIRS_PER_ROW
        self._duration = seconds_to_micros(rule.max_gap_sec) - seconds_to_micros(
            rule.min_gap_sec
        )
        self._thinned_side: str | None = None
        self.is_crowded = max_pairs >= self._lane_rows
        self.has_dense_cells = max_pairs >= self._lane_rows * _PAIRS_PER_ROW

    def part(self, *, dense: bool) -> AdaptiveHopGrid:
        """Return a copy restricted to either the dense or the sparse cells. Every hop belongs to one of the two."""
        subgrid = copy(self)
        subgrid._cells = self._cells.where(self._is_dense == dense)
        subgrid.has_dense_cells &= dense
        return subgrid

    def thinned(self, side: str) -> AdaptiveHopGrid:
        """Return a copy that downsamples the ``prev`` or ``next`` side to a few payments per dense cell."""
        sampled_grid = copy(self)
        sampled_grid._thinned_side = side
        return sampled_grid

    def best_earlier(self, prev_df: DataFrame, value_col: str) -> DataFrame:
        """Return the ``tx_id`` of each transfer with predecessors in ``prev_df``, and their maximum ``value_col``.

        Hops are not enumerated. Only payments in this grid's cells are considered.
        """

        def select_candidates(side: str, bucketed: DataFrame) -> DataFrame:
            account_cols = (
                key.alias(f"account_{i}")
                for i, key in enumerate(self._cell_key(side)[: -len(_GRID_COLUMNS)])
            )
            columns = (f"{side}_{name}" for name in ("amount", "tx_ts"))
            candidates = self._entered(bucketed, side)
            key = F.struct(*account_cols).alias("key")
            payment_id = F.col(f"{side}_tx_id").alias("id")
            return candidates.select(key, payment_id, *columns).distinct()

        values = prev_df.select(
            F.col("tx_id").alias("id"), F.col(value_col).alias("value")
        )
        min_ts, _, min_amount, max_amount = self._reach
        range_cols = (
            F.unix_micros(min_ts).alias("start"),
            min_amount.alias("least"),
            max_amount.alias("most"),
        )
        boxes = (
            select_candidates("prev", super()._place_earlier(prev_df))
            .join(values, "id")
            .select("key", "value", *range_cols)
        )
        point_cols = F.unix_micros("next_tx_ts").alias("time"), F.col(
            "next_amount"
        ).alias("amount")
        points = select_candidates(
            "next", super()._place_later(self._transfers)
        ).select("key", "id", *point_cols)
        return max_covering_value(
            materialize(boxes), materialize(points), self._duration
        ).toDF("tx_id", value_col)

    def members(self) -> DataFrame:
        """Return the transfers that have a successor (``is_continued``), a predecessor (``continues``), or both.

        Semi joins stop at the first match, so a high-volume account's pairs are never enumerated.
        """
        bucketed = {
            "prev": self._place_earlier(self._transfers),
            "next": self._place_later(self._transfers),
        }

        def select_matched(side: str, other_side: str) -> DataFrame:
            columns = (F.col(f"{side}_{name}").alias(name) for name in TRANSFER_COLUMNS)
            matched = bucketed[side].join(bucketed[other_side], self._is_hop(), "semi")
            return matched.select(*columns, F.lit(side == "next").alias("is_later"))

        return (
            select_matched("prev", "next")
            .union(select_matched("next", "prev"))
            .groupBy(*TRANSFER_COLUMNS)
            .agg(
                F.bool_or(~F.col("is_later")).alias("is_continued"),
                F.bool_or("is_later").alias("continues"),
            )
        )

    def _is_hop(self) -> list[Column]:
        return [
            *super()._is_hop(),
            F.col("prev_own_lane") == F.col("next_far_lane"),
            F.col("prev_far_lane") == F.col("next_own_lane"),
        ]

    def _place_earlier(self, payments: DataFrame) -> DataFrame:
        return self._in_lanes(super()._place_earlier(payments), "prev", "next")

    def _place_later(self, payments: DataFrame) -> DataFrame:
        return self._in_lanes(super()._place_later(payments), "next", "prev")

    def _entered(self, bucketed: DataFrame, side: str) -> DataFrame:
        """Add cell statistics and keep the payments that intersect the other side's bounding box in their cell."""
        bounds, other_bounds_col = (
            (self._reach, "spots") if side == "prev" else (self._spot, "reaches")
        )
        keyed = bucketed.withColumn("cell", F.xxhash64(*self._cell_key(side)))
        with_stats = size_aware_join(
            keyed, self._cells, ["cell"], "inner", lookup_bytes=self._n_bytes
        )
        if side == self._thinned_side:
            sample_bucket = F.pmod(F.hash(f"{side}_tx_id"), F.col(f"n_{side}"))
            with_stats = with_stats.where(
                ~self._is_dense | (sample_bucket < _SAMPLES_PER_CELL)
            )
        return with_stats.where(bounds.meets(_BoundingBox.stored_as(other_bounds_col)))

    def _in_lanes(self, bucketed: DataFrame, side: str, other_side: str) -> DataFrame:
        n_partitions = get_shuffle_partitions(bucketed.sparkSession)
        dense_rows_per_salt = min(
            math.isqrt(self._lane_rows * _PAIRS_PER_ROW), self._lane_rows
        )
        rows_per_salt = F.when(self._is_dense, dense_rows_per_salt).otherwise(
            self._lane_rows
        )

        def get_salt_count(join_side: str) -> Column:
            return F.least(
                F.ceil(F.col(f"n_{join_side}") / rows_per_salt), F.lit(n_partitions)
            )

        salt_col = f"{side}_own_lane"
        other_salt_col = f"{side}_far_lane"
        salted = (
            self._entered(bucketed, side)
            .withColumn(
                salt_col, F.pmod(F.xxhash64(f"{side}_tx_id"), get_salt_count(side))
            )
            .withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), get_salt_count(other_side) - 1)),
            )
            .drop(*self._cells.columns)
        )
        # Salted partitions of dense cells are small in bytes, so AQE would otherwise coalesce them into one task.
        salt_cols = (
            (salt_col, other_salt_col) if side == "prev" else (other_salt_col, salt_col)
        )
        return (
            salted.repartition(n_partitions, *self._cell_key(side), *salt_cols)
            if self.has_dense_cells
            else salted
        )


class _BoundingBox(NamedTuple):
    """Inclusive timestamp and amount ranges."""

    soonest: Column
    latest: Column
    least: Column
    most: Column

    @classmethod
    def stored_as(cls, name: str) -> _BoundingBox:
        return cls(*(F.col(name)[field] for field in cls._fields))

    def around_all(self, name: str) -> Column:
        """Aggregate the boxes of all rows into their minimum bounding box, as a struct readable by :meth:`stored_as`."""
        bounds = (
            F.min(self.soonest),
            F.max(self.latest),
            F.min(self.least),
            F.max(self.most),
        )
        return F.struct(
            *(bound.alias(field) for bound, field in zip(bounds, self._fields))
        ).alias(name)

    def meets(self, other: _BoundingBox) -> Column:
        overlaps_in_time = (self.soonest <= other.latest) & (
            other.soonest <= self.latest
        )
        return (
            overlaps_in_time & (self.least <= other.most) & (other.least <= self.most)
        )


def _prefix_columns(transfers: DataFrame, side: str) -> DataFrame:
    return transfers.select(
        *(F.col(name).alias(f"{side}_{name}") for name in TRANSFER_COLUMNS)
    )
