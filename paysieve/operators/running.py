"""Running sums and maxima over ordered groups of any size.

A window function processes each group in a single task. :func:`running_in_blocks` returns the same
result without that bottleneck: it range-partitions the rows into blocks of similar size, applies the
window within each block, and merges in the partial aggregates of the group's other blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from paysieve.operators.skew import get_shuffle_partitions
from paysieve.storage import materialize

_GROUP = "_group"
_BLOCK = "_block"
_FRAME_ENDS = {
    "before": -1,
    "through": Window.currentRow,
    "all": Window.unboundedFollowing,
}


@dataclass(frozen=True)
class RunningAggregate:
    """A sum or maximum of ``column`` over a frame ending before the current row, at it, or at the end of the group."""

    function: Literal["sum", "max"]
    column: str
    reach: Literal["before", "through", "all"] = "through"

    def aggregate(self, column: str) -> Column:
        return F.sum(column) if self.function == "sum" else F.max(column)

    def over(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, _FRAME_ENDS[self.reach])
        return self.aggregate(self.column).over(frame)

    def carried(self, block_total_col: str, block_window: WindowSpec) -> Column:
        """Return a block's carry: the aggregate of its group's preceding blocks, or of every block for ``"all"``."""
        frame_end = Window.unboundedFollowing if self.reach == "all" else -1
        return self.aggregate(block_total_col).over(
            block_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def combine(self, local: Column, carry: Column) -> Column:
        if self.reach == "all":
            return F.coalesce(carry, local)
        if self.function == "max":
            return F.greatest(local, carry)
        return F.coalesce(local + carry, local, carry)


class RunningAggregatePlan(Protocol):
    """Adds one column per named :class:`RunningAggregate`. Ties in ``order`` are broken arbitrarily."""

    def __call__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        **values: RunningAggregate,
    ) -> DataFrame: ...


def running_in_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **values: RunningAggregate,
) -> DataFrame:
    """Compute running aggregates for groups known to be small, using one shuffle and one task per group."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns({name: agg.over(window) for name, agg in values.items()})


def running_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **values: RunningAggregate,
) -> DataFrame:
    """Compute running aggregates for groups of any size. If ``keys`` is empty, the whole table is one group."""
    # Range boundaries are sampled, so materialize the blocks to keep them consistent across both reads.
    blocks = materialize(
        rows.repartitionByRange(*keys, *order).withColumns(
            {
                _GROUP: F.struct(*keys) if keys else F.lit(0),
                _BLOCK: F.spark_partition_id(),
            }
        )
    )
    group_window = Window.partitionBy(_GROUP)
    carries = (
        blocks.groupBy(_GROUP, _BLOCK)
        .agg(*(agg.aggregate(agg.column).alias(name) for name, agg in values.items()))
        .select(
            _GROUP,
            _BLOCK,
            F.count("*").over(group_window).alias("_n_blocks"),
            *(
                agg.carried(name, group_window.orderBy(_BLOCK)).alias(
                    f"_carried_{name}"
                )
                for name, agg in values.items()
            ),
        )
        .where(F.col("_n_blocks") > 1)
    )
    # Partition by block id so each block gets its own task; hash partitioning would put several in one.
    repartitioned = blocks.repartitionById(
        get_shuffle_partitions(rows.sparkSession), _BLOCK
    )
    local_results = running_in_window(repartitioned, [_GROUP, _BLOCK], order, **values)
    # Only a block's first and last groups can span other blocks, so at most two carries per block are broadcast.
    joined = local_results.join(F.broadcast(carries), [_GROUP, _BLOCK], "left")
    return joined.select(
        *rows.columns,
        *(
            agg.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, agg in values.items()
        ),
    )
