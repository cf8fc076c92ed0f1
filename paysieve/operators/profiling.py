"""Column profiling, with all columns of a table processed in the same scan."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.cells import finite_or_null
from paysieve.operators.running import (
    RunningAggregate,
    running_in_blocks,
    running_in_window,
)
from paysieve.operators.skew import get_hot_key_threshold
from paysieve.operators.totals import create_placeholder_rows
from paysieve.storage import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# 2**14 HLL registers give about 1% error on distinct counts; quantile rank error is at most 1/2000 of the rows.
_DISTINCT_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 2_000

# At this sample size, a quantile's relative rank error rarely exceeds this margin.
_ROWS_FOR_BRACKETS = 50_000
_BRACKET_MARGIN = 0.01

_Bracket = tuple[float, float]


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values in columns of the same type, returning ``column_name``, ``value`` and ``n_rows``.

    Nulls are counted like any other value, and every column has a null row even if its count is zero.
    """
    return (
        _cells(rows, columns)
        .groupBy("column_name", "value")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def _cells(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted = (
        rows.select(*columns)
        .unpivot([], list(columns), "column_name", "value")
        .withColumn("n_rows", F.lit(1))
    )
    placeholders = create_placeholder_rows(
        rows.sparkSession, "column_name", columns
    ).withColumn("n_rows", F.lit(0))
    return unpivoted.unionByName(placeholders, allowMissingColumns=True)


def summarize_counts(counts: DataFrame) -> DataFrame:
    """Summarize :func:`value_counts` per column: non-null, null and distinct counts, and the most frequent value.

    Ties for ``top_value`` are broken by the smallest value.
    """
    n_non_null = F.when(F.col("value").isNotNull(), F.col("n_rows")).otherwise(0)
    return counts.groupBy("column_name").agg(
        F.sum(n_non_null).alias("n_present"),
        F.sum(F.col("n_rows") - n_non_null).alias("n_missing"),
        F.count("value").alias("n_distinct"),
        F.min(F.struct(-n_non_null, "value"))["value"].alias("top_value"),
        F.max(n_non_null).alias("top_count"),
    )


def describe_numbers(
    rows: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute exact statistics over the finite values of each column.

    Returns ``n_present``, ``n_missing``, ``mean``, the sample standard deviation ``std``, ``min_value``, one
    column per linearly interpolated quantile, and ``max_value``.

    A narrow bracket around each quantile is estimated from a sample. The first full scan computes the ranks of its
    bounds; if the quantile falls outside, the bound on that side is removed. The second scan shuffles and sorts
    only the values inside the brackets. The sample therefore affects performance but never the result.
    """
    numbers = _select_finite_values(rows, columns)
    probabilities = list(quantiles.values())
    brackets = _guess_brackets(rows, columns, probabilities)
    summary = materialize(_compute_summary_stats(numbers, brackets))

    column_names = []
    bracket_values = []
    rank_offsets = []
    bracket_sizes = []
    for stats in summary.collect():
        value = F.col(stats.column_name)
        for q, (low, high), (start_rank, end_rank) in zip(
            probabilities, brackets[stats.column_name], stats.edge_ranks
        ):
            position = (stats.n_present - 1) * q
            if math.floor(position) < start_rank:
                low, start_rank = -math.inf, 0
            if math.ceil(position) >= end_rank:
                high, end_rank = math.inf, stats.n_present
            column_names.append(stats.column_name)
            bracket_values.append(F.when(value.between(low, high), value))
            rank_offsets.append(start_rank)
            bracket_sizes.append(end_rank - start_rank)

    unpivoted = numbers.select(
        F.posexplode(F.array(*bracket_values)).alias("bracket", "value")
    ).where(F.isnotnull("value"))
    counts = unpivoted.groupBy("bracket", "value").agg(F.count("*").alias("n_rows"))
    running_plan = (
        running_in_window
        if max(bracket_sizes) < get_hot_key_threshold(rows.sparkSession)
        else running_in_blocks
    )
    ranked = running_plan(
        counts, ["bracket"], ["value"], n_through=RunningAggregate("sum", "n_rows")
    ).select(
        F.get(F.lit(column_names), "bracket").alias("column_name"),
        "value",
        (F.get(F.lit(rank_offsets), "bracket") + F.col("n_through")).alias("n_through"),
    )
    by_column = ranked.join(F.broadcast(summary), "column_name").groupBy("column_name")
    quantile_values = by_column.agg(
        *(_quantile(q).alias(name) for name, q in quantiles.items())
    )
    return summary.join(F.broadcast(quantile_values), "column_name", "left").select(
        "column_name",
        "n_present",
        "n_missing",
        "mean",
        "std",
        "min_value",
        *quantiles,
        "max_value",
    )


def _select_finite_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.select(
        *(finite_or_null(F.col(name).cast("double")).alias(name) for name in columns)
    )


def _guess_brackets(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[_Bracket]]:
    """Estimate lower and upper bounds for each column and quantile. Small tables get unbounded brackets."""
    brackets = dict.fromkeys(columns, [(-math.inf, math.inf)] * len(probabilities))
    n_rows = rows.count()
    if n_rows <= _ROWS_FOR_BRACKETS:
        return brackets
    percentiles = [
        min(max(q + sign * _BRACKET_MARGIN, 0.0), 1.0)
        for q in probabilities
        for sign in (-1, 1)
    ]
    sample = _cells(
        _select_finite_values(
            rows.sample(_ROWS_FOR_BRACKETS / n_rows, seed=1), columns
        ),
        columns,
    )
    estimates = sample.groupBy("column_name").agg(
        F.percentile_approx("value", percentiles, _QUANTILE_ACCURACY)
    )
    return brackets | {
        name: list(zip(bounds[::2], bounds[1::2]))
        for name, bounds in estimates.collect()
        if bounds
    }


def _compute_summary_stats(
    numbers: DataFrame, brackets: Mapping[str, Sequence[_Bracket]]
) -> DataFrame:
    """Compute each column's counts, mean, standard deviation, min and max, and the ranks of its bracket bounds."""
    columns, value = numbers.columns, F.col("value")
    unpivoted = numbers.select(
        F.posexplode(F.array(*columns)).alias("place", "value"),
        F.lit(1).alias("n_rows"),
    )
    placeholders = numbers.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id) AS place", "0 AS n_rows"
    )
    bound_ranks = []
    for quantile_brackets in zip(*(brackets[name] for name in columns)):
        low, high = (
            F.get(F.lit(list(bounds)), "place") for bounds in zip(*quantile_brackets)
        )
        bound_ranks.append(F.array(F.count_if(value < low), F.count_if(value <= high)))
    return (
        unpivoted.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            F.get(F.lit(columns), "place").alias("column_name"),
            F.count(value).alias("n_present"),
            (F.sum("n_rows") - F.count(value)).alias("n_missing"),
            F.avg(value).alias("mean"),
            F.when(F.min(value) < F.max(value), F.stddev(value))
            .when(F.count(value) > 1, 0.0)
            .alias("std"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.array(*bound_ranks).alias("edge_ranks"),
        )
    )


def _quantile(q: float) -> Column:
    """Build an aggregate that interpolates quantile ``q`` from distinct values and their cumulative count ``n_through``."""

    def value_at(index: Column) -> Column:
        return F.min(F.when(index < F.col("n_through"), F.col("value")))

    position = (F.col("n_present") - 1) * q
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def sketch_columns(
    rows: DataFrame, texts: Sequence[str], numbers: Sequence[str]
) -> DataFrame:
    """Compute exact non-null counts and approximate distinct counts and quartiles, shuffling only fixed-size sketches."""

    def build_sketch(name: str, value: Column, quartiles: Column) -> Column:
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n_present"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(hashed, _DISTINCT_SKETCH_BITS)
            ).alias("n_distinct"),
            quartiles.alias("quartiles"),
        )

    sketches = [
        build_sketch(name, F.col(name), F.lit(None).cast("array<double>"))
        for name in texts
    ]
    for name in numbers:
        number = finite_or_null(F.col(name).cast("double"))
        sketches.append(
            build_sketch(
                name,
                number,
                F.percentile_approx(
                    number, list(QUARTILES.values()), _QUANTILE_ACCURACY
                ),
            )
        )
    return (
        rows.agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .withColumns(
            {name: F.get("quartiles", index) for index, name in enumerate(QUARTILES)}
        )
        .drop("quartiles")
    )
