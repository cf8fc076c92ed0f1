"""Connected components and longest paths, computed with iterative joins over an edge table.

Each iteration is checkpointed to the shared folder. This truncates the lineage, tolerates executor
loss, and gives the planner accurate table sizes for the next iteration.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from paysieve.operators.skew import HotKeys, salted_join
from paysieve.storage import Folder, materialize, get_shared_folder


@dataclass(frozen=True)
class _IterationState:
    """The checkpointed edges after one iteration, with total and unconverged edge counts."""

    edges: DataFrame
    n_edges: int
    n_unsettled: int

    @classmethod
    def store(
        cls, edges: DataFrame, is_unconverged: Column, folder: Folder
    ) -> _IterationState:
        metrics = Observation()
        observed = edges.observe(
            metrics, F.count("*").alias("all"), F.count_if(is_unconverged).alias("open")
        )
        return cls(folder.save_table(observed), metrics.get["all"], metrics.get["open"])


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` in the edge table with its ``component``, identified by the component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and each iteration halves long paths.
    """
    edges = (
        df.select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("other"),
        )
        .where(F.col("node") != F.col("other"))
        .distinct()
    )
    with get_shared_folder(df.sparkSession).scratch() as scratch:
        folders = (scratch / f"pass-{iteration}" for iteration in count())
        state = _IterationState.store(edges, F.lit(True), next(folders))
        while state.n_unsettled:
            large_star_state = _IterationState.store(
                _large_star(state), F.col("moved"), next(folders)
            )
            state = _IterationState.store(
                _small_star(large_star_state), F.col("moved"), next(folders)
            )
        nodes = F.explode(F.array("node", "other")).alias("node")
        return materialize(
            state.edges.select(nodes, F.col("other").alias("component")).distinct()
        )


def _with_min_neighbour(edges: DataFrame, n_edges: int) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("smallest"))
    hot_keys = HotKeys.find(edges, "node", n_rows=n_edges)
    return salted_join(
        edges, min_neighbours, ["node"], "inner", hot=hot_keys, spread_by=["other"]
    )


def _large_star(state: _IterationState) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    directed_edges = state.edges.select("node", "other")
    symmetric_edges = directed_edges.union(directed_edges.select("other", "node"))
    node = F.col("node")
    neighbour = F.col("other")
    min_neighbour = F.col("smallest")
    return (
        _with_min_neighbour(symmetric_edges, state.n_edges)
        .where(neighbour > node)
        .select(
            neighbour.alias("node"),
            F.least(min_neighbour, node).alias("other"),
            (min_neighbour < node).alias("moved"),
        )
    )


def _small_star(state: _IterationState) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    is_min = F.col("other") == F.col("smallest")
    return (
        _with_min_neighbour(state.edges, state.n_edges)
        .groupBy(
            F.when(is_min, F.col("node")).otherwise(F.col("other")).alias("node"),
            F.col("smallest").alias("other"),
        )
        .agg(F.bool_or(F.col("moved") | ~is_min).alias("moved"))
    )


def longest_paths(df: DataFrame, tail: str, head: str) -> DataFrame:
    """Return the ``length`` and ``origin`` of the longest path ending at each ``node`` with an incoming edge.

    The input edges must be distinct and form a DAG. Ties on length are broken by the smallest origin.

    Each edge represents a path from ``origin`` to ``node``. An iteration extends it backwards if its origin has
    a single incoming edge left, and keeps one edge per node among those that have reached a source node.
    The edge count therefore never grows, and unbranched segments double in length with each iteration.
    """
    edges = df.select(
        F.col(head).alias("node"),
        F.col(tail).alias("origin"),
        F.lit(1).alias("length"),
        F.lit(False).alias("complete"),
    )
    with get_shared_folder(df.sparkSession).scratch() as scratch:
        folders = (scratch / f"pass-{iteration}" for iteration in count())
        state = _IterationState.store(edges, ~F.col("complete"), next(folders))
        while state.n_unsettled:
            state = _IterationState.store(
                _extend_paths(state), ~F.col("complete"), next(folders)
            )
        return materialize(state.edges.drop("complete"))


def _extend_paths(state: _IterationState) -> DataFrame:
    incomplete_paths = state.edges.where(~F.col("complete"))
    incoming = state.edges.groupBy(F.col("node").alias("origin")).agg(
        F.count("*").alias("n_ways"),
        F.min(F.struct("origin", "length", "complete")).alias("way"),
    )
    hot_keys = HotKeys.find(incomplete_paths, "origin", n_rows=state.n_unsettled)
    has_one_incoming = F.col("n_ways") == 1
    extended = salted_join(
        incomplete_paths, incoming, ["origin"], "left", hot=hot_keys, spread_by=["node"]
    ).select(
        "node",
        F.when(has_one_incoming, F.col("way.origin"))
        .otherwise(F.col("origin"))
        .alias("origin"),
        (
            F.col("length") + F.when(has_one_incoming, F.col("way.length")).otherwise(0)
        ).alias("length"),
        F.when(has_one_incoming, F.col("way.complete"))
        .otherwise(F.col("n_ways").isNull())
        .alias("complete"),
    )
    # Keep the longest complete path per node, and the longest incomplete path per node and origin.
    longest = F.min(F.struct(-F.col("length"), "origin"))
    return (
        extended.unionByName(state.edges.where("complete"))
        .groupBy(
            "node",
            "complete",
            F.when(~F.col("complete"), F.col("origin")).alias("rival_of"),
        )
        .agg(longest["origin"].alias("origin"), F.max("length").alias("length"))
        .select("node", "origin", "length", "complete")
    )
