"""Detect layering: funds moved through a chain of mule accounts, with the amount decreasing slightly at each hop."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.analytics.accounts import SegmentRule, filter_transfers_to_mules
from paysieve.analytics.payments import TRANSFER_COLUMNS
from paysieve.detectors.hops import HopRule, AdaptiveHopGrid
from paysieve.operators.graphs import longest_paths
from paysieve.operators.running import RunningAggregate, running_in_blocks
from paysieve.operators.skew import HotKeys, salted_join
from paysieve.storage import materialize

_FORWARD_JOIN_KEYS = {"recipient_id": "sender_id"}


@dataclass(frozen=True)
class LayeringRule:
    """Criteria for a chain: ``min_hops`` to ``max_hops`` payments to mule accounts, with no repeated account."""

    hop: HopRule = HopRule(
        min_gap_sec=60, max_gap_sec=300, min_ratio=0.85, max_ratio=0.98
    )
    min_hops: int = 3
    max_hops: int = 5
    segments: SegmentRule = SegmentRule()

    def __post_init__(self) -> None:
        if not 2 <= self.min_hops <= self.max_hops:
            raise ValueError(
                f"a chain needs 2 <= min_hops <= max_hops, not {self.min_hops} and {self.max_hops}"
            )


class _MuleHops:
    """Graph whose nodes are payments to mule accounts and whose edges are the hops between them.

    A high-volume mule can have far more edges than payments. Nearly all of them link a source (no predecessor)
    directly to a sink (no successor), so on a skewed grid the nodes are classified before edges are enumerated.
    """

    def __init__(
        self, payments: DataFrame, accounts: DataFrame, rule: LayeringRule
    ) -> None:
        self._rule = rule
        self._transfers = materialize(
            filter_transfers_to_mules(payments, accounts, rule.segments)
        )
        self._grid = AdaptiveHopGrid(self._transfers, rule.hop, _FORWARD_JOIN_KEYS)

    def chain_links(self) -> DataFrame:
        """Return a materialized superset of the edges on paths long enough to form a chain."""
        if not self._grid.is_crowded or self._rule.min_hops == 2:
            return materialize(
                _find_edges(self._grid, self._transfers, self._transfers)
            )
        sources, intermediates, successors = self._places()
        return materialize(
            _find_edges(self._grid, sources, intermediates).union(
                _find_edges(self._grid, intermediates, successors)
            )
        )

    def triple_links(self) -> DataFrame:
        """Return materialized edges that include at least one three-payment chain for every payment in such a chain.

        In a dense cell, the edges of a few sampled payments resolve nearly all others. Edges are fully enumerated
        only for unresolved payments and then, if any remain unresolved, for their neighbours.
        """
        if not self._grid.has_dense_cells:
            return self.chain_links()
        sources, intermediates, successors = self._places()
        nodes = sources.union(successors)

        def find_edges_between(
            intermediate_subset: DataFrame,
            other_nodes: DataFrame,
            grid: AdaptiveHopGrid = self._grid,
        ) -> DataFrame:
            return (
                _find_edges(grid, other_nodes, intermediate_subset)
                .union(_find_edges(grid, intermediate_subset, other_nodes))
                .where(_is_non_cyclic_hop())
            )

        def find_unresolved(edges: DataFrame) -> DataFrame:
            return materialize(
                nodes.join(
                    _find_hops_in_three_payment_chains(edges).select(F.inline("path")),
                    "tx_id",
                    "anti",
                )
            )

        sampled_edges = (
            find_edges_between(intermediates, nodes, self._grid.thinned(side))
            for side in ("prev", "next")
        )
        edges = materialize(reduce(DataFrame.union, sampled_edges))
        unresolved = find_unresolved(edges)
        if unresolved.isEmpty():
            return edges
        unresolved_edges = find_edges_between(intermediates, unresolved).union(
            find_edges_between(intermediates.join(unresolved, "tx_id", "semi"), nodes)
        )
        edges = edges.union(materialize(unresolved_edges))
        endpoints = F.array("prev.tx_id", "next.tx_id")
        incident_edges = edges.select(
            endpoints.alias("ends"), F.explode(endpoints).alias("tx_id")
        ).join(find_unresolved(edges), "tx_id")
        neighbours = intermediates.join(
            incident_edges.select(F.explode("ends").alias("tx_id")), "tx_id", "semi"
        )
        return edges.union(
            materialize(find_edges_between(materialize(neighbours), nodes))
        )

    def longest_chains(self) -> DataFrame:
        """Compute :func:`longest_paths` over the graph, with each node a struct of ``tx_id`` and ``sender_id``.

        Edges in dense cells are never enumerated. Each payment there is linked only to the predecessor with the
        highest-ranked chain so far, iterating until no chain improves.
        """
        sparse_pairs = self._grid.part(dense=False).pairs(
            self._transfers, self._transfers
        )
        edges = sparse_pairs.select(
            _build_node_struct("prev_").alias("prev"),
            _build_node_struct("next_").alias("next"),
        )
        if not self._grid.has_dense_cells:
            return longest_paths(edges, tail="prev", head="next")
        edges = materialize(edges)
        dense_grid = self._grid.part(dense=True)
        # Longer chains rank higher. Ties go to the smallest origin tx_id, which has the largest ``seniority``.
        payments = self._transfers.withColumns(
            {"node": _build_node_struct(), "one": F.lit(1)}
        )
        payments = materialize(
            running_in_blocks(
                payments,
                [],
                [F.desc("tx_id")],
                seniority=RunningAggregate("sum", "one"),
            )
        )
        selected_edges = edges.limit(0)
        while True:
            paths = longest_paths(
                edges.union(selected_edges).distinct(), tail="prev", head="next"
            )
            rankings = materialize(_with_chain_ranking(payments, paths))
            candidates = dense_grid.best_earlier(
                rankings, "standing"
            ).withColumnRenamed("standing", "offer")
            candidate_rank = F.col("offer.chain").withField(
                "length", F.col("offer.chain.length") + 1
            )
            updates = candidates.join(rankings, "tx_id").where(
                candidate_rank > F.col("standing.chain")
            )
            updates = materialize(
                updates.select(
                    F.col("offer.node").alias("prev"), F.col("node").alias("next")
                )
            )
            if updates.isEmpty():
                return paths
            selected_edges = materialize(
                updates.unionByName(selected_edges.join(updates, "next", "anti"))
            )

    def _places(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return sources (outgoing edges only), intermediates (both directions) and successors (any incoming edge)."""
        nodes = materialize(self._grid.members())
        successors = nodes.where("continues")
        return (
            nodes.where(~F.col("continues")),
            successors.where("is_continued"),
            successors,
        )


def _find_edges(
    grid: AdaptiveHopGrid, prev_df: DataFrame, next_df: DataFrame
) -> DataFrame:
    """Return one row per hop, with its payments as ``prev`` and ``next`` structs."""

    def build_payment_struct(side: str) -> Column:
        return F.struct(
            *(F.col(f"{side}_{name}").alias(name) for name in TRANSFER_COLUMNS)
        ).alias(side)

    return grid.pairs(prev_df, next_df).select(
        build_payment_struct("prev"), build_payment_struct("next")
    )


def _is_non_cyclic_hop() -> Column:
    """Check that a hop does not return to the account it started from."""
    return F.col("next.recipient_id") != F.col("prev.sender_id")


def _build_node_struct(prefix: str = "") -> Column:
    return F.struct(
        *(F.col(f"{prefix}{name}").alias(name) for name in ("tx_id", "sender_id"))
    )


def _with_chain_ranking(payments: DataFrame, paths: DataFrame) -> DataFrame:
    """Add ``standing``: the rank of the ``chain`` ending at each payment (higher is better) and its ``node``."""
    origins = payments.select(
        F.col("node").alias("origin"), F.col("seniority").alias("origin_seniority")
    )
    ranked_paths = salted_join(
        paths,
        origins,
        ["origin"],
        "inner",
        hot=HotKeys.find(paths, "origin"),
        spread_by=["node"],
    )
    tiebreaker = F.coalesce("origin_seniority", "seniority").alias("seniority")
    chain_rank = F.struct(F.zeroifnull("length").alias("length"), tiebreaker)
    return payments.join(ranked_paths, "node", "left").withColumn(
        "standing", F.struct(chain_rank.alias("chain"), "node")
    )


def _enumerate_paths(edges: DataFrame, min_hops: int, max_hops: int) -> DataFrame:
    """Return every chain of ``min_hops`` to ``max_hops`` payments as a ``path`` array."""
    outgoing_edges = edges.select(F.col("prev.tx_id").alias("last_id"), "next")
    hot_keys = HotKeys.find(
        edges.select(F.col("next.tx_id").alias("last_id")), "last_id"
    )
    next_recipient = F.col("next.recipient_id")

    paths = edges.where(_is_non_cyclic_hop()).select(
        F.array("prev", "next").alias("path")
    )
    paths_by_length = {2: paths}
    for length in range(3, max_hops + 1):
        frontier = paths.withColumn("last_id", F.element_at("path", -1)["tx_id"])
        paths = (
            salted_join(
                frontier,
                outgoing_edges,
                ["last_id"],
                "inner",
                hot=hot_keys,
                spread_by=["path"],
            )
            .where(~F.array_contains("path.sender_id", next_recipient))
            .select(F.array_append("path", F.col("next")).alias("path"))
        )
        paths_by_length[length] = paths
    return reduce(
        DataFrame.union,
        (paths_by_length[length] for length in range(min_hops, max_hops + 1)),
    )


def find_chains(
    payments: DataFrame, accounts: DataFrame, rule: LayeringRule = LayeringRule()
) -> DataFrame:
    """Return one row per chain with its endpoints. Branches and subpaths of longer chains count as separate chains."""
    first = F.element_at("path", 1)
    last = F.element_at("path", -1)
    return _enumerate_paths(
        _MuleHops(payments, accounts, rule).chain_links(), rule.min_hops, rule.max_hops
    ).select(
        F.array_join("path.tx_id", ">").alias("chain"),
        F.size("path").alias("n_hops"),
        first["sender_id"].alias("origin_id"),
        last["recipient_id"].alias("final_id"),
        first["tx_ts"].alias("first_ts"),
        last["tx_ts"].alias("last_ts"),
        first["amount"].alias("first_amount"),
        last["amount"].alias("last_amount"),
    )


def detect_chain_payments(
    payments: DataFrame, accounts: DataFrame, rule: LayeringRule = LayeringRule()
) -> DataFrame:
    """Return the distinct payments that belong to a chain.

    Longer chains are covered by their subpaths of length ``min_hops``, so only that length is searched.
    """
    graph = _MuleHops(payments, accounts, rule)
    if rule.min_hops == 3:
        paths = _find_hops_in_three_payment_chains(graph.triple_links())
    else:
        paths = _enumerate_paths(graph.chain_links(), rule.min_hops, rule.min_hops)
    return paths.select(F.inline("path")).distinct()


def _find_hops_in_three_payment_chains(edges: DataFrame) -> DataFrame:
    """Return each hop in a three-payment chain as a ``path``, without enumerating the chains.

    An intermediate payment has up to in-degree times out-degree chains. An edge only needs one edge in the opposite
    direction with a different endpoint account, so comparing against the min and max of those accounts is enough.
    """

    def build_incident_edge(
        intermediate_side: str, endpoint_account_col: str
    ) -> Column:
        return F.struct(
            F.col(f"{intermediate_side}.tx_id").alias("middle_id"),
            F.lit(intermediate_side == "next").alias("leads_in"),
            F.col(endpoint_account_col).alias("account"),
        )

    incident_edges = edges.where(_is_non_cyclic_hop()).select(
        F.array("prev", "next").alias("path"),
        F.inline(
            F.array(
                build_incident_edge("next", "prev.sender_id"),
                build_incident_edge("prev", "next.recipient_id"),
            )
        ),
    )
    opposite_bounds = incident_edges.groupBy(
        "middle_id", (~F.col("leads_in")).alias("leads_in")
    ).agg(F.min("account").alias("smallest"), F.max("account").alias("largest"))
    hot_keys = HotKeys.find(incident_edges, "middle_id")
    joined = salted_join(
        incident_edges,
        opposite_bounds,
        ["middle_id", "leads_in"],
        "inner",
        hot=hot_keys,
        spread_by=["path"],
    )
    return joined.where(
        (F.col("account") != F.col("smallest")) | (F.col("account") != F.col("largest"))
    )


def trace_to_origin(
    payments: DataFrame, accounts: DataFrame, rule: LayeringRule = LayeringRule()
) -> DataFrame:
    """Return the ``depth`` and origin of the longest chain ending at each payment that has a predecessor.

    These chains can be of any length and may revisit accounts.
    """
    return (
        _MuleHops(payments, accounts, rule)
        .longest_chains()
        .select(
            "node.tx_id",
            (F.col("length") + 1).alias("depth"),
            F.col("origin.tx_id").alias("origin_tx_id"),
            F.col("origin.sender_id").alias("origin_id"),
        )
    )
