"""Gradient boosting on packed rows, using the same loss, split criterion and tree weights as MLlib.

Each tree level takes at most one pass: every task aggregates its block by node and bin and returns only the
histograms. These hold integers, so the trees do not depend on how the rows are partitioned.
"""

from __future__ import annotations

import math
from collections import Counter, deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from paysieve.training.blocks import Bins, Block, PackedRows
from paysieve.training.trees import (
    LEAF,
    Tree,
    to_mllib_model,
    sample_features,
    compute_split_gains,
)

# Fixed-point resolution: targets are summed as integer multiples of this value.
_UNIT = 2.0**-32
# Margins are re-cached after this many rounds; in between, tasks apply the newer trees on the fly.
_ROUNDS_PER_CACHE = 4
_ROUNDS_PER_CHECKPOINT = 40
# Minimum probability for prefetching a level. Starting a pass costs about four times as much as adding a level to one.
_LEAST_CHANCE = 0.25
_ROUNDS_REMEMBERED = 20

# A tree's current splits and the nodes whose histograms it needs next.
_HistogramRequest = tuple[tuple[int, ...], tuple[int, ...]]


@dataclass(frozen=True)
class _RoundState:
    """Per-round state sent to tasks. ``newer`` holds the splits and node values of trees not yet in the margins."""

    number: int
    bins: Bins
    row_share: float
    newer: Sequence[tuple[np.ndarray, np.ndarray]]

    def catch_up(self, scored: tuple[Block, np.ndarray]) -> tuple[Block, np.ndarray]:
        block, margins = scored
        for splits, values in self.newer:
            margins = margins + values.take(_assign_leaves(self.bins, splits, block))
        return block, margins

    def histograms(
        self, splits: np.ndarray, nodes: Sequence[int], scored: tuple[Block, np.ndarray]
    ) -> np.ndarray:
        """Compute the count and target sum of this round's sampled rows by node, bin and label."""
        block, margins = scored
        positions = np.full(len(splits), -1)
        positions[nodes] = np.arange(len(nodes))
        positions = positions.take(_assign_leaves(self.bins, splits, block))
        rows = np.flatnonzero(
            (positions >= 0)
            & (block.draws(self.number) <= math.ceil(self.row_share * 2**32) - 1)
        )
        block, margins = self.catch_up((block.take(rows), margins.take(rows)))
        signs = 2.0 * block.labels - 1
        with np.errstate(over="ignore"):
            targets = np.rint(
                (
                    4 * signs / (1 + np.exp(2 * signs * margins))
                    if self.number
                    else signs
                )
                / _UNIT
            )
        n_groups = 2 * len(nodes)
        groups = 2 * positions.take(rows) + block.labels
        sums = np.empty((2, n_groups, len(self.bins.column)), np.int64)
        for codes, start, width in zip(block.codes, self.bins.starts, self.bins.widths):
            indices = groups * width + codes
            for histogram, values in zip(sums, (None, targets)):
                histogram[:, start : start + width] = np.bincount(
                    indices, values, n_groups * width
                ).reshape(-1, width)
        return sums.reshape(2, len(nodes), 2, -1).transpose(1, 3, 0, 2)

    def answer(
        self, requests: Sequence[_HistogramRequest], scored: tuple[Block, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the histograms as sparse indices and values, so categories absent from a block are not sent."""
        sums = np.concatenate(
            [
                self.histograms(np.array(splits), list(nodes), scored)
                for splits, nodes in requests
            ]
        )
        indices = np.flatnonzero(sums)
        return indices.astype(np.min_scalar_type(sums.size)), sums.take(indices)


class _HistogramAggregator:
    """Aggregates a round's histograms, prefetching to reduce the number of passes.

    Successive trees often share their top splits, so a pass also computes the deeper levels that recent rounds
    requested. These are used only if this tree reaches identical splits, so a misprediction cannot affect the result.
    """

    def __init__(
        self,
        scored_rdd: RDD,
        round_state: _RoundState,
        history: Sequence[Sequence[_HistogramRequest]],
    ) -> None:
        self.round = round_state
        self._scored = scored_rdd
        self._recent = history
        self.requests: list[_HistogramRequest] = []
        self._answers: dict[_HistogramRequest, np.ndarray] = {}

    def histograms(self, request: _HistogramRequest) -> np.ndarray:
        self.requests.append(request)
        if request not in self._answers:
            batch = [request, *self._likely_after(request)]
            end_offsets = np.cumsum([len(nodes) for _, nodes in batch])
            sums = np.zeros(
                (end_offsets[-1], len(self.round.bins.column), 2, 2), np.int64
            )
            for indices, values in self._scored.map(
                partial(self.round.answer, batch)
            ).collect():
                sums.ravel()[indices] += values
            self._answers |= zip(batch, np.split(sums, end_offsets))
        return self._answers[request]

    def _likely_after(self, request: _HistogramRequest) -> list[_HistogramRequest]:
        suffixes = [
            requests[len(self.requests) :]
            for requests in self._recent
            if request in requests
        ]
        counts = Counter(
            candidate
            for suffix in suffixes
            for candidate in suffix
            if candidate not in self._answers
        )
        return [
            candidate
            for candidate, count in counts.items()
            if count >= max(2, _LEAST_CHANCE * len(suffixes))
        ]


def fit_boosting(
    spark: SparkSession, estimator: GBTClassifier, rows: PackedRows
) -> GBTClassificationModel:
    """Fit gradient-boosted trees using the parameters of ``estimator``."""
    tree_weights = [1.0, *[estimator.getStepSize()] * (estimator.getMaxIter() - 1)]
    scored_rdd = rows.blocks.map(lambda block: (block, np.zeros(len(block.labels))))
    cached_rdds = [scored_rdd.persist(StorageLevel.MEMORY_AND_DISK)]
    trees = []
    pending_trees = ()
    make_round_state = partial(
        _RoundState, bins=rows.bins, row_share=estimator.getSubsamplingRate()
    )
    history: deque[list[_HistogramRequest]] = deque(maxlen=_ROUNDS_REMEMBERED)
    try:
        for round_no, tree_weight in enumerate(tree_weights):
            if len(pending_trees) == _ROUNDS_PER_CACHE:
                scored_rdd, pending_trees = (
                    scored_rdd.map(
                        make_round_state(round_no, newer=pending_trees).catch_up
                    ),
                    (),
                )
                cached_rdds.append(scored_rdd.persist(StorageLevel.MEMORY_AND_DISK))
                if round_no % _ROUNDS_PER_CHECKPOINT == 0:
                    scored_rdd.checkpoint()
            aggregator = _HistogramAggregator(
                scored_rdd, make_round_state(round_no, newer=pending_trees), history
            )
            trees.append(_grow_tree(aggregator, estimator, rows.weights))
            history.append(aggregator.requests)
            pending_trees = (
                *pending_trees,
                (trees[-1].splits, tree_weight * trees[-1].means),
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for scored_rdd in cached_rdds:
            scored_rdd.unpersist()
    # Neither scores nor feature importances need the squared targets, so they are not aggregated.
    node_stats = {
        "prediction": F.zeroifnull(F.try_divide("targets", "weight")),
        "impurity": F.lit(math.nan),
        "impurityStats": F.array("weight", "targets", F.lit(math.nan)),
        "gain": F.col("variance_gain"),
    }
    return to_mllib_model(
        spark,
        GBTClassificationModel,
        estimator,
        rows.bins,
        trees,
        tree_weights,
        node_stats,
    )


def _grow_tree(
    aggregator: _HistogramAggregator, estimator: GBTClassifier, weights: np.ndarray
) -> Tree:
    def compute_totals(sums: np.ndarray) -> np.ndarray:
        counts, targets = sums[..., 0, :], sums[..., 1, :]
        return np.stack(
            [
                counts[..., 0] + counts[..., 1],
                counts @ weights,
                targets @ weights * _UNIT,
            ],
            axis=-1,
        )

    def get_histograms(nodes: Sequence[int]) -> np.ndarray:
        return aggregator.histograms((tuple(splits), tuple(nodes)))

    bins = aggregator.round.bins
    rng = np.random.default_rng([estimator.getSeed(), aggregator.round.number])
    n_sampled = math.ceil(float(estimator.getFeatureSubsetStrategy()) * bins.n_features)
    splits = [LEAF]
    level = {0: get_histograms([0])[0]}
    sums = [level[0][: bins.widths[0]].sum(axis=0)]
    for depth in range(1, estimator.getMaxDepth() + 1):
        branches = []
        for node, feature_subset in zip(
            sorted(level), sample_features(rng, len(level), bins.n_features, n_sampled)
        ):
            cumulative = level[node].cumsum(axis=0)
            right = cumulative[bins.last] - cumulative + level[node]
            left = sums[node] - right
            gains = compute_split_gains(
                compute_totals(left),
                compute_totals(right),
                estimator.getMinInstancesPerNode(),
            )
            gains *= np.isin(bins.feature, feature_subset) & (bins.code > 0)
            if gains.any():
                splits[node] = best = gains.argmax()
                splits += [LEAF, LEAF]
                sums += [left[best], right[best]]
                branches.append(
                    (
                        node,
                        *sorted(
                            (len(sums) - 2, len(sums) - 1),
                            key=lambda child: sums[child][0].sum(),
                        ),
                    )
                )
        if not branches or depth == estimator.getMaxDepth():
            break
        # Histogram subtraction: aggregate only the smaller child and subtract it from the parent to get the larger.
        parents, level = level, {}
        for (parent, smaller, larger), hist in zip(
            branches, get_histograms([smaller for _, smaller, _ in branches])
        ):
            level |= {smaller: hist, larger: parents[parent] - hist}
    return Tree(np.array(splits), compute_totals(np.array(sums)))


def _assign_leaves(bins: Bins, splits: np.ndarray, block: Block) -> np.ndarray:
    """Return each row's leaf index. For shallow trees, whole-column comparisons are cheaper than per-row lookups."""
    dtype = np.min_scalar_type(len(splits)).type
    nodes = np.zeros(len(block.labels), dtype)
    for split_no, node in enumerate(np.flatnonzero(splits != LEAF).tolist()):
        column = bins.column[splits[node]]
        code = int(bins.code[splits[node]])
        goes_right = (
            block.codes[column] >= code
            if column < bins.n_numbers
            else block.codes[column] == code
        )
        nodes += (nodes == node).view(np.uint8) * (
            goes_right.astype(dtype) + dtype(2 * split_no + 1 - node)
        )
    return nodes
