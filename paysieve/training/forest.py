"""Random forest on packed rows, using the same bootstrap sampling, split criterion and pruning as MLlib.

Each pass grows a batch of trees by one level. Every task counts its block by node and bin, using only the
features sampled for that node. The counts are reduced by tree, and the splits are selected on the reducers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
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

# Bounds block size, since a block stores each row's node assignment for every tree in the batch.
_TREES_PER_BATCH = 100

# Lookup table from 16 random bits to a row's bootstrap count, which is Poisson-distributed with mean 1.
_POISSON_PMF = [1 / (math.e * math.factorial(n)) for n in range(12)]
_POISSON_LOOKUP = (
    np.cumsum(_POISSON_PMF)
    .searchsorted((np.arange(2**16) + 0.5) / 2**16)
    .astype(np.uint8)
)

# A block and, per tree, the 1-based index of each row's open node (one that may still split), or 0 if it has none.
_BlockWithAssignments = tuple[Block, dict[int, np.ndarray]]


@dataclass(frozen=True)
class _TreeLevel:
    """The ``totals`` and ``splits`` of a tree's open nodes at one depth, and the totals of their ``children``."""

    totals: np.ndarray
    splits: np.ndarray
    children: np.ndarray
    stays_open: np.ndarray


@dataclass(frozen=True)
class _NodeAssignments:
    """Maps a block's ``rows`` to a tree's open ``nodes``. Row order is preserved so columns are read sequentially."""

    rows: np.ndarray
    nodes: np.ndarray
    repeats: np.ndarray
    n_nodes: int

    def tally(self, labelled_codes: np.ndarray, width: int) -> np.ndarray:
        """Count the bootstrapped rows by node, bin and label."""
        indices = self.nodes * (2 * width)
        indices += labelled_codes
        return np.bincount(indices, self.repeats, self.n_nodes * 2 * width).reshape(
            -1, width, 2
        )

    def tally_drawn(
        self, numeric_codes: np.ndarray, features: np.ndarray, width: int
    ) -> np.ndarray:
        """Return stacked histograms, where entry ``i`` covers the i-th numeric feature sampled for each node."""
        subset, histograms = self, []
        for columns in features.T.astype(np.intp):
            if not (is_numeric := columns < len(numeric_codes)).any():
                break
            active = np.flatnonzero(is_numeric.take(subset.nodes))
            subset = _NodeAssignments(
                subset.rows[active],
                subset.nodes[active],
                subset.repeats[active],
                self.n_nodes,
            )
            indices = (columns * numeric_codes.shape[1])[subset.nodes]
            indices += subset.rows
            histograms.append(subset.tally(numeric_codes.take(indices), width))
        return np.array(histograms)


@dataclass(frozen=True)
class _ForestGrower:
    """The steps of a training pass. ``features_bc`` holds, per tree, the features sampled for each open node."""

    bins: Bins
    weights: np.ndarray
    min_rows: int
    max_depth: int
    n_drawn: int
    seed: int

    def draw(self, tree_id: int, depth: int, n_nodes: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, tree_id, depth])
        return sample_features(rng, n_nodes, self.bins.n_features, self.n_drawn)

    def count(
        self, features_bc: Broadcast, assigned_block: _BlockWithAssignments
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each tree's label counts for every open node, followed by those for every bin from :meth:`_offers`."""
        block, positions_by_tree = assigned_block
        n_numeric = self.bins.n_numbers
        widths = self.bins.widths
        labelled_codes = [
            2 * codes.astype(np.min_scalar_type(2 * width)) + block.labels
            for codes, width in zip(block.codes, widths)
        ]
        numeric_codes = np.array(labelled_codes[:n_numeric])
        for tree_id, positions in positions_by_tree.items():
            features = features_bc.value[tree_id]
            rows = np.flatnonzero(positions > 0)
            repeats = _get_bootstrap_counts(block.draws(tree_id).take(rows)).astype(
                float
            )
            assignments = _NodeAssignments(
                rows, (positions.take(rows) - 1).astype(np.intp), repeats, len(features)
            )
            numeric_histograms = assignments.tally_drawn(
                numeric_codes, features, widths[:n_numeric].max(initial=1)
            )
            counts, histograms = [], []
            for column, nodes, codes in self._offers(features):
                if codes is None:
                    feature_ranks = (features[nodes] < column).sum(axis=1)
                    counts.append(
                        numeric_histograms[
                            feature_ranks, nodes, : widths[column]
                        ].reshape(-1, 2)
                    )
                else:
                    histograms.append(
                        assignments.tally(
                            labelled_codes[column].take(rows), widths[column]
                        )
                    )
                    counts.append(histograms[-1][nodes, codes])
            smallest_hist = (
                min(histograms, key=np.size)
                if histograms
                else assignments.tally(block.labels.take(rows), 1)
            )
            yield tree_id, np.concatenate(
                [smallest_hist.sum(axis=1), *counts], dtype=np.uint32, casting="unsafe"
            )

    def choose(
        self, features_bc: Broadcast, depth: int, tree_counts: tuple[int, np.ndarray]
    ) -> tuple[int, _TreeLevel, np.ndarray]:
        """Select the best split for each of a tree's open nodes and sample features for the children that stay open."""
        tree_id, counts = tree_counts
        features = features_bc.value[tree_id]
        node_counts, counts = np.split(counts.astype(np.int64), [len(features)])
        candidates_by_column = []
        for column, nodes, codes in self._offers(features):
            width = self.bins.widths[column] if codes is None else 1
            column_counts, counts = np.split(counts, [len(nodes) * width])
            right = (
                column_counts.reshape(-1, width, 2)[:, ::-1]
                .cumsum(axis=1)[:, ::-1]
                .reshape(-1, 2)
            )
            codes = np.tile(np.arange(width), len(nodes)) if codes is None else codes
            candidates_by_column.append(
                (nodes.repeat(width), self.bins.starts[column] + codes, right)
            )
        nodes, candidates, right = map(np.concatenate, zip(*candidates_by_column))
        left = self._totals(node_counts.take(nodes, axis=0) - right)
        right = self._totals(right)
        gains = compute_split_gains(left, right, self.min_rows)
        max_gains = np.zeros(len(node_counts))
        np.maximum.at(max_gains, nodes, gains)
        best = np.flatnonzero(
            (gains == max_gains[nodes]) & (gains > 0) & (depth < self.max_depth)
        )
        best = best[np.unique(nodes[best], return_index=True)[1]]
        splits = np.full(len(node_counts), LEAF, np.int32)
        splits[nodes[best]] = candidates[best]
        children = np.stack([left[best], right[best]], axis=1).reshape(-1, 3)
        n_rows, weight, fraud = children.T
        stays_open = (
            (n_rows >= 2 * self.min_rows)
            & (0 < fraud)
            & (fraud < weight)
            & (depth + 1 < self.max_depth)
        )
        next_features = self.draw(tree_id, depth + 1, stays_open.sum())
        return (
            tree_id,
            _TreeLevel(self._totals(node_counts), splits, children, stays_open),
            next_features,
        )

    def descend(
        self, splits_bc: Broadcast, assigned_block: _BlockWithAssignments
    ) -> _BlockWithAssignments:
        """Reassign rows to child nodes using the selected splits of the trees that are still growing."""
        block, positions_by_tree = assigned_block
        codes = np.concatenate(block.codes)
        next_positions = {}
        for tree_id, (splits, stays_open) in splits_bc.value.items():
            splits = np.append(LEAF, splits)
            child_positions = np.zeros(
                (len(splits), 2), np.min_scalar_type(stays_open.sum())
            )
            child_positions[splits != LEAF] = (
                stays_open.cumsum() * stays_open
            ).reshape(-1, 2)
            rows = np.flatnonzero(positions_by_tree[tree_id] > 0)
            positions = positions_by_tree[tree_id].take(rows).astype(np.intp)
            indices = (self.bins.column[splits] * len(block.labels))[positions]
            indices += rows
            low, high = self.bins.code[[splits, self.bins.last[splits]]].astype(
                codes.dtype
            )
            # Codes are unsigned, so a code below the range wraps around and fails the upper-bound check.
            goes_right = codes.take(indices) - low.take(positions) <= (high - low).take(
                positions
            )
            positions *= 2
            positions += goes_right
            next_positions[tree_id] = np.zeros(len(block.labels), child_positions.dtype)
            next_positions[tree_id][rows] = child_positions.take(positions)
        return block, next_positions

    def _offers(
        self, features: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray | None]]:
        """Yield each sampled column, its nodes (ascending) and category codes (None if numeric: all bins apply)."""
        splits = self.bins.first_of_feature.take(features.ravel())
        columns = self.bins.column.astype(
            np.min_scalar_type(len(self.bins.widths))
        ).take(splits)
        for column in range(len(self.bins.widths)):
            if len(matches := np.flatnonzero(columns == column)):
                codes = (
                    None
                    if column < self.bins.n_numbers
                    else self.bins.code[splits[matches]]
                )
                yield column, matches // self.n_drawn, codes

    def _totals(self, counts: np.ndarray) -> np.ndarray:
        normal = counts[:, 0] * self.weights[0]
        fraud = counts[:, 1] * self.weights[1]
        return np.array([counts[:, 0] + counts[:, 1], normal + fraud, fraud]).T


def fit_forest(
    spark: SparkSession, estimator: RandomForestClassifier, rows: PackedRows
) -> RandomForestClassificationModel:
    """Fit the forest configured by ``estimator``. With multiple trees, each node samples sqrt(n_features) features."""
    n_trees = estimator.getNumTrees()
    n_features = rows.bins.n_features
    n_sampled = math.ceil(math.sqrt(n_features)) if n_trees > 1 else n_features
    limits = estimator.getMinInstancesPerNode(), estimator.getMaxDepth()
    grower = _ForestGrower(
        rows.bins, rows.weights, *limits, n_sampled, estimator.getSeed()
    )
    trees = []
    for batch_start in range(0, n_trees, _TREES_PER_BATCH):
        trees += _grow_trees(
            rows.blocks,
            grower,
            range(batch_start, min(batch_start + _TREES_PER_BATCH, n_trees)),
        )
    fraud_rate = F.zeroifnull(F.try_divide("targets", "weight"))
    # With two classes, the Gini impurity is twice the variance of the label.
    node_stats = {
        "prediction": (fraud_rate > 0.5).cast("double"),
        "impurity": 2 * fraud_rate * (1 - fraud_rate),
        "impurityStats": F.array(F.col("weight") - F.col("targets"), "targets"),
        "gain": 2 * F.col("variance_gain"),
    }
    return to_mllib_model(
        spark,
        RandomForestClassificationModel,
        estimator,
        rows.bins,
        trees,
        [1.0] * n_trees,
        node_stats,
    )


def _grow_trees(
    blocks: RDD, grower: _ForestGrower, tree_ids: Sequence[int]
) -> list[Tree]:
    def assign_to_roots(block: Block) -> _BlockWithAssignments:
        return block, {
            tree_id: (_get_bootstrap_counts(block.draws(tree_id)) > 0).view(np.uint8)
            for tree_id in tree_ids
        }

    levels: dict[int, list[_TreeLevel]] = {tree_id: [] for tree_id in tree_ids}
    features = {tree_id: grower.draw(tree_id, 0, 1) for tree_id in tree_ids}
    cached_rdds = [blocks.map(assign_to_roots).persist(StorageLevel.MEMORY_AND_DISK)]
    broadcasts = []
    try:
        for depth in range(max(grower.max_depth, 1)):
            features_bc = blocks.context.broadcast(features)
            counts_rdd = (
                cached_rdds[-1]
                .flatMap(partial(grower.count, features_bc))
                .reduceByKey(add, blocks.getNumPartitions())
            )
            splits_rdd = counts_rdd.map(partial(grower.choose, features_bc, depth))
            features, best_splits = {}, {}
            for tree_id, level, next_features in splits_rdd.collect():
                levels[tree_id].append(level)
                if len(next_features):
                    features[tree_id], best_splits[tree_id] = next_features, (
                        level.splits,
                        level.stays_open,
                    )
            splits_rdd.cleanShuffleDependencies()
            features_bc.destroy()
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            if not features:
                break
            broadcasts.append(blocks.context.broadcast(best_splits))
            cached_rdds.append(
                cached_rdds[-1]
                .map(partial(grower.descend, broadcasts[-1]))
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
        for broadcast in broadcasts:
            broadcast.destroy()
    return [_prune_tree(_merge_levels(levels.pop(tree_id))) for tree_id in tree_ids]


def _get_bootstrap_counts(random_bits: np.ndarray) -> np.ndarray:
    return _POISSON_LOOKUP.take(random_bits >> 16)


def _merge_levels(levels: Sequence[_TreeLevel]) -> Tree:
    was_open = np.concatenate([[True], *(level.stays_open for level in levels)])
    splits = np.full(len(was_open), LEAF, np.int32)
    splits[was_open] = np.concatenate([level.splits for level in levels])
    return Tree(
        splits,
        np.concatenate([levels[0].totals, *(level.children for level in levels)]),
    )


def _prune_tree(tree: Tree) -> Tree:
    """Collapse subtrees whose leaves all predict the same class."""
    parents = np.flatnonzero(tree.splits != LEAF)
    # Bitmask of the classes predicted by the leaves in each node's subtree.
    class_masks = np.where(tree.splits == LEAF, 1 + (tree.means > 0.5), 0)
    while not np.array_equal(
        class_masks[parents], child_masks := class_masks[1::2] | class_masks[2::2]
    ):
        class_masks[parents] = child_masks
    is_mixed = class_masks == 3
    keep_mask = np.append(True, is_mixed[parents].repeat(2))
    return Tree(
        np.where(is_mixed, tree.splits, LEAF)[keep_mask], tree.totals[keep_mask]
    )
