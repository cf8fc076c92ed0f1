"""Decision trees fitted on packed rows, and their conversion to MLlib models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from paysieve.storage import get_shared_folder
from paysieve.training.blocks import Bins
from paysieve.training.saved import get_explicit_params, saved_metadata

LEAF = -1

# Gains below this are floating-point noise from comparing two equal means.
_MIN_GAIN = 1e-20
_TREE_CLASSES = {
    GBTClassificationModel: "regression.DecisionTreeRegressionModel",
    RandomForestClassificationModel: "classification.DecisionTreeClassificationModel",
}


@dataclass(frozen=True)
class Tree:
    """Nodes level by level, so that the children of the n-th split are the nodes 2n + 1 and 2n + 2.

    ``splits`` has each node's bin, or ``LEAF``. ``totals`` has its rows, their weight, and their weighted targets.
    """

    splits: np.ndarray
    totals: np.ndarray

    @property
    def means(self) -> np.ndarray:
        return self.totals[:, 2] / np.where(self.totals[:, 1] > 0, self.totals[:, 1], 1)

    @property
    def left_children(self) -> np.ndarray:
        return np.where(
            self.splits == LEAF, LEAF, 2 * np.cumsum(self.splits != LEAF) - 1
        )


def compute_split_gains(
    left: np.ndarray, right: np.ndarray, min_rows: int = 1
) -> np.ndarray:
    """Return each split's variance reduction from its child totals, or 0 if either child has too few rows."""
    (n_left, w_left, sum_left), (n_right, w_right, sum_right) = np.moveaxis(
        left, -1, 0
    ), np.moveaxis(right, -1, 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            w_left
            * w_right
            * ((sum_left / w_left - sum_right / w_right) / (w_left + w_right)) ** 2
        )
    return np.where(
        (np.minimum(n_left, n_right) >= min_rows) & (gains > _MIN_GAIN), gains, 0.0
    )


def sample_features(
    rng: np.random.Generator, n_nodes: int, n_features: int, subset_size: int
) -> np.ndarray:
    """Sample candidate split features for each node, without replacement."""
    feature_indices = rng.random((n_nodes, n_features)).argpartition(subset_size - 1)[
        :, :subset_size
    ]
    return np.sort(feature_indices).astype(np.min_scalar_type(n_features))


def to_mllib_model(
    spark: SparkSession,
    model_cls: type[Model],
    estimator: Estimator,
    bins: Bins,
    trees: Sequence[Tree],
    tree_weights: Sequence[float],
    node_exprs: Mapping[str, Column],
) -> Model:
    """Convert the trees to an MLlib model via its persistence format, so that they save and score like a native model.

    ``node_exprs`` derives a node's ``prediction``, ``impurity``, ``impurityStats`` and ``gain`` from its
    ``weight``, weighted ``targets`` and ``variance_gain``.
    """
    params = {**get_explicit_params(estimator), "impurity": estimator.getImpurity()}
    build_metadata = partial(saved_metadata, spark)
    dimensions = {
        "numFeatures": bins.n_features,
        "numClasses": 2,
        "numTrees": len(trees),
    }
    ensemble_metadata = build_metadata(
        f"classification.{model_cls.__name__}", estimator.uid, params, **dimensions
    )
    trees_metadata = {
        "treeID": np.arange(len(trees), dtype=np.int32),
        "metadata": [
            build_metadata(_TREE_CLASSES[model_cls], f"{estimator.uid}_{i}", {})
            for i in range(len(trees))
        ],
        "weights": tree_weights,
    }
    is_split = F.col("left") != LEAF
    node_data = F.struct(
        "id",
        *(
            node_exprs[name].alias(name)
            for name in ("prediction", "impurity", "impurityStats")
        ),
        F.col("n_rows").cast("bigint").alias("rawCount"),
        F.when(is_split, node_exprs["gain"]).otherwise(-1.0).alias("gain"),
        F.col("left").alias("leftChild"),
        F.when(is_split, F.col("left") + 1).otherwise(LEAF).alias("rightChild"),
        F.struct(
            F.when(is_split, F.col("feature")).otherwise(-1).alias("featureIndex"),
            F.when(is_split, F.array("threshold"))
            .otherwise(F.array())
            .alias("leftCategoriesOrThreshold"),
            F.lit(-1).alias("numCategories"),
        ).alias("split"),
    )
    nodes_df = spark.createDataFrame(
        pa.concat_tables(
            _build_node_table(bins, *indexed_tree) for indexed_tree in enumerate(trees)
        )
    )
    with get_shared_folder(spark).scratch() as tmp_dir:
        (tmp_dir / "metadata").write_bytes("part-00000", ensemble_metadata.encode())
        (tmp_dir / "treesMetadata").write_table(
            spark.createDataFrame(pa.table(trees_metadata))
        )
        (tmp_dir / "data").write_table(
            nodes_df.select("treeID", node_data.alias("nodeData"))
        )
        return model_cls.load(tmp_dir.path)


def _build_node_table(bins: Bins, tree_id: int, tree: Tree) -> pa.Table:
    left = tree.left_children
    return pa.table(
        {
            "treeID": np.full(len(left), tree_id, np.int32),
            "id": np.arange(len(left), dtype=np.int32),
            "left": left.astype(np.int32),
            "feature": bins.feature[tree.splits].astype(np.int32),
            "threshold": bins.threshold[tree.splits],
            "variance_gain": compute_split_gains(
                tree.totals[left], tree.totals[left + 1]
            ),
            **dict(zip(("n_rows", "weight", "targets"), tree.totals.T)),
        }
    )
