"""Fraud models: MLlib pipelines that combine preprocessing stages with a classifier."""

from __future__ import annotations

import copy
import math
import sys
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Protocol

import numpy as np
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.concurrency import run_concurrently
from paysieve.operators.profiling import value_counts
from paysieve.operators.sampling import StratifiedSampler
from paysieve.storage import materialize
from paysieve.training.blocks import PackedRows, pack_rows, pack_unbinned
from paysieve.training.boosting import fit_boosting
from paysieve.training.features import FeatureSet
from paysieve.training.forest import fit_forest
from paysieve.training.logistic import MAX_FEATURES, fit_logistic
from paysieve.training.scaling import FeatureScale, fit_scales
from paysieve.training.splits import SEED

PROBABILITY = "fraud_probability"

_ACCOUNT_PAIR = "sender_recipient_pair"

# Up to this many rows are fitted in one task. Beyond that, the task count grows with the square root of the row count.
_SINGLE_TASK_ROWS = 2_000
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_COLUMNS = {"featuresCol": "_features", "labelCol": "label", "weightCol": "_weight"}
_PACKED_FITS = {RandomForestClassifier: fit_forest, GBTClassifier: fit_boosting}


class Algorithm(Protocol):
    """A classifier type and its hyperparameters. ``class_counts`` is the number of training rows per label."""

    def class_weights(self, class_counts: Mapping[int, int]) -> dict[int, float]: ...

    def estimator(self, class_counts: Mapping[int, int]) -> Estimator: ...


def _balanced_class_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    return {
        label: sum(class_counts.values()) / (2 * max(count, 1))
        for label, count in class_counts.items()
    }


@dataclass(frozen=True)
class Logistic:
    """Logistic regression that minimises the summed, class-balanced log loss plus half the squared L2 norm."""

    max_iterations: int = 1_000

    def class_weights(self, class_counts: Mapping[int, int]) -> dict[int, float]:
        return _balanced_class_weights(class_counts)

    def estimator(self, class_counts: Mapping[int, int]) -> Estimator:
        # MLlib divides the loss by the total weight, which equals the row count.
        reg_param = 1 / sum(class_counts.values())
        return LogisticRegression(
            maxIter=self.max_iterations,
            regParam=reg_param,
            standardization=False,
            **_COLUMNS,
        )


@dataclass(frozen=True)
class Forest:
    """A class-balanced random forest. MLlib supports a maximum depth of 30."""

    n_trees: int = 300
    max_depth: int = 30
    min_rows_per_leaf: int = 5

    def class_weights(self, class_counts: Mapping[int, int]) -> dict[int, float]:
        return _balanced_class_weights(class_counts)

    def estimator(self, class_counts: Mapping[int, int]) -> Estimator:
        return RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_rows_per_leaf,
            # Avoid traversing every tree from the root for every row at each level.
            cacheNodeIds=True,
            seed=SEED,
            **_COLUMNS,
        )


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with log loss. Fraud rows are weighted by the ratio of non-fraud to fraud rows."""

    n_trees: int = 400
    max_depth: int = 5
    learning_rate: float = 0.05
    row_share: float = 0.9
    feature_share: float = 0.9
    min_rows_per_leaf: int = 1

    def class_weights(self, class_counts: Mapping[int, int]) -> dict[int, float]:
        return {0: 1.0, 1: max(class_counts[0], 1) / max(class_counts[1], 1)}

    def estimator(self, class_counts: Mapping[int, int]) -> Estimator:
        return GBTClassifier(
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInstancesPerNode=self.min_rows_per_leaf,
            seed=SEED,
            **_COLUMNS,
        )


ALGORITHMS: dict[str, Algorithm] = {
    "logistic_regression": Logistic(),
    "random_forest": Forest(),
    "boosted_trees": Boosting(),
}

# Each tree level is a pass over the data. This ensemble needs 48 passes, compared with 2,000 for the default.
COMPACT_BOOSTING = Boosting(n_trees=12, max_depth=4, learning_rate=0.3)


@dataclass(frozen=True)
class FitConfig:
    """Training data preparation settings shared by all classifiers.

    A model is fitted on a stratified random sample of at most ``max_rows`` labelled rows. This bounds the cost of
    boosting's many passes and the number of categories stored in the model. None disables sampling.
    Account pairs are nearly unique per row, so they are hashed into ``pair_indicators`` buckets. All other
    categorical features are one-hot encoded directly.

    MLlib fits trees on a dense matrix of rows by numeric and one-hot features. If that matrix would exceed
    ``max_dense_cells``, trees are fitted on packed rows instead, with the same data and hyperparameters but different
    random samples. Logistic regression is then also fitted on packed rows, with the same loss function.
    """

    max_rows: int | None = 5_000_000
    pair_indicators: int = 32
    max_dense_cells: int = 10_000_000


@dataclass(frozen=True)
class FraudModel:
    """A fitted pipeline that scores batch and streaming DataFrames on the executors, without a shuffle."""

    pipeline: PipelineModel

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``fraud_probability`` to a DataFrame that contains the feature columns."""
        # NaN only occurs when extreme inputs overflow the model's sum to both +inf and -inf. Treat it as certain fraud.
        probability = F.nanvl(vector_to_array(F.col("probability"))[1], F.lit(1.0))
        return self.pipeline.transform(rows).select(
            *rows.columns, probability.alias(PROBABILITY)
        )

    def decide(self, rows: DataFrame, threshold: float) -> DataFrame:
        """Add ``predicted_fraud``, based on the unrounded probability, and ``fraud_probability`` to four decimals."""
        proba = F.col(PROBABILITY)
        return self.score(rows).withColumns(
            {"predicted_fraud": proba >= threshold, PROBABILITY: F.round(proba, 4)}
        )


class TrainingSet:
    """Training data that is prepared once and reused across classifiers.

    ``rows`` should be materialized and unique on ``row_id``. ``class_counts`` is its row count per label.
    """

    def __init__(
        self,
        rows: DataFrame,
        row_id: str,
        class_counts: Mapping[int, int],
        features: FeatureSet,
        fitting: FitConfig = FitConfig(),
    ) -> None:
        n_rows = sum(class_counts.values())
        if n_rows == 0:
            raise ValueError("there are no valid labelled rows to train on")
        if fitting.max_rows is not None and n_rows > fitting.max_rows:
            n_fraud = math.ceil(class_counts[1] * fitting.max_rows / n_rows)
            class_counts = {0: fitting.max_rows - n_fraud, 1: n_fraud}
            n_rows = fitting.max_rows
            # Reusing the train/test split seed would bias the sample towards rows near the holdout cutoff.
            rows = materialize(
                rows.where(
                    StratifiedSampler(
                        rows, row_id=row_id, label="label", seed=SEED + 1
                    ).draw(class_counts)
                )
            )
        self._rows = rows
        self._row_id = row_id
        self._sizes = class_counts
        self._n_rows = n_rows
        self._fitting = fitting
        self._scales, self._commonest = run_concurrently(
            rows.sparkSession,
            lambda: dict(zip(features.numeric, fit_scales(rows, features.numeric))),
            lambda: _rank_categories_by_frequency(rows, features.categorical),
        )
        self._use(features)

    def only(self, features: FeatureSet) -> TrainingSet:
        """Return a copy restricted to a subset of the features, reusing their fitted statistics."""
        subset = copy.copy(self)
        subset._use(features)
        return subset

    def _use(self, features: FeatureSet) -> None:
        scales = [self._scales[name] for name in features.numeric]
        ranked_categories = {
            name: self._commonest[name]
            for name in features.categorical
            if name in self._commonest
        }
        self._preprocessing = _preprocessing(
            scales, ranked_categories, self._fitting.pair_indicators
        )
        tokens = [token for token in self._preprocessing.stages[1].vocabulary if token]
        self._indicators = [
            list(group)
            for _, group in groupby(tokens, lambda token: token.partition("=")[0])
        ]
        self._n_numbers, self._n_features = len(features.numeric), len(
            features.numeric
        ) + len(tokens)
        self._is_large = self._n_rows * self._n_features > self._fitting.max_dense_cells
        self._stored_vectors: DataFrame | None = None
        self._lock = threading.Lock()

    def fit(self, algorithm: Algorithm) -> FraudModel:
        weights = algorithm.class_weights(self._sizes)
        estimator = algorithm.estimator(self._sizes)
        if self._is_large and (fit_packed := _PACKED_FITS.get(type(estimator))):
            classifier = fit_packed(
                self._rows.sparkSession,
                estimator,
                self._packed(weights, estimator.getMaxBins()),
            )
        elif (
            self._is_large and isinstance(algorithm, Logistic) and self._suits_newton()
        ):
            classifier = self._fit_by_newton(estimator, weights)
        else:
            weight = F.when(F.col("label") == 1, weights[1]).otherwise(weights[0])
            classifier = estimator.fit(self._vectors().withColumn("_weight", weight))
        return FraudModel(PipelineModel([*self._preprocessing.stages, classifier]))

    def _suits_newton(self) -> bool:
        """Return whether Newton's method applies. With a single class, the loss has no minimum."""
        return self._n_features <= MAX_FEATURES and min(self._sizes.values()) > 0

    def _fit_by_newton(
        self, estimator: LogisticRegression, weights: Mapping[int, float]
    ) -> Model:
        return fit_logistic(
            self._rows.sparkSession,
            estimator,
            pack_unbinned(
                self._filled(), self._n_rows, self._n_numbers, self._indicators
            ),
            n_numbers=self._n_numbers,
            n_categories=list(map(len, self._indicators)),
            weights=np.array([weights[0], weights[1]]),
            total_weight=sum(
                weights[label] * count for label, count in self._sizes.items()
            ),
        )

    def _vectors(self) -> DataFrame:
        # MLlib samples by row position, so partitioning and sort order must depend on the data, not the cluster.
        n_partitions = math.ceil(math.sqrt(self._n_rows / _SINGLE_TASK_ROWS))
        with self._lock:
            if self._stored_vectors is None:
                sorted_df = self._rows.repartition(
                    n_partitions, self._row_id
                ).sortWithinPartitions(self._row_id)
                label = F.col("label").alias("label", metadata=_TWO_CLASSES)
                self._stored_vectors = materialize(
                    self._preprocessing.transform(sorted_df).select("_features", label)
                )
            return self._stored_vectors

    def _packed(self, weights: Mapping[int, float], max_bins: int) -> PackedRows:
        return pack_rows(
            self._filled(), self._n_rows, self._indicators, weights, max_bins
        )

    def _filled(self) -> DataFrame:
        row_hash = F.xxhash64(F.lit(SEED + 2), self._row_id)
        imputed_df = (
            self._preprocessing.stages[0]
            .transform(self._rows)
            .select("label", row_hash, "_scaled", "_tokens")
        )
        return imputed_df.toDF("label", "lot", "numbers", "tokens")


def _preprocessing(
    scales: Sequence[FeatureScale],
    ranked_categories: Mapping[str, Sequence[str]],
    n_pair_buckets: int,
) -> PipelineModel:
    """Build a pipeline that imputes nulls (median or mode), standardises numerics and one-hot encodes categoricals."""
    token_exprs, vocabulary = [], []
    for feature, categories in ranked_categories.items():
        value = f"coalesce(`{feature}`, {_to_sql_literal(categories[0])})"
        if feature == _ACCOUNT_PAIR:
            value, categories = (
                f"CAST(pmod(xxhash64({value}), {n_pair_buckets}) AS STRING)",
                range(n_pair_buckets),
            )
        token_exprs.append(f"concat('{feature}=', {value})")
        vocabulary += [f"{feature}={category}" for category in categories]

    # Clamp values that overflow during standardisation to the finite range. Use a single array transform, because
    # one expression per feature makes the generated scoring method too large for the JIT compiler.
    scaled_cols = [f"_scaled_{scale.feature}" for scale in scales]
    statement = f"""
        SELECT *, {", ".join(f"_scaled[{index}] AS `{name}`" for index, name in enumerate(scaled_cols))}
        FROM (
            SELECT *, CAST(array({", ".join(token_exprs)}) AS ARRAY<STRING>) AS _tokens,
                transform(
                    array({", ".join(scale.sql() for scale in scales)}),
                    z -> greatest(least(z, {sys.float_info.max}D), -{sys.float_info.max}D)) AS _scaled
            FROM __THIS__)"""
    stages = [
        SQLTransformer(statement=statement),
        # Out-of-vocabulary tokens are ignored. The vocabulary itself must not be empty.
        CountVectorizerModel.from_vocabulary(
            vocabulary or [""], inputCol="_tokens", outputCol="_indicators"
        ),
        VectorAssembler(inputCols=[*scaled_cols, "_indicators"], outputCol="_features"),
    ]
    return PipelineModel(stages)


def _to_sql_literal(text: str) -> str:
    """Return ``text`` as a SQL literal, hex-encoded to prevent SQL injection from data values."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def _rank_categories_by_frequency(
    rows: DataFrame, features: Sequence[str]
) -> dict[str, list[str]]:
    """Return each feature's categories by descending frequency. For account pairs, only the mode is needed."""
    counts_df = value_counts(rows, features).where(F.isnotnull("value"))
    is_pair = F.col("column_name") == _ACCOUNT_PAIR
    categories_df = counts_df.groupBy(
        "column_name", F.when(~is_pair, F.col("value"))
    ).agg(F.min(F.struct(-F.col("n_rows"), "value")).alias("standing"))
    categories: dict[str, list[str]] = {}
    for row in sorted(
        categories_df.collect(),
        key=lambda row: (features.index(row.column_name), row.standing),
    ):
        categories.setdefault(row.column_name, []).append(row.standing.value)
    return categories
