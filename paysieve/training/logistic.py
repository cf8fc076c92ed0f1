"""Logistic regression on packed rows, using Newton's method.

In each pass, every task computes the loss, gradient and Hessian of its block. With rare categories, gradient
descent takes hundreds of passes; Newton's method converges to the same minimum in about ten.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from paysieve.storage import get_shared_folder
from paysieve.training.blocks import Block
from paysieve.training.saved import get_explicit_params, saved_metadata

# The Hessian has an entry for every pair of features, which takes 32 MB at this limit.
MAX_FEATURES = 2_000

# Stop after a step whose predicted relative decrease in loss is below this value.
_TOLERANCE = 1e-10

# The loss, its gradient, and the upper triangle of its Hessian.
_LossTerms = tuple[float, np.ndarray, np.ndarray]


def fit_logistic(
    spark: SparkSession,
    estimator: LogisticRegression,
    blocks: RDD,
    n_numbers: int,
    n_categories: Sequence[int],
    weights: np.ndarray,
    total_weight: float,
) -> LogisticRegressionModel:
    """Fit the model configured by ``estimator`` on unbinned ``blocks``. The data must contain both labels."""
    # The intercept comes first and is not regularised.
    penalties = np.append(
        0,
        np.full(n_numbers + sum(n_categories), estimator.getRegParam() * total_weight),
    )
    coefficients = np.zeros(len(penalties))
    step = np.zeros(len(penalties))
    best_loss = math.inf
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(estimator.getMaxIter() + 1):
            candidate = coefficients - step
            loss, gradient, hessian = blocks.map(
                partial(_compute_loss_terms, n_categories, weights, candidate)
            ).treeReduce(_add_loss_terms)
            loss += penalties @ candidate**2 / 2
            if loss > best_loss:
                step /= 2
                continue
            coefficients, best_loss, gradient = (
                candidate,
                loss,
                gradient + penalties * candidate,
            )
            step = np.linalg.solve(
                hessian + np.triu(hessian, 1).T + np.diag(penalties), gradient
            )
            if gradient @ step < _TOLERANCE * loss:
                coefficients = coefficients - step
                break
    finally:
        blocks.unpersist()
    return _to_mllib_model(spark, estimator, coefficients)


def _compute_loss_terms(
    n_categories: Sequence[int],
    weights: np.ndarray,
    coefficients: np.ndarray,
    block: Block,
) -> _LossTerms:
    n_dense = len(coefficients) - sum(n_categories)
    dense = np.array([np.ones(len(block.labels)), *block.codes[: n_dense - 1]])
    # (coefficient slice, codes, number of codes) per categorical feature. Code 0 is one-hot encoded as all zeros.
    categoricals = [
        (slice(end - size, end), codes.astype(np.intp), size + 1)
        for size, end, codes in zip(
            n_categories, n_dense + np.cumsum(n_categories), block.codes[n_dense - 1 :]
        )
    ]
    margins = coefficients[:n_dense] @ dense
    for span, codes, _ in categoricals:
        margins += np.append(0, coefficients[span]).take(codes)
    row_weights = weights.take(block.labels)
    softplus = np.logaddexp(0, margins)
    residuals = row_weights * (np.exp(margins - softplus) - block.labels)
    hessian_weights = row_weights * np.exp(margins - 2 * softplus)
    weighted_dense = dense * hessian_weights

    gradient = np.empty(len(coefficients))
    hessian = np.zeros((len(coefficients), len(coefficients)))
    gradient[:n_dense], hessian[:n_dense, :n_dense] = dense @ residuals, np.triu(
        weighted_dense @ dense.T
    )
    for span, codes, width in categoricals:
        gradient[span] = np.bincount(codes, residuals, width)[1:]
        hessian[:n_dense, span] = [
            np.bincount(codes, values, width)[1:] for values in weighted_dense
        ]
    for (span, codes, width), (
        other_span,
        other_codes,
        other_width,
    ) in combinations_with_replacement(categoricals, 2):
        crosstab = np.bincount(
            codes * other_width + other_codes, hessian_weights, width * other_width
        )
        hessian[span, other_span] = crosstab.reshape(width, other_width)[1:, 1:]
    return row_weights @ (softplus - block.labels * margins), gradient, hessian


def _add_loss_terms(some: _LossTerms, others: _LossTerms) -> _LossTerms:
    return tuple(left + right for left, right in zip(some, others))


def _to_mllib_model(
    spark: SparkSession, estimator: LogisticRegression, coefficients: np.ndarray
) -> LogisticRegressionModel:
    n_features = len(coefficients) - 1
    model_row = DenseVector(coefficients[:1]), DenseMatrix(
        1, n_features, coefficients[1:], isTransposed=True
    )
    shape_cols = {
        "numClasses": F.lit(2),
        "numFeatures": F.lit(n_features),
        "isMultinomial": F.lit(False),
    }
    model_df = spark.createDataFrame(
        [model_row], ["interceptVector", "coefficientMatrix"]
    ).withColumns(shape_cols)
    metadata = saved_metadata(
        spark,
        "classification.LogisticRegressionModel",
        estimator.uid,
        get_explicit_params(estimator),
    )
    with get_shared_folder(spark).scratch() as temp_dir:
        (temp_dir / "metadata").write_bytes("part-00000", metadata.encode())
        (temp_dir / "data").write_table(model_df)
        return LogisticRegressionModel.load(temp_dir.path)
