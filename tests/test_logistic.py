"""Tests for logistic regression training on packed rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from paysieve.training import models
from paysieve.training.models import Logistic
from paysieve.training.registry import load_model, save_model
from tests.tree_support import PACKED_FIT_CONFIG, fitted, make_labelled_rows, scores


def test_converges_within_12_iterations_despite_rare_categories(spark, output):
    df = make_labelled_rows(spark, 5_000, n_versions=600)
    model = fitted(df, Logistic(max_iterations=12), PACKED_FIT_CONFIG)
    scored_df = model.pipeline.transform(df).select(
        "label", *map(vector_to_array, ["_features", "probability"])
    )
    labels, features, probabilities = map(np.array, zip(*scored_df.collect()))
    weighted_errors = (
        (probabilities[:, 1] - labels) * len(labels) / (2 * np.bincount(labels)[labels])
    )
    gradient = [
        weighted_errors.sum(),
        *(
            features.T @ weighted_errors
            + model.pipeline.stages[-1].coefficients.toArray()
        ),
    ]
    assert np.abs(gradient).max() < 1e-6

    save_model(model, output, "logistic", card={})
    assert scores(load_model(output, "logistic"), df) == scores(model, df)


@pytest.mark.parametrize(
    "kept, max_features",
    [("label = 0", 100), ("true", 5)],
    ids=["one label", "many features"],
)
def test_falls_back_when_newtons_method_is_unsuitable(
    spark, monkeypatch, kept, max_features
):
    monkeypatch.setattr(models, "MAX_FEATURES", max_features)
    monkeypatch.setattr(
        models,
        "fit_logistic",
        lambda *_, **__: pytest.fail("fitted by Newton's method"),
    )
    df = make_labelled_rows(spark, 100, n_versions=10).where(kept)
    assert all(
        0 <= score <= 1
        for score in scores(
            fitted(df, Logistic(max_iterations=3), PACKED_FIT_CONFIG), df
        ).values()
    )
