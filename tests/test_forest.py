"""Tests for random forest training on packed rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from paysieve.plans import modelling, preparation_sql
from paysieve.training import blocks, forest
from paysieve.training.models import Forest
from paysieve.training.registry import load_model, save_model
from tests.support import collect_as_dict, run_sql
from tests.tree_support import PACKED_FIT_CONFIG, fitted, make_labelled_rows, scores


def test_forest_avoids_dense_fit_for_high_cardinality_features(
    spark, monkeypatch, output
):
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("fitted on a dense table")
    )
    df = make_labelled_rows(spark, 6_000, n_versions=3_000)
    model = fitted(df, Forest(n_trees=110, max_depth=2))
    save_model(model, output, "forest", card={})
    assert model.pipeline.stages[-1].treeWeights == [1.0] * 110
    assert scores(load_model(output, "forest"), df) == scores(model, df)


def test_packed_forest_matches_dense_forest_within_tolerance(spark):
    df = make_labelled_rows(spark, 5_000, n_versions=10)
    algorithm = Forest(n_trees=200, max_depth=5)
    dense_scores = scores(fitted(df, algorithm), df)
    packed_scores = scores(fitted(df, algorithm, PACKED_FIT_CONFIG), df)
    assert (
        np.mean(
            [
                abs(packed_scores[row_no] - score)
                for row_no, score in dense_scores.items()
            ]
        )
        < 0.02
    )


def test_packed_forest_handles_edge_case_rows(spark, hostile_dir):
    scored_df = modelling.train_random_forest(
        spark, hostile_dir, algorithm=Forest(n_trees=3), fitting=PACKED_FIT_CONFIG
    )
    probabilities = collect_as_dict(scored_df, "row_no", "fraud_probability")
    assert (
        len(probabilities)
        == run_sql(hostile_dir, preparation_sql.TRAINING_CLEAN).num_rows
    )
    assert all(0 <= score <= 1 for score in probabilities.values())
