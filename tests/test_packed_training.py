"""End-to-end tests for training jobs that fit tree ensembles on packed rows."""

from __future__ import annotations

import pickle

import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from paysieve.plans import modelling
from paysieve.training import blocks
from paysieve.training.models import (
    ALGORITHMS,
    COMPACT_BOOSTING,
    Forest,
    Logistic,
    TrainingSet,
)
from tests.support import get_physical_plan, records
from tests.tree_support import (
    MIXED_TYPE_FEATURES,
    PACKED_FIT_CONFIG,
    make_labelled_rows,
)


@pytest.fixture(autouse=True)
def without_dense_fits(monkeypatch):
    for estimator in (GBTClassifier, RandomForestClassifier):
        monkeypatch.setattr(
            estimator, "fit", lambda *_: pytest.fail("fitted on a dense table")
        )


def test_training_run_fits_both_packed_ensembles_and_logistic_model(spark, sample_dir):
    algorithms = dict(
        zip(
            ALGORITHMS,
            [Logistic(max_iterations=30), Forest(n_trees=20), COMPACT_BOOSTING],
        )
    )
    leaderboard = records(
        modelling.model_training_run(
            spark, sample_dir, algorithms=algorithms, fitting=PACKED_FIT_CONFIG
        )
    )
    assert sorted(row["model_name"] for row in leaderboard) == sorted(ALGORITHMS)
    assert all(row["roc_auc"] > 0.9 and row["f1"] > 0.6 for row in leaderboard)


def test_retraining_packs_both_feature_sets(spark, sample_dir):
    leaderboard = records(
        modelling.retrain_from_archive(spark, sample_dir, fitting=PACKED_FIT_CONFIG)
    )
    assert {row["feature_set"]: row["n_features"] for row in leaderboard} == {
        "base": 22,
        "with_windows": 24,
    }
    assert all(row["roc_auc"] > 0.9 for row in leaderboard)


@pytest.mark.parametrize("n_rows, n_versions", [(3_000, 10), (30_000, 3_000)])
def test_block_size_is_bounded_regardless_of_row_count_and_cardinality(
    spark, monkeypatch, n_rows, n_versions
):
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 2_000)
    df = make_labelled_rows(spark, n_rows, n_versions)
    training_set = TrainingSet(
        df, "row_no", dict(df.groupBy("label").count().collect()), MIXED_TYPE_FEATURES
    )
    blocks_rdd = training_set._packed({0: 1.0, 1: 1.0}, max_bins=32).blocks
    row_counts, byte_sizes = zip(
        *blocks_rdd.map(
            lambda block: (len(block.labels), len(pickle.dumps(block)))
        ).collect()
    )
    assert (sum(row_counts), len(row_counts)) == (n_rows, blocks_rdd.getNumPartitions())
    assert max(byte_sizes) < 2_000 * 12


def test_rows_are_packed_before_shuffle(spark, monkeypatch):
    materialize_calls = []
    monkeypatch.setattr(
        blocks,
        "materialize",
        lambda chunks_df: materialize_calls.append(
            (get_physical_plan(chunks_df), chunks_df)
        )
        or chunks_df,
    )
    df = make_labelled_rows(spark, 6_000, n_versions=10)
    TrainingSet(
        df, "row_no", dict(df.groupBy("label").count().collect()), MIXED_TYPE_FEATURES
    )._packed({0: 1.0, 1: 1.0}, 32)
    [(plan, chunks_df)] = materialize_calls
    after_shuffle, before_shuffle = plan.split("Exchange ")
    assert "MapInArrow" in before_shuffle and "MapInArrow" not in after_shuffle
    assert sum(len(chunk.records) for chunk in chunks_df.collect()) == 6_000 * 9
