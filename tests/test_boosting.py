"""Tests for gradient boosting on packed rows."""

from __future__ import annotations

import pickle

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from paysieve.sources.tables import read_table
from paysieve.training import blocks, boosting
from paysieve.training.models import Boosting, FitConfig, TrainingSet
from paysieve.training.registry import load_model, save_model
from paysieve.training.runs import train_for_scoring
from tests.support import NOON, collect_sorted_tuples
from tests.tree_support import PACKED_FIT_CONFIG, fitted, make_labelled_rows, scores


def test_high_cardinality_boosting_avoids_dense_training(spark, monkeypatch, output):
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("fitted on a dense table")
    )
    train_df = make_labelled_rows(spark, 6_000, n_versions=3_000)
    model = fitted(train_df, Boosting(n_trees=3))
    save_model(model, output, "boosted", card={})
    assert scores(load_model(output, "boosted"), train_df) == scores(model, train_df)
    roots_df = spark.read.parquet(
        f"{output.path}/boosted/pipeline/stages/*GBT*/data"
    ).where("nodeData.id = 0")
    sample_sizes = {root.nodeData.rawCount for root in roots_df.collect()}
    assert list(sample_sizes) == pytest.approx([5_400] * 3, abs=100)


@pytest.mark.parametrize("n_trees, max_depth", [(6, 4), (42, 1)])
def test_packed_and_dense_scores_match_without_subsampling(spark, n_trees, max_depth):
    train_df = make_labelled_rows(spark, 4_000, n_versions=300)
    algorithm = Boosting(
        n_trees, max_depth, row_share=1.0, feature_share=1.0, min_rows_per_leaf=20
    )
    assert scores(
        fitted(train_df, algorithm, PACKED_FIT_CONFIG), train_df
    ) == pytest.approx(scores(fitted(train_df, algorithm), train_df))


def test_packed_boosting_is_independent_of_block_size(spark, monkeypatch):
    train_df = make_labelled_rows(spark, 2_000, n_versions=20, n_amounts=1_000)
    algorithm = Boosting(n_trees=3, max_depth=3)
    single_block_scores = scores(
        fitted(train_df, algorithm, PACKED_FIT_CONFIG), train_df
    )
    monkeypatch.setattr(blocks, "_MIN_BLOCK_ROWS", 700)
    assert (
        scores(fitted(train_df, algorithm, PACKED_FIT_CONFIG), train_df)
        == single_block_scores
    )


def test_packed_boosting_fits_single_class_data(spark):
    train_df = make_labelled_rows(spark, 100, n_versions=10).where("label = 0")
    [score] = set(
        scores(
            fitted(train_df, Boosting(n_trees=2), PACKED_FIT_CONFIG), train_df
        ).values()
    )
    assert 0 < score < 0.5


def test_sharing_passes_for_common_tree_prefixes_reduces_jobs_without_changing_scores(
    spark, monkeypatch
):
    train_df = make_labelled_rows(spark, 2_000, n_versions=20)
    algorithm = Boosting(n_trees=10, max_depth=3)

    def fit_and_count_jobs(job_group: str) -> tuple[dict[int, float], int]:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            model = fitted(train_df, algorithm, PACKED_FIT_CONFIG)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return scores(model, train_df), len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)
        )

    actual, n_jobs = fit_and_count_jobs("with shared passes")
    monkeypatch.setattr(boosting, "_ROUNDS_REMEMBERED", 0)
    expected, n_jobs_by_level = fit_and_count_jobs("level by level")
    assert actual == expected
    assert n_jobs <= n_jobs_by_level - 5


def test_scoring_model_trains_on_all_rows_despite_default_row_limit(
    spark, monkeypatch, tables, output
):
    monkeypatch.setattr(TrainingSet.__init__, "__defaults__", (FitConfig(max_rows=50),))
    # These payments are synthetic.
    payment_fields = {
        "sender_id": "a",
        "recipient_id": "b",
        "amount": "20",
        "tx_ts": NOON.isoformat(),
    }
    tables.add(
        "training_rows",
        [
            {"row_no": n, "tx_id": f"p{n}", "label": str(n % 2), **payment_fields}
            for n in range(200)
        ],
    )
    train_for_scoring(
        read_table(spark, tables.path, "training_rows"),
        output,
        Boosting(n_trees=1, row_share=1.0),
    )
    nodes_df = spark.read.parquet(
        f"{output.path}/v0001/scoring/pipeline/stages/*GBT*/data"
    )
    assert collect_sorted_tuples(
        nodes_df.where("nodeData.id = 0"), "nodeData.rawCount"
    ) == [(200,)]


def test_task_result_omits_categories_absent_from_block():
    row_ids = np.arange(100, dtype=np.uint32)
    block = blocks.Block([row_ids % 5], (row_ids % 2).astype(np.uint8), row_ids)
    bins = blocks.Bins([], [[f"v{i}" for i in range(50_000)]])
    root = ((boosting.LEAF,), (0,))
    task_result = boosting._RoundState(0, bins, row_share=1.0, newer=()).answer(
        [root], (block, np.zeros(len(row_ids)))
    )
    assert len(pickle.dumps(task_result)) < 1_000
