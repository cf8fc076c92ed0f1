"""Tests for sampling, splitting and training, with models evaluated on holdout data.

Tree ensembles use fewer trees than their defaults, which take minutes to fit.
"""

from __future__ import annotations

import csv
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve.plans import (
    evaluation,
    modelling,
    preparation,
    preparation_sql,
    shared_sql,
)
from paysieve.schemas import DATASET
from paysieve.sources.tables import read_table
from paysieve.storage import VersionedStore
from paysieve.training import models, scaling
from paysieve.training.features import FEATURES, FeatureSet, online_features
from paysieve.training.models import (
    ALGORITHMS,
    COMPACT_BOOSTING,
    Boosting,
    FitConfig,
    Forest,
    Logistic,
    TrainingSet,
)
from paysieve.training.registry import load_current_selection, load_model, save_model
from paysieve.training.runs import compare_models
from tests.support import (
    create_df,
    collect_as_dict,
    payment,
    records,
    roc_auc,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def clean_labels(sample_dir) -> dict[int, int]:
    return {
        row["row_no"]: row["label"]
        for row in records(run_sql(sample_dir, preparation_sql.TRAINING_CLEAN))
    }


@pytest.mark.parametrize(
    "n_fraud, n_normal, max_rows, drawn",
    [(50, 900, 100, 10), (3, 900, 100, 3), (50, 26, 100, 2), (0, 20, 100, 0)],
)
def test_quota_sample_is_largest_possible_with_ten_percent_fraud(
    spark, tables, n_fraud, n_normal, max_rows, drawn
):
    labels = [True] * n_fraud + [False] * n_normal + [None] * 5
    tables.add(
        "payments",
        [
            payment(f"p{i}", None, "b", i, is_fraud=label)
            for i, label in enumerate(labels)
        ]
        * 2,
    )
    sample = collect_as_dict(
        preparation.class_quota_sample(spark, tables.path, max_rows), "tx_id", "label"
    )
    assert Counter(sample.values()) == Counter({1: drawn, 0: 9 * drawn})
    assert all(labels[int(tx_id[1:])] == label for tx_id, label in sample.items())


def test_quota_sample_is_not_biased_by_sender_or_time(spark, tables):
    rows = [
        payment(f"p{i}", "hub" if i < 7_000 else "s", "b", i, is_fraud=i % 10 == 0)
        for i in range(21_000)
    ]
    tables.add("payments", rows)
    sender_counts = Counter(
        collect_sorted_tuples(
            preparation.class_quota_sample(spark, tables.path, max_rows=4_000),
            "sender_id",
        )
    )
    assert sender_counts["hub",] / 4_000 == pytest.approx(1 / 3, abs=0.03)


def test_online_features_returns_full_schema_when_source_columns_are_missing(spark):
    features_df = online_features(create_df(spark, "amount double", [(-1.0,)]), keep=[])
    assert tuple(features_df.dtypes) == FEATURES.kinds
    assert (len(FEATURES.numeric), len(FEATURES.categorical)) == (17, 5)
    non_null_features = {
        name: value
        for name, value in records(features_df)[0].items()
        if value is not None
    }
    assert non_null_features == {"amount": -1.0, "event_delay_sec": 0.0}


def test_saved_scales_standardise_new_data(spark, output):
    schema = "varied double, constant double, empty double"
    train_df = create_df(
        spark,
        schema,
        [(1.0, 0.1, None), (5.0, 0.1, None), (None, None, None), (None, 0.1, None)],
    )
    scaling.save_scales(scaling.fit_scales(train_df, train_df.columns), output)
    new_df = create_df(spark, schema, [(None, 7.0, 7.0), (3 + 2**0.5, None, None)])
    scaled_rows = collect_sorted_tuples(
        scaling.standardise(new_df, scaling.load_scales(output), keep=[])
    )
    assert scaled_rows == [(0.0, 0.0, 0.0), pytest.approx((1.0, 0.0, 0.0))]


def test_training_run_from_csv_selects_best_model(
    spark, sample_dir, tmp_path, output, clean_labels
):
    raw_rows = records(run_sql(sample_dir, "FROM training_rows ORDER BY row_no"))
    with open(tmp_path / "training.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows(
            [
                DATASET.wire_struct.names,
                *([row[name] for name in DATASET.names] for row in raw_rows),
            ]
        )
    algorithms = dict(
        zip(
            ALGORITHMS,
            [Logistic(max_iterations=30), Forest(n_trees=20), COMPACT_BOOSTING],
        )
    )
    leaderboard = records(
        modelling.model_training_run(spark, None, output.path, file.name, algorithms)
    )

    assert sorted(row["model_name"] for row in leaderboard) == sorted(ALGORITHMS)
    assert all(row["roc_auc"] > 0.9 and row["f1"] > 0.6 for row in leaderboard)
    assert {row["train_rows"] + row["test_rows"] for row in leaderboard} == {
        len(clean_labels)
    }
    [best] = (row for row in leaderboard if row["is_best"])
    assert best["roc_auc"] == max(row["roc_auc"] for row in leaderboard)
    assert load_current_selection(output).model_name == best["model_name"]

    version = VersionedStore(output).latest()
    assert version.read_json("dataset")["raw_rows"] == len(raw_rows)
    assert (
        sum(cell["n_rows"] for cell in version.read_json("confusion_matrix"))
        == best["test_rows"]
    )
    assert (
        len(version.read_json("class_report")),
        len(version.read_json("best_thresholds")),
    ) == (5, 10)


def test_boosted_trees_fit_on_capped_sample_and_score_all_rows(
    spark, sample_dir, output, clean_labels
):
    scored_df = modelling.train_boosted_trees(
        spark, sample_dir, output.path, Boosting(n_trees=6), FitConfig(max_rows=900)
    )
    assert collect_as_dict(scored_df, "row_no", "label") == clean_labels
    assert (
        roc_auc(
            collect_sorted_tuples(
                scored_df.where("split = 'test'"), "label", "fraud_probability"
            )
        )
        > 0.85
    )
    version = VersionedStore(output).latest()
    assert version.read_json("dataset")["fitting"]["max_rows"] == 900
    nodes_df = spark.read.parquet(
        f"{version.path}/boosted_trees/pipeline/stages/*GBT*/data"
    )
    assert 750 < nodes_df.agg(F.max("nodeData.rawCount")).first()[0] <= 900


def test_ensembles_use_expected_hyperparameters():
    def get_params(algorithm, *names: str) -> list:
        return list(map(algorithm.estimator({0: 9, 1: 1}).getOrDefault, names))

    gbt_params = (
        "maxIter",
        "maxDepth",
        "stepSize",
        "subsamplingRate",
        "featureSubsetStrategy",
        "minInstancesPerNode",
    )
    assert get_params(ALGORITHMS["boosted_trees"], *gbt_params) == [
        400,
        5,
        0.05,
        0.9,
        "0.9",
        1,
    ]
    assert get_params(
        ALGORITHMS["random_forest"], "numTrees", "minInstancesPerNode", "maxDepth"
    ) == [300, 5, 30]
    assert Boosting().class_weights({0: 9, 1: 1}) == {0: 1, 1: 9}


def test_one_hot_encoding_handles_high_cardinality_and_unseen_categories(spark, output):
    schema = "row_no int, label int, amount double, app_version string"
    feature_names = ("amount", "app_version")
    train_df = create_df(
        spark, schema, [(i, i % 2, i % 2 * 2.0, f"v{i}") for i in range(2_000)]
    )
    feature_set = FeatureSet(
        tuple(feature for feature in FEATURES.kinds if feature[0] in feature_names)
    )
    model = TrainingSet(train_df, "row_no", {0: 1_000, 1: 1_000}, feature_set).fit(
        Logistic(max_iterations=2)
    )
    save_model(model, output, "wide", card={})
    unseen_df = create_df(spark, schema, [(-1, 0, 1e9 + 1, "never seen")])
    original_vectors, reloaded_vectors = (
        dict(
            fraud_model.pipeline.transform(train_df.union(unseen_df))
            .select("row_no", "_features")
            .collect()
        )
        for fraud_model in (model, load_model(output, "wide"))
    )
    assert original_vectors == reloaded_vectors
    assert list(original_vectors.pop(-1).values) == pytest.approx([1e9])
    assert sorted(list(vector.indices) for vector in original_vectors.values()) == [
        [0, index] for index in range(1, 2_001)
    ]


def test_training_csv_requires_label_column(spark, tmp_path):
    (tmp_path / "unlabelled.csv").write_text("tx_id,amount\np,1\n")
    with pytest.raises(ValueError, match="no 'label' column"):
        modelling.model_training_run(
            spark, None, csv_path=str(tmp_path / "unlabelled.csv")
        )


def test_training_handles_edge_case_rows(split_session, hostile_dir):
    scored_df = modelling.train_random_forest(
        split_session, hostile_dir, algorithm=Forest(n_trees=3)
    )
    scores = collect_as_dict(scored_df, "row_no", "fraud_probability")
    assert len(scores) == run_sql(hostile_dir, preparation_sql.TRAINING_CLEAN).num_rows
    assert all(0 <= score <= 1 for score in scores.values())


def test_retraining_adds_version_with_both_feature_sets(spark, sample_dir, output):
    with VersionedStore(output).next() as previous_version:
        previous_version.write_json("note", "an earlier version")
    leaderboard = records(
        modelling.retrain_from_archive(spark, sample_dir, output.path)
    )
    eligible_payments_sql = f"FROM {shared_sql.VALID_PAYMENTS} SEMI JOIN app_events USING (tx_id) WHERE is_fraud IS NOT NULL"
    timestamps = run_sql(sample_dir, eligible_payments_sql)["tx_ts"].to_pylist()

    assert {row["feature_set"]: row["n_features"] for row in leaderboard} == {
        "base": 22,
        "with_windows": 24,
    }
    assert all(
        row["roc_auc"] > 0.9 and row["train_rows"] + row["test_rows"] == len(timestamps)
        for row in leaderboard
    )
    assert VersionedStore(output).numbers() == [1, 2]
    model_card = (VersionedStore(output).latest() / "with_windows").read_json("card")
    assert model_card["features"][-2:] == ["tx_count_last_5min", "unique_recipients_1h"]
    assert model_card["dataset"]["last_ts"] == max(timestamps).isoformat(
        timespec="microseconds"
    )


def test_tuned_threshold_is_saved_for_scoring(spark, tables, output):
    scores = {"good": [0.9, 0.4, 0.3, 0.1], "poor": [0.2, 0.9, 0.8, 0.1]}
    rows = [
        (f"p{i}", name, int(i < 2), score)
        for name in scores
        for i, score in enumerate(scores[name])
    ]
    tables.add("holdout_scores", rows)
    decisions_df = evaluation.tuned_threshold_decisions(spark, tables.path, output.path)
    assert collect_sorted_tuples(
        decisions_df.where("predicted_tuned != predicted_default"), "tx_id"
    ) == [("p1",)]
    assert (
        load_current_selection(output).model_name,
        load_current_selection(output).threshold,
    ) == ("good", 0.4)
