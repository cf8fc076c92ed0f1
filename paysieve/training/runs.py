"""Training runs: fit, save, reload and evaluate models, then publish them as a new registry version."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.analytics import activity
from paysieve.analytics.payments import is_valid, build_labelled_dataset
from paysieve.concurrency import map_concurrently
from paysieve.storage import Folder, VersionedStore, materialize
from paysieve.training import metrics
from paysieve.training.features import (
    FEATURES,
    FeatureSet,
    build_offline_features,
    build_training_examples,
)
from paysieve.training.metrics import ALERT_THRESHOLD, EVALUATION_THRESHOLD
from paysieve.training.models import (
    COMPACT_BOOSTING,
    PROBABILITY,
    Algorithm,
    FitConfig,
    FraudModel,
    TrainingSet,
)
from paysieve.training.registry import ModelSelection, load_model, save_model
from paysieve.training.splits import Split

FEATURES_WITH_WINDOWS = FEATURES.plus(
    activity.PAYMENT_COUNT_COLUMN, activity.RECIPIENT_COUNT_COLUMN
)


@dataclass(frozen=True)
class Candidate:
    name: str
    algorithm: Algorithm
    features: FeatureSet = FEATURES

    def card(self, dataset: Mapping[str, Any]) -> dict[str, Any]:
        return {
            "algorithm": repr(self.algorithm),
            "features": self.features.names,
            "dataset": dict(dataset),
        }


@dataclass(frozen=True)
class ModelComparison:
    """A training run's models, reloaded from storage, and their test set leaderboard."""

    models: dict[str, FraudModel]
    leaderboard: DataFrame


def compare_models(
    split: Split,
    candidates: Sequence[Candidate],
    registry: Folder,
    dataset: Mapping[str, Any],
    fitting: FitConfig = FitConfig(),
) -> ModelComparison:
    """Fit the candidates concurrently on the training set, evaluate them on the test set, and publish them.

    The new version contains every model, ``metrics.json``, and the best model's confusion matrix,
    classification report and top ten thresholds. ``dataset`` is the dataset metadata for the model cards.
    """
    spark = registry.spark
    split_sizes = {
        "train_rows": sum(split.train_sizes.values()),
        "test_rows": sum(split.test_sizes.values()),
    }
    dataset = {
        **dataset,
        **split_sizes,
        "train_labels": split.train_sizes,
        "test_labels": split.test_sizes,
    }
    dataset["fitting"] = asdict(fitting)

    feature_sets = dict.fromkeys(candidate.features for candidate in candidates)
    all_features = FeatureSet(
        tuple(
            dict.fromkeys(spec for features in feature_sets for spec in features.kinds)
        )
    )
    full_training_set = TrainingSet(
        split.train, split.row_id, split.train_sizes, all_features, fitting
    )
    training_sets = {
        features: full_training_set.only(features) for features in feature_sets
    }
    with VersionedStore(registry).next() as version_dir:

        def fit_and_save(candidate: Candidate) -> tuple[str, FraudModel]:
            model = training_sets[candidate.features].fit(candidate.algorithm)
            save_model(model, version_dir, candidate.name, candidate.card(dataset))
            return candidate.name, load_model(version_dir, candidate.name)

        version_dir.report("dataset", dataset)
        models = dict(map_concurrently(spark, fit_and_save, candidates))
        leaderboard_df = _evaluate(models, split.test, version_dir)
    result_df = leaderboard_df.withColumns(
        {name: F.lit(n_rows).cast("bigint") for name, n_rows in split_sizes.items()}
    )
    return ModelComparison(models, result_df)


def _evaluate(
    models: Mapping[str, FraudModel], test_df: DataFrame, version_dir: Folder
) -> DataFrame:
    per_model_scores = (
        model.score(test_df).select(
            F.lit(name).alias("model_name"), "label", F.col(PROBABILITY).alias("score")
        )
        for name, model in models.items()
    )
    scores_df = materialize(reduce(DataFrame.union, per_model_scores))
    thresholds_df = metrics.build_threshold_table(scores_df)
    leaderboard_df = metrics.leaderboard(thresholds_df)
    ranked_metrics = _collect_records(leaderboard_df.orderBy("place"))
    best_name = ranked_metrics[0]["model_name"] if ranked_metrics else min(models)
    is_best = F.col("model_name") == best_name
    summaries = {
        "confusion_matrix": metrics.confusion_counts(
            scores_df.where(is_best), [EVALUATION_THRESHOLD]
        ),
        "class_report": metrics.per_class_report(scores_df.where(is_best)),
        "best_thresholds": metrics.best_thresholds(
            thresholds_df.where(is_best)
        ).orderBy("place"),
    }
    version_dir.report("metrics", ranked_metrics)
    map_concurrently(
        version_dir.spark,
        lambda name: version_dir.write_json(name, _collect_records(summaries[name])),
        summaries,
    )
    top_thresholds = version_dir.read_json("best_thresholds")
    ModelSelection(
        best_name, top_thresholds[0]["threshold"] if top_thresholds else ALERT_THRESHOLD
    ).save(version_dir)
    return leaderboard_df


def _collect_records(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a small summary (a few rows per model) to the driver as a list of dicts."""
    return [row.asDict() for row in summary_df.collect()]


def train_for_scoring(
    raw_df: DataFrame, registry: Folder, algorithm: Algorithm = COMPACT_BOOSTING
) -> None:
    """Fit one model on all clean rows in ``raw_df``, with no holdout set, and publish it."""
    examples_df = materialize(build_training_examples(raw_df))
    class_counts = {0: 0, 1: 0} | dict(examples_df.groupBy("label").count().collect())
    candidate = Candidate("scoring", algorithm)
    model = TrainingSet(
        examples_df,
        "row_no",
        class_counts,
        candidate.features,
        FitConfig(max_rows=None),
    ).fit(algorithm)
    with VersionedStore(registry).next() as version_dir:
        save_model(
            model,
            version_dir,
            candidate.name,
            candidate.card({"train_labels": class_counts}),
        )
        ModelSelection(candidate.name).save(version_dir)


def build_archive_examples(payments: DataFrame, events: DataFrame) -> DataFrame:
    """Build features and the sender's two rolling counts for valid, labelled payments that have an app event.

    The counts use the full archive because the live monitors also see payments that are excluded from training.
    """
    labelled_df = build_labelled_dataset(
        payments.where(is_valid() & F.isnotnull("is_fraud")), events
    )
    return (
        build_offline_features(labelled_df, keep=["tx_id", "tx_ts", "label"])
        .join(
            activity.compute_rolling_payment_counts(payments).select(
                "tx_id", activity.PAYMENT_COUNT_COLUMN
            ),
            "tx_id",
        )
        .join(
            activity.compute_rolling_recipient_counts(payments).select(
                "tx_id", activity.RECIPIENT_COUNT_COLUMN
            ),
            "tx_id",
        )
    )


def select_model_and_threshold(scores_df: DataFrame) -> ModelSelection | None:
    """Select the best model by ROC AUC and its best threshold by F1. Return None if no model has both labels."""
    thresholds_df = metrics.build_threshold_table(scores_df)
    best_model = (
        metrics.leaderboard(thresholds_df)
        .where(F.col("is_best") & F.isnotnull("roc_auc"))
        .first()
    )
    if best_model is None:
        return None
    top_row = metrics.best_thresholds(
        thresholds_df.where(F.col("model_name") == best_model.model_name), n_best=1
    ).first()
    return ModelSelection(best_model.model_name, top_row.threshold)
