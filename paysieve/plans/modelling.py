"""Fraud model training and batch scoring jobs. Training jobs use ``output_dir`` as the model registry."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.analytics.alerts import get_alert_timestamps, find_payments_without_alerts
from paysieve.functions.times import format_iso_timestamp
from paysieve.schemas import DATASET, PAYMENT
from paysieve.sources.deliveries import LINE_KEY, CsvDelivery, load_delivery_lines
from paysieve.sources.exports import read_training_csv
from paysieve.sources.json_records import simulate_json_round_trip
from paysieve.sources.tables import read_table, read_tables
from paysieve.storage import Folder, resolve_job_folder, materialize
from paysieve.streaming.scoring import build_payment_alerts
from paysieve.training import runs
from paysieve.training.features import (
    FEATURE_SOURCES,
    online_features,
    build_training_examples,
)
from paysieve.training.metrics import ALERT_THRESHOLD, EVALUATION_THRESHOLD
from paysieve.training.models import (
    ALGORITHMS,
    COMPACT_BOOSTING,
    PROBABILITY,
    Algorithm,
    Boosting,
    FitConfig,
    Forest,
    Logistic,
)
from paysieve.training.registry import load_current_model
from paysieve.training.runs import Candidate, ModelComparison
from paysieve.training.splits import Split, split_by_label


def train_logistic_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    algorithm: Logistic = Logistic(),
    fitting: FitConfig = FitConfig(),
) -> DataFrame:
    """Train and save a class-balanced logistic regression model, then score the train and test sets."""
    return _train_and_score(
        spark,
        data_dir,
        output_dir,
        Candidate("logistic_regression", algorithm),
        fitting,
    )


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    algorithm: Forest = Forest(),
    fitting: FitConfig = FitConfig(),
) -> DataFrame:
    """Train and save a class-balanced random forest, then score the train and test sets."""
    return _train_and_score(
        spark, data_dir, output_dir, Candidate("random_forest", algorithm), fitting
    )


def train_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    algorithm: Boosting = Boosting(),
    fitting: FitConfig = FitConfig(),
) -> DataFrame:
    """Train and save a gradient-boosted tree model, then score the train and test sets."""
    return _train_and_score(
        spark, data_dir, output_dir, Candidate("boosted_trees", algorithm), fitting
    )


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    candidate: Candidate,
    fitting: FitConfig,
) -> DataFrame:
    registry = resolve_job_folder(spark, f"train_{candidate.name}", output_dir)
    split, comparison = _compare_candidates(
        read_table(spark, data_dir, "training_rows"), [candidate], registry, fitting
    )
    predicted = (F.col(PROBABILITY) >= EVALUATION_THRESHOLD).cast("int")
    scored_df = comparison.models[candidate.name].score(split.rows)
    return scored_df.select(
        "row_no", "label", "split", PROBABILITY, predicted.alias("predicted")
    )


def model_training_run(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    csv_path: str | None = None,
    algorithms: Mapping[str, Algorithm] = ALGORITHMS,
    fitting: FitConfig = FitConfig(),
) -> DataFrame:
    """Fit each classifier on the same training set, compare them on the test set, and flag the best.

    If ``csv_path`` is set, the data is read from that CSV file or directory.
    """
    raw_df = (
        read_training_csv(spark, csv_path)
        if csv_path
        else read_table(spark, data_dir, "training_rows")
    )
    candidates = [Candidate(name, algorithm) for name, algorithm in algorithms.items()]
    _, comparison = _compare_candidates(
        raw_df,
        candidates,
        resolve_job_folder(spark, "model_training_run", output_dir),
        fitting,
    )
    return comparison.leaderboard.select(
        "model_name", "train_rows", "test_rows", "roc_auc", "f1", "threshold", "is_best"
    )


def _compare_candidates(
    raw_df: DataFrame,
    candidates: Sequence[Candidate],
    registry: Folder,
    fitting: FitConfig,
) -> tuple[Split, ModelComparison]:
    split = split_by_label(materialize(build_training_examples(raw_df)), "row_no")
    dataset_stats = {"raw_rows": raw_df.count(), "clean_rows": split.n_rows}
    return split, runs.compare_models(
        split, candidates, registry, dataset_stats, fitting
    )


def retrain_from_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    algorithm: Boosting = COMPACT_BOOSTING,
    fitting: FitConfig = FitConfig(),
) -> DataFrame:
    """Retrain on the archive with and without the two windowed count features, saving both models as a new version."""
    examples = materialize(
        runs.build_archive_examples(
            *read_tables(spark, data_dir, "payments", "app_events")
        )
    )
    split = split_by_label(examples, "tx_id")
    first_ts, last_ts = examples.agg(
        format_iso_timestamp(F.min("tx_ts")), format_iso_timestamp(F.max("tx_ts"))
    ).first()
    base = Candidate("base", algorithm)
    extended = Candidate("with_windows", algorithm, runs.FEATURES_WITH_WINDOWS)
    comparison = runs.compare_models(
        split,
        [base, extended],
        resolve_job_folder(spark, "retrain_from_archive", output_dir),
        dataset={"rows": split.n_rows, "first_ts": first_ts, "last_ts": last_ts},
        fitting=fitting,
    )
    is_base = F.col("model_name") == base.name
    return comparison.leaderboard.select(
        F.col("model_name").alias("feature_set"),
        F.when(is_base, len(base.features.names))
        .otherwise(len(extended.features.names))
        .alias("n_features"),
        "train_rows",
        "test_rows",
        "roc_auc",
        "f1",
        "is_best",
    )


def score_delivered_files(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files: str | None = None,
    threshold: float = ALERT_THRESHOLD,
    algorithm: Boosting = COMPACT_BOOSTING,
) -> DataFrame:
    """Score each row of the delivered CSV files with a saved model, tolerating missing feature columns.

    If ``files`` is set, the input is read from that path. Each file's missing columns are recorded
    in ``absent_columns``, and the model imputes them with values learned during training.
    """
    output = resolve_job_folder(spark, "score_delivered_files", output_dir)
    model = load_current_model(
        resolve_scoring_registry(output, data_dir, model_dir, algorithm)
    )
    delivery = CsvDelivery(load_delivery_lines(spark, data_dir, files))
    incomplete_files = (output / "absent_columns").save_table(
        delivery.absent_columns(FEATURE_SOURCES)
    )
    output.report(
        "incomplete_files", {"files_lacking_features": incomplete_files.count()}
    )
    id_columns = [*LINE_KEY, "tx_id"]
    features = online_features(
        delivery.rows(DATASET.only("tx_id", *FEATURE_SOURCES.names)), id_columns
    )
    scores = model.decide(features, threshold).select(
        *id_columns, PROBABILITY, "predicted_fraud"
    )
    return (output / "scores").save_table(scores)


def rescore_unscored_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float = ALERT_THRESHOLD,
    algorithm: Boosting = COMPACT_BOOSTING,
) -> DataFrame:
    """Backfill alerts for archived payments that have none, to recover from lost scoring batches."""
    output = resolve_job_folder(spark, "rescore_unscored_payments", output_dir)
    model = load_current_model(
        resolve_scoring_registry(output, data_dir, model_dir, algorithm)
    )
    payments, points, messages = read_tables(
        spark, data_dir, "payments", "alert_points", "alert_messages"
    )
    unscored_df = find_payments_without_alerts(
        payments, get_alert_timestamps(points, messages)
    )
    return (output / "alerts").save_table(
        build_payment_alerts(
            simulate_json_round_trip(unscored_df, PAYMENT), model, threshold
        )
    )


def resolve_scoring_registry(
    output: Folder,
    data_dir: str | None,
    model_dir: str | None,
    algorithm: Algorithm = COMPACT_BOOSTING,
) -> Folder:
    """Return the registry at ``model_dir`` if set. Otherwise use the job's own, training ``algorithm`` on first use."""
    if model_dir is not None:
        return Folder(output.spark, model_dir)
    registry = output / "models"
    if not registry.names():
        runs.train_for_scoring(
            read_table(output.spark, data_dir, "training_rows"), registry, algorithm
        )
    return registry
