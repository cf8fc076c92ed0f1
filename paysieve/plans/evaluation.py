"""Jobs that evaluate models using their stored scores on the holdout set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.sources.tables import read_table
from paysieve.storage import VersionedStore, resolve_job_folder
from paysieve.training import metrics
from paysieve.training.metrics import ALERT_THRESHOLD, EVALUATION_THRESHOLD
from paysieve.training.runs import select_model_and_threshold


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(read_table(spark, data_dir, "holdout_scores"))


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = EVALUATION_THRESHOLD,
) -> DataFrame:
    """Rank models by exact ROC AUC, compute their F1 scores, and save the metrics."""
    leaderboard_df = metrics.leaderboard(
        metrics.build_threshold_table(_scores(spark, data_dir)), threshold
    )
    return (
        resolve_job_folder(spark, "model_leaderboard", output_dir) / "metrics"
    ).save_table(leaderboard_df)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC in a single pass. Use when there are too many distinct scores to sort."""
    return metrics.estimate_roc_auc(_scores(spark, data_dir))


def confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = (EVALUATION_THRESHOLD, ALERT_THRESHOLD),
) -> DataFrame:
    """Compute each model's confusion matrix per threshold (default: the evaluation and alert thresholds)."""
    return metrics.confusion_counts(_scores(spark, data_dir), thresholds)


def class_report(
    spark: SparkSession, data_dir: str, threshold: float = EVALUATION_THRESHOLD
) -> DataFrame:
    """Report each model's per-class precision, recall and F1, plus accuracy and macro and weighted averages."""
    return metrics.per_class_report(_scores(spark, data_dir), threshold)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall curve, with F1 at every distinct score."""
    return metrics.precision_recall_curve(
        metrics.build_threshold_table(_scores(spark, data_dir))
    )


def threshold_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top ten decision thresholds by F1."""
    return metrics.best_thresholds(
        metrics.build_threshold_table(_scores(spark, data_dir)), n_best=10
    )


def threshold_by_cost(
    spark: SparkSession,
    data_dir: str,
    review_cost: float = 1.0,
    miss_cost: float = 10.0,
) -> DataFrame:
    """Find each model's minimum-cost threshold, given false positive (review) and false negative (miss) costs."""
    return metrics.find_min_cost_thresholds(
        metrics.build_threshold_table(_scores(spark, data_dir)), review_cost, miss_cost
    )


def tuned_threshold_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    default_threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Select the best model and threshold, and return its predictions at both the tuned and default thresholds.

    The selection is saved as a new version in ``output_dir``, where the scoring service can read it.
    """
    scores_df = _scores(spark, data_dir)
    selection = select_model_and_threshold(scores_df)
    if selection is not None:
        with VersionedStore(
            resolve_job_folder(spark, "tuned_threshold_decisions", output_dir)
        ).next() as version:
            selection.save(version)
    model_name, threshold = (
        (selection.model_name, selection.threshold) if selection else (None, None)
    )
    return (
        scores_df.where(F.col("model_name") == F.lit(model_name))
        .withColumn("threshold", F.lit(threshold).cast("double"))
        .withColumn("predicted_tuned", F.col("score") >= F.col("threshold"))
        .withColumn("predicted_default", F.col("score") >= default_threshold)
    )
