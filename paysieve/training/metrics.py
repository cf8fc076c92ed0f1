"""Evaluation metrics for model scores on held-out payments.

Metrics are computed from rows of ``model_name``, ``label`` and ``score``, for all models at once.
The exact curves sort each model's distinct scores in parallel blocks, never in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.operators.running import RunningAggregate, running_in_blocks

# Minimum probability for classifying a payment as fraud, for model comparison and alerting respectively.
EVALUATION_THRESHOLD = 0.5
ALERT_THRESHOLD = 0.87

_INTEGER_DECIMAL_TYPE = "decimal(38, 0)"


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Keep rows with a 0/1 label and a score in [0, 1]."""
    return scores_df.where(F.col("label").isin(0, 1) & F.col("score").between(0.0, 1.0))


def build_threshold_table(scores_df: DataFrame) -> DataFrame:
    """Compute cumulative class counts per model, using each distinct score as a ``threshold``.

    ``tp`` and ``fp`` count the fraud and normal rows at or above the threshold, ``tied_fraud`` and
    ``tied_normal`` count those equal to it, and ``n_fraud`` and ``n_normal`` are the model's class totals.
    """
    counts_df = scores_df.groupBy("model_name", F.col("score").alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("tied_fraud"),
        F.count_if(F.col("label") == 0).alias("tied_normal"),
    )
    return running_in_blocks(
        counts_df,
        ["model_name"],
        [F.desc("threshold")],
        tp=RunningAggregate("sum", "tied_fraud"),
        fp=RunningAggregate("sum", "tied_normal"),
        n_fraud=RunningAggregate("sum", "tied_fraud", "all"),
        n_normal=RunningAggregate("sum", "tied_normal", "all"),
    )


def _roc_auc() -> Column:
    """Aggregate a threshold table to ROC AUC: the fraction of (fraud, normal) pairs ranked correctly, ties as half."""
    # Pair counts overflow 64 bits long before row counts do.
    doubled_u_stat = F.sum(
        F.col("tied_normal").cast(_INTEGER_DECIMAL_TYPE)
        * (2 * F.col("tp") - F.col("tied_fraud"))
    )
    doubled_pairs = F.max("n_fraud").cast(_INTEGER_DECIMAL_TYPE) * F.max("n_normal") * 2
    return F.try_divide(doubled_u_stat.cast("double"), doubled_pairs.cast("double"))


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def leaderboard(
    thresholds_df: DataFrame, threshold: float = EVALUATION_THRESHOLD
) -> DataFrame:
    """Rank the models in a :func:`build_threshold_table` result by exact ROC AUC, with their F1 at ``threshold``."""

    def count_predicted_fraud(count_col: str) -> Column:
        return F.sum(
            F.when(F.col("threshold") >= threshold, F.col(count_col)).otherwise(0)
        )

    tp = count_predicted_fraud("tied_fraud")
    fp = count_predicted_fraud("tied_normal")
    metrics_df = thresholds_df.groupBy("model_name").agg(
        F.max(F.col("n_fraud") + F.col("n_normal")).alias("n_rows"),
        _roc_auc().alias("roc_auc"),
        _ratio_or_zero(2 * tp, tp + fp + F.max("n_fraud")).alias("f1"),
    )
    sort_key = F.struct(
        F.isnull("roc_auc"),
        -F.col("roc_auc"),
        F.struct(*metrics_df.columns).alias("model"),
    )
    ranked_df = metrics_df.agg(
        F.sort_array(F.collect_list(sort_key))["model"].alias("models")
    )
    return ranked_df.select(F.posexplode("models").alias("n_better", "model")).select(
        "model.*",
        F.lit(threshold).alias("threshold"),
        (F.col("n_better") + 1).alias("place"),
        (F.col("n_better") == 0).alias("is_best"),
    )


def estimate_roc_auc(scores_df: DataFrame, n_quantiles: int = 500) -> DataFrame:
    """Return each model's class counts and ROC AUC to within ``1.5 / n_quantiles``, in one pass without sorting.

    Each class is approximated by evenly spaced quantiles from a sketch. Unlike fixed score bins, this
    stays accurate when all scores are concentrated in a narrow range.
    """
    percentiles = F.expr(
        f"array({', '.join(f'{(index + 0.5) / n_quantiles!r}D' for index in range(n_quantiles))})"
    )
    quantiles_df = scores_df.groupBy("model_name", "label").agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx("score", percentiles, 10 * n_quantiles).alias("quantiles"),
    )

    def get_class_value(label: int, column: str) -> Column:
        return F.first(F.when(F.col("label") == label, F.col(column)), ignorenulls=True)

    def compute_doubled_u_term(fraud: Column) -> Column:
        return F.aggregate(
            "normal", F.lit(0.0), lambda acc, normal: acc + F.signum(fraud - normal) + 1
        )

    doubled_u_stat = F.aggregate(
        "fraud", F.lit(0.0), lambda acc, fraud: acc + compute_doubled_u_term(fraud)
    )
    return (
        quantiles_df.groupBy("model_name")
        .agg(
            F.coalesce(get_class_value(1, "n_rows"), F.lit(0)).alias("n_fraud"),
            F.coalesce(get_class_value(0, "n_rows"), F.lit(0)).alias("n_normal"),
            get_class_value(1, "quantiles").alias("fraud"),
            get_class_value(0, "quantiles").alias("normal"),
        )
        .select(
            "model_name",
            "n_fraud",
            "n_normal",
            (doubled_u_stat / (2 * n_quantiles**2)).alias("roc_auc"),
        )
    )


def precision_recall_curve(thresholds_df: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for each row from :func:`build_threshold_table`, plus an endpoint per model."""

    def build_point(
        threshold: Column, is_end: bool, precision: Column, recall: Column
    ) -> Column:
        f1 = F.try_divide(2 * precision * recall, precision + recall)
        values = {
            "threshold": threshold,
            "is_end": F.lit(is_end),
            "precision": precision,
            "recall": recall,
            "f1": f1,
        }
        return F.struct(*(value.alias(name) for name, value in values.items()))

    tp = F.col("tp")
    n_predicted = F.col("tp") + F.col("fp")
    point = build_point(
        F.col("threshold"),
        False,
        tp / n_predicted,
        F.coalesce(F.try_divide(tp, "n_fraud"), F.lit(1.0)),
    )
    end = build_point(F.lit(1.0), True, F.lit(1.0), F.lit(0.0))
    is_highest = n_predicted == F.col("tied_fraud") + F.col("tied_normal")
    return thresholds_df.select(
        "model_name",
        F.inline(F.when(is_highest, F.array(point, end)).otherwise(F.array(point))),
    )


def best_thresholds(thresholds_df: DataFrame, n_best: int = 10) -> DataFrame:
    """Return each model's top thresholds from :func:`build_threshold_table` by F1. Ties go to the lower threshold."""
    tp = F.col("tp")
    divisor = tp + F.col("fp") + F.col("n_fraud")
    # Compute F1 to 24 digits by long division: with billions of rows, distinct fractions can round to the same double.
    scaled = (2 * tp).cast(_INTEGER_DECIMAL_TYPE) * 10**12
    digits = [
        F.call_function("div", dividend, divisor)
        for dividend in (scaled, scaled % divisor * 10**12)
    ]
    rank_window = Window.partitionBy("model_name").orderBy(
        *(part.desc() for part in digits), "threshold"
    )
    # Spark applies the limit in each task before the shuffle, so no single task receives all of a model's candidates.
    return (
        thresholds_df.where(tp > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= n_best)
        .select(
            "model_name",
            "place",
            "threshold",
            (tp / (tp + F.col("fp"))).alias("precision"),
            (tp / F.col("n_fraud")).alias("recall"),
            (2 * tp / divisor).alias("f1"),
        )
    )


def find_min_cost_thresholds(
    thresholds_df: DataFrame, review_cost: float, miss_cost: float
) -> DataFrame:
    """Find each model's threshold from :func:`build_threshold_table` with the lowest total misclassification cost.

    Ties go to the highest threshold, as it raises the fewest alerts. ``saving`` is relative to a baseline
    of no alerts, and is negative if even the best threshold costs more than that.
    """
    false_negatives = F.col("n_fraud") - F.col("tp")
    cost = F.col("fp") * float(review_cost) + false_negatives * float(miss_cost)
    outcome = F.struct(
        "threshold",
        F.col("fp").alias("false_alarms"),
        false_negatives.alias("missed_fraud"),
        cost.alias("cost"),
        (F.col("n_fraud") * float(miss_cost) - cost).alias("saving"),
    )
    min_cost_row = F.min_by(outcome, F.struct(cost, -F.col("threshold")))
    return (
        thresholds_df.groupBy("model_name")
        .agg(min_cost_row.alias("cheapest"))
        .select("model_name", "cheapest.*")
    )


def _n_rows(label: int, predicted: int, threshold: float) -> Column:
    return F.count_if(
        (F.col("label") == label) & ((F.col("score") >= threshold) == bool(predicted))
    )


def confusion_counts(scores_df: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Return all four cells of each model's confusion matrix at each threshold, including zero counts."""
    cells = (
        F.struct(
            F.lit(float(threshold)).alias("threshold"),
            F.lit(label).alias("label"),
            F.lit(predicted).alias("predicted"),
            _n_rows(label, predicted, threshold).alias("n_rows"),
        )
        for threshold, label, predicted in product(thresholds, (0, 1), (0, 1))
    )
    return (
        scores_df.groupBy("model_name")
        .agg(F.array(*cells).alias("cells"))
        .select("model_name", F.inline("cells"))
    )


def per_class_report(
    scores_df: DataFrame, threshold: float = EVALUATION_THRESHOLD
) -> DataFrame:
    """Report precision, recall, F1 and support per class, plus accuracy and the macro and weighted averages."""
    aliases = {
        (label, predicted): f"n_{label}_as_{predicted}"
        for label, predicted in product((0, 1), repeat=2)
    }
    counts_df = scores_df.groupBy("model_name").agg(
        *(_n_rows(*key, threshold).alias(aliases[key]) for key in aliases)
    )
    confusion = {key: F.col(name) for key, name in aliases.items()}
    support = [confusion[label, 0] + confusion[label, 1] for label in (0, 1)]
    total = support[0] + support[1]

    def compute_class_metrics(label: int) -> list[Column]:
        n_correct = confusion[label, label]
        n_predicted = confusion[0, label] + confusion[1, label]
        return [
            _ratio_or_zero(n_correct, n_predicted),
            _ratio_or_zero(n_correct, support[label]),
            _ratio_or_zero(2 * n_correct, n_predicted + support[label]),
        ]

    def build_entry(name: str, metrics: Sequence[Column], n_rows: Column) -> Column:
        metric_cols = (
            metric.alias(column)
            for metric, column in zip(metrics, ("precision", "recall", "f1"))
        )
        return F.struct(
            F.lit(name).alias("entry"), *metric_cols, n_rows.alias("support")
        )

    normal = compute_class_metrics(0)
    fraud = compute_class_metrics(1)
    entries = F.array(
        build_entry("0", normal, support[0]),
        build_entry("1", fraud, support[1]),
        build_entry(
            "accuracy",
            [F.lit(None), F.lit(None), (confusion[0, 0] + confusion[1, 1]) / total],
            total,
        ),
        build_entry("macro_avg", [(a + b) / 2 for a, b in zip(normal, fraud)], total),
        build_entry(
            "weighted_avg",
            [(a * support[0] + b * support[1]) / total for a, b in zip(normal, fraud)],
            total,
        ),
    )
    return counts_df.select("model_name", F.inline(entries))
