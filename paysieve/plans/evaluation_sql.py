"""DuckDB reference queries for the jobs in :mod:`paysieve.plans.evaluation`, using their default settings."""

_SCORES = "(SELECT * FROM holdout_scores WHERE label IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1)"

_OUTCOMES = f"""(
    SELECT DISTINCT model_name, score AS threshold, sum(label) OVER above AS tp, count(*) OVER above AS n_predicted,
        sum(label) OVER (PARTITION BY model_name) AS n_fraud
    FROM {_SCORES} WINDOW above AS (PARTITION BY model_name ORDER BY score DESC))"""

# Compute ROC AUC with the rank-sum formula, assigning tied scores their mean rank.
MODEL_LEADERBOARD = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
        + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mean_rank
    FROM {_SCORES}),
models AS (
    SELECT model_name, count(*) AS n_rows,
        (sum(label * mean_rank) - sum(label) * (sum(label) + 1) / 2)
            / nullif(sum(label) * sum(1 - label), 0) AS roc_auc,
        2 * count(*) FILTER (label = 1 AND score >= 0.5)
            / greatest(count(*) FILTER (score >= 0.5) + sum(label), 1) AS f1
    FROM ranked GROUP BY model_name)
SELECT *, 0.5::DOUBLE AS threshold,
    (row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_name))::INTEGER AS place, place = 1 AS is_best
FROM models
"""

CONFUSION_MATRIX = " UNION ALL ".join(
    f"""
    SELECT model_name, {threshold}::DOUBLE AS threshold, {label} AS label, {predicted} AS predicted,
        count(*) FILTER (s.label = {label} AND (score >= {threshold})::INTEGER = {predicted}) AS n_rows
    FROM {_SCORES} s GROUP BY model_name"""
    for threshold in (0.5, 0.87)
    for label in (0, 1)
    for predicted in (0, 1)
)

CLASS_REPORT = f"""
WITH decided AS (SELECT model_name, label, (score >= 0.5)::INTEGER AS predicted FROM {_SCORES}),
classes AS (
    SELECT model_name, class::VARCHAR AS entry,
        count(*) FILTER (label = class AND predicted = class)
            / greatest(count(*) FILTER (predicted = class), 1) AS "precision",
        count(*) FILTER (label = class AND predicted = class) / greatest(count(*) FILTER (label = class), 1) AS recall,
        if("precision" + recall = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1,
        count(*) FILTER (label = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM decided) GROUP BY model_name, class)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, avg((label = predicted)::INTEGER), count(*) FROM decided GROUP BY model_name
UNION ALL
SELECT model_name, 'macro_avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted_avg', sum("precision" * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name
"""

PR_CURVE = f"""
SELECT model_name, threshold, false AS is_end, tp / n_predicted AS "precision",
    if(n_fraud = 0, 1, tp / n_fraud) AS recall, 2 * "precision" * recall / nullif("precision" + recall, 0) AS f1
FROM {_OUTCOMES}
UNION ALL
SELECT DISTINCT model_name, 1, true, 1, 0, 0 FROM {_SCORES}
"""

THRESHOLD_TOP10 = f"""
SELECT model_name,
    (row_number() OVER (PARTITION BY model_name ORDER BY tp / (n_predicted + n_fraud) DESC, threshold))::INTEGER
        AS place,
    threshold, tp / n_predicted AS "precision", tp / n_fraud AS recall, 2 * tp / (n_predicted + n_fraud) AS f1
FROM {_OUTCOMES} WHERE tp > 0 QUALIFY place <= 10
"""

THRESHOLD_BY_COST = f"""
SELECT model_name, threshold, (n_predicted - tp)::BIGINT AS false_alarms, (n_fraud - tp)::BIGINT AS missed_fraud,
    (false_alarms + 10 * missed_fraud)::DOUBLE AS cost, 10 * n_fraud - cost AS saving
FROM {_OUTCOMES} QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY cost, threshold DESC) = 1
"""

TUNED_THRESHOLD_DECISIONS = f"""
SELECT tx_id, model_name, label, score, threshold, score >= threshold AS predicted_tuned,
    score >= 0.87 AS predicted_default
FROM {_SCORES} JOIN ({THRESHOLD_TOP10}) USING (model_name)
WHERE place = 1 AND model_name IN (SELECT model_name FROM ({MODEL_LEADERBOARD}) WHERE is_best AND roc_auc IS NOT NULL)
"""
