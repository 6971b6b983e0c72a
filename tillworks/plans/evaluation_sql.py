"""DuckDB SQL queries that compute evaluation metrics from logged predictions."""

_VALID_PREDICTIONS = """
SELECT model_name, label, score, if(score >= 0.5, 1, 0) AS predicted FROM prediction_log
WHERE model_name IS NOT NULL AND label IN (0, 1) AND isfinite(score)
"""
_CLASS_METRIC_EXPRS = """
coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
"""
_CONFUSION_COUNTS_PER_CLASS = f"""
SELECT model_name, class,
    count(*) FILTER (label = class AND predicted = class) AS tp,
    count(*) FILTER (label <> class AND predicted = class) AS fp,
    count(*) FILTER (label = class AND predicted <> class) AS fn,
    count(*) FILTER (label <> class AND predicted <> class) AS tn
FROM (SELECT *, unnest([0, 1]) AS class FROM ({_VALID_PREDICTIONS})) GROUP BY ALL
"""

CLASSIFICATION_METRICS = f"""
SELECT model_name, tp, fp, fn, tn, (tp + tn) / (tp + fp + fn + tn) AS accuracy, {_CLASS_METRIC_EXPRS}
FROM ({_CONFUSION_COUNTS_PER_CLASS}) WHERE class = 1
"""

CLASS_REPORT = f"""
WITH report AS (
    SELECT model_name, CAST(class AS TEXT) AS class_name, {_CLASS_METRIC_EXPRS}, tp + fn AS support
    FROM ({_CONFUSION_COUNTS_PER_CLASS}) WHERE tp + fp + fn > 0
)
SELECT * FROM report
UNION ALL
SELECT model_name, 'macro avg', avg("precision"), avg(recall), avg(f1), CAST(sum(support) AS BIGINT)
FROM report GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg("precision", support),
    weighted_avg(recall, support), weighted_avg(f1, support), CAST(sum(support) AS BIGINT)
FROM report GROUP BY model_name
"""

ROC_PR_CURVES = f"""
SELECT DISTINCT model_name, dense_rank() OVER downwards AS "position", score AS threshold,
    CAST(sum(label) OVER downwards AS BIGINT) AS tp,
    CAST(sum(1 - label) OVER downwards AS BIGINT) AS fp,
    tp / nullif(sum(label) OVER whole, 0) AS tpr, fp / nullif(sum(1 - label) OVER whole, 0) AS fpr,
    tp / (tp + fp) AS "precision"
FROM ({_VALID_PREDICTIONS})
WINDOW whole AS (PARTITION BY model_name),
    downwards AS (PARTITION BY model_name ORDER BY score DESC)
"""

# ROC AUC uses the Mann-Whitney U statistic; average precision is the mean precision over positives.
RANKING_METRICS = f"""
SELECT model_name, count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives,
    (sum(label * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS roc_auc,
    avg(hit_rate) FILTER (label = 1) AS average_precision
FROM (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank,
        avg(label) OVER (PARTITION BY model_name ORDER BY score DESC) AS hit_rate
    FROM ({_VALID_PREDICTIONS}) WINDOW upwards AS (PARTITION BY model_name ORDER BY score)
)
GROUP BY model_name
"""
