"""Exact evaluation metrics, computed for any number of models or splits at once.

Classification metrics read ``label`` (0 or 1) and either ``prediction`` or ``score``, grouped by
the ``group_cols`` that identify a model, fold or split.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numeric import indicator, is_finite, divide_or_zero
from tillworks.operators.joins import join_lookup_table
from tillworks.operators.ranking import with_running_totals
from tillworks.runtime import checkpoint

DECISION_THRESHOLD = 0.5
# Avoid division by zero in the percentage errors when the actual value is 0.
SMAPE_EPSILON = 1e-8
MAPE_EPSILON = 1e-6

_CLASS_METRICS = ("precision", "recall", "f1")


def reaches_threshold(probability: Column | str) -> Column:
    """Return 1 if the probability is at least 0.5, otherwise 0."""
    probability = F.col(probability) if isinstance(probability, str) else probability
    return (probability >= DECISION_THRESHOLD).cast("int")


def exceeds_threshold(probability: Column | str) -> Column:
    """Return 1 if the probability is strictly above 0.5, so ties resolve to class 0."""
    probability = F.col(probability) if isinstance(probability, str) else probability
    return (probability > DECISION_THRESHOLD).cast("int")


def filter_valid_predictions(log_df: DataFrame) -> DataFrame:
    """Keep rows with a model name, a binary label and a finite score, and add ``prediction``."""
    is_valid = (
        F.isnotnull("model_name") & F.col("label").isin(0, 1) & is_finite("score")
    )
    return log_df.where(is_valid).withColumn("prediction", reaches_threshold("score"))


def with_prediction(scores: DataFrame) -> DataFrame:
    """Add the more probable class as ``prediction``."""
    return scores.withColumn("prediction", exceeds_threshold("score"))


def unpivot_model_scores(scores: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Unpivot ``NAME_prob`` columns into ``model``, ``label``, ``score`` and ``prediction``."""
    model_cols = [
        F.col(column).alias(column.removesuffix("_prob")) for column in columns
    ]
    return with_prediction(scores.unpivot("label", model_cols, "model", "score"))


def compute_confusion_matrix(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return predictions.groupBy(*group_cols).agg(
        *(
            F.count_if(
                (F.col("label") == label) & (F.col("prediction") == predicted)
            ).alias(cell)
            for cell, (label, predicted) in cells.items()
        )
    )


def compute_classification_metrics(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the confusion matrix, accuracy, and class 1 precision, recall and F1.

    Undefined metrics are reported as 0.
    """
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    accuracy = divide_or_zero(tp + tn, tp + fp + fn + tn)
    return compute_confusion_matrix(predictions, group_cols).withColumns(
        {"accuracy": accuracy, **_class_metric_exprs(tp, fp, fn)}
    )


def build_class_report(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Report precision, recall and F1 per observed class, plus macro and weighted averages."""
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))

    def class_struct(
        name: str, true_pos: Column, false_pos: Column, false_neg: Column
    ) -> Column:
        metrics = _class_metric_exprs(true_pos, false_pos, false_neg)
        return F.struct(
            F.lit(name).alias("class_name"),
            *(metric.alias(metric_name) for metric_name, metric in metrics.items()),
            (true_pos + false_neg).alias("support"),
            (true_pos + false_neg + false_pos > 0).alias("occurs"),
        )

    # Each class contributes to its own row and both averages; only "weighted avg" weights by support.
    report_row = F.explode(
        F.array("class_name", F.lit("macro avg"), F.lit("weighted avg"))
    )
    weight = F.when(F.col("class_name") == "weighted avg", F.col("support")).otherwise(
        1
    )
    means = (
        (F.sum(weight * F.col(name)) / F.sum(weight)).alias(name)
        for name in _CLASS_METRICS
    )
    return (
        compute_confusion_matrix(predictions, group_cols)
        .select(
            *group_cols,
            F.inline(
                F.array(class_struct("0", tn, fn, fp), class_struct("1", tp, fp, fn))
            ),
        )
        .where("occurs")
        .withColumn("class_name", report_row)
        .groupBy(*group_cols, "class_name")
        .agg(*means, F.sum("support").alias("support"))
    )


def compute_roc_pr_curves(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute one ROC and precision-recall curve point per distinct score, without binning."""
    totals = checkpoint(scores.groupBy(*group_cols).agg(*_class_count_exprs()))
    points = _compute_threshold_counts(scores, group_cols).select(
        "position", *group_cols, "score", "tp", "fp"
    )
    return join_lookup_table(points, totals, group_cols).select(
        *group_cols,
        "position",
        F.col("score").alias("threshold"),
        "tp",
        "fp",
        F.try_divide("tp", "positives").alias("tpr"),
        F.try_divide("fp", "negatives").alias("fpr"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
    )


def compute_ranking_metrics(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC AUC, counting ties as half, and non-interpolated average precision."""
    positives, negatives, tp, fp = map(F.col, ("positives", "negatives", "tp", "fp"))
    concordant_pairs = F.sum(negatives * (tp - positives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    weighted_precision_sum = F.sum(positives * (tp / (tp + fp)))
    return (
        _compute_threshold_counts(scores, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            F.try_divide(concordant_pairs, total_pairs).alias("roc_auc"),
            F.try_divide(weighted_precision_sum, F.sum(positives)).alias(
                "average_precision"
            ),
        )
    )


def summarize_classifier(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute classification metrics from scores, plus ROC AUC (``auc``) and average precision."""
    class_metrics = compute_classification_metrics(with_prediction(scores), group_cols)
    ranking_metrics = compute_ranking_metrics(scores, group_cols).selectExpr(
        *group_cols, "roc_auc AS auc", "average_precision"
    )
    return class_metrics.join(ranking_metrics, list(group_cols))


def regression_metric_exprs(actual: Column, predicted: Column) -> dict[str, Column]:
    """Return aggregate expressions for MAE, RMSE, R-squared, SMAPE and MAPE.

    R-squared is null when the actual values are constant.
    """
    actual = actual.cast("double")
    abs_error = F.abs(predicted - actual)
    mse = F.avg(abs_error * abs_error)
    return {
        "mae": F.avg(abs_error),
        "rmse": F.sqrt(mse),
        "r2": 1 - F.try_divide(mse, F.var_pop(actual)),
        "smape": 100
        * F.avg(2 * abs_error / (F.abs(actual) + F.abs(predicted) + SMAPE_EPSILON)),
        "mape": 100 * F.avg(F.try_divide(abs_error, F.abs(actual + MAPE_EPSILON))),
    }


def compute_regression_metrics(
    predictions: DataFrame,
    actual_col: str,
    predicted_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    metrics = regression_metric_exprs(F.col(actual_col), F.col(predicted_col))
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("rows"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )


def _class_metric_exprs(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": divide_or_zero(tp, tp + fp),
        "recall": divide_or_zero(tp, tp + fn),
        "f1": divide_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _class_count_exprs() -> list[Column]:
    classes = {"positives": 1, "negatives": 0}
    return [
        F.sum(indicator(F.col("label") == label)).alias(name)
        for name, label in classes.items()
    ]


def _compute_threshold_counts(
    scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count each class per distinct score and accumulate ``tp`` and ``fp`` by descending score."""
    counts = scores.groupBy(*group_cols, "score").agg(*_class_count_exprs())
    return with_running_totals(
        counts, [F.desc("score")], {"tp": "positives", "fp": "negatives"}, group_cols
    )
