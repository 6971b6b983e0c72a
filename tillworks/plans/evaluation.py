"""Jobs that evaluate binary classifiers from their logged predictions."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import metrics
from tillworks.runtime import checkpoint
from tillworks.sources.output import Output, collect_summary_records
from tillworks.sources.schemas import PREDICTION_LOG
from tillworks.sources.tables import read_table

_MODEL_GROUP_KEYS = ("model_name",)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall and F1."""
    return metrics.compute_classification_metrics(
        _load_predictions(spark, data_dir), _MODEL_GROUP_KEYS
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's precision, recall and F1 per class, with macro and weighted averages."""
    return metrics.build_class_report(
        _load_predictions(spark, data_dir), _MODEL_GROUP_KEYS
    )


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC and precision-recall curves at every threshold."""
    return metrics.compute_roc_pr_curves(
        _load_predictions(spark, data_dir), _MODEL_GROUP_KEYS
    )


def ranking_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's exact ROC AUC and average precision, and write them keyed by model."""
    writer = Output.open(spark, output_dir, data_dir)
    metrics_df = checkpoint(
        metrics.compute_ranking_metrics(
            _load_predictions(spark, data_dir), _MODEL_GROUP_KEYS
        )
    )
    records = collect_summary_records(metrics_df, _MODEL_GROUP_KEYS)
    writer.document(
        "ranking_metrics", {record.pop("model_name"): record for record in records}
    )
    return metrics_df


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = read_table(
        spark, data_dir, PREDICTION_LOG, "model_name", "label", "score"
    )
    return metrics.filter_valid_predictions(predictions)
