"""Interpretable quality classifier: an additive model of lookup tables over surface text features."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from tillworks.llm.batches import map_text_batches
from tillworks.llm.corpus import hash_fraction, sanitize_text
from tillworks.llm.text_features import FEATURE_COLUMNS, describe_texts
from tillworks.operators.joins import look_up
from tillworks.runtime import materialize, distribute_library, working_tables

MAX_TRAINING_ROWS = 200_000


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``FEATURE_COLUMNS`` per full text, materialized to fit and score on."""
    schema = ", ".join(f"{name} double" for name in FEATURE_COLUMNS)
    return materialize(
        map_text_batches(docs.select("doc_id", sanitize_text()), describe_texts, schema)
    )


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting_config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model to ``labels.quality`` on a hash-based sample of at most ``max_training_rows``.

    Labels other than 0 and 1 are ignored, multiple labels for a ``doc_id`` are averaged, and
    duplicate rows are dropped. With no labelled rows, the model scores every text 0.5.
    """
    quality = F.col("quality").try_cast("double")
    mean_labels = (
        labels.where(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(quality).alias("label"))
    )
    with working_tables(features.sparkSession) as store:
        examples = store(look_up(features, mean_labels, ["doc_id"], "inner").distinct())
        # Downsample first so that the input to the final sort also stays close to the row limit.
        sample_key = hash_fraction("doc_id", *FEATURE_COLUMNS)
        downsampled = examples.where(
            sample_key * examples.count() < 1.25 * max_training_rows
        )
        sample = downsampled.orderBy(sample_key).limit(max_training_rows).toArrow()
    feature_matrix = _to_feature_matrix(sample[name] for name in FEATURE_COLUMNS)
    return fit_additive_model(
        feature_matrix, sample["label"].to_numpy(), boosting_config
    )


def score_quality(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (probability of good quality) and ``predicted`` (1 if >= 0.5).

    Null and empty texts both get the score of an all-zero feature vector.
    """
    distribute_library(features.sparkSession)

    @F.arrow_udf("double")
    def predict_probability(*columns: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(columns)))

    scored = features.select(
        "doc_id", predict_probability(*FEATURE_COLUMNS).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _to_feature_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    return np.array([column.to_numpy() for column in columns]).T
