"""K-means segmentation and principal component analysis (PCA) on standardised features."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numeric import sum_columns, lookup_by_group
from tillworks.ml.base import Examples
from tillworks.ml.encoding import FeatureEncoder
from tillworks.ml.layout import FEATURES_COL
from tillworks.operators.splitting import SEED
from tillworks.runtime import (
    cached,
    collect_summary,
    map_concurrently,
    create_summary_df,
)

MAX_ITERATIONS = 300
_MAX_FIT_ATTEMPTS = 5


@dataclass(frozen=True)
class _ScaledFeatures:
    """Standardised rows and a checkpointed copy for iterative fitting."""

    rows: DataFrame
    examples: Examples

    @classmethod
    def of(cls, df: DataFrame, id_col: str, feature_cols: Sequence[str]) -> Self:
        encoder = FeatureEncoder.fit(df, feature_cols)
        scaled_df = encoder.transform(df)
        return cls(
            scaled_df,
            Examples.of(
                scaled_df.withColumn("label", F.lit(0)), encoder.layout, id_col
            ),
        )

    def vectors(self, num_clusters: int) -> DataFrame:
        layout = self.examples.layout
        train_df = self.examples.for_passes(
            values_per_row=num_clusters * len(layout.numbers)
        )
        return layout.with_vector(train_df).select(FEATURES_COL)


def with_kmeans_segments(
    df: DataFrame,
    id_col: str,
    feature_cols: Sequence[str],
    k: int,
    order_by: str,
    seed: int = SEED,
) -> DataFrame:
    """Add each row's k-means ``segment`` and its standardised ``distance`` to the centroid.

    Segments are numbered from 0 in ascending order of their mean ``order_by`` feature value.
    """
    scaled = _ScaledFeatures.of(df, id_col, feature_cols)
    if not scaled.examples.count:
        return df.withColumns({"segment": F.lit(0), "distance": F.lit(0.0)})
    layout = scaled.examples.layout
    with cached(scaled.vectors(k)) as features_df:
        model = _fit_kmeans(features_df, k, seed)
    clustered_df = model.transform(layout.with_vector(scaled.rows))
    centroids = collect_summary(
        clustered_df.groupBy("cluster").agg(F.array(*map(F.avg, layout.numbers)))
    )
    centroids.sort(key=lambda row: (row[1][feature_cols.index(order_by)], row[1]))

    def distance_to(centroid: list[float]) -> Column:
        deltas = (
            F.col(name) - value
            for name, value in zip(layout.numbers, centroid, strict=True)
        )
        return F.sqrt(sum_columns(delta * delta for delta in deltas))

    segments = {
        (cluster,): segment_id for segment_id, (cluster, _) in enumerate(centroids)
    }
    distances = {(cluster,): distance_to(centroid) for cluster, centroid in centroids}
    return clustered_df.select(
        *df.columns,
        lookup_by_group(["cluster"], segments).alias("segment"),
        lookup_by_group(["cluster"], distances).alias("distance"),
    )


def compute_elbow_curve(
    df: DataFrame,
    id_col: str,
    feature_cols: Sequence[str],
    k_values: Sequence[int],
    seed: int = SEED,
) -> DataFrame:
    """Return the ``inertia`` (sum of squared distances) and cluster ``centres`` for each ``k``."""
    spark = df.sparkSession
    scaled = _ScaledFeatures.of(df, id_col, feature_cols)
    with cached(scaled.vectors(max(k_values))) as features_df:

        def evaluate_k(k: int) -> tuple:
            if not scaled.examples.count:
                return k, 0.0, []
            model = _fit_kmeans(features_df, k, seed)
            return (
                k,
                model.summary.trainingCost,
                list(map(list, model.clusterCenters())),
            )

        rows = map_concurrently(spark, evaluate_k, k_values)
    return create_summary_df(
        spark, rows, "k int, inertia double, centres array<array<double>>"
    )


def with_principal_components(
    df: DataFrame, feature_cols: Sequence[str], num_components: int = 2
) -> DataFrame:
    """Add the projections ``pc1``, ``pc2``, ... and each component's explained variance ratio.

    The small covariance matrix is computed in a single aggregation. Signs are chosen so that each
    component's largest absolute loading is positive.
    """
    encoder = FeatureEncoder.fit(df, feature_cols)
    scaled_df = encoder.transform(df)
    scaled_cols = [F.col(name) for name in encoder.layout.numbers]
    mean_products = scaled_df.agg(
        *(F.avg(a * b) for a in scaled_cols for b in scaled_cols)
    ).first()
    covariance = np.array([product or 0.0 for product in mean_products]).reshape(
        len(scaled_cols), -1
    )
    variances, eigenvectors = np.linalg.eigh(covariance)
    variances = variances.clip(min=0)
    projections, variance_ratios = {}, {}
    for component in range(1, num_components + 1):
        loadings = eigenvectors[:, -component]
        loadings = loadings * np.sign(loadings[np.abs(loadings).round(12).argmax()])
        projections[f"pc{component}"] = sum_columns(
            map(operator.mul, scaled_cols, loadings.tolist())
        )
        variance_ratios[f"pc{component}_share"] = F.lit(
            float(variances[-component] / (variances.sum() or 1))
        )
    return scaled_df.withColumns(projections | variance_ratios).drop(
        *encoder.layout.numbers
    )


def _fit_kmeans(features_df: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with more init steps if clusters are empty and the cost is non-zero.

    An extreme outlier, such as one very large account, can dominate the k-means|| initialisation
    sampling and leave fewer than ``k`` centres.
    """
    for attempt in range(1, _MAX_FIT_ATTEMPTS + 1):
        model = KMeans(
            k=k,
            featuresCol=FEATURES_COL,
            predictionCol="cluster",
            initSteps=3 * attempt,
            maxIter=MAX_ITERATIONS,
            # The block solver fails when there are fewer distinct points than clusters.
            solver="row",
            seed=seed + attempt - 1,
        ).fit(features_df)
        if (
            np.count_nonzero(model.summary.clusterSizes) == k
            or model.summary.trainingCost < 1e-18
        ):
            break
    return model
