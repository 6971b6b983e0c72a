"""Jobs that train customer profitability models and score prediction requests."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.numeric import all_finite
from tillworks.ml import knn
from tillworks.ml.base import Examples, Learner, fit_all, score_all
from tillworks.ml.encoding import FeatureEncoder
from tillworks.ml.linear import LogisticLearner
from tillworks.ml.store import ModelStore, TrainedModel
from tillworks.ml.trees import Forest
from tillworks.operators import metrics
from tillworks.operators.customers import (
    RFM_FEATURES,
    RFM_INPUT_COLUMNS,
    build_profit_examples,
    compute_rfm_by_lines,
)
from tillworks.operators.splitting import (
    SEED,
    is_test,
    is_train,
    with_holdout,
    with_ordered_folds,
)
from tillworks.plans.exploration import write_exploration_reports
from tillworks.plans.intake import store_uploads
from tillworks.runtime import checkpoint, materialize, run_concurrently
from tillworks.sources.landing import read_uploads
from tillworks.sources.output import Output
from tillworks.sources.schemas import SCORING_REQUESTS
from tillworks.sources.tables import read_sales, read_table

LOGISTIC_MODEL = "customer_profit_logistic"
FOREST_MODEL = "customer_profit_forest"
NEIGHBOUR_MODEL = "customer_profit_neighbours"

# Converge to floating-point precision so that predictions do not depend on partitioning.
SCORING_ESTIMATOR = LogisticLearner("balanced", tolerance=1e-15)


def customer_profit_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = 100,
    depth: int = 0,
    seed: int = SEED,
) -> DataFrame:
    """Run the main training pipeline: profile sales, build customer features and compare models.

    Trains a logistic regression and a random forest on 80% of customers to predict whether a
    customer has any profitable order line. Writes the exploration reports and both models' metrics
    on the 20% holdout. A ``depth`` of 0 means unlimited tree depth.
    """
    sales = materialize(
        read_sales(spark, data_dir, *RFM_INPUT_COLUMNS, "userbirthdate")
    )
    output = Output.open(spark, output_dir, data_dir)
    estimators = {
        "logistic_prob": LogisticLearner("balanced"),
        "forest_prob": Forest(
            trees=trees, depth=depth, class_weight="balanced", seed=seed
        ),
    }

    def train_and_score() -> DataFrame:
        customers = with_holdout(build_profit_examples(sales), "userid", 0.2, seed=seed)
        encoder = FeatureEncoder.fit(customers, RFM_FEATURES)
        encoded = encoder.transform(customers)
        models = fit_all(
            estimators, Examples.of(encoded.where(is_train()), encoder.layout, "userid")
        )
        return checkpoint(
            score_all(encoded, models).select(*customers.columns, *estimators)
        )

    scored, _ = run_concurrently(
        spark, train_and_score, lambda: write_exploration_reports(sales, output)
    )
    test_scores = metrics.unpivot_model_scores(scored.where(is_test()), estimators)
    summary = metrics.summarize_classifier(test_scores, ["model"])
    results = output.report("model_comparison", summary, ["model"])
    output.document(
        "confusion_matrices",
        {
            row["model"]: [[row["tn"], row["fp"]], [row["fn"], row["tp"]]]
            for row in results
        },
    )
    return scored


def batch_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    model_name: str = LOGISTIC_MODEL,
) -> DataFrame:
    """Score requests with a saved customer profitability model and write the predictions.

    Loads ``model_name`` from ``model_dir``. If ``model_dir`` is not set, a logistic regression is
    first trained on all customers and saved in the output directory.
    """
    requests = _read_requests(spark, data_dir)
    output = Output.open(spark, output_dir, data_dir)
    scored = load_or_train_model(output, data_dir, model_dir, model_name).score(
        requests
    )
    predictions = scored.withColumn(
        "prediction", metrics.exceeds_threshold("probability")
    )
    return output.table("scored_requests", predictions).drop(*RFM_FEATURES)


def upload_retrain_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    trees: int = 100,
    depth: int = 0,
) -> DataFrame:
    """Retrain the profitability random forest on uploaded files, then score customers and requests.

    The saved model is overwritten only after ingestion and training both succeed. A ``depth`` of 0
    means unlimited tree depth.
    """
    requests = _read_requests(spark, data_dir)
    output = Output.open(spark, output_dir, data_dir)
    store = ModelStore(spark, model_dir or output.path("models"))
    customers = build_profit_examples(
        store_uploads(read_uploads(spark, data_dir), output)
    )
    forest = Forest(trees=trees, depth=depth, class_weight="balanced")
    store.save(FOREST_MODEL, _fit_on_all_customers(customers, forest))

    feature_cols = [F.col(name).cast("double") for name in RFM_FEATURES]
    scoring_df = customers.select(
        F.lit("customer").alias("kind"),
        F.col("userid").alias("id"),
        *feature_cols,
        "label"
    ).union(requests.select(F.lit("request"), "request_id", *feature_cols, F.lit(None)))
    scored = store.load(FOREST_MODEL).score(scoring_df)
    return scored.withColumn("prediction", metrics.exceeds_threshold("probability"))


def knn_classify_requests(
    spark: SparkSession, data_dir: str, neighbours: int = 5
) -> DataFrame:
    """Classify scoring requests by an exact k-nearest-neighbour vote over customers."""
    model = _build_customer_knn_model(spark, data_dir, neighbours)
    uniform_prob = knn.vote(neighbours, "uniform")
    return model.with_neighbours(_read_valid_requests(spark, data_dir)).select(
        "request_id",
        F.array_max("neighbours.distance").alias("farthest_distance"),
        uniform_prob.alias("uniform_prob"),
        knn.vote(neighbours, "distance").alias("weighted_prob"),
        metrics.exceeds_threshold(uniform_prob).alias("prediction"),
    )


def approx_nearest_customers(
    spark: SparkSession, data_dir: str, neighbours: int = 5, reach: float = 0.6
) -> DataFrame:
    """Find the customers most similar to each request using approximate nearest-neighbour search.

    ``reach`` trades compute for recall: 1 is exact, and 0 searches only the request's own cell.
    """
    model = replace(_build_customer_knn_model(spark, data_dir, neighbours), reach=reach)
    neighbours_df = model.with_neighbours(_read_valid_requests(spark, data_dir))
    return neighbours_df.select("request_id", F.posexplode("neighbours")).selectExpr(
        "request_id", "pos + 1 AS position", "col.id AS userid", "col.distance"
    )


def knn_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, folds: int = 3
) -> DataFrame:
    """Tune the neighbour count and vote weighting by cross-validated F1, and save the best model.

    Recency is imputed with the mean for customers who have no dated purchase.
    """
    rfm = compute_rfm_by_lines(read_sales(spark, data_dir, *RFM_INPUT_COLUMNS))
    output = Output.open(spark, output_dir, data_dir)
    customers = checkpoint(
        rfm.withColumnsRenamed({"userid": "id", "is_profit": "label"})
    )
    encoder = FeatureEncoder.fit(customers, RFM_FEATURES).filling_with_means()
    imputed_recency = F.coalesce("recency", F.lit(encoder.scales["recency"].mean))
    train_df = with_ordered_folds(
        customers.withColumn("recency", imputed_recency), "id", "label", folds
    )

    cv_results = knn.cross_validate_settings(
        train_df, RFM_FEATURES, encoder.deviations, folds
    )
    best_params, results = knn.choose_setting(cv_results, folds)

    feature_cols = encoder.layout.numbers
    model = knn.NeighbourModel(
        encoder.transform(train_df),
        feature_cols,
        [1.0] * len(feature_cols),
        *best_params
    )
    ModelStore(spark, output.path("models")).save(
        NEIGHBOUR_MODEL, TrainedModel(encoder, model)
    )
    return results


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORING_REQUESTS, *SCORING_REQUESTS.columns)


def _fit_on_all_customers(customers: DataFrame, estimator: Learner) -> TrainedModel:
    encoder = FeatureEncoder.fit(customers, RFM_FEATURES)
    examples = Examples.of(encoder.transform(customers), encoder.layout, "userid")
    return TrainedModel(encoder, estimator.fit(examples))


def load_or_train_model(
    output: Output, data_dir: str, model_dir: str | None, model_name: str
) -> TrainedModel:
    """Load the scoring model, training and saving it first if ``model_dir`` is not set."""
    store = ModelStore(output.spark, model_dir or output.path("models"))
    if model_dir is None:
        customers = build_profit_examples(
            read_sales(output.spark, data_dir, *RFM_INPUT_COLUMNS)
        )
        store.save(model_name, _fit_on_all_customers(customers, SCORING_ESTIMATOR))
    return store.load(model_name)


def _read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_requests(spark, data_dir).where(all_finite(RFM_FEATURES))


def _build_customer_knn_model(
    spark: SparkSession, data_dir: str, k: int
) -> knn.NeighbourModel:
    customers = build_profit_examples(read_sales(spark, data_dir, *RFM_INPUT_COLUMNS))
    stddevs = FeatureEncoder.fit(customers, RFM_FEATURES).deviations
    train_df = customers.withColumnRenamed("userid", "id")
    return knn.NeighbourModel(train_df, RFM_FEATURES, stddevs, k)
