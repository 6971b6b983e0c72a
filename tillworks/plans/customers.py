"""Customer profiling and segmentation jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.ml import clustering, weights
from tillworks.ml.encoding import FeatureEncoder
from tillworks.operators import customers
from tillworks.operators.customers import (
    PURCHASE_FEATURES,
    PURCHASE_INPUT_COLUMNS,
    HORIZON_DAYS,
    INACTIVE_DAYS,
    LOOKBACK_DAYS,
    RFM_FEATURES,
    RFM_INPUT_COLUMNS,
)
from tillworks.operators.distributions import box_stats
from tillworks.runtime import checkpoint
from tillworks.sources.output import Output
from tillworks.sources.schemas import RAW_DETAILS, RAW_ORDERS
from tillworks.sources.tables import read_sales, read_table


def rfm_orders(
    spark: SparkSession, data_dir: str, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value (RFM) from the raw exports."""
    details = read_table(spark, data_dir, RAW_DETAILS, "orderid", "totalprice")
    orders = read_table(spark, data_dir, RAW_ORDERS, "orderid", "userid", "date_")
    purchases = customers.join_raw_order_totals(details, orders)
    return customers.compute_rfm_by_orders(purchases, inactive_days).drop(
        "last_purchase"
    )


def rfm_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the main model's raw and standardised RFM features, and save the fitted encoder."""
    rfm = checkpoint(
        customers.compute_rfm_by_lines(read_sales(spark, data_dir, *RFM_INPUT_COLUMNS))
    )
    encoder = FeatureEncoder.fit(rfm, RFM_FEATURES)
    encoder.save(spark, Output.open(spark, output_dir, data_dir).path("rfm_encoder"))
    return encoder.transform(rfm)


def rfm_forward_labels(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = LOOKBACK_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Build customer features as of a past cutoff, with labels from the following horizon."""
    sales = read_sales(spark, data_dir, *PURCHASE_INPUT_COLUMNS)
    outcomes = customers.build_forward_outcomes(sales, lookback_days, horizon_days)
    return customers.with_value_labels(outcomes)


def training_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class and inverse-value sample weights used to train the customer models."""
    labelled_df = rfm_forward_labels(spark, data_dir)
    class_counts = weights.class_sizes(labelled_df, "purchase")
    return labelled_df.select(
        "userid",
        "purchase",
        weights.balanced_weight("purchase", class_counts).alias("balanced_weight"),
        weights.positive_class_weight("purchase", class_counts).alias(
            "positive_weight"
        ),
        weights.inverse_value_weight(labelled_df, "clv_capped").alias("clv_weight"),
    )


def clv_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a rule-based value tier and a churn risk flag."""
    tiers = customers.with_value_tiers(_load_purchase_features(spark, data_dir))
    return tiers.select(
        "userid", "recency", "estimated_clv", "clv_segment", "churn_risk"
    )


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each value tier by size, mean purchase features and at-risk customer count."""
    tiers = customers.with_value_tiers(_load_purchase_features(spark, data_dir))
    at_risk_count = F.count_if(F.col("churn_risk") == "high").alias("at_risk")
    return customers.compute_segment_means(
        tiers, "clv_segment", PURCHASE_FEATURES, at_risk_count
    )


def value_tier_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of estimated CLV by value tier and churn risk."""
    tiers = customers.with_value_tiers(_load_purchase_features(spark, data_dir))
    return box_stats(tiers, ["estimated_clv"], by=["clv_segment", "churn_risk"]).drop(
        "measure"
    )


def estimated_value_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of estimated CLV by value tier."""
    tiers = customers.with_value_tiers(_load_purchase_features(spark, data_dir))
    return box_stats(tiers, ["estimated_clv"], by=["clv_segment"]).drop("measure")


def rfm_kmeans_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 4
) -> DataFrame:
    """Cluster customers on RFM features with k-means, and write each segment's size and means."""
    rfm = customers.build_profit_examples(
        read_sales(spark, data_dir, *RFM_INPUT_COLUMNS)
    ).drop("label")
    writer = Output.open(spark, output_dir, data_dir)
    clustered_df = clustering.with_kmeans_segments(
        rfm, "userid", RFM_FEATURES, segments, "monetary"
    )
    means = customers.compute_segment_means(clustered_df, "segment", RFM_FEATURES)
    writer.report("segments", means, ["segment"])
    return clustered_df


def behaviour_kmeans_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 4
) -> DataFrame:
    """Cluster customers on the five purchase features, and write each segment's rounded means."""
    features = _load_purchase_features(spark, data_dir)
    writer = Output.open(spark, output_dir, data_dir)
    clustered_df = clustering.with_kmeans_segments(
        features, "userid", PURCHASE_FEATURES, segments, "monetary"
    )
    means = customers.compute_segment_means(clustered_df, "segment", PURCHASE_FEATURES)
    rounded_means = means.select(
        *(F.bround(name, 2).alias(name) for name in means.columns)
    )
    writer.report("segments", rounded_means, ["segment"])
    return clustered_df


def kmeans_elbow(
    spark: SparkSession, data_dir: str, fewest: int = 2, most: int = 9
) -> DataFrame:
    """Compute the k-means elbow curve to help choose the number of customer segments."""
    features = _load_purchase_features(spark, data_dir)
    return clustering.compute_elbow_curve(
        features, "userid", PURCHASE_FEATURES, range(fewest, most + 1)
    )


def customer_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project customers onto the first two principal components of the five purchase features."""
    features = _load_purchase_features(spark, data_dir)
    return clustering.with_principal_components(features, PURCHASE_FEATURES).drop(
        *PURCHASE_FEATURES
    )


def _load_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = read_sales(spark, data_dir, *PURCHASE_INPUT_COLUMNS)
    return checkpoint(
        customers.build_purchase_features(sales, customers.get_cutoff_date(sales))
    )
