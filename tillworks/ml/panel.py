"""Pooled forecasts of monthly revenue for every region and product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.ml.base import Examples
from tillworks.ml.encoding import FeatureEncoder
from tillworks.ml.linear import LeastSquaresLearner
from tillworks.operators.ranking import top_k
from tillworks.operators.splitting import SEED, is_train, with_holdout
from tillworks.operators.timeseries import build_indexed_panel
from tillworks.runtime import checkpoint, get_shuffle_partitions

SERIES_KEYS = ("region", "itemcode")
PANEL_COLUMNS = (*SERIES_KEYS, "time_index", "revenue", "split")

# Squared Euclidean distance between two different one-hot vectors.
_KEY_MISMATCH_PENALTY = 2


def build_forecast_panel(
    sales_df: DataFrame, horizon: int, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Split observed months into train and test, and append ``horizon`` future months per series."""
    panel = build_indexed_panel(sales_df, SERIES_KEYS)
    observed_df = checkpoint(
        panel.withColumn("id", F.xxhash64(*SERIES_KEYS, "time_index"))
    )
    last_index = observed_df.agg(F.max("time_index")).first()[0] or 0
    future_df = checkpoint(observed_df.select(*SERIES_KEYS).distinct()).select(
        *SERIES_KEYS,
        F.explode(F.sequence(F.lit(last_index + 1), F.lit(last_index + horizon))).alias(
            "time_index"
        ),
        F.lit("future").alias("split"),
    )
    split_df = with_holdout(observed_df, "id", test_fraction, seed=seed)
    return split_df.unionByName(future_df, allowMissingColumns=True)


def predict_by_effects(panel: DataFrame) -> DataFrame:
    """Add ``predicted`` using region and product fixed effects and a shared linear trend."""
    encoder = FeatureEncoder.fit(panel.where(is_train()), ["time_index"], SERIES_KEYS)
    encoded_df = encoder.transform(panel)
    examples = Examples.of(
        encoded_df.where(is_train()), encoder.layout, "id", label="revenue"
    )
    model = LeastSquaresLearner().fit(examples)
    return model.score(encoded_df, "predicted").select(*PANEL_COLUMNS, "predicted")


def predict_by_neighbours(panel: DataFrame, k: int = 5) -> DataFrame:
    """Add ``predicted`` to test and future rows as the mean revenue of the ``k`` nearest neighbours.

    The squared distance is the squared difference in standardised time, plus 2 for each mismatched
    key (region or product). The nearest training rows must therefore be among the ``k`` nearest in
    time within the same series, the same region, the same product or the whole training set, so
    searching these four candidate lists gives an exact result.
    """
    train_df = panel.where(is_train())
    variance = train_df.agg(F.var_pop("time_index")).first()[0] or 1.0
    query_df = panel.where(~is_train()).select(*PANEL_COLUMNS)
    joined_df = query_df.repartition(
        get_shuffle_partitions(panel.sparkSession), *SERIES_KEYS, "time_index"
    )
    scopes = {
        "series": SERIES_KEYS,
        "place": ["region"],
        "product": ["itemcode"],
        "all": [],
    }
    for scope, keys in scopes.items():
        nearest_df = _find_nearest_in_time(
            train_df, query_df, keys, k
        ).withColumnRenamed("nearest", scope)
        joined_df = joined_df.join(nearest_df, [*keys, "time_index"], "left")

    def with_squared_distance(neighbours: Column, mismatches: int) -> Column:
        def squared_distance(row: Column) -> Column:
            return (
                _KEY_MISMATCH_PENALTY * mismatches
                + row["apart"] * row["apart"] / variance
            )

        return F.transform(
            neighbours, lambda row: row.withField("apart", squared_distance(row))
        )

    # All lists use the same sort order, so a row listed for a broader scope is also listed for
    # every narrower scope that it matches.
    partial_matches = F.concat("place", "product")
    candidates = F.concat(
        with_squared_distance(F.col("series"), 0),
        with_squared_distance(F.array_except(partial_matches, "series"), 1),
        with_squared_distance(F.array_except("all", partial_matches), 2),
    )
    revenue_sum = F.aggregate(
        "revenues", F.lit(0.0), lambda acc, revenue: acc + revenue
    )
    return (
        joined_df.withColumn(
            "revenues", F.slice(F.sort_array(candidates), 1, k)["revenue"]
        )
        .select(
            *PANEL_COLUMNS,
            F.try_divide(revenue_sum, F.array_size("revenues")).alias("predicted"),
        )
        .unionByName(train_df.select(*PANEL_COLUMNS), allowMissingColumns=True)
    )


def with_forecast(predictions_df: DataFrame) -> DataFrame:
    """Add ``forecast`` to future rows as the prediction floored at 0."""
    floored = F.when(F.col("predicted") < 0, 0.0).otherwise(F.col("predicted"))
    return predictions_df.withColumn(
        "forecast", F.when(F.col("split") == "future", floored)
    )


def compute_horizon_totals(predictions_df: DataFrame) -> DataFrame:
    """Sum each series' predictions over the future months and floor the total at 0."""
    by_series = predictions_df.where(F.col("split") == "future").groupBy(*SERIES_KEYS)
    return by_series.agg(F.greatest(F.sum("predicted"), F.lit(0.0)).alias("total"))


def _find_nearest_in_time(
    train_df: DataFrame, query_df: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """For each query ``(*keys, time_index)``, find the ``k`` same-key training rows nearest in time.

    At most ``k`` training rows from any month can be selected, so each window is limited to
    ``k`` + 1 rows per month, including the query row.
    """
    month_keys = [*keys, "time_index"]
    revenue = F.col("revenue").cast("double").alias("revenue")
    candidates_df = top_k(train_df, k, [F.asc("id")], by=month_keys).select(
        *month_keys,
        F.struct(F.col("time_index").alias("apart"), "id", revenue).alias("row"),
    )
    time_window = Window.partitionBy(*keys).orderBy("time_index")
    # Over the running count of training rows, this range covers the k nearest on either side.
    neighbour_window = (
        Window.partitionBy(*keys).orderBy("known_so_far").rangeBetween(1 - k, 2 * k - 1)
    )
    neighbours = F.transform(
        "rows",
        lambda row: row.withField("apart", F.abs(row["apart"] - F.col("time_index"))),
    )
    return (
        candidates_df.unionByName(
            query_df.select(month_keys).distinct(), allowMissingColumns=True
        )
        .withColumn("known_so_far", F.count("row").over(time_window))
        .withColumn("rows", F.collect_list("row").over(neighbour_window))
        .where(F.isnull("row"))
        .select(*month_keys, F.slice(F.sort_array(neighbours), 1, k).alias("nearest"))
    )
