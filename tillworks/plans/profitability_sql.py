"""DuckDB SQL for brute-force k-nearest-neighbour classification and grid search."""

from tillworks.plans.customers_sql import RFM_BY_LINES

_FEATURES = ("recency", "frequency", "monetary")
_IMPUTED_FEATURES = ", ".join(
    f"CAST(coalesce({name}, 0) AS DOUBLE) AS {name}" for name in _FEATURES
)
_FEATURE_STDDEVS = ", ".join(
    f"coalesce(nullif(stddev_pop({name}) OVER (), 0), 1) AS {name}_sd"
    for name in _FEATURES
)
_CUSTOMER_FEATURES = f"""
SELECT *, {_FEATURE_STDDEVS} FROM (SELECT userid, is_profit, {_IMPUTED_FEATURES} FROM ({RFM_BY_LINES}))
"""
_FOLDS = f"""
SELECT *, 3 * (row_number() OVER (PARTITION BY is_profit ORDER BY userid) - 1)
    // count(*) OVER (PARTITION BY is_profit) AS fold
FROM ({RFM_BY_LINES})
"""
_SQUARED_Z_DISTANCE = " + ".join(
    f"(coalesce(asker.{name}_z, 0) - coalesce(buyer.{name}_z, 0)) ^ 2"
    for name in _FEATURES
)
_SQUARED_DISTANCE = " + ".join(
    f"((asker.{name} - buyer.{name}) / buyer.{name}_sd) ^ 2" for name in _FEATURES
)
_WEIGHTED_VOTE = """
coalesce(avg(vote) FILTER (distance = 0), sum(vote / distance) / sum(1 / distance))
"""

REQUEST_KNN_SCORES = f"""
WITH buyer AS ({_CUSTOMER_FEATURES}), neighbour AS (
    SELECT request_id, is_profit AS vote, sqrt({_SQUARED_DISTANCE}) AS distance
    FROM scoring_requests asker
    JOIN buyer ON isfinite(asker.recency) AND isfinite(asker.frequency) AND isfinite(asker.monetary)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY distance, userid) <= 5
)
SELECT request_id, max(distance) AS farthest_distance, avg(vote) AS uniform_prob,
    {_WEIGHTED_VOTE} AS weighted_prob, if(avg(vote) > 0.5, 1, 0) AS prediction
FROM neighbour GROUP BY request_id
"""

KNN_GRID_SEARCH = f"""
WITH buyer AS ({_FOLDS}), neighbour AS (
    SELECT asker.userid, asker.fold, asker.is_profit AS label, buyer.is_profit AS vote,
        sqrt({_SQUARED_Z_DISTANCE}) AS distance,
        row_number() OVER (PARTITION BY asker.userid ORDER BY distance, buyer.userid) AS place
    FROM buyer asker JOIN buyer ON asker.fold <> buyer.fold QUALIFY place <= 9
), verdict AS (
    SELECT k, fold, label, unnest(['uniform', 'distance']) AS weighting,
        if(unnest([avg(vote), {_WEIGHTED_VOTE}]) > 0.5, 1, 0) AS predicted
    FROM neighbour JOIN (VALUES (3), (5), (7), (9)) counts(k) ON place <= k
    GROUP BY k, userid, fold, label
), scored AS (
    SELECT k, weighting, coalesce(sum(f1), 0) / 3 AS mean_f1 FROM (
        SELECT k, weighting, 2 * sum(label * predicted) / greatest(sum(label + predicted), 1) AS f1
        FROM verdict GROUP BY k, weighting, fold
    ) RIGHT JOIN (
        SELECT k, unnest(['uniform', 'distance']) AS weighting FROM unnest([3, 5, 7, 9]) counts(k)
    ) USING (k, weighting)
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY round(mean_f1, 12) DESC, k, weighting DESC) = 1 AS is_best
FROM scored
"""
