"""DuckDB reference queries for customer features, labels, weights and value tiers."""

from tillworks.plans.common_sql import IS_PROFIT, REVENUE, date, parse_number_sql

_RAW_ORDER_LINES = f"""
SELECT userid, orderid, {date("date_")} AS date_, {parse_number_sql("totalprice")} AS totalprice
FROM raw_order_details JOIN raw_orders USING (orderid)
"""
_CUTOFF = "(SELECT max(date_) - 365 FROM sales_history)"


def order_rfm_sql(lines_query: str) -> str:
    """Build a query for order-level RFM metrics and a churn flag from a query of order lines."""
    return f"""
    WITH line AS ({lines_query})
    SELECT *, if(recency_days > 180, 1, 0) AS churn FROM (
        SELECT userid, max(date_) AS last_purchase,
            CAST((SELECT max(date_) + 1 FROM line) - max(date_) AS INT) AS recency_days,
            count(DISTINCT orderid) AS frequency, {REVENUE} AS monetary
        FROM line WHERE userid IS NOT NULL GROUP BY userid
    )
    """


def _zscore_sql(column: str) -> str:
    value = f"CAST({column} AS DOUBLE)"
    stddev = f"coalesce(nullif(stddev_pop({value}) OVER (), 0), 1)"
    return f"({value} - avg({value}) OVER ()) / {stddev} AS {column}_z"


RFM_BY_ORDERS = (
    f"SELECT * EXCLUDE (last_purchase) FROM ({order_rfm_sql(_RAW_ORDER_LINES)})"
)

RFM_BY_LINES = f"""
SELECT *, {_zscore_sql("recency")}, {_zscore_sql("frequency")}, {_zscore_sql("monetary")}
FROM (
    SELECT userid, CAST((SELECT max(date_) FROM sales_history) - max(date_) AS INT) AS recency,
        count(orderid) AS frequency, {REVENUE} AS monetary, max({IS_PROFIT}) AS is_profit
    FROM sales_history WHERE userid IS NOT NULL GROUP BY userid
)
"""

BUYING_FEATURES = f"""
SELECT userid, CAST({_CUTOFF} - max(date_) AS INT) AS recency, count(DISTINCT orderid) AS frequency,
    {REVENUE} AS monetary, coalesce(avg(totalprice), 0) AS avg_line_total,
    count(DISTINCT itemid) AS item_count
FROM sales_history WHERE userid IS NOT NULL AND date_ <= {_CUTOFF} GROUP BY userid
"""

FORWARD_LABELS = f"""
WITH future AS (SELECT * FROM sales_history WHERE date_ - {_CUTOFF} BETWEEN 1 AND 90),
outcome AS (
    SELECT past.*, count(DISTINCT orderid) AS future_orders, {REVENUE} AS future_total
    FROM ({BUYING_FEATURES}) past LEFT JOIN future USING (userid) GROUP BY ALL
),
capped AS (
    SELECT *, if(future_orders > 0, 1, 0) AS purchase, if(future_orders > 0, 0, 1) AS churn,
        greatest(0, least(
            CAST(future_total AS DOUBLE), quantile_cont(CAST(future_total AS DOUBLE), 0.99) OVER ()
        )) AS clv_capped
    FROM outcome
)
SELECT *, ln(1 + clv_capped) AS clv_log FROM capped
"""

TRAINING_WEIGHTS = f"""
SELECT userid, purchase,
    count(*) OVER () / count(DISTINCT purchase) OVER () / count(*) OVER (PARTITION BY purchase)
        AS balanced_weight,
    if(purchase = 1, sum(churn) OVER () / sum(purchase) OVER (), 1) AS positive_weight,
    1 / (1 + clv_capped) / avg(1 / (1 + clv_capped)) OVER () AS clv_weight
FROM ({FORWARD_LABELS})
"""

_TIERS = f"""
SELECT *,
    CASE WHEN estimated_clv <= quantile_cont(estimated_clv, 0.25) OVER () THEN 'low'
        WHEN estimated_clv <= quantile_cont(estimated_clv, 0.5) OVER () THEN 'medium'
        WHEN estimated_clv <= quantile_cont(estimated_clv, 0.75) OVER () THEN 'high'
        ELSE 'very high' END AS clv_segment,
    if(recency >= quantile_cont(recency, 0.75) OVER (), 'high', 'stable') AS churn_risk
FROM (SELECT *, frequency * avg_line_total AS estimated_clv FROM ({BUYING_FEATURES}))
"""

VALUE_TIERS = (
    f"SELECT userid, recency, estimated_clv, clv_segment, churn_risk FROM ({_TIERS})"
)

TIER_PROFILE = f"""
SELECT clv_segment, count(*) AS customers, avg(recency) AS mean_recency,
    avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary,
    avg(avg_line_total) AS mean_line_total, avg(item_count) AS mean_item_count,
    count(*) FILTER (churn_risk = 'high') AS at_risk
FROM ({_TIERS}) GROUP BY clv_segment
"""

TIER_BOX_STATS = f"""
SELECT clv_segment, churn_risk, count(*) AS value_count, q[1] AS q1, q[2] AS median, q[3] AS q3,
    min(x) FILTER (inside) AS low_whisker, max(x) FILTER (inside) AS high_whisker,
    count(*) FILTER (NOT inside) AS outlier_count
FROM (
    SELECT clv_segment, churn_risk, estimated_clv AS x,
        quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY clv_segment, churn_risk) AS q,
        x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM ({_TIERS})
)
GROUP BY clv_segment, churn_risk, q
"""
